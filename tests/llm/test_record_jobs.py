"""Archives, chats, URL rules, neighbours and the classifier on small invented rows."""

from __future__ import annotations

import gzip
import random

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import chat, neighbours, quality, url_rules, warc


def test_archives_round_trip_and_share_payloads(spark, tmp_path):
    # Invented pages; one holds a record separator, one a line break in its URL.
    pages = [
        (1, "http://a.b.com/x?y#z", "x" * 1200),
        (2, "http://B.com", None),
        (3, None, "x" * 1200),
        (4, "http://a.b.com/x?y", "WARC/1.1\r\n\r\n é"),
        (5, "junk\r\nX: y", "WARC/1.1\r\n\r\n é"),
    ]
    folder = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, "2024-01-01T00:00:00Z")
    history = warc.capture_history(warc.read_captures(spark, folder)).collect()
    assert [r.url_key for r in history] == sorted(r.url_key for r in history)
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in history}
    small = (len("WARC/1.1\r\n\r\n é".encode()), "response", None)
    assert got == {1: (1200, "revisit", 3), 2: (0, "response", None), 3: (1200, "response", None), 4: small, 5: small}


def test_loser_tree_merges_any_number_of_runs():
    draw = random.Random(1)
    for k in range(9):
        runs = [sorted((chr(97 + draw.randrange(5)), "t", draw.randrange(9), 0, "", "", None, f"a{i}", j) for j in range(draw.randrange(6))) for i in range(k)]
        assert [e[:3] for e in warc.merge_runs(runs)] == sorted(e[:3] for run in runs for e in run)


def test_chat_events_fold_into_final_messages(spark):
    # An invented log: a regenerated answer and an edited question with control strings.
    log = [
        (1, 0, 0, "message", "user", "Hi"),
        (1, 1, 1, "message", "assistant", "a"),
        (1, 1, 2, "delta", None, "b"),
        (1, 1, 3, "regenerate", None, None),
        (1, 1, 4, "delta", None, "</turn>"),
        (1, 1, 5, "delta", None, "\\"),
        (1, 0, 9, "edit", None, "<turn user>"),
        (None, 0, 0, "message", None, None),
    ]
    events = spark.createDataFrame(log, "conv_id long, turn long, seq int, kind string, role string, text string")
    rows = [r for r in chat.format_conversations(events).collect() if r.conv_id == 1]
    assert chat.read_turns("".join(r.formatted for r in rows)) == [("user", "<turn user>"), ("assistant", "</turn>\\")]
    learned = rows[1].formatted[rows[1].loss_start : rows[1].loss_start + rows[1].loss_chars]
    assert chat.unescape(learned) == "</turn>\\"


def test_blocks_reach_aliases_unless_allowed(spark):
    pages = [
        (1, "http://a.com/de/x", ""),
        (2, "http://z.net/1", '<LINK rel="canonical" href="http://a.com/de/x">'),
        (3, "http://z.net/1?ref=q", ""),
        (4, "http://y.org/q", "<meta http-equiv='refresh' content='0; url=http://a.com/de/x'>"),
        (5, "http://free.net/", None),
        (6, None, None),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rules = [("com", "/de/", "block"), ("y.org", "/none/", "allow")]
    judged = url_rules.judge_urls(table, spark.createDataFrame(rules, "host string, path string, verdict string"), url_rules.page_links(table))
    assert {r.page_id: r.verdict for r in judged.collect()} == {1: "block", 2: "block", 3: "block", 4: "block", 5: "allow", 6: "allow"}


def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    draw = np.random.default_rng(0)
    vectors = draw.normal(size=(600, 16)).astype(np.float32)
    vectors[100:140] = vectors[99]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, k=10).toPandas()
    exact = vectors.astype(float) @ vectors.astype(float).T
    hits = 0
    for query, got in found.groupby("query_id"):
        scores = exact[query].copy()
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(600), -scores))[:10]) & set(got.vec_id))
        assert sorted(got["rank"]) == list(range(1, 11))
    assert hits >= 0.9 * 10 * 30


def test_stray_vectors_leave_the_others_their_neighbours(spark):
    vectors = np.random.default_rng(2).normal(size=(1200, 16)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, [1e12] + [0.0] * 15), (2001, [1.0] * 17), (2020, [2.0] * 17)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, k=10).toPandas()
    assert found[found.query_id == 2020].vec_id.tolist() == [2001]
    scores = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(scores, -np.inf)
    near = found[(found.query_id < 1200) & (found.vec_id < 1200)].groupby("query_id").vec_id
    assert sum(len({*np.argsort(-scores[query])[:9].tolist()} & {*got}) for query, got in near) >= 0.95 * 9 * 60


def test_search_walks_the_graph_from_few_entries(spark, monkeypatch):
    for name, value in {"BLOCK": 64, "ENTRIES": 20, "PART_NODES": 150, "BEAM": 120, "STEP": 40}.items():
        monkeypatch.setattr(neighbours, name, value)
    vectors = np.random.default_rng(4).normal(size=(1500, 8)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, k=10).toPandas()
    scores = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(scores, -np.inf)
    near = found.groupby("query_id").vec_id
    assert sum(len({*np.argsort(-scores[query])[:10].tolist()} & {*got}) for query, got in near) >= 0.9 * 10 * 75


def test_reading_one_gzip_member_per_record():
    records = [f"record {k} ".encode() * (k % 50) for k in range(3000)]
    archive = warc._Archive(b"".join(gzip.compress(record + b"\r\n") for record in records))
    assert [archive.until(b"\r\n") for _ in records] == records
    assert archive.until(b"\r\n") is None


def test_neighbour_graph_settles_from_a_poor_start(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 32)
    vectors = np.random.default_rng(1).normal(size=(2000, 8))
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    nodes = spark.createDataFrame(list(enumerate(neighbours.packed(vectors))), "node long, vector binary")
    graph = neighbours.neighbour_graph(nodes, 2000, 8).select("node", "others").collect()
    scores = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(scores, -np.inf)
    hits = sum(len({*np.argsort(-scores[row.node])[:10].tolist()} & {*row.others}) for row in graph)
    assert hits >= 0.95 * 10 * 2000


def test_classifier_finds_held_out_rejects():
    draw = random.Random(0)

    def row(bad: bool) -> tuple[np.ndarray, np.ndarray, int]:
        words = {draw.randrange(200) for _ in range(20)} | ({1000 + draw.randrange(5)} if bad else set())
        return np.array(sorted(words)), np.array([5000 + int(bad and draw.random() < 0.7)]), int(bad)

    model = quality.co_train([row(i % 4 == 0) for i in range(1200)], lambda views: [[row(i % 4 == 0) for i in range(300)]] * 2)
    bias, text, metadata = model.combine
    right = 0
    for i in range(400):
        words, facts, label = row(i % 4 == 0)
        odds = bias + text * model.text.score(words.tolist()) + metadata * model.metadata.score(facts.tolist())
        right += (odds > 0) == bool(label)
    assert right >= 380


def test_wording_that_only_unlabelled_documents_hold_is_learned(spark):
    # Made-up texts: the source tells junk, and the text view learns the new word from the metadata view.
    def doc(i: int, word: str, source: str) -> tuple:
        return (i, f"some plain words {i % 7} {word} {i % 11}", "en", source, 30)

    rows = [doc(i, "oldjunk" if i % 2 else "fine", "farm" if i % 2 else "web") for i in range(3000)]
    rows += [doc(i, "newjunk" if i % 2 else "fine", "farm" if i % 2 else "web") for i in range(3000, 5000)]
    docs = spark.createDataFrame([*rows, doc(9000, "newjunk", "web")], "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.range(3000).selectExpr("id as doc_id", "cast(1 - id % 2 as int) as quality", "0 as toxic")
    model = quality.fit(docs, labels)
    scored = {r.doc_id: r for r in quality.with_quality(docs, model, "scored").where("doc_id >= 4998").select("doc_id", "scored.*").collect()}
    assert scored[9000].text_score > 0 > scored[4998].text_score
    assert scored[4999].rejected and not scored[4998].rejected


def test_only_labels_of_given_documents_count(spark, monkeypatch):
    monkeypatch.setattr(quality, "SAMPLE_LABELLED", 100)
    # Made-up texts: every other one holds a word that stands for junk.
    texts = [(i, f"some plain words {i} {'junkword' if i % 2 else 'fine'}", "en", "web", 30) for i in range(100)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.range(20_000).selectExpr("id as doc_id", "cast(if(id < 100, 1 - id % 2, 1) as int) as quality", "0 as toxic")
    scored = quality.with_quality(docs, quality.fit(docs, labels), "scored").select("doc_id", "scored.rejected").collect()
    assert {row.doc_id for row in scored if row.rejected} == {*range(1, 100, 2)}
    for none in (labels.limit(0), labels.where("doc_id >= 100")):
        scored = quality.with_quality(docs, quality.fit(docs, none), "scored")
        assert scored.where("not scored.rejected").count() == 100


def test_features_of_plain_words_are_computed_together(monkeypatch):
    # Made-up words: ASCII ones never reach the function for single words, and get the same features.
    words = [b"plain", b"Word,", b"don't", b"(x)", b"--", b"12.50", b"abcd", b"abcde.", b"a" * 40 + b"?!?!?", b"\x7fab"]
    expected = [sorted({*quality.word_features(word)}) for word in words]
    calls = []
    of_one_word = quality.word_features
    monkeypatch.setattr(quality, "word_features", lambda word: calls.append(word) or of_one_word(word))
    shape = {*quality.shape_features(1, 1, 0)}
    owner, found = quality._Features().of([*words, "été.".encode()])
    for i, features in enumerate([*expected, sorted(of_one_word("été.".encode()))]):
        assert sorted({*found[owner == i].tolist()} - shape) == features
    assert calls == ["été.".encode()]

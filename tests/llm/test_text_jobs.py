"""Text jobs against plain-Python versions on small invented rows, odd ones included."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from quarry.llm import contamination, near_duplicates, pieces, repeats, sharding

VOCABULARY = "a Bb é ccc d".split()
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def invented_texts(n: int, longest: int, seed: int) -> list[str | None]:
    draw = random.Random(seed)
    texts = ["".join(draw.choice(VOCABULARY) + draw.choice([" ", "\n ", "\t"]) for _ in range(draw.randint(0, longest))) for _ in range(n)]
    return [None, "", " \n", *texts, *texts[:5]]


def docs_frame(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, part string")


@pytest.mark.parametrize("window", [5, 6])
def test_repeats_equal_counting_all_windows(spark, monkeypatch, window):
    monkeypatch.setattr(repeats, "PART_BYTES", 1000)
    texts = invented_texts(120, 40, seed=5)
    words = [WORD.findall(t or "") for t in texts]
    count = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    got = {r.doc.doc_id: r for r in repeats.with_repeats_removed(docs_frame(spark, texts), window).collect()}
    assert len(got) == len(texts)
    for i, w in enumerate(words):
        covered = {j for s in range(len(w) - window + 1) if count[tuple(w[s : s + window])] > 1 for j in range(s, s + window)}
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(covered))
        assert WORD.findall(got[i].text or "") == [x for j, x in enumerate(w) if j not in covered]


def test_repeats_of_an_empty_table(spark):
    assert repeats.with_repeats_removed(docs_frame(spark, ["a"]).limit(0)).count() == 0


def test_comparing_hashes_takes_little_more_memory_than_they_do():
    draw = np.random.default_rng(3)
    codes = [np.unique(draw.integers(0, 1 << 22, 1 << 18, dtype=np.uint32)) for _ in range(4)]
    packed = [c.tobytes() for c in codes]
    rows = pa.table({"part": range(4), "bucket": [0] * 4, "codes": packed, "blocks": packed, "repeated": [b""] * 4})
    tracemalloc.start()
    answers = repeats._met(np.uint32)(rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    counts = Counter(np.concatenate(codes).tolist())
    for part, answer in zip(answers["part"].to_pylist(), answers["codes"].to_pylist(), strict=True):
        assert np.frombuffer(answer, np.uint64).tolist() == [c for c in codes[part].tolist() if counts[c] > 1]
    assert peak < 6 * sum(map(len, packed))


def simhash(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("pairwise", [64, 1])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, pairwise):
    monkeypatch.setattr(near_duplicates, "PAIRWISE", pairwise)
    draw = random.Random(3)
    base = [f"w{i % 50}" for i in range(300)]
    edited = [" ".join([*base[:k], f"new{k}", *base[k + 1 :]]) for k in draw.sample(range(300), 60)]
    texts = [*invented_texts(100, 12, seed=4), *edited]
    prints = [simhash(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        new = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
        if new == group:
            break
        group = new
    got = {r.doc_id: (r.fingerprint & (2**64 - 1), r.component_id) for r in near_duplicates.near_duplicate_groups(docs_frame(spark, texts)).collect()}
    assert got == dict(enumerate(zip(prints, group, strict=True)))


def test_contamination_equals_sliding_windows(spark):
    draw = random.Random(2)
    texts = invented_texts(60, 50, seed=6)
    items = [(i, " ".join(draw.choice(VOCABULARY) for _ in range(n))) for i, n in enumerate([0, 1, 4, 5, 8, 9])] + [(9, None)]
    items = [item for item in items if item[0] != 1]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r.found for r in contamination.with_contamination(docs_frame(spark, texts), benchmark, "found", window=5).collect()}
    for i, text in enumerate(texts):
        words = contamination.words_of((text or "").encode())
        hit, found = set(), set()
        for item_id, item in items:
            other = contamination.words_of((item or "").encode())
            size = min(5, len(other))
            windows = {tuple(other[s : s + size]) for s in range(len(other) - size + 1)} if size else set()
            for s in range(len(words) - size + 1):
                if size and tuple(words[s : s + size]) in windows:
                    hit |= set(range(s, s + size))
                    found.add(item_id)
        assert (got[i].n_words, got[i].n_hit, set(got[i]["items"])) == (len(words), len(hit), found)


def test_piece_ids_equal_the_library(spark):
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    draw = random.Random(1)
    # Made-up strings with spaces, line breaks, control strings and characters outside the vocabulary.
    texts = ["".join(draw.choice("  abe\n▁thesion éß日\t<0x>s😀١-==__//") for _ in range(draw.randint(0, 30))) for _ in range(3000)]
    texts += [None, " " * 5000 + "a" * 5000]
    ids = F.col("ids")
    docs = docs_frame(spark, texts)
    encoded = docs.select("doc_id", pieces.encode(F.col("text"), model).alias("ids"))
    in_two_steps = encoded.select("doc_id", "ids", pieces.decode(ids, model).alias("decoded"))
    in_one_step = docs.select("doc_id", pieces.encode_and_decode(F.col("text"), model).alias("both")).select("doc_id", "both.*")
    for result in (in_two_steps, in_one_step):
        rows = result.collect()
        assert len(rows) == len(texts)
        for row in rows:
            expected = library.encode(texts[row.doc_id] or "", add_eos=True)
            assert (row.ids, row.decoded) == (expected, library.decode(expected))


def test_ids_leave_before_their_batch_is_through(monkeypatch):
    monkeypatch.setattr(pieces.F, "arrow_udf", lambda function, kind: lambda column: function)
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    texts = pa.array(["a few words " * 20_000] * 20)
    ids = pa.array([[5, 6]] * 2000, pa.list_(pa.int32()))
    for step, batch in ((pieces.encode, texts), (pieces.encode_and_decode, texts), (pieces.decode, ids)):
        sizes = [len(part) for part in step(None, model)(iter([batch]))]
        assert sum(sizes) == len(batch)
        assert max(sizes) <= len(batch) // 4


def test_shards_hold_the_same_mixture(spark):
    rows = [(i, None if i % 7 == 0 else f"t{i}", [None, "big", "big", "small"][i % 4]) for i in range(1001)]
    dealt = sharding.interleaved_shards(spark.createDataFrame(rows, "doc_id long, text string, source string"), 8).toPandas()
    assert sorted(dealt.doc_id) == list(range(1001))
    sizes = dealt.groupby("shard").size()
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 1
    assert all(sorted(s.slot) == list(range(len(s))) for _, s in dealt.groupby("shard"))
    for _, of_source in dealt.groupby("source", dropna=False):
        shares = of_source.groupby("shard").size()
        assert shares.max() - shares.min() <= 2


def test_words_whose_letters_follow_a_pattern_are_told_apart(spark):
    # The Thue-Morse sequence and its inverse have equal polynomial hashes modulo 2^64.
    pattern = [bin(k).count("1") % 2 for k in range(1 << 11)]
    letters = ["".join("ab"[bit ^ side] for bit in pattern) for side in (0, 1)]
    shared = [f"w{k}" for k in range(34)]
    words = [" ".join(shared + [word]) for word in letters]
    sides = [" ".join("xy"[bit ^ side] for bit in pattern[:512]) + f" {side}" for side in (0, 1)]
    frame = docs_frame(spark, words + [f"{k} {text}" for k, text in enumerate(words)])
    assert {r.doc.doc_id: r.n_removed for r in repeats.with_repeats_removed(frame).collect()} == {0: 35, 1: 35, 2: 35, 3: 35}
    assert [r.n_removed for r in repeats.with_repeats_removed(docs_frame(spark, words)).collect()] == [0, 0]
    found = {r.doc.doc_id: r.n_removed for r in repeats.with_repeats_removed(docs_frame(spark, sides), 300).collect()}
    assert found == brute_repeats(sides, 300)


def brute_repeats(texts, window):
    """How many words of each text lie in a window that occurs twice."""
    windows = [(i, k, tuple(words[k : k + window])) for i, words in enumerate(text.split() for text in texts) for k in range(len(words) - window + 1)]
    counts = Counter(w for _, _, w in windows)
    covered = {(i, k + j) for i, k, w in windows if counts[w] > 1 for j in range(window)}
    return {i: sum(at == i for at, _ in covered) for i in range(len(texts))}

"""Link graphs over time: the latest crawl wins in batch and stream, histories
rebuild every past graph, and ranks are compared between two moments."""

import os
import random
from collections import defaultdict
from datetime import datetime

import pytest

from helpers import line_table
from quarry.operators import crawls as ops
from quarry.sources.crawl_log import crawl_fields, read_crawls
from quarry.streaming import feeds

# Made-up crawl lines; p returns to an old link, q has two crawls in one second.
LINES = [
    "2024-01-03T00:00:00Z~~~p~~~a,c",
    "2024-01-01T00:00:00Z~~~ p ~~~b, a,,a",
    "2024-02-01T00:00:00Z~~~p~~~",
    "2024-04-01T00:00:00Z~~~p~~~a",
    "2024-01-05T10:00:00Z~~~q~~~z",
    "2024-01-05T10:00:00Z~~~q~~~p,z",
    "2024-01-05T10:00:00Z~~~q~~~p,z",
    "2024-02-30T00:00:00Z~~~q~~~never",
    "2024-01-01 00:00:00~~~q~~~never",
    "2024-01-01T00:00:00Z~~~ ~~~never",
    "2024-01-01T00:00:00Z~~~q",
    "",
]


def at(text):
    return datetime.strptime(text, "%Y-%m-%d")


def test_lines_that_are_no_crawl_name_the_reason(spark):
    reasons = [r.reason for r in crawl_fields(line_table(spark, LINES)).orderBy("offset").collect()]
    assert reasons == [None] * 7 + ["time", "time", "page", "fields", "fields"]


def test_latest_crawl_wins_and_equal_times_take_the_smallest_list(spark):
    graph = {r.page: (r.crawled_at, r.links) for r in ops.current_graph(read_crawls(line_table(spark, LINES))).collect()}
    assert graph == {"p": (at("2024-04-01"), ["a"]), "q": (datetime(2024, 1, 5, 10), ["p", "z"])}


def test_history_has_one_row_per_unbroken_run(spark):
    rows = {tuple(r) for r in ops.link_history(read_crawls(line_table(spark, LINES))).collect()}
    q_time = datetime(2024, 1, 5, 10)
    assert rows == {
        ("p", "a", at("2024-01-01"), at("2024-02-01")),
        ("p", "b", at("2024-01-01"), at("2024-01-03")),
        ("p", "c", at("2024-01-03"), at("2024-02-01")),
        ("p", "a", at("2024-04-01"), None),
        ("q", "p", q_time, None),
        ("q", "z", q_time, None),
    }


def test_history_rebuilds_the_graph_of_any_moment(spark, data_dir):
    crawls = read_crawls(spark.read.parquet(os.path.join(data_dir, "sf0.001", "crawl_feed.parquet"))).persist()
    history = ops.link_history(crawls).collect()
    for moment in ("2023-02-01", "2023-09-10", "2024-06-01", "2025-01-01"):
        then = defaultdict(set)
        for row in history:
            if row.since <= at(moment) and (row.until is None or row.until > at(moment)):
                then[row.page].add(row.link)
        graph = ops.graph_at(crawls, f"{moment}T00:00:00Z").collect()
        assert {r.page: set(r.links) for r in graph if r.links} == then
    crawls.unpersist()


def test_rank_changes_compare_two_whole_graphs(spark):
    crawls = read_crawls(line_table(spark, LINES)).persist()
    rows = {r.page: r for r in ops.rank_changes(crawls, "2024-01-04T00:00:00Z").collect()}
    assert set(rows) == {"p", "q", "a", "c", "z"}
    assert sum(r.old_rank or 0 for r in rows.values()) == pytest.approx(1)
    assert sum(r.new_rank or 0 for r in rows.values()) == pytest.approx(1)
    assert rows["q"].old_rank is None and rows["q"].gain == rows["q"].new_rank
    assert rows["c"].new_rank is None and rows["c"].gain == -rows["c"].old_rank
    assert all(abs(r.gain) < 1e-12 for r in ops.rank_changes(crawls, "2024-04-01T00:00:00Z").collect())
    assert {r.old_rank for r in ops.rank_changes(crawls, "2000-01-01T00:00:00Z").collect()} == {None}
    crawls.unpersist()


@pytest.mark.parametrize("seed", [1, 2])
def test_stream_gives_the_batch_result_in_any_order_and_across_restarts(spark, data_dir, tmp_path, seed):
    table = spark.read.parquet(os.path.join(data_dir, "sf0.001", "crawl_feed.parquet")).collect()
    files = defaultdict(list)
    for row in table:
        files[row.file].append(row.line)
    names = sorted(files)
    random.Random(seed).shuffle(names)
    source, checkpoint, output = (str(tmp_path / name) for name in ("in", "checkpoint", "out"))
    os.makedirs(source)
    for k in range(5):
        for name in names[k::5]:
            with open(os.path.join(source, name.replace("/", "-")), "w", encoding="utf-8") as f:
                f.writelines(line + "\n" for line in files[name])
        query = feeds.link_graph_stream(spark, source, checkpoint, output, available_now=True, snapshot_every=3)
        query.awaitTermination()
        arrived = spark.createDataFrame([(n, None, x) for j in range(k + 1) for n in names[j::5] for x in files[n]], feeds.LINE_SCHEMA)
        expected = ops.current_graph(read_crawls(arrived)).collect()
        assert sorted(feeds.published_link_graph(spark, output).collect()) == sorted(expected)
    assert any(name.startswith("snapshot=") for name in os.listdir(output))


def test_nothing_published_yet_is_an_empty_graph(spark, tmp_path):
    assert feeds.published_link_graph(spark, str(tmp_path / "none")).collect() == []

"""Click depths and related pages against plain-Python versions, with hubs and a long chain."""

import os
from collections import defaultdict, deque

import pytest

from quarry.operators.reach import click_depth, most_linked_page
from quarry.operators.related import related_pages
from quarry.plans import queries as q

SCHEMA = "page string, links array<string>"


def depths(graph, start):
    found, waiting = {start: 0}, deque([start])
    while waiting:
        page = waiting.popleft()
        for name in graph.get(page, []):
            if name not in found:
                found[name] = found[page] + 1
                waiting.append(name)
    names = set(graph) | {name for links in graph.values() for name in links}
    return {name: found.get(name) if start in names else None for name in names}


def test_depth_equals_a_plain_search(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    graph = {r.page: r.links for r in q.adjacency_graph(spark, tables).collect()}
    listed = defaultdict(set)
    for page, links in graph.items():
        for name in links:
            if name != page:
                listed[name].add(page)
    start = min((page for page, links in graph.items() if set(links) - {page}), key=lambda page: (-len(listed[page]), page))
    assert most_linked_page(q.adjacency_graph(spark, tables)) == start
    assert {r.page: r.depth for r in q.click_depth(spark, tables).collect()} == depths(graph, start)


def test_depth_follows_a_long_chain_and_cycles(spark):
    chain = {f"n{k:02}": [f"n{k + 1:02}", "n00"] for k in range(40)} | {"apart": ["n05"]}
    rows = click_depth(spark.createDataFrame(list(chain.items()), SCHEMA), "n00").collect()
    assert {r.page: r.depth for r in rows} == {f"n{k:02}": k for k in range(41)} | {"apart": None}


def test_depth_without_a_start_page_is_null(spark):
    graph = spark.createDataFrame([("a", ["a"]), ("b", [])], SCHEMA)
    assert most_linked_page(graph) is None
    assert {tuple(r) for r in click_depth(graph).collect()} == {("a", None), ("b", None)}
    assert {tuple(r) for r in click_depth(graph, "absent").collect()} == {("a", None), ("b", None)}
    assert click_depth(spark.createDataFrame([], SCHEMA)).collect() == []


def test_start_page_must_lead_on_and_counts_pages_not_entries(spark):
    # "sink" is listed most but leads nowhere; "x" is repeated by one page only.
    graph = [("a", ["sink", "x", "x", "x"]), ("b", ["sink", "y"]), ("c", ["sink", "y"]), ("x", ["a"]), ("y", ["a", "y"]), ("sink", [])]
    assert most_linked_page(spark.createDataFrame(graph, SCHEMA)) == "a"


def related(graph, k=10):
    sources = defaultdict(set)
    for page, links in graph.items():
        for name in links:
            sources[name].add(page)
    rows = set()
    for a, of_a in sources.items():
        scored = [(-len(of_a & of_b) / len(of_a | of_b), b, len(of_a & of_b)) for b, of_b in sources.items() if a != b and of_a & of_b]
        rows |= {(a, b, n, -score, position) for position, (score, b, n) in enumerate(sorted(scored)[:k], 1)}
    return rows


@pytest.mark.parametrize("block_rows", [4096, 7])
def test_related_pages_equal_all_pairs(spark, data_dir, block_rows):
    graph = q.link_graph(spark, os.path.join(data_dir, "sf0.001"))
    rows = related_pages(graph, block_rows=block_rows).collect()
    assert {tuple(r) for r in rows} == related({r.page: r.links for r in graph.collect()})


def test_related_pages_with_a_hub_equal_lists_and_ties(spark):
    graph = {f"p{k}": ["hub", f"only{k}", "p0", "p0"] for k in range(30)} | {f"copy{k}": ["hub", "twin"] for k in range(5)} | {"self": ["self"], "sink": []}
    rows = related_pages(spark.createDataFrame(list(graph.items()), SCHEMA), block_rows=3).collect()
    assert {tuple(r) for r in rows} == related(graph)
    assert related_pages(spark.createDataFrame([], SCHEMA)).collect() == []

"""Queries without reference SQL, checked against plain-Python versions of
their definitions on real tables."""

import os

import duckdb
import pytest

from quarry.operators import weather as weather_ops
from quarry.plans import queries as q


def _tables(data_dir, which):
    path = os.path.join(data_dir, which)
    if not os.path.isdir(path):
        pytest.skip(f"no {which} tables")
    return path


def _python_pagerank(graph, variant, rounds=10, d=0.85, w=2.0):
    pages = set(graph)
    targets = {t for links in graph.values() for t in links}
    ghosts = targets - pages
    vertices = pages | ghosts
    dangling = {p for p in pages if not graph[p]} | ghosts
    n = len(pages) if variant in ("crawled", "frontier") else len(vertices)
    if variant in ("crawled", "frontier"):
        r = {p: 1.0 / n for p in pages}
    else:
        r = {v: 1.0 / n for v in vertices}
    colsum = {}
    for links in graph.values():
        for t in links:
            colsum[t] = colsum.get(t, 0.0) + 1.0 / len(links)
    for _ in range(rounds):
        c = {}
        for p, links in graph.items():
            if links and r.get(p) is not None:
                for t in links:
                    c[t] = c.get(t, 0.0) + r[p] / len(links)
        if variant == "standard":
            lost = sum(r[v] for v in dangling)
            r = {v: (1 - d) / n + d * (c.get(v, 0.0) + lost / n) for v in vertices}
        elif variant == "column_scaled":
            lost = sum(r[v] for v in dangling)
            r = {v: (1 - d) / n + d * (r[v] * colsum.get(v, 0.0) + lost / n) for v in vertices}
        elif variant == "crawled":
            b = {v: (1 - d) / n + d * c.get(v, 0.0) for v in vertices}
            lost = sum(b[v] for v in dangling)
            r = {p: b[p] + lost / n for p in pages}
        else:
            lost = w * sum(r.get(p, 0.0) for p in pages if not graph[p]) + sum(c.get(g, 0.0) for g in ghosts)
            r = {v: (1 - d) / n + d * (c.get(v, 0.0) + lost / n) for v in vertices}
    return r


@pytest.mark.parametrize(
    "query,variant,weight",
    [
        (q.pagerank_crawled, "crawled", 2.0),
        (q.pagerank_frontier, "frontier", 2.0),
        (q.pagerank_frontier_intent, "frontier", 1.0),
        (q.pagerank_column_scaled, "column_scaled", 2.0),
        (q.pagerank_standard, "standard", 2.0),
    ],
)
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_pagerank_variants_match_python(spark, data_dir, which, query, variant, weight):
    tables = _tables(data_dir, which)
    graph = {r["page"]: list(r["links"]) for r in q.adjacency_graph(spark, tables).collect()}
    want = _python_pagerank(graph, variant, w=weight)
    got = {r["page"]: r["rank"] for r in query(spark, tables).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-15)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_year_series_follows_year_means(spark, data_dir, which):
    tables = _tables(data_dir, which)
    con = duckdb.connect()
    con.sql(f"CREATE VIEW station_obs AS SELECT * FROM '{tables}/station_obs.parquet'")
    want = {}
    for station, year, tmin, tmax in sorted(con.sql(weather_ops.STATION_YEAR_MEANS_SQL).fetchall(), key=lambda r: (r[0], r[1])):
        want.setdefault(station, []).append((year, tmin, tmax))
    got = {r["station"]: [tuple(e) for e in r["series"]] for r in q.station_year_series(spark, tables).collect()}
    assert got.keys() == want.keys()
    for s in want:
        assert [e[0] for e in got[s]] == [e[0] for e in want[s]]
        for (_, a1, b1), (_, a2, b2) in zip(got[s], want[s]):
            assert (a1 is None) == (a2 is None) and (b1 is None) == (b2 is None)
            assert a1 is None or a1 == pytest.approx(a2)
            assert b1 is None or b1 == pytest.approx(b2)


def test_year_layout_on_real_table(spark, data_dir):
    tables = _tables(data_dir, "sf0.001")
    rows = q.station_year_layout(spark, tables).collect()
    means = q.station_year_means(spark, tables).count()
    assert len(rows) == means
    buckets = {}
    for r in rows:
        buckets.setdefault(r["bucket"], []).append(r)
    assert set(buckets) <= set(range(10))
    station_bucket = {}
    for b, items in buckets.items():
        items.sort(key=lambda r: r["position"])
        assert [r["position"] for r in items] == list(range(len(items)))
        keys = [(r["station"].encode("utf-8"), r["year"]) for r in items]
        assert keys == sorted(keys)
        for r in items:
            assert station_bucket.setdefault(r["station"], b) == b

"""Graph preparation, dense ids and the four PageRank recurrences."""

import pytest
from pyspark.sql import functions as F

from quarry.operators import graph as g
from quarry.operators import pagerank as pr
from quarry.operators.ranking import top_k

GRAPH = [("A", ["B", "C"]), ("B", ["C", "X"]), ("C", ["A", "D"]), ("D", []), ("E", ["A"])]

# Ranks of the graph above after the given rounds (damping 0.85).
EXPECTED = {
    ("standard", 1, 2.0): [0.284722, 0.143056, 0.213889, 0.143056, 0.072222, 0.143056],
    ("standard", 10, 2.0): [0.226200, 0.164537, 0.234470, 0.168052, 0.068404, 0.138337],
    ("crawled", 1, 2.0): [0.331000, 0.161000, 0.246000, 0.161000, 0.076000, None],
    ("crawled", 10, 2.0): [0.274271, 0.199525, 0.284212, 0.203704, 0.083065, None],
    ("frontier", 1, 2.0): [0.370000, 0.200000, 0.285000, 0.200000, 0.115000, 0.200000],
    ("frontier", 10, 2.0): [0.710126, 0.517483, 0.722427, 0.522026, 0.236270, 0.441214],
    ("frontier", 10, 1.0): [0.262503, 0.190963, 0.272119, 0.195026, 0.079389, 0.160544],
    ("column_scaled", 10, 2.0): [4.205790, 0.088288, 0.323423, 0.088288, 0.050315, 0.088288],
}


@pytest.fixture(scope="module")
def graph(spark):
    return spark.createDataFrame(GRAPH, "page string, links array<string>")


@pytest.mark.parametrize("variant,rounds,weight", list(EXPECTED), ids=[f"{v}-{r}-{w}" for v, r, w in EXPECTED])
def test_recurrences_match_hand_computed_ranks(graph, variant, rounds, weight):
    got = {r["page"]: r["rank"] for r in pr.pagerank(graph, variant, rounds, sink_weight=weight).collect()}
    for name, want in zip("ABCDEX", EXPECTED[(variant, rounds, weight)]):
        if want is None:
            assert name not in got
        else:
            assert got[name] == pytest.approx(want, abs=1e-6)


def test_standard_ranks_sum_to_one_over_many_rounds(graph):
    ranks = pr.pagerank(graph, "standard", 50)
    assert ranks.agg(F.sum("rank")).first()[0] == pytest.approx(1.0, abs=1e-12)


def test_result_does_not_depend_on_partitioning(spark, graph):
    one = {r["page"]: r["rank"] for r in pr.pagerank(graph.coalesce(1), "standard", 5).collect()}
    many = {r["page"]: r["rank"] for r in pr.pagerank(graph.repartition(7), "standard", 5).collect()}
    assert one.keys() == many.keys()
    assert all(one[k] == pytest.approx(many[k], rel=1e-12) for k in one)


def test_graph_pieces(spark, graph):
    assert sorted(r["page"] for r in g.ghost_targets(graph).collect()) == ["X"]
    assert sorted(r["page"] for r in g.pages_without_inlinks(graph).collect()) == ["E"]
    size = g.graph_size(graph).first().asDict()
    assert size == {"n_pages": 5, "n_vertices": 6, "n_links": 7, "n_sinks": 1, "n_ghosts": 1}
    assert {r["page"]: r["links"] for r in g.close_graph(graph).collect()}["X"] == []


def test_repeated_pages_keep_smallest_list_and_repeats(spark):
    rows = spark.createDataFrame(
        [("P", ["b", "a", "a"]), ("P", ["c"]), ("P", ["a", "a", "b", "z"]), ("Q", ["x"]), ("Q", [])],
        "page string, links array<string>",
    )
    got = {r["page"]: r["links"] for r in g.adjacency_graph(rows).collect()}
    assert got == {"P": ["a", "a", "b"], "Q": []}


def test_dense_index_is_gapless_and_ordered(spark):
    names = spark.createDataFrame([(f"n{k:05d}",) for k in range(997)] + [("Ω",), ("é",), ("Z",), ("",)], "page string")
    ids = g.dense_index(names, "page", buckets=13).collect()
    ordered = sorted(ids, key=lambda r: r["id"])
    assert [r["id"] for r in ordered] == list(range(len(ids)))
    assert [r["page"] for r in ordered] == sorted((r["page"] for r in ids), key=lambda s: s.encode("utf-8"))


def test_transition_rows_sum_to_one(spark, graph):
    index = g.vertex_index(graph)
    m = g.transition_matrix(g.adjacency_to_edges(graph), index)
    sums = {r["i"]: r["s"] for r in m.groupBy("i").agg(F.sum("v").alias("s")).collect()}
    assert all(v == pytest.approx(1.0) for v in sums.values())
    ids = {r["page"]: r["id"] for r in index.collect()}
    assert ids == {"A": 0, "B": 1, "C": 2, "D": 3, "E": 4, "X": 5}


def test_top_k_breaks_ties_by_name_and_caps_rows(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", 2.0), ("d", 0.5)], "page string, rank double")
    got = [(r["page"], r["position"]) for r in top_k(df, "rank", "page", 2).orderBy("position").collect()]
    assert got == [("c", 1), ("a", 2)]


def test_resuming_from_a_stored_round_gives_the_same_ranks(spark, graph):
    vertices, edges = pr.graph_vertices(graph), pr.graph_edges(graph)
    stored = {}

    def keep(k, state):
        stored[k] = state.collect()
        return state.checkpoint(eager=True)

    full = {r["node"]: r["rank"] for r in pr.iterate(vertices, edges, "standard", 6, persist_round=keep).collect()}
    start = spark.createDataFrame(stored[3], "node string, crawled boolean, dangling boolean, rank double")
    resumed = {r["node"]: r["rank"] for r in pr.iterate(vertices, edges, "standard", 6, start_state=start, start_round=3).collect()}
    assert all(full[k] == pytest.approx(resumed[k], rel=1e-12) for k in full)


def test_convergence_shrinks_and_conserves_rank(spark, graph):
    rows = sorted(tuple(r) for r in pr.convergence(graph, 12).collect())
    assert [r[0] for r in rows] == list(range(1, 13))
    assert all(r[2] == pytest.approx(1.0, abs=1e-12) for r in rows)
    assert rows[-1][1] < rows[0][1]
    ranks = {r["page"]: r["rank"] for r in pr.pagerank(graph, "standard", 1).collect()}
    assert rows[0][1] == pytest.approx(sum(abs(v - 1 / 6) for v in ranks.values()))


@pytest.mark.parametrize("variant", pr.VARIANTS)
def test_ranking_leaves_no_cached_tables(spark, graph, variant):
    cached = spark.sparkContext._jsc.getPersistentRDDs
    before = set(cached())
    ranks = pr.pagerank(graph, variant, 2)
    assert ranks.count() > 0
    pr.convergence(graph, 2)
    assert set(cached()) <= before


def test_checkpoint_interval_does_not_change_ranks(graph):
    vertices, edges = pr.graph_vertices(graph), pr.graph_edges(graph)
    every_round = {r["node"]: r["rank"] for r in pr.iterate(vertices, edges, "crawled", 7).collect()}
    every_third = {r["node"]: r["rank"] for r in pr.iterate(vertices, edges, "crawled", 7, checkpoint_every=3).collect()}
    assert every_round.keys() == every_third.keys()
    assert all(
        (every_round[k] is None and every_third[k] is None) or every_round[k] == pytest.approx(every_third[k], rel=1e-12)
        for k in every_round
    )


@pytest.mark.parametrize("variant", ["standard", "crawled", "frontier", "column_scaled"])
def test_empty_graph_gives_no_ranks(spark, variant):
    empty = spark.createDataFrame([], "page string, links array<string>")
    assert pr.pagerank(empty, variant, 3).count() == 0


def test_graph_without_dangling_vertices_keeps_uniform_ranks(spark):
    cycle = spark.createDataFrame([("a", ["b"]), ("b", ["c"]), ("c", ["a"])], "page string, links array<string>")
    ranks = {r["page"]: r["rank"] for r in pr.pagerank(cycle, "standard", 10).collect()}
    assert all(v == pytest.approx(1 / 3) for v in ranks.values())


def test_self_link_counts_in_degree_and_as_inlink(spark):
    g2 = spark.createDataFrame([("a", ["a", "b"]), ("b", []), ("c", ["b"])], "page string, links array<string>")
    assert sorted(r["page"] for r in g.pages_without_inlinks(g2).collect()) == ["c"]
    edges = {(r["src"], r["dst"]): r["out_degree"] for r in g.adjacency_to_edges(g2).collect()}
    assert edges == {("a", "a"): 2, ("a", "b"): 2, ("c", "b"): 1}
    ranks = {r["page"]: r["rank"] for r in pr.pagerank(g2, "standard", 1).collect()}
    # c(a) = r(a)/2 = 1/6; no dangling rank except b's 1/3
    assert ranks["a"] == pytest.approx(0.05 + 0.85 * (1 / 6 + 1 / 9))


def test_number_rows_within_groups(spark):
    rows = [(k % 3, f"n{k:04d}") for k in range(500)]
    df = spark.createDataFrame(rows, "grp int, name string")
    got = g.number_rows(df, ["name"], ["grp"], name="pos", slices=7).collect()
    for grp in range(3):
        items = sorted((r["pos"], r["name"]) for r in got if r["grp"] == grp)
        assert [p for p, _ in items] == list(range(len(items)))
        assert [n for _, n in items] == sorted(n for n, in [(r["name"],) for r in got if r["grp"] == grp])

"""Physical-plan properties: Python runs only for XML parsing, and scans read only the columns a query needs."""

import os

import pytest

from quarry.plans import queries as q


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize(
    "query",
    [q.sales_by_country, q.sales_by_country_csv, q.station_means, q.station_year_series, q.matmul, q.adjacency_graph, q.read_coo],
    ids=lambda f: f.__name__,
)
def test_no_python_evaluation_outside_link_extraction(spark, tables, query):
    plan = _plan(query(spark, tables))
    assert "EvalPython" not in plan


@pytest.mark.parametrize("query", [q.station_means, q.sales_by_country, q.adjacency_graph], ids=lambda f: f.__name__)
def test_scans_read_only_the_line_column(spark, tables, query):
    plan = _plan(query(spark, tables))
    schemas = [line.split("ReadSchema: ", 1)[1] for line in plan.splitlines() if "ReadSchema: " in line]
    assert schemas and all(s.startswith("struct<line:string>") for s in schemas)


@pytest.mark.parametrize(
    "query",
    [q.all_vertices, q.ghost_targets, q.close_graph, q.pages_without_inlinks, q.graph_size, q.link_graph_size, q.page_dump_rejects],
    ids=lambda f: f.__name__,
)
def test_input_is_read_once(spark, tables, query):
    plan = _plan(query(spark, tables))
    assert plan.count("FileScan") == 1
    assert plan.count("ArrowEvalPython") <= 1


def test_matrix_filter_reaches_the_scan(spark, tables):
    plan = _plan(q.matmul(spark, tables))
    assert "PushedFilters: [IsNotNull(matrix), EqualTo(matrix,a)]" in plan
    assert "PushedFilters: [IsNotNull(matrix), EqualTo(matrix,b)]" in plan


def test_lines_are_split_once(spark, tables):
    plan = _plan(q.station_means(spark, tables))
    assert plan.count("split(") == 1


def test_pagerank_round_shuffles_only_contributions(spark, tables):
    from quarry.operators import pagerank as pr
    from quarry.session import checkpointed

    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        graph = checkpointed(q.adjacency_graph(spark, tables))
        vertices = pr.graph_vertices(graph)
        n = float(vertices.count())
        edges = pr.prepare_edges(pr.graph_edges(graph))
        state, lost = pr._cached_ranks(checkpointed(pr.initial_state(vertices, "standard", n)))
        nxt = pr.pagerank_round(state, edges, "standard", n, 0.85, 2.0, lost=lost)
        nxt.write.format("noop").mode("overwrite").save()
        plan = _plan(nxt)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    shuffles = [line for line in plan.splitlines() if "Exchange" in line and "ENSURE_REQUIREMENTS" in line]
    assert len(shuffles) == 1 and "hashpartitioning(dst" in shuffles[0]

"""End-to-end jobs: read delivered feeds, compute, write text outputs.

Every job takes the input location (a Parquet line table with ``fmt='table'``
or a folder of text files with ``fmt='text'``) and a target folder, returns
the result rows as a DataFrame, and leaves all heavy work to Spark. Results
that a job both writes and returns are bounded aggregates and are persisted
before the write, so returning them does not recompute the input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.fields import format_double
from quarry.operators import graph as graph_ops
from quarry.operators import links as link_ops
from quarry.operators import matrix as matrix_ops
from quarry.operators import pagerank as pr
from quarry.operators import sales as sales_ops
from quarry.operators import weather as wx
from quarry.operators.ranking import top_k
from quarry.session import checkpoint_root, checkpointed, is_spark_output, list_dir
from quarry.sources import graph_text, matrix_text
from quarry.sources.lines import read_lines
from quarry.sources.sales import read_sales_feed
from quarry.sources.weather import temperature_lines
from quarry.sources.writers import write_bucketed_sorted, write_lines, write_single_ordered_file

REPORT_BUCKETS = 10


@dataclass
class JobResult:
    """Rows a job returns, plus the counts it reports."""

    rows: DataFrame
    counts: dict[str, int]


# ---------------------------------------------------------------- tables


def store_table(df: DataFrame, target: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``target`` and return the stored table.

    Used for quarantine tables of rejected lines and for stored summaries:
    later jobs read the stored rows, not a recomputation of the input.
    """
    df.write.parquet(target)
    return df.sparkSession.read.parquet(target)


# ---------------------------------------------------------------- sales


def sales_country_report(spark: SparkSession, source: str, target: str, fmt: str = "table") -> DataFrame:
    """Count sales lines per country and write ``country<TAB>n`` lines.

    Fails when ``target`` already exists instead of overwriting it.
    """
    counts = sales_ops.sales_by_country(read_sales_feed(read_lines(spark, source, fmt))).persist()
    write_lines(counts, F.concat_ws("\t", F.col("country"), F.col("n").cast("string")), target, mode="errorifexists")
    return counts


# ---------------------------------------------------------------- weather


def station_means_report(spark: SparkSession, source: str, target: str, fmt: str = "table") -> DataFrame:
    """Write ``station,mean_tmin,mean_tmax`` per station (``NaN`` for a missing
    mean), replacing an earlier report in ``target``."""
    means = wx.station_means(temperature_lines(read_lines(spark, source, fmt))).persist()
    line = F.concat_ws(",", F.col("station"), format_double(F.col("mean_tmin")), format_double(F.col("mean_tmax")))
    write_lines(means, line, target, mode="replace")
    return means


def station_year_series_report(spark: SparkSession, source: str, target: str, fmt: str = "table") -> DataFrame:
    """Write ``station,[(year,mean_tmin,mean_tmax),...]`` lines into 10 files,
    each station in one file and each file ascending by station."""
    series = wx.station_year_series(wx.station_year_means(temperature_lines(read_lines(spark, source, fmt)))).persist()
    write_bucketed_sorted(
        series,
        wx.series_report_line(F.col("station"), F.col("series")),
        wx.station_bucket(F.col("station"), REPORT_BUCKETS),
        ["station"],
        REPORT_BUCKETS,
        target,
        mode="replace",
    )
    return series


def station_tmax_totals(spark: SparkSession, source: str, target: str, fmt: str = "table") -> DataFrame:
    """Write ``station,total,n`` for the TMAX readings of each station."""
    stats = wx.station_tmax_stats(temperature_lines(read_lines(spark, source, fmt))).persist()
    write_lines(stats, F.concat_ws(",", "station", F.col("total").cast("string"), F.col("n").cast("string")), target)
    return stats


def station_year_layout_files(spark: SparkSession, source: str, target: str, fmt: str = "table") -> DataFrame:
    """Write the yearly means into 10 bucket files, each sorted by station then year."""
    layout = wx.station_year_layout(wx.station_year_means(temperature_lines(read_lines(spark, source, fmt)))).persist()
    line = F.concat_ws(
        ",", "station", F.col("year").cast("string"), format_double(F.col("mean_tmin")), format_double(F.col("mean_tmax"))
    )
    write_bucketed_sorted(layout, line, F.col("bucket"), ["station", "year"], wx.LAYOUT_BUCKETS, target)
    return layout


# ---------------------------------------------------------------- page dumps


def parsed_link_graph(spark: SparkSession, source: str, fmt: str = "table") -> DataFrame:
    """The link graph of a dump (plain or bzip2 text files, or a line table)."""
    return link_ops.link_graph(graph_text.read_page_dump(read_lines(spark, source, fmt)))


def page_dump_to_adjacency(spark: SparkSession, source: str, target: str, fmt: str = "table") -> JobResult:
    """Write the dump's link graph as ``INITIAL~~~page~~~a,b`` lines.

    Rows whose name or links hold a comma or ``~~~`` cannot be written in
    that layout and go to ``target/rejects`` (as JSON). Reports ``N``, the
    number of distinct pages written.
    """
    graph = parsed_link_graph(spark, source, fmt)
    flagged = graph.withColumn("ok", graph_text.fits_adjacency_layout(F.col("page"), F.col("links"))).persist()
    good = flagged.where("ok")
    write_lines(good, graph_text.initial_layout_line(F.col("page"), F.col("links")), f"{target}/graph")
    flagged.where(~F.col("ok")).select("page", "links").write.json(f"{target}/rejects")
    n = good.count()
    return JobResult(flagged, {"N": n})


def _last_complete_round(spark: SparkSession, folder: str, rounds: int) -> int:
    """The last round in ``folder`` that is complete and not above ``rounds``; 0 when there is none."""
    done = [
        int(name.split("-")[1])
        for name in list_dir(spark, folder)
        if name.startswith("round-") and is_spark_output(spark, f"{folder}/{name}")
    ]
    return max((k for k in done if k <= rounds), default=0)


def _round_dir(folder: str, k: int) -> str:
    return f"{folder}/round-{k:04d}"


def _stored_rounds(spark: SparkSession, folder: str, written: str, rounds: int):
    """A round writer for ``pagerank.iterate`` that stores each rank table as
    Parquet under ``folder`` (the lineage cut and the resume point) and reads
    it back, plus the last of ``rounds`` that is stored there and whose text is
    complete under ``written``. A round whose text is missing is computed again."""

    def persist(k: int, state: DataFrame) -> DataFrame:
        path = _round_dir(folder, k)
        state.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    return persist, min(_last_complete_round(spark, f, rounds) for f in (folder, written))


def _ranked_top(state: DataFrame, k: int = 100) -> DataFrame:
    return top_k(state.select(F.col("node").alias("page"), "rank").where(F.col("rank").isNotNull()), "rank", "page", k)


def page_dump_rank_top100(spark: SparkSession, source: str, target: str, rounds: int = 10, fmt: str = "table") -> DataFrame:
    """Crawled-page PageRank over a dump's link graph, written round by round.

    Writes ``target/graph`` (``INITIAL~~~page~~~a,b``), ``target/rounds/round-k``
    (``page~~~rank~~~a,b`` after round k), ``target/state/round-k`` (the exact
    rank table, used to resume) and ``target/top`` (one ordered file of
    ``name , rank`` lines). Pages whose name or links hold a comma or ``~~~``
    don't fit these layouts; they go to ``target/rejects`` as JSON, once for the
    graph and once for every round. A rerun on the same target resumes after
    the last complete round.
    """
    checkpoint_root(spark)
    graph = parsed_link_graph(spark, source, fmt)
    graph = checkpointed(graph)
    fits = graph_text.fits_adjacency_layout(F.col("page"), F.col("links"))
    if not is_spark_output(spark, f"{target}/graph"):
        write_lines(graph.where(fits), graph_text.initial_layout_line(F.col("page"), F.col("links")), f"{target}/graph", mode="overwrite")
    if not is_spark_output(spark, f"{target}/rejects/graph"):
        graph.where(~fits).select("page", "links").write.mode("overwrite").json(f"{target}/rejects/graph")
    persist, done = _stored_rounds(spark, f"{target}/state", f"{target}/rounds", rounds)
    start = spark.read.parquet(_round_dir(f"{target}/state", done)) if done else None

    def write_round(k: int, state: DataFrame) -> None:
        ranked = graph.join(state.select(F.col("node").alias("page"), "rank"), "page").persist()
        ranked.where(~fits).select("page", "rank", "links").write.mode("overwrite").json(_round_dir(f"{target}/rejects", k))
        write_lines(ranked.where(fits), graph_text.ranked_layout_line(F.col("page"), F.col("rank"), F.col("links")), _round_dir(f"{target}/rounds", k), mode="overwrite")
        ranked.unpersist()

    state = pr.iterate(
        pr.graph_vertices(graph), pr.graph_edges(graph), "crawled", rounds,
        start_state=start, start_round=done, persist_round=persist, on_round=write_round,
    )
    top = _ranked_top(state.where(F.col("crawled"))).persist()
    line = F.concat_ws(" , ", F.col("page"), F.col("rank").cast("string"))
    write_single_ordered_file(top, line, [F.col("position")], f"{target}/top", mode="overwrite")
    return top


def page_dump_frontier_top100(
    spark: SparkSession, source: str, target: str, rounds: int = 10, sink_weight: float = 2.0, fmt: str = "table"
) -> DataFrame:
    """The in-memory ranking program's recurrence over a dump's link graph;
    writes the top 100 vertices as one ordered file of ``(name,rank)`` lines."""
    checkpoint_root(spark)
    graph = checkpointed(parsed_link_graph(spark, source, fmt))
    state = pr.iterate(pr.graph_vertices(graph), pr.graph_edges(graph), "frontier", rounds, sink_weight=sink_weight)
    top = _ranked_top(state).persist()
    line = F.concat(F.lit("("), F.col("page"), F.lit(","), F.col("rank").cast("string"), F.lit(")"))
    write_single_ordered_file(top, line, [F.col("position")], target)
    return top


def top_pages_file(
    spark: SparkSession, source: str, target: str, rounds: int = 10, fmt: str = "table", variant: str = "standard", k: int = 100
) -> DataFrame:
    """PageRank (``variant``, standard by default) of a dump's link graph; the
    top ``k`` as one ordered ``name , rank`` file."""
    graph = parsed_link_graph(spark, source, fmt)
    top = top_k(pr.pagerank(graph, variant, rounds), "rank", "page", k).persist()
    write_single_ordered_file(top, F.concat_ws(" , ", F.col("page"), F.col("rank").cast("string")), [F.col("position")], target)
    return top


# ---------------------------------------------------------------- adjacency files and matrices


def _adjacency_graph(spark: SparkSession, source: str, fmt: str) -> DataFrame:
    return graph_ops.adjacency_graph(graph_text.read_adjacency(read_lines(spark, source, fmt)))


def write_vertex_index(index: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """The dictionary as ``name~~id`` lines."""
    write_lines(index, F.concat_ws("~~", F.col("page"), F.col("id").cast("string")), path, mode)


def write_transition_rows(index: DataFrame, matrix: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One ``i:j,v#j,v`` line per vertex (``i:`` for a dangling vertex)."""
    rows = matrix_ops.to_sparse_rows(matrix)
    every = index.select(F.col("id").alias("i")).join(rows, "i", "left")
    cells = F.coalesce(F.col("cells"), F.array().cast("array<struct<j:bigint,v:double>>"))
    write_lines(every, matrix_text.sparse_row_line(F.col("i"), cells), path, mode)


def indexed_rank_job(
    spark: SparkSession, source: str, target: str, variant: str = "standard", rounds: int = 10, fmt: str = "table"
) -> DataFrame:
    """Rank an adjacency graph on integer ids and write its pieces.

    Writes ``index/`` (``name~~id``), ``matrix/`` (``i:j,v#j,v`` per vertex),
    ``rank/round-k`` (``id:rank`` after every round; ``round-0000`` is the
    start vector) and ``top/`` (the named top 100 in one ordered file, as
    ``name , rank``). A rerun on the same target resumes after the last
    complete round from the stored ``id:rank`` text, which reads back to the
    same doubles.
    """
    checkpoint_root(spark)
    graph = checkpointed(_adjacency_graph(spark, source, fmt))
    if is_spark_output(spark, f"{target}/index"):
        index = graph_text_dictionary(spark, f"{target}/index")
    else:
        index = checkpointed(graph_ops.vertex_index(graph))
        write_vertex_index(index, f"{target}/index", mode="overwrite")
    edges = graph_ops.adjacency_to_edges(graph)
    matrix = checkpointed(graph_ops.transition_matrix(edges, index))
    if not is_spark_output(spark, f"{target}/matrix"):
        write_transition_rows(index, matrix, f"{target}/matrix", mode="overwrite")
    sources = matrix.select(F.col("i").alias("node")).distinct()
    vertices = checkpointed(
        index.select(F.col("id").alias("node"))
        .join(sources.withColumn("_has_out", F.lit(True)), "node", "left")
        .select("node", F.lit(True).alias("crawled"), F.col("_has_out").isNull().alias("dangling"))
    )
    weighted = matrix.select(F.col("i").alias("src"), F.col("j").alias("dst"), F.col("v").alias("w"))
    rank_dir = f"{target}/rank"

    def store(k: int, state: DataFrame) -> DataFrame:
        path = _round_dir(rank_dir, k)
        state.select(matrix_text.vector_line(F.col("node"), F.col("rank")).alias("value")).write.mode("overwrite").text(path)
        return _read_rank_round(spark, path, vertices)

    done = _last_complete_round(spark, rank_dir, rounds)
    if done:
        start = _read_rank_round(spark, _round_dir(rank_dir, done), vertices)
    else:
        n = index.count()
        start = store(0, vertices.select("node", "crawled", "dangling", F.lit(1.0 / n if n else 0.0).alias("rank")))
    state = pr.iterate(vertices, weighted, variant, rounds, start_state=start, start_round=done, persist_round=store)
    top = top_k(state.select(F.col("node").alias("id"), "rank"), "rank", "id", 100)
    named = top.join(index, "id").select("page", "rank", "position").persist()
    write_single_ordered_file(
        named, F.concat_ws(" , ", F.col("page"), F.col("rank").cast("string")), [F.col("position")], f"{target}/top", mode="overwrite"
    )
    return named.orderBy("position")


def graph_text_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read ``name~~id`` lines back into ``page, id`` (split at the last ``~~``)."""
    lines = read_lines(spark, path, "text")
    return lines.select(
        F.regexp_extract("line", r"^(.*)~~([0-9]+)$", 1).alias("page"),
        F.regexp_extract("line", r"^(.*)~~([0-9]+)$", 2).cast("bigint").alias("id"),
    )


def _read_rank_round(spark: SparkSession, path: str, vertices: DataFrame) -> DataFrame:
    ranks = matrix_text.read_vector(read_lines(spark, path, "text")).select(F.col("id").alias("node"), F.col("value").alias("rank"))
    return vertices.join(ranks, "node").select("node", "crawled", "dangling", "rank")


def sparse_product_job(spark: SparkSession, source: str, target: str, fmt: str = "table") -> JobResult:
    """Multiply matrices ``a`` and ``b`` of a coordinate-form feed, write
    ``i ,j ,v`` lines and report the entry counts of a, b and the product.

    ``fmt='table'`` reads a line table with a ``matrix`` column;
    ``fmt='text'`` reads text folders ``source/mat_a`` and ``source/mat_b``.
    """
    if fmt == "table":
        entries = matrix_text.read_coo(read_lines(spark, source, "table", extra=("matrix",)))
        a, b = entries.where(F.col("matrix") == "a"), entries.where(F.col("matrix") == "b")
    else:
        a = matrix_text.read_coo(read_lines(spark, f"{source}/mat_a", "text"))
        b = matrix_text.read_coo(read_lines(spark, f"{source}/mat_b", "text"))
    checkpoint_root(spark)
    product = checkpointed(matrix_ops.matmul(a, b))
    write_lines(product, matrix_text.coo_product_line(F.col("i"), F.col("j"), F.col("v")), target)
    counts = {"a": a.count(), "b": b.count(), "product": product.count()}
    return JobResult(product, counts)

"""Named queries over a folder of feed tables.

Each function takes a SparkSession and ``tables``, a folder holding the line
tables as ``<name>.parquet`` (``sales_feed``, ``station_obs``, ``page_dump``,
``adjacency_feed``, ``coo_feed``, ``vector_feed``, ``crawl_feed``), and returns a lazy
DataFrame. Jobs that also write files put them in a fresh folder below the
session's checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import crawls as crawl_ops
from quarry.operators import deliveries
from quarry.operators import graph as graph_ops
from quarry.operators import links as link_ops
from quarry.operators import matrix as matrix_ops
from quarry.operators import pagerank as pr
from quarry.operators import sales as sales_ops
from quarry.operators import weather as wx
from quarry.operators.dense_check import random_product_check
from quarry.operators.ranking import top_k
from quarry.operators.reach import click_depth as depth_from_start
from quarry.operators.related import related_pages as most_related
from quarry.plans import jobs
from quarry.session import checkpointed, scratch_dir
from quarry.sources import graph_text, matrix_text
from quarry.sources import sales as sales_src
from quarry.sources import weather as weather_src
from quarry.sources.crawl_log import read_crawls
from quarry.sources.lines import read_line_table, read_text_files
from quarry.sources.writers import write_lines


def table(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def _lines(spark: SparkSession, tables: str, name: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return read_line_table(spark, table(tables, name), extra)


# ---------------------------------------------------------------- readers


def read_sales_feed(spark: SparkSession, tables: str) -> DataFrame:
    return sales_src.read_sales_feed(_lines(spark, tables, "sales_feed"))


def read_sales_csv(spark: SparkSession, tables: str) -> DataFrame:
    return sales_src.read_sales_csv(_lines(spark, tables, "sales_feed"))


def read_station_obs(spark: SparkSession, tables: str) -> DataFrame:
    return weather_src.read_station_obs(_lines(spark, tables, "station_obs"))


def station_obs_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected observation lines, written to a quarantine table."""
    rejects = weather_src.station_obs_rejects(_lines(spark, tables, "station_obs"))
    return jobs.store_table(rejects, scratch_dir(spark, "station-obs-quarantine"))


def read_page_dump(spark: SparkSession, tables: str) -> DataFrame:
    return graph_text.read_page_dump(_lines(spark, tables, "page_dump"))


def page_dump_rejects(spark: SparkSession, tables: str) -> DataFrame:
    return link_ops.page_dump_rejects(_lines(spark, tables, "page_dump"))


def read_adjacency(spark: SparkSession, tables: str) -> DataFrame:
    """Adjacency rows; the number of rejected lines is the observed metric ``adjacency_feed.rejected``."""
    return graph_text.read_adjacency(_lines(spark, tables, "adjacency_feed"), "adjacency_feed")


def adjacency_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected adjacency lines, written to a quarantine table."""
    rejects = graph_text.adjacency_rejects(_lines(spark, tables, "adjacency_feed"))
    return jobs.store_table(rejects, scratch_dir(spark, "adjacency-quarantine"))


def read_coo(spark: SparkSession, tables: str) -> DataFrame:
    """Matrix entries; the number of rejected lines is the observed metric ``coo_feed.rejected``."""
    return matrix_text.read_coo(_lines(spark, tables, "coo_feed", ("matrix",)), "coo_feed")


def coo_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected matrix lines, written to a quarantine table."""
    rejects = matrix_text.coo_rejects(_lines(spark, tables, "coo_feed", ("matrix",)))
    return jobs.store_table(rejects, scratch_dir(spark, "coo-quarantine"))


def read_vector(spark: SparkSession, tables: str) -> DataFrame:
    return matrix_text.read_vector(_lines(spark, tables, "vector_feed"))


# ---------------------------------------------------------------- sales


def sales_by_country(spark: SparkSession, tables: str) -> DataFrame:
    return sales_ops.sales_by_country(read_sales_feed(spark, tables))


def sales_by_country_csv(spark: SparkSession, tables: str) -> DataFrame:
    return sales_ops.sales_by_country(read_sales_csv(spark, tables))


def sales_revenue_monthly(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly orders, units and revenue per country."""
    return sales_ops.sales_revenue_monthly(_lines(spark, tables, "sales_feed"))


def sales_country_report(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.sales_country_report(spark, table(tables, "sales_feed"), scratch_dir(spark, "sales-country-report"))


# ---------------------------------------------------------------- weather


def _readings(spark: SparkSession, tables: str, blank: str = "zero") -> DataFrame:
    return weather_src.temperature_lines(_lines(spark, tables, "station_obs"), blank)


def temperature_readings(spark: SparkSession, tables: str) -> DataFrame:
    return wx.temperature_readings(read_station_obs(spark, tables))


def station_means(spark: SparkSession, tables: str) -> DataFrame:
    return wx.station_means(_readings(spark, tables))


def station_means_blank_skip(spark: SparkSession, tables: str) -> DataFrame:
    return wx.station_means(_readings(spark, tables, "skip"))


def station_tmax_stats(spark: SparkSession, tables: str) -> DataFrame:
    return wx.station_tmax_stats(_readings(spark, tables))


def file_station_summaries(spark: SparkSession, tables: str) -> DataFrame:
    """Per-file partial sums and counts, stored as a summary table."""
    summaries = wx.file_station_summaries(_readings(spark, tables))
    return jobs.store_table(summaries, scratch_dir(spark, "station-summaries"))


def merge_station_summaries(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the stored per-file summary table into per-station totals and means."""
    return wx.merge_station_summaries(file_station_summaries(spark, tables))


def station_year_means(spark: SparkSession, tables: str) -> DataFrame:
    return wx.station_year_means(_readings(spark, tables))


def station_trends(spark: SparkSession, tables: str) -> DataFrame:
    return wx.station_trends(station_year_means(spark, tables))


def late_readings(spark: SparkSession, tables: str) -> DataFrame:
    return wx.late_readings(read_station_obs(spark, tables))


def station_year_series(spark: SparkSession, tables: str) -> DataFrame:
    return wx.station_year_series(station_year_means(spark, tables))


def station_year_layout(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.station_year_layout_files(spark, table(tables, "station_obs"), scratch_dir(spark, "station-year-layout"))


def station_means_report(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.station_means_report(spark, table(tables, "station_obs"), scratch_dir(spark, "station-means-report"))


def station_year_series_report(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.station_year_series_report(spark, table(tables, "station_obs"), scratch_dir(spark, "station-year-series"))


def station_tmax_totals(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.station_tmax_totals(spark, table(tables, "station_obs"), scratch_dir(spark, "station-tmax-totals"))


# ---------------------------------------------------------------- adjacency graph


def adjacency_graph(spark: SparkSession, tables: str) -> DataFrame:
    return graph_ops.adjacency_graph(graph_text.read_adjacency(_lines(spark, tables, "adjacency_feed")))


def adjacency_to_edges(spark: SparkSession, tables: str) -> DataFrame:
    return graph_ops.adjacency_to_edges(adjacency_graph(spark, tables))


def all_vertices(spark: SparkSession, tables: str) -> DataFrame:
    return graph_ops.all_vertices(adjacency_graph(spark, tables))


def ghost_targets(spark: SparkSession, tables: str) -> DataFrame:
    return graph_ops.ghost_targets(adjacency_graph(spark, tables))


def close_graph(spark: SparkSession, tables: str) -> DataFrame:
    return graph_ops.close_graph(adjacency_graph(spark, tables))


def pages_without_inlinks(spark: SparkSession, tables: str) -> DataFrame:
    return graph_ops.pages_without_inlinks(adjacency_graph(spark, tables))


def graph_size(spark: SparkSession, tables: str) -> DataFrame:
    return graph_ops.graph_size(adjacency_graph(spark, tables))


def click_depth(spark: SparkSession, tables: str, start: str | None = None) -> DataFrame:
    """Clicks from the start page, by default the most linked one, to every name of the adjacency graph."""
    return depth_from_start(adjacency_graph(spark, tables), start)


def vertex_index(spark: SparkSession, tables: str) -> DataFrame:
    """The dictionary, written as ``name~~id`` lines and read back."""
    path = scratch_dir(spark, "vertex-index")
    jobs.write_vertex_index(graph_ops.vertex_index(adjacency_graph(spark, tables)), path)
    return jobs.graph_text_dictionary(spark, path)


def encode_edges(spark: SparkSession, tables: str) -> DataFrame:
    graph = adjacency_graph(spark, tables)
    return graph_ops.encode_edges(graph_ops.adjacency_to_edges(graph), graph_ops.vertex_index(graph))


def transition_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """The transition matrix, also written as one ``i:j,v#j,v`` line per vertex."""
    graph = checkpointed(adjacency_graph(spark, tables))
    index = checkpointed(graph_ops.vertex_index(graph))
    matrix = checkpointed(graph_ops.transition_matrix(graph_ops.adjacency_to_edges(graph), index))
    jobs.write_transition_rows(index, matrix, scratch_dir(spark, "transition-matrix"))
    return matrix


def _start(spark: SparkSession, tables: str):
    graph = checkpointed(adjacency_graph(spark, tables))
    vertices = checkpointed(pr.graph_vertices(graph))
    n = vertices.count()
    ranks = vertices.withColumn("rank", F.lit(1.0 / n if n else 0.0))
    return graph, vertices, ranks, n


def uniform_ranks(spark: SparkSession, tables: str) -> DataFrame:
    _, vertices, _, n = _start(spark, tables)
    return pr.uniform_ranks(vertices, n).select(F.col("node").alias("page"), "rank")


def rank_contributions(spark: SparkSession, tables: str) -> DataFrame:
    graph, _, ranks, _ = _start(spark, tables)
    contrib = pr.rank_contributions(pr.graph_edges(graph), ranks)
    return contrib.select(F.col("dst").alias("page"), F.col("c").alias("incoming"))


def dangling_mass(spark: SparkSession, tables: str) -> DataFrame:
    _, _, ranks, _ = _start(spark, tables)
    return pr.dangling_mass(ranks)


def damped_update(spark: SparkSession, tables: str) -> DataFrame:
    graph, _, ranks, n = _start(spark, tables)
    lost = pr.dangling_mass(ranks).first()[0]
    contrib = pr.rank_contributions(pr.graph_edges(graph), ranks)
    return pr.damped_update(ranks, contrib, lost, float(n))


def pagerank_standard(spark: SparkSession, tables: str, rounds: int = 10) -> DataFrame:
    return pr.pagerank(adjacency_graph(spark, tables), "standard", rounds)


def pagerank_crawled(spark: SparkSession, tables: str, rounds: int = 10) -> DataFrame:
    return pr.pagerank(adjacency_graph(spark, tables), "crawled", rounds)


def pagerank_frontier(spark: SparkSession, tables: str, rounds: int = 10) -> DataFrame:
    return pr.pagerank(adjacency_graph(spark, tables), "frontier", rounds, sink_weight=2.0)


def pagerank_frontier_intent(spark: SparkSession, tables: str, rounds: int = 10) -> DataFrame:
    return pr.pagerank(adjacency_graph(spark, tables), "frontier", rounds, sink_weight=1.0)


def pagerank_column_scaled(spark: SparkSession, tables: str, rounds: int = 10) -> DataFrame:
    return pr.pagerank(adjacency_graph(spark, tables), "column_scaled", rounds)


def pagerank_convergence(spark: SparkSession, tables: str, rounds: int = 10) -> DataFrame:
    return pr.convergence(adjacency_graph(spark, tables), rounds)


def top_ranked_pages(spark: SparkSession, tables: str) -> DataFrame:
    return top_k(pagerank_standard(spark, tables), "rank", "page", 100)


def decode_top_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """Standard PageRank on integer ids (dictionary and transition matrix),
    then the names of the top 100 restored by a join with the dictionary."""
    graph = checkpointed(adjacency_graph(spark, tables))
    index = checkpointed(graph_ops.vertex_index(graph))
    matrix = checkpointed(graph_ops.transition_matrix(graph_ops.adjacency_to_edges(graph), index))
    sources = matrix.select(F.col("i").alias("node")).distinct().withColumn("_out", F.lit(True))
    vertices = index.select(F.col("id").alias("node")).join(sources, "node", "left").select(
        "node", F.lit(True).alias("crawled"), F.col("_out").isNull().alias("dangling")
    )
    edges = matrix.select(F.col("i").alias("src"), F.col("j").alias("dst"), F.col("v").alias("w"))
    state = pr.iterate(vertices, edges, "standard", 10)
    top = top_k(state.select(F.col("node").alias("id"), "rank"), "rank", "id", 100)
    return top.join(index, "id").select("id", "page", "rank", "position").orderBy("position")


def adjacency_matrix_rank_top100(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.indexed_rank_job(spark, table(tables, "adjacency_feed"), scratch_dir(spark, "adjacency-rank"), "standard")


def adjacency_column_scaled_top100(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.indexed_rank_job(
        spark, table(tables, "adjacency_feed"), scratch_dir(spark, "adjacency-column-scaled"), "column_scaled"
    )


# ---------------------------------------------------------------- page dump


def article_pages(spark: SparkSession, tables: str) -> DataFrame:
    return link_ops.article_pages(read_page_dump(spark, tables))


def extract_anchors(spark: SparkSession, tables: str) -> DataFrame:
    return link_ops.extract_anchors(article_pages(spark, tables))


def normalize_links(spark: SparkSession, tables: str) -> DataFrame:
    return link_ops.normalize_links(extract_anchors(spark, tables))


def distinct_links(spark: SparkSession, tables: str) -> DataFrame:
    return link_ops.distinct_links(normalize_links(spark, tables))


def dedupe_pages(spark: SparkSession, tables: str) -> DataFrame:
    return link_ops.dedupe_pages(distinct_links(spark, tables))


def link_graph(spark: SparkSession, tables: str) -> DataFrame:
    return link_ops.link_graph(read_page_dump(spark, tables))


def page_dump_to_adjacency(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.page_dump_to_adjacency(spark, table(tables, "page_dump"), scratch_dir(spark, "page-dump-adjacency")).rows


def related_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The ten names most related to each name of the dump's link graph."""
    return most_related(link_graph(spark, tables))


def link_graph_size(spark: SparkSession, tables: str) -> DataFrame:
    return graph_ops.graph_size(link_graph(spark, tables))


def link_graph_ranks(spark: SparkSession, tables: str) -> DataFrame:
    return pr.pagerank(link_graph(spark, tables), "standard", 10)


def top_pages(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.top_pages_file(spark, table(tables, "page_dump"), scratch_dir(spark, "top-pages"))


def page_dump_rank_top100(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.page_dump_rank_top100(spark, table(tables, "page_dump"), scratch_dir(spark, "page-dump-rank"))


def page_dump_frontier_top100(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.page_dump_frontier_top100(spark, table(tables, "page_dump"), scratch_dir(spark, "page-dump-frontier"))


# ---------------------------------------------------------------- matrices


def _entries(spark: SparkSession, tables: str) -> DataFrame:
    return matrix_text.read_coo(_lines(spark, tables, "coo_feed", ("matrix",)))


def _matrix(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return _entries(spark, tables).where(F.col("matrix") == name).select("i", "j", "v")


def _vector(spark: SparkSession, tables: str) -> DataFrame:
    return matrix_ops.combine_vector(read_vector(spark, tables))


def matmul(spark: SparkSession, tables: str) -> DataFrame:
    return matrix_ops.matmul(_matrix(spark, tables, "a"), _matrix(spark, tables, "b"))


def matrix_vector_product(spark: SparkSession, tables: str) -> DataFrame:
    return matrix_ops.matvec(_matrix(spark, tables, "b"), _vector(spark, tables))


def scale_by_column_sums(spark: SparkSession, tables: str) -> DataFrame:
    return matrix_ops.scale_by_column_sums(_matrix(spark, tables, "b"), _vector(spark, tables))


def matrix_diff(spark: SparkSession, tables: str) -> DataFrame:
    return matrix_ops.matrix_diff(_matrix(spark, tables, "a"), _matrix(spark, tables, "b"))


def matrix_size(spark: SparkSession, tables: str) -> DataFrame:
    return matrix_ops.matrix_size(_entries(spark, tables))


def coo_to_sparse_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Matrix a as ``i:j,v#j,v`` lines, read back from the files."""
    path = scratch_dir(spark, "sparse-rows")
    rows = matrix_ops.to_sparse_rows(_matrix(spark, tables, "a"))
    write_lines(rows, matrix_text.sparse_row_line(F.col("i"), F.col("cells")), path)
    return matrix_text.read_sparse_rows(read_text_files(spark, path))


def top_vector_entries(spark: SparkSession, tables: str) -> DataFrame:
    return top_k(_vector(spark, tables).withColumnRenamed("v", "value"), "value", "id", 100)


def sparse_product_job(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.sparse_product_job(spark, table(tables, "coo_feed"), scratch_dir(spark, "sparse-product")).rows


def identity_product_check(spark: SparkSession, tables: str) -> DataFrame:
    """Multiply matrix a by an identity over its columns and compare with a."""
    entries = _matrix(spark, tables, "a")
    cells = checkpointed(matrix_ops.combine(entries))
    product = checkpointed(matrix_ops.matmul(cells, matrix_ops.identity_like(cells)))
    mismatches = matrix_ops.matrix_diff(product, cells)
    counts = (
        entries.select(F.lit("n_a").alias("name"))
        .unionByName(cells.select(F.lit("n_cells").alias("name")))
        .unionByName(product.select(F.lit("n_product").alias("name")))
        .unionByName(mismatches.select(F.lit("n_mismatch").alias("name")))
    )
    return counts.agg(
        *[F.count(F.when(F.col("name") == n, F.lit(1))).alias(n) for n in ("n_a", "n_cells", "n_product", "n_mismatch")]
    )


def random_sparse_product_check(spark: SparkSession, tables: str) -> DataFrame:
    """Multiply a seeded random matrix by matrix b and compare every cell with a dense product."""
    return random_product_check(_matrix(spark, tables, "b"))


# ---------------------------------------------------------------- crawl log

RANKS_SINCE = "2024-01-01T00:00:00Z"


def _crawls(spark: SparkSession, tables: str) -> DataFrame:
    return read_crawls(_lines(spark, tables, "crawl_feed"))


def link_history(spark: SparkSession, tables: str) -> DataFrame:
    return crawl_ops.link_history(_crawls(spark, tables))


def rank_changes(spark: SparkSession, tables: str, since: str = RANKS_SINCE) -> DataFrame:
    return crawl_ops.rank_changes(_crawls(spark, tables), since)


# ---------------------------------------------------------------- deliveries


def feed_delivery_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Lines read, accepted and rejected for every file of every feed."""
    return deliveries.feed_delivery_audit({feed: _lines(spark, tables, feed) for feed in deliveries.FEEDS})

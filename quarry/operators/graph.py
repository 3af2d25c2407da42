"""Link-graph preparation: one adjacency row per page, edges, vertices,
ghosts, sizes, the dense vertex dictionary and the transition matrix.

Terms: a *page* has an adjacency row of its own; a *sink* is a page with an
empty list; a *ghost* is a link target that is never a page; *dangling*
means sink or ghost.

Popular targets (hub pages) make the destination column skewed. Every
operator that groups by destination lets Spark's partial aggregation collapse
the repeats before the shuffle; the joins keyed by destination have one row per
key on the other side, so adaptive execution splits the hubs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import checkpointed


def adjacency_graph(adjacency: DataFrame) -> DataFrame:
    """One row per distinct page with its sorted link list.

    When a page has several rows, the smallest sorted list wins (element by
    element in code-point order, a proper prefix being smaller); lists are
    not merged, so identical rows collapse and repeats inside a list stay.
    """
    return adjacency.groupBy("page").agg(F.min(F.sort_array("links")).alias("links"))


def adjacency_to_edges(graph: DataFrame) -> DataFrame:
    """One row per list entry: ``src``, ``dst`` and the source's out-degree.

    Self-links, repeated targets and ghost targets are edges and count in the
    degree; pages with an empty list give no row.
    """
    return graph.select(
        F.col("page").alias("src"),
        F.explode("links").alias("dst"),
        F.size("links").cast("bigint").alias("out_degree"),
    )


def _mentions(graph: DataFrame, value: Column, kind: str) -> DataFrame:
    """``page, value``: each page with its own ``value`` (of type ``kind``) and each link target with null.

    Grouped by name, this tells pages from ghosts in one pass over ``graph``;
    partial aggregation absorbs popular targets.
    """
    own = F.array(F.struct(F.col("page").alias("page"), value.cast(kind).alias("value")))
    targets = F.transform("links", lambda t: F.struct(t.alias("page"), F.lit(None).cast(kind).alias("value")))
    return graph.select(F.inline(F.concat(own, targets)))


def vertex_degrees(graph: DataFrame) -> DataFrame:
    """``page, degree``: every page with the length of its list, every ghost with null."""
    return _mentions(graph, F.size("links"), "bigint").groupBy("page").agg(F.max("value").alias("degree"))


def ghost_targets(graph: DataFrame) -> DataFrame:
    """Distinct targets that are not pages of ``graph``."""
    return vertex_degrees(graph).where(F.col("degree").isNull()).select("page")


def all_vertices(graph: DataFrame) -> DataFrame:
    """Every page and every target once, with ``crawled`` true for pages."""
    return vertex_degrees(graph).select("page", F.col("degree").isNotNull().alias("crawled"))


def close_graph(graph: DataFrame) -> DataFrame:
    """``graph`` plus an empty list for each ghost, so every vertex has a row."""
    empty = F.array().cast("array<string>")
    lists = _mentions(graph, F.col("links"), "array<string>").groupBy("page").agg(F.max("value").alias("links"))
    return lists.select("page", F.coalesce("links", empty).alias("links"))


def pages_without_inlinks(graph: DataFrame) -> DataFrame:
    """Pages that no list names (a self-link is an in-link)."""
    named = F.count(F.when(F.col("value").isNull(), F.lit(1)))
    return _mentions(graph, F.size("links"), "bigint").groupBy("page").agg(named.alias("inlinks")).where("inlinks = 0").select("page")


def graph_size(graph: DataFrame) -> DataFrame:
    """One row: pages, vertices, links, sinks and ghosts of ``graph``."""
    degree = F.col("degree")
    return vertex_degrees(graph).agg(
        F.count(degree).alias("n_pages"),
        F.count(F.lit(1)).alias("n_vertices"),
        F.coalesce(F.sum(degree), F.lit(0)).cast("bigint").alias("n_links"),
        F.count(F.when(degree == 0, F.lit(1))).alias("n_sinks"),
        F.count(F.when(degree.isNull(), F.lit(1))).alias("n_ghosts"),
    )


def number_rows(
    df: DataFrame, order: list[str], group: list[str] | None = None, name: str = "id", slices: int | None = None
) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... in ``order`` within each ``group`` (over all rows when no group).

    A window ordered over a whole group would pull that group into one task.
    Instead the rows are range-partitioned by (group, order) into sorted
    slices, the slice of each row is stored (range bounds are sampled, so the
    split is materialized with a reliable checkpoint before it is used twice),
    each (slice, group) is numbered by its own task, and per-(slice, group)
    counts - a small table with at most slices x groups rows - give each
    slice its starting offset within its group. Ties in ``order`` are numbered
    in an arbitrary but consistent order.
    """
    group = group or []
    spark: SparkSession = df.sparkSession
    if slices is None:
        slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = checkpointed(df.repartitionByRange(slices, *group, *order).withColumn("_slice", F.spark_partition_id()))
    counts = sliced.groupBy("_slice", *group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_slice", *group, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    local = sliced.withColumn("_rn", F.row_number().over(Window.partitionBy("_slice", *group).orderBy(*order)))
    numbered = local.join(F.broadcast(offsets), ["_slice", *group])
    return numbered.withColumn(name, (F.col("_start") + F.col("_rn") - 1).cast("bigint")).drop("_slice", "_rn", "_start")


def dense_index(names: DataFrame, column: str = "page", buckets: int | None = None) -> DataFrame:
    """Number the distinct values of ``column`` 0..N-1 in ascending byte order
    without a global window (see ``number_rows``)."""
    return number_rows(names.select(column), [column], name="id", slices=buckets).select(column, "id")


def vertex_index(graph: DataFrame) -> DataFrame:
    """Dense ids for all vertex names, in name order."""
    return dense_index(all_vertices(graph).select("page"), "page")


def encode_edges(edges: DataFrame, index: DataFrame) -> DataFrame:
    """Both ends of every edge replaced by their vertex ids; repeats kept.

    The destination side is skewed by hub pages. A name has one id, so Spark's
    adaptive skew join can split the hubs without copying much.
    """
    ids = index.select(F.col("page").alias("_name"), F.col("id"))
    by_src = edges.join(ids.withColumnRenamed("id", "i"), F.col("src") == F.col("_name")).drop("_name")
    by_dst = by_src.select("i", "dst").join(ids.withColumnRenamed("id", "j"), F.col("dst") == F.col("_name"))
    return by_dst.select("i", "j")


def weighted_edges(edges: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` pairs weighted by multiplicity over out-degree.

    This is the transition matrix keyed by names; repeated links add up.
    """
    return edges.groupBy("src", "dst").agg(
        (F.count(F.lit(1)) / F.first("out_degree")).alias("w")
    )


def transition_matrix(edges: DataFrame, index: DataFrame) -> DataFrame:
    """Sparse transition matrix ``(i, j, v)``: row source, column target,
    ``v`` the pair's multiplicity over the source's out-degree. Pairs are
    combined before the id lookup, so the join sees each pair once."""
    pairs = weighted_edges(edges)
    ids = index.select(F.col("page").alias("_name"), F.col("id"))
    by_src = pairs.join(ids.withColumnRenamed("id", "i"), F.col("src") == F.col("_name")).drop("_name")
    by_dst = by_src.select("i", "dst", "w").join(ids.withColumnRenamed("id", "j"), F.col("dst") == F.col("_name"))
    return by_dst.select("i", "j", F.col("w").alias("v"))


def _graph_sql() -> str:
    from quarry.sources.graph_text import ADJACENCY_ROWS_SQL

    return ADJACENCY_ROWS_SQL + r""",
graph AS (SELECT page, min(list_sort(links)) AS links FROM adj_rows GROUP BY page),
edges AS (SELECT page AS src, unnest(links) AS dst, len(links)::BIGINT AS out_degree FROM graph),
targets AS (SELECT DISTINCT dst AS page FROM edges),
ghosts AS (SELECT t.page FROM targets t WHERE NOT EXISTS (SELECT 1 FROM graph g WHERE g.page = t.page)),
vertices AS (
  SELECT page, true AS crawled, len(links) = 0 AS dangling FROM graph
  UNION ALL SELECT page, false, true FROM ghosts
),
vindex AS (SELECT page, (row_number() OVER (ORDER BY page) - 1)::BIGINT AS id FROM vertices)"""


# Reference answers in DuckDB SQL over the ``adjacency_feed`` line table.
GRAPH_SQL = _graph_sql()

ADJACENCY_GRAPH_SQL = GRAPH_SQL + "\nSELECT page, links FROM graph\n"
ADJACENCY_TO_EDGES_SQL = GRAPH_SQL + "\nSELECT src, dst, out_degree FROM edges\n"
ALL_VERTICES_SQL = GRAPH_SQL + "\nSELECT page, crawled FROM vertices\n"
GHOST_TARGETS_SQL = GRAPH_SQL + "\nSELECT page FROM ghosts\n"
CLOSE_GRAPH_SQL = GRAPH_SQL + "\nSELECT page, links FROM graph UNION ALL SELECT page, []::VARCHAR[] FROM ghosts\n"
PAGES_WITHOUT_INLINKS_SQL = GRAPH_SQL + r"""
SELECT g.page FROM graph g WHERE NOT EXISTS (SELECT 1 FROM targets t WHERE t.page = g.page)
"""
GRAPH_SIZE_SQL = GRAPH_SQL + r"""
SELECT (SELECT count(*) FROM graph)::BIGINT AS n_pages,
       (SELECT count(*) FROM vertices)::BIGINT AS n_vertices,
       (SELECT coalesce(sum(len(links)), 0) FROM graph)::BIGINT AS n_links,
       (SELECT count(*) FROM graph WHERE len(links) = 0)::BIGINT AS n_sinks,
       (SELECT count(*) FROM ghosts)::BIGINT AS n_ghosts
"""
VERTEX_INDEX_SQL = GRAPH_SQL + "\nSELECT page, id FROM vindex\n"
ENCODE_EDGES_SQL = GRAPH_SQL + r"""
SELECT s.id AS i, d.id AS j FROM edges e JOIN vindex s ON e.src = s.page JOIN vindex d ON e.dst = d.page
"""
TRANSITION_MATRIX_SQL = GRAPH_SQL + r"""
SELECT s.id AS i, d.id AS j, count(*) / any_value(e.out_degree) AS v
FROM edges e JOIN vindex s ON e.src = s.page JOIN vindex d ON e.dst = d.page
GROUP BY s.id, d.id
"""

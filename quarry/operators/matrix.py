"""Sparse matrix algebra on coordinate-form DataFrames ``(i, j, v)``.

Indices are 64-bit and no shape is stored. Repeated coordinates add up
(``combine``) before any product, which also shrinks the join inputs.

Skew: a dense inner index (one column of A meeting one row of B) would make all
its pairs in a single join task. ``matmul`` uses ``block_join`` to spread them;
the final sums per output cell are partially aggregated before their shuffle.
In ``matvec`` an index has one vector entry, so its pairs grow with the matrix
alone and Spark's adaptive skew join splits them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import BLOCK_ROWS, block_join


def combine(m: DataFrame) -> DataFrame:
    """Add up entries with the same coordinates: one row per distinct cell."""
    return m.groupBy("i", "j").agg(F.sum("v").alias("v"))


def combine_vector(x: DataFrame, key: str = "id", value: str = "value") -> DataFrame:
    """Add up the values of a repeated id: ``id, v``."""
    return x.groupBy(F.col(key).alias("id")).agg(F.sum(value).alias("v"))


def matmul(a: DataFrame, b: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``C[i,j] = sum_k A[i,k] B[k,j]`` for every cell with at least one pair;
    a cell whose terms cancel is kept with value 0."""
    left = combine(a).select(F.col("i"), F.col("j").alias("k"), F.col("v").alias("av"))
    right = combine(b).select(F.col("i").alias("k"), F.col("j"), F.col("v").alias("bv"))
    pairs = block_join(left, right, "k", ["i", "av"], ["j", "bv"], block_rows)
    return pairs.groupBy("i", "j").agg(F.sum(F.col("av") * F.col("bv")).alias("v"))


def matvec(m: DataFrame, x: DataFrame) -> DataFrame:
    """Transposed product ``y[j] = sum_i M[i,j] x[i]`` over rows that have an
    ``x`` value; one row ``id, v`` per column with at least one such entry.
    ``x`` has one row per id; repeated coordinates of ``m`` add up in the sum."""
    xs = x.select(F.col("id").alias("i"), F.col("v").alias("xv"))
    return m.join(xs, "i").groupBy(F.col("j").alias("id")).agg(F.sum(F.col("v") * F.col("xv")).alias("v"))


def scale_by_column_sums(m: DataFrame, x: DataFrame) -> DataFrame:
    """``y[j] = x[j] * sum_i M[i,j]``: each vector entry times its own column
    sum, the literal result of a "column by row" product that never
    transposes the matrix; kept for compatibility."""
    sums = m.groupBy(F.col("j").alias("id")).agg(F.sum("v").alias("s"))
    return sums.join(x, "id").select("id", (F.col("v") * F.col("s")).alias("v"))


def matrix_diff(a: DataFrame, b: DataFrame, decimals: int = 3) -> DataFrame:
    """Cells where ``a`` and ``b`` disagree once both are rounded half-to-even
    to ``decimals``: ``i, j, a_v, b_v, reason`` (``only_a``, ``only_b`` or
    ``value``). An empty operand makes every cell of the other a row."""
    ca = combine(a).withColumnRenamed("v", "a_v")
    cb = combine(b).withColumnRenamed("v", "b_v")
    both = ca.join(cb, ["i", "j"], "full")
    reason = (
        F.when(F.col("b_v").isNull(), F.lit("only_a"))
        .when(F.col("a_v").isNull(), F.lit("only_b"))
        .when(F.bround("a_v", decimals) != F.bround("b_v", decimals), F.lit("value"))
    )
    return both.withColumn("reason", reason).where(F.col("reason").isNotNull()).select("i", "j", "a_v", "b_v", "reason")


def matrix_size(entries: DataFrame) -> DataFrame:
    """Per matrix: stored entries, distinct cells, distinct rows and columns."""
    return entries.groupBy("matrix").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count_distinct("i", "j").alias("n_cells"),
        F.count_distinct("i").alias("n_rows"),
        F.count_distinct("j").alias("n_cols"),
    )


def to_sparse_rows(m: DataFrame) -> DataFrame:
    """Row-compressed form ``i, cells`` with cells ascending by column.

    A row's cells are collected in one task; the largest row bounds that
    task's memory, as the row-compressed layout itself requires.
    """
    return combine(m).groupBy("i").agg(
        F.sort_array(F.collect_list(F.struct(F.col("j").cast("bigint").alias("j"), F.col("v").cast("double").alias("v")))).alias(
            "cells"
        )
    )


def from_sparse_rows(rows: DataFrame) -> DataFrame:
    """Back to coordinate form; empty rows give no entry."""
    return rows.select("i", F.inline("cells"))


def identity_like(m: DataFrame) -> DataFrame:
    """Identity over the distinct column indices of ``m``: ``(k, k, 1.0)``."""
    return m.select(F.col("j").alias("i")).distinct().select("i", F.col("i").alias("j"), F.lit(1.0).alias("v"))


def identity_matrix(spark, n: int) -> DataFrame:
    """``n x n`` identity ``(k, k, 1.0)`` for k in 0..n-1."""
    return spark.range(n).select(F.col("id").alias("i"), F.col("id").alias("j"), F.lit(1.0).alias("v"))


def _entries_sql() -> str:
    from quarry.sources.matrix_text import COO_FIELDS_SQL

    return COO_FIELDS_SQL + r""",
a AS (SELECT i, j, sum(v) AS v FROM entries WHERE matrix = 'a' GROUP BY i, j),
b AS (SELECT i, j, sum(v) AS v FROM entries WHERE matrix = 'b' GROUP BY i, j)"""


def _vector_sql() -> str:
    from quarry.sources.matrix_text import VECTOR_ENTRIES_SQL

    return VECTOR_ENTRIES_SQL.replace("WITH vec_sides", ", vec_sides", 1) + r""",
x AS (SELECT id, sum(value) AS v FROM vector_rows GROUP BY id)"""


# Reference answers in DuckDB SQL over the ``coo_feed`` and ``vector_feed``
# line tables.
MATMUL_SQL = _entries_sql() + r"""
SELECT a.i, b.j, sum(a.v * b.v) AS v FROM a JOIN b ON a.j = b.i GROUP BY a.i, b.j
"""

MATRIX_VECTOR_PRODUCT_SQL = _entries_sql() + _vector_sql() + r"""
SELECT b.j AS id, sum(b.v * x.v) AS v FROM b JOIN x ON b.i = x.id GROUP BY b.j
"""

SCALE_BY_COLUMN_SUMS_SQL = _entries_sql() + _vector_sql() + r"""
, s AS (SELECT j AS id, sum(v) AS s FROM b GROUP BY j)
SELECT s.id, x.v * s.s AS v FROM s JOIN x ON s.id = x.id
"""

MATRIX_DIFF_SQL = _entries_sql() + r"""
, d AS (
  SELECT coalesce(a.i, b.i) AS i, coalesce(a.j, b.j) AS j, a.v AS a_v, b.v AS b_v,
         CASE WHEN b.v IS NULL THEN 'only_a' WHEN a.v IS NULL THEN 'only_b'
              WHEN round_even(a.v, 3) <> round_even(b.v, 3) THEN 'value' END AS reason
  FROM a FULL OUTER JOIN b ON a.i = b.i AND a.j = b.j
)
SELECT * FROM d WHERE reason IS NOT NULL
"""

MATRIX_SIZE_SQL = _entries_sql() + r"""
SELECT matrix, count(*)::BIGINT AS n_entries,
       count(DISTINCT CAST(i AS VARCHAR) || ',' || CAST(j AS VARCHAR))::BIGINT AS n_cells,
       count(DISTINCT i)::BIGINT AS n_rows, count(DISTINCT j)::BIGINT AS n_cols
FROM entries GROUP BY matrix
"""

COO_TO_SPARSE_ROWS_SQL = _entries_sql() + r"""
SELECT i, list(struct_pack(j := j, v := v) ORDER BY j) AS cells FROM a GROUP BY i
"""

IDENTITY_PRODUCT_CHECK_SQL = _entries_sql() + r"""
, ident AS (SELECT DISTINCT j AS i, j, 1.0 AS v FROM a)
, prod AS (SELECT a.i, ident.j, sum(a.v * ident.v) AS v FROM a JOIN ident ON a.j = ident.i GROUP BY a.i, ident.j)
, diff AS (
  SELECT 1 FROM prod FULL OUTER JOIN a ON prod.i = a.i AND prod.j = a.j
  WHERE prod.v IS NULL OR a.v IS NULL OR round_even(prod.v, 3) <> round_even(a.v, 3)
)
SELECT (SELECT count(*) FROM entries WHERE matrix = 'a')::BIGINT AS n_a,
       (SELECT count(*) FROM a)::BIGINT AS n_cells,
       (SELECT count(*) FROM prod)::BIGINT AS n_product,
       (SELECT count(*) FROM diff)::BIGINT AS n_mismatch
"""

def _top_vector_sql() -> str:
    from quarry.sources.matrix_text import VECTOR_ENTRIES_SQL

    return VECTOR_ENTRIES_SQL + r""",
x AS (SELECT id, sum(value) AS v FROM vector_rows GROUP BY id)
SELECT id, v AS value, CAST(row_number() OVER (ORDER BY v DESC, id) AS INTEGER) AS position
FROM x ORDER BY v DESC, id LIMIT 100
"""


TOP_VECTOR_ENTRIES_SQL = _top_vector_sql()


def random_sparse_matrix(spark, n: int = 100, seed: int = 0, max_draws: int = 9) -> DataFrame:
    """A reproducible random ``n x n`` sparse matrix for product checks.

    Row ``i`` makes 0 to ``max_draws`` draws; each draw picks a column and a
    value in [0, 100) with three decimals, all from hashes of (seed, row,
    draw), so every task regenerates the same rows after a retry. When two
    draws hit the same cell, the first draw wins.
    """
    rows = spark.range(n).select(F.col("id").alias("i"))
    draws_of_row = F.pmod(F.xxhash64(F.lit(seed), F.col("i"), F.lit("draws")), F.lit(max_draws + 1))
    draws = rows.select("i", F.explode(F.sequence(F.lit(0), F.lit(max_draws - 1))).alias("draw"), draws_of_row.alias("n_draws"))
    picked = draws.where(F.col("draw") < F.col("n_draws")).select(
        "i",
        "draw",
        F.pmod(F.xxhash64(F.lit(seed), F.col("i"), F.col("draw"), F.lit("col")), F.lit(n)).alias("j"),
        (F.pmod(F.xxhash64(F.lit(seed), F.col("i"), F.col("draw"), F.lit("val")), F.lit(100_000)) / 1000.0).alias("v"),
    )
    return picked.groupBy("i", "j").agg(F.min_by("v", "draw").alias("v"))

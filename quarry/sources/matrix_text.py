"""Sparse matrix and vector text layouts.

* coordinate form (COO): ``i, j, v`` with optional spaces around the commas;
* row-compressed form: ``i:j,v#j,v`` (``i:`` for an empty row);
* vectors and rank vectors: ``id:value``;
* product output: ``i ,j ,v``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quarry.functions.fields import computed_once, parse_decimal, parse_int
from quarry.sources.lines import counting_rejects


def coo_parts(lines: DataFrame) -> DataFrame:
    parts = F.split(F.col("line"), ",", -1)
    cols = [F.col(c) for c in lines.columns]
    out = lines.select(*cols, computed_once(parts).alias("_p")).select(
        *cols,
        F.size("_p").alias("_n"),
        parse_int(F.trim(F.get("_p", 0)), "bigint").alias("i"),
        parse_int(F.trim(F.get("_p", 1)), "bigint").alias("j"),
        parse_decimal(F.trim(F.get("_p", 2))).alias("v"),
    )
    reason = F.when(F.col("_n") != 3, F.lit("fields")).when(
        F.col("i").isNull() | F.col("j").isNull() | F.col("v").isNull(), F.lit("number")
    )
    return out.withColumn("reason", reason)


def read_coo(lines: DataFrame, count_as: Observation | str | None = None) -> DataFrame:
    """Typed ``(i, j, v)`` entries of ``i, j, v`` lines.

    Exactly three comma-separated fields, trimmed; ``i`` and ``j`` are 64-bit
    integers and ``v`` a decimal number. Other columns of the input (such as
    ``matrix``) are carried along. Repeated coordinates stay as separate rows.
    ``count_as`` names an observation that counts the rejected lines while the
    entries are read.
    """
    keep = [c for c in lines.columns if c != "line"]
    return counting_rejects(coo_parts(lines), count_as).where(F.col("reason").isNull()).select(*keep, "i", "j", "v")


def coo_rejects(lines: DataFrame) -> DataFrame:
    """The lines ``read_coo`` does not accept: ``fields`` or ``number``."""
    keep = [c for c in lines.columns]
    return coo_parts(lines).where(F.col("reason").isNotNull()).select(*keep, "reason")


def vector_parts(lines: DataFrame) -> DataFrame:
    """``file, offset, id, value`` of every line, split at the first colon and both sides trimmed.

    ``id`` is null where the line has no colon or no integer before it,
    ``value`` where no decimal number follows.
    """
    colon = F.instr(F.col("line"), ":")
    id_text = F.trim(F.substring_index(F.col("line"), ":", 1))
    value_text = F.trim(F.expr("substr(line, instr(line, ':') + 1)"))
    parsed = F.struct(F.when(colon > 0, parse_int(id_text, "bigint")).alias("id"), parse_decimal(value_text).alias("value"))
    return lines.select("file", "offset", computed_once(parsed).alias("_v")).select("file", "offset", "_v.id", "_v.value")


def read_vector(lines: DataFrame) -> DataFrame:
    """Typed ``(id, value)`` entries of ``id:value`` lines; others give no row."""
    return vector_parts(lines).where(F.col("id").isNotNull() & F.col("value").isNotNull())


def sparse_row_line(i: F.Column, cells: F.Column) -> F.Column:
    """``i:j,v#j,v`` text of one row-compressed matrix row (``i:`` when empty)."""
    cell_text = F.transform(cells, lambda c: F.concat_ws(",", c["j"].cast("string"), c["v"].cast("string")))
    return F.concat(i.cast("string"), F.lit(":"), F.array_join(cell_text, "#"))


def read_sparse_rows(lines: DataFrame) -> DataFrame:
    """Parse ``i:j,v#j,v`` lines back into ``(i, cells)``; ``i:`` gives an empty row."""
    colon = F.instr(F.col("line"), ":")
    body = F.expr("substr(line, instr(line, ':') + 1)")
    cells = F.transform(
        F.filter(F.split(body, "#", -1), lambda c: c != ""),
        lambda c: F.struct(
            F.trim(F.get(F.split(c, ",", 2), 0)).cast("bigint").alias("j"),
            F.trim(F.get(F.split(c, ",", 2), 1)).cast("double").alias("v"),
        ),
    )
    return lines.where(colon > 0).select(
        F.trim(F.substring_index(F.col("line"), ":", 1)).cast("bigint").alias("i"), cells.alias("cells")
    )


def vector_line(key: F.Column, value: F.Column) -> F.Column:
    return F.concat(key.cast("string"), F.lit(":"), value.cast("string"))


def coo_product_line(i: F.Column, j: F.Column, v: F.Column) -> F.Column:
    """``i ,j ,v``: the product layout, with a space before each comma."""
    return F.concat_ws(" ,", i.cast("string"), j.cast("string"), v.cast("string"))


# Reference answers in DuckDB SQL over the ``coo_feed`` and ``vector_feed``
# line tables.
COO_FIELDS_SQL = r"""
WITH coo_split AS (
  SELECT matrix, "file", "offset", line, string_split(line, ',') AS p FROM coo_feed
), coo_typed AS (
  SELECT matrix, "file", "offset", line, len(p) AS n_fields,
         CASE WHEN regexp_full_match(trim(p[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[1]) AS BIGINT) END AS i,
         CASE WHEN regexp_full_match(trim(p[2]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[2]) AS BIGINT) END AS j,
         CASE WHEN regexp_full_match(trim(p[3]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(p[3]) AS DOUBLE) END AS v
  FROM coo_split
), coo AS (
  SELECT *, CASE WHEN n_fields <> 3 THEN 'fields'
                 WHEN i IS NULL OR j IS NULL OR v IS NULL THEN 'number' END AS reason
  FROM coo_typed
), entries AS (
  SELECT matrix, "file", "offset", i, j, v FROM coo WHERE reason IS NULL
)"""

READ_COO_SQL = COO_FIELDS_SQL + r"""
SELECT matrix, "file", "offset", i, j, v FROM entries
"""

COO_REJECTS_SQL = COO_FIELDS_SQL + r"""
SELECT matrix, "file", "offset", line, reason FROM coo WHERE reason IS NOT NULL
"""

VECTOR_ENTRIES_SQL = r"""
WITH vec_sides AS (
  SELECT "file", "offset", trim(left(line, strpos(line, ':') - 1)) AS id_text,
         trim(substr(line, strpos(line, ':') + 1)) AS value_text
  FROM vector_feed WHERE strpos(line, ':') > 0
), vec AS (
  SELECT "file", "offset",
         CASE WHEN regexp_full_match(id_text, '[+-]?[0-9]+') THEN TRY_CAST(id_text AS BIGINT) END AS id,
         CASE WHEN regexp_full_match(value_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(value_text AS DOUBLE) END AS value
  FROM vec_sides
), vector_rows AS (
  SELECT * FROM vec WHERE id IS NOT NULL AND value IS NOT NULL
)"""

READ_VECTOR_SQL = VECTOR_ENTRIES_SQL + r"""
SELECT "file", "offset", id, value FROM vector_rows
"""

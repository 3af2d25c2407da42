"""Deal documents into shards that all hold the same mixture of sources.

Every source is shuffled with a seeded hash and ranked; a row's fractional
rank ((rank + phase) / rows of the source) says how far into its source it
lies. Sorting all rows by that fraction interleaves the sources in proportion,
and cutting the sequence into equal runs gives shards whose row counts differ
by one at most and whose share of every source is that of the whole.

No task sees a whole source or the whole sequence. Both the hash and the
fraction are spread evenly over their range, so the range is cut into a fixed
number of cells; rows are numbered inside a cell and a small table of cell
counts turns that into the global number. A source with a third of all rows
fills every cell alike.

Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tables import stored

CELLS = 1024


def _cell(fraction: Column) -> Column:
    """The cell of a number in [0, 1)."""
    return F.least(F.floor(fraction * CELLS), F.lit(CELLS - 1)).cast("int")


def _unit(hashed: Column) -> Column:
    """A 64-bit hash as a number in [0, 1)."""
    return F.shiftrightunsigned(hashed, 11).cast("double") / F.lit(float(1 << 53))


def interleaved_shards(docs: DataFrame, shards: int, seed: int = 17) -> DataFrame:
    """Assign every row of ``docs`` (``doc_id, text, source``) to a shard.

    Returns ``doc_id, source, size, text_crc32, shard, slot``: ``size`` is the
    text's UTF-8 bytes plus 8 (a length prefix), ``text_crc32`` its checksum,
    ``slot`` the row's place in its shard from 0 without gaps. Shard sizes
    differ by one row at most.

    A null text counts as empty, and null is a source like any other. Rows
    that repeat an id are rows of their own; identical rows may swap places.
    An empty table gives no rows, and with fewer rows than shards some shards
    stay empty. Other columns are ignored.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            "source",
            (F.octet_length(text) + F.lit(8)).cast("bigint").alias("size"),
            F.crc32(text).alias("text_crc32"),
        ).withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text_crc32", "size")),
        "shard-rows",
    ).withColumn("cell", _cell(_unit(F.col("draw"))))

    per_cell = rows.groupBy("source", "cell").agg(F.count(F.lit(1)).alias("n"))
    by_source = Window.partitionBy("source")
    starts = per_cell.select(
        F.col("source").alias("of"),
        F.col("cell").alias("in_cell"),
        (F.sum("n").over(by_source.orderBy("cell")) - F.col("n")).alias("before"),
        F.sum("n").over(by_source).alias("of_source"),
    )
    in_cell = Window.partitionBy("source", "cell").orderBy("draw", "doc_id", "text_crc32", "size")
    phase = _unit(F.xxhash64(F.lit(seed + 1), "source"))
    ranked = (
        rows.withColumn("nth", F.row_number().over(in_cell) - 1)
        .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("cell") == F.col("in_cell")))
        .withColumn("fraction", (F.col("before") + F.col("nth") + phase) / F.col("of_source"))
        .select("doc_id", "source", "size", "text_crc32", "draw", "fraction")
    )
    ranked = stored(ranked, "shard-ranks").withColumn("cell", _cell(F.col("fraction")))

    # One row per cell, so a single window over them stays small at any input size.
    everything = Window.partitionBy(F.lit(0))
    cuts = ranked.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("cell").alias("in_cell"),
        (F.sum("n").over(everything.orderBy("cell")) - F.col("n")).alias("before"),
        F.sum("n").over(everything).alias("total"),
    )
    order = Window.partitionBy("cell").orderBy("fraction", "draw", "doc_id", "text_crc32", "size")
    placed = (
        ranked.withColumn("nth", F.row_number().over(order) - 1)
        .join(F.broadcast(cuts), F.col("cell") == F.col("in_cell"))
        .withColumn("place", F.col("before") + F.col("nth"))
    )
    # Shard s holds the places from ceil(s * total / shards) up to the next cut.
    shard = F.expr(f"place * {shards} div total")
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return (
        placed.withColumn("shard", shard.cast("int"))
        .withColumn("slot", (F.col("place") - first).cast("bigint"))
        .select("doc_id", "source", "size", "text_crc32", "shard", "slot")
    )

"""Equi-joins whose pairs stay spread over many tasks.

A plain shuffle join makes all pairs of a key in one task, and their number is
the product of the key's rows on both sides. ``block_join`` cuts the rows of
every key into blocks, on both sides, and joins each pair of blocks in a place
of its own. No place makes more than about ``block_rows`` squared pairs, and a
row is copied once per block of the other side, so copies stay a small fraction
of the pairs. Keys with few rows are one block and are not copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 4096


def block_join(
    left: DataFrame, right: DataFrame, key: str, left_values: list[str], right_values: list[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Inner join of ``left`` and ``right`` on ``key``: the key and the values of both sides.

    The first of each side's values decides a row's block, by hash, so a retried
    task deals its rows the same way again; it should differ between the rows of a
    key. Rows are counted by the last value, which keeps the column in the counting
    branch: Spark then sees the same input twice and computes it once.
    """

    def blocks(side: DataFrame, values: list[str], name: str) -> DataFrame:
        return side.groupBy(key).agg(F.greatest(F.ceil(F.count(values[-1]) / block_rows), F.lit(1)).cast("bigint").alias(name))

    def dealt(value: str, n: str) -> Column:
        return F.pmod(F.xxhash64(value), F.col(n))

    def copied(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))

    grid = blocks(left, left_values, "_rows").join(blocks(right, right_values, "_columns"), key)
    at_left = left.join(grid, key).select(key, *left_values, dealt(left_values[0], "_rows").alias("_row"), copied("_columns").alias("_column"))
    at_right = right.join(grid, key).select(key, *right_values, copied("_rows").alias("_row"), dealt(right_values[0], "_columns").alias("_column"))
    return at_left.join(at_right, [key, "_row", "_column"]).select(key, *left_values, *right_values)

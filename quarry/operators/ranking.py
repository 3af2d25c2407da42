"""Top-k rankings.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every task keeps
only its own k best rows and one final merge sees at most k rows per task,
so no task ever holds more than k rows per input partition. Positions are
numbered over those k rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, value: str, key: str, k: int = 100) -> DataFrame:
    """The ``k`` rows with the largest ``value``, ties broken by the smaller
    ``key``, with ``position`` 1..k. At most ``k`` rows even when values tie."""
    best = df.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)
    order = Window.orderBy(F.col(value).desc(), F.col(key).asc())
    return best.withColumn("position", F.row_number().over(order).cast("int"))


def cluster_sorted(df: DataFrame, key: list[str], order_by: list[str], partitions: int) -> DataFrame:
    """Cluster rows by ``key`` into ``partitions`` tasks, each sorted by key then ``order_by``.

    Every row of a key lands in one partition, in order; there is no order
    across partitions. This is a secondary sort as a table layout: a writer
    then produces one sorted file per partition.
    """
    return df.repartition(partitions, *key).sortWithinPartitions(*key, *order_by)

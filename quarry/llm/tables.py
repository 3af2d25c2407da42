"""Intermediate tables that several steps of one job read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.session import scratch_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet below the shared checkpoint folder and read it back.

    Later steps read the stored rows instead of computing them again, and a
    lost executor costs only the tasks that were running on it.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

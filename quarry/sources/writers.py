"""Text sinks for reports, layouts and rankings.

``mode`` follows Spark's save modes. ``replace`` is the one addition: it
overwrites the target only when the target is absent, holds a completed Spark
output (a ``_SUCCESS`` marker), or was left by a ``replace`` that stopped half-way. So a
job that "replaces its report" can always be run again, yet never clears a folder
that some other tool wrote. While it writes, an empty file ``_<name>.writing`` lies
beside the target; it tells an unfinished report from a foreign folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from quarry.session import create_file, delete_file, is_spark_output, list_dir, path_exists


def _save(df: DataFrame, path: str, mode: str, write: Callable[[str], None]) -> None:
    """Call ``write`` with the save mode for ``mode``."""
    if mode != "replace":
        return write(mode)
    spark = df.sparkSession
    folder, _, name = path.rstrip("/").rpartition("/")
    marker = f"{folder}/_{name}.writing"
    if path_exists(spark, path) and not is_spark_output(spark, path) and not path_exists(spark, marker):
        raise FileExistsError(f"refusing to replace {path}: it is not a report folder")
    create_file(spark, marker)
    write("overwrite")
    delete_file(spark, marker)


def write_lines(df: DataFrame, line: Column, path: str, mode: str = "errorifexists") -> None:
    """Write one text line per row, in any order, in parallel."""
    _save(df, path, mode, lambda save_mode: df.select(line.alias("value")).write.mode(save_mode).text(path))


def write_single_ordered_file(df: DataFrame, line: Column, order: list[Column], path: str, mode: str = "errorifexists") -> None:
    """Write a small, bounded result (such as a top-k list) as one ordered text file."""
    one = df.select(line.alias("value"), *[o.alias(f"_o{k}") for k, o in enumerate(order)]).coalesce(1)
    one = one.sortWithinPartitions(*[f"_o{k}" for k in range(len(order))]).select("value")
    _save(df, path, mode, lambda save_mode: one.write.mode(save_mode).text(path))


def write_bucketed_sorted(
    df: DataFrame, line: Column, bucket: Column, sort_by: list[str], buckets: int, path: str, mode: str = "errorifexists"
) -> None:
    """Write ``buckets`` files, one per bucket 0 to ``buckets`` - 1, each sorted by ``sort_by``.

    Rows are hash-partitioned by bucket, sorted within each task, and written
    with ``partitionBy``, so every bucket lands in exactly one file of its own
    folder ``bucket=<b>``. A bucket without rows gets an empty file.
    """
    staged = df.withColumn("bucket", bucket).repartition(buckets, "bucket").sortWithinPartitions("bucket", *sort_by)

    def write(save_mode: str) -> None:
        staged.select("bucket", line.alias("value")).write.mode(save_mode).partitionBy("bucket").text(path)
        for b in range(buckets):
            if not list_dir(df.sparkSession, f"{path}/bucket={b}"):
                create_file(df.sparkSession, f"{path}/bucket={b}/part-empty.txt")

    _save(df, path, mode, write)

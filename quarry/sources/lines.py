"""Line sources: one row per physical line of a delivered text file.

Every parser in this package works on a DataFrame of ``file``, ``offset`` and
``line``. Two sources produce it:

* ``read_line_table`` reads a line table that is already stored as Parquet
  (columns ``file``, ``offset``, ``line`` and optionally ``matrix``);
* ``read_text_files`` reads raw text files (plain or bzip2; Hadoop picks the
  codec from the file suffix) with Spark's text source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

LINE_COLUMNS = ("file", "offset", "line")


def read_line_table(spark: SparkSession, path: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Read a Parquet line table, keeping only the columns the parsers need."""
    return spark.read.parquet(path).select(*extra, *LINE_COLUMNS)


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read every text file below ``path`` recursively as lines.

    ``file`` is the path of the file the line came from. Spark's text source
    does not expose byte offsets, so ``offset`` is null here; jobs that need a
    line key read a line table instead.
    """
    return (
        spark.read.option("recursiveFileLookup", "true")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.lit(None).cast("bigint").alias("offset"),
            F.col("value").alias("line"),
        )
    )


def read_lines(spark: SparkSession, path: str, fmt: str = "table", extra: tuple[str, ...] = ()) -> DataFrame:
    """Read lines from a Parquet line table (``fmt='table'``) or text files (``fmt='text'``)."""
    if fmt == "table":
        return read_line_table(spark, path, extra)
    if fmt == "text":
        return read_text_files(spark, path)
    raise ValueError(f"unknown line source format: {fmt!r}")


def counting_rejects(parsed: DataFrame, count_as: Observation | str | None) -> DataFrame:
    """``parsed`` with its rows that have a ``reason`` counted on the way, as the observed metric ``rejected``.

    An ``Observation`` hands the number to the caller after the first action; a
    name hands it to the session's query listeners. Nothing is read twice.
    """
    return parsed if count_as is None else parsed.observe(count_as, F.count("reason").alias("rejected"))

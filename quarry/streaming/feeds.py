"""Keep counts, station statistics and the link graph up to date as feed files arrive.

Each job is a Structured Streaming query: a file source picks up new files
in the source folder, the same parsers as the batch jobs turn lines into
rows, a stateful aggregate keeps running sums and counts, and every
micro-batch publishes the complete current result to ``output/epoch=<n>``
through ``foreachBatch``. The checkpoint location records which files were
read and the aggregate state, so a stopped query restarted with the same
checkpoint resumes without reading a file twice; a replayed micro-batch
rewrites the same epoch folder, which makes publishing idempotent.

State size is bounded by the number of groups (countries, stations,
station-years, pages), not by the number of lines. Late files holding old dates
simply update the group of their own year: the aggregates are sums, or for
pages the latest crawl, so order of arrival does not matter and no watermark
is needed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import weather as wx
from quarry.operators.crawls import current_graph, latest_crawl
from quarry.session import is_spark_output, list_dir
from quarry.sources.crawl_log import read_crawls
from quarry.sources.sales import read_sales_feed
from quarry.sources.weather import temperature_lines

LINE_SCHEMA = "file string, offset bigint, line string"


def stream_lines(spark: SparkSession, source: str, fmt: str = "text", max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming lines ``file, offset, line`` from new files in ``source`` and the folders below it.

    ``fmt='text'`` reads text files (offset is null, as for batch text
    input); ``fmt='table'`` reads Parquet files of line-table rows.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "table":
        return reader.schema(LINE_SCHEMA).parquet(source).select("file", "offset", "line")
    if fmt == "text":
        return reader.text(source).select(
            F.col("_metadata.file_path").alias("file"), F.lit(None).cast("bigint").alias("offset"), F.col("value").alias("line")
        )
    raise ValueError(f"unknown stream format {fmt!r}")


def _publisher(output: str, finish: Callable[[DataFrame], DataFrame]):
    def publish(batch: DataFrame, epoch: int) -> None:
        finish(batch).write.mode("overwrite").parquet(f"{output}/epoch={epoch:09d}")

    return publish


def _start(aggregate: DataFrame, name: str, checkpoint: str, output: str, finish, available_now: bool) -> StreamingQuery:
    writer = (
        aggregate.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_publisher(output, finish))
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_published(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """The most recent complete result a streaming job published (empty before the first batch)."""
    epochs = [e for e in list_dir(spark, output) if e.startswith("epoch=") and is_spark_output(spark, f"{output}/{e}")]
    if not epochs:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{output}/{epochs[-1]}")


SALES_COUNT_SCHEMA = "country string, n bigint"
STATION_MEANS_SCHEMA = "station string, mean_tmin double, mean_tmax double"
STATION_SERIES_SCHEMA = "station string, series array<struct<year:int,mean_tmin:double,mean_tmax:double>>"


def sales_by_country_stream(
    spark: SparkSession, source: str, checkpoint: str, output: str, fmt: str = "text", available_now: bool = False
) -> StreamingQuery:
    """Running per-country line counts (lines read as ``read_sales_feed`` does)."""
    counts = read_sales_feed(stream_lines(spark, source, fmt)).groupBy("country").agg(F.count(F.lit(1)).alias("n"))
    return _start(counts, "sales_by_country", checkpoint, output, lambda b: b, available_now)


def _sum_count(element: str):
    is_el = F.col("element") == element
    return [
        F.sum(F.when(is_el, F.col("value").cast("bigint"))).alias(f"total_{element.lower()}"),
        F.count(F.when(is_el, F.lit(1))).alias(f"n_{element.lower()}"),
    ]


def _means(df: DataFrame) -> list:
    return [
        F.try_divide(F.col("total_tmin").cast("double"), F.col("n_tmin")).alias("mean_tmin"),
        F.try_divide(F.col("total_tmax").cast("double"), F.col("n_tmax")).alias("mean_tmax"),
    ]


def station_means_stream(
    spark: SparkSession, source: str, checkpoint: str, output: str, fmt: str = "text", available_now: bool = False
) -> StreamingQuery:
    """Running sums and counts per station; each batch publishes the means."""
    sums = temperature_lines(stream_lines(spark, source, fmt)).groupBy("station").agg(*_sum_count("TMIN"), *_sum_count("TMAX"))
    return _start(sums, "station_means", checkpoint, output, lambda b: b.select("station", *_means(b)), available_now)


def station_year_series_stream(
    spark: SparkSession, source: str, checkpoint: str, output: str, fmt: str = "text", available_now: bool = False
) -> StreamingQuery:
    """Running sums and counts per station and year; each batch publishes the year-ordered series."""
    readings = temperature_lines(stream_lines(spark, source, fmt)).where(F.col("year").isNotNull())
    sums = readings.groupBy("station", "year").agg(*_sum_count("TMIN"), *_sum_count("TMAX"))

    def finish(batch: DataFrame) -> DataFrame:
        return wx.station_year_series(batch.select("station", "year", *_means(batch)))

    return _start(sums, "station_year_series", checkpoint, output, finish, available_now)


LINK_GRAPH_SCHEMA = "page string, crawled_at timestamp, links array<string>"


def link_graph_stream(
    spark: SparkSession, source: str, checkpoint: str, output: str, fmt: str = "text", available_now: bool = False, snapshot_every: int = 20
) -> StreamingQuery:
    """Keep the link graph current as crawl files arrive: each page with the links of its latest crawl.

    The state holds one crawl per page. An older crawl that arrives later
    changes nothing, whatever the order of files. A batch publishes only the
    pages it touched, in ``output/epoch=<n>``; every ``snapshot_every`` batches
    the whole graph is written to ``output/snapshot=<n>`` instead, so readers
    never merge more than that many tables. ``published_link_graph`` reads
    the graph after any batch.
    """
    crawls = read_crawls(stream_lines(spark, source, fmt))
    latest = crawls.groupBy("page").agg(latest_crawl().alias("_last"))

    def publish(batch: DataFrame, epoch: int) -> None:
        touched = batch.select("page", "_last.crawled_at", "_last.links")
        if (epoch + 1) % snapshot_every:
            touched.write.mode("overwrite").parquet(f"{output}/epoch={epoch:09d}")
        else:
            earlier = published_link_graph(spark, output, before=epoch)
            current_graph(earlier.unionByName(touched)).write.mode("overwrite").parquet(f"{output}/snapshot={epoch:09d}")

    writer = latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish).queryName("link_graph")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def published_link_graph(spark: SparkSession, output: str, before: int | None = None) -> DataFrame:
    """The link graph that ``link_graph_stream`` published last, or before the batch ``before``.

    Merges the newest complete snapshot with the batches after it.
    """
    tables = [(int(name.partition("=")[2]), name) for name in list_dir(spark, output) if "=" in name and is_spark_output(spark, f"{output}/{name}")]
    tables = [(epoch, name) for epoch, name in tables if before is None or epoch < before]
    start = max((epoch for epoch, name in tables if name.startswith("snapshot=")), default=0)
    paths = [f"{output}/{name}" for epoch, name in tables if epoch >= start]
    return current_graph(spark.read.schema(LINK_GRAPH_SCHEMA).parquet(*paths)) if paths else spark.createDataFrame([], LINK_GRAPH_SCHEMA)

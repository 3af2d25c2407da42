"""Station temperature statistics: means, TMAX totals, mergeable summaries,
yearly means and year-ordered series.

Every statistic is a grouped aggregate over readings with columns
``station, element, value`` (and ``year`` or ``file`` where needed). Spark
plans a partial aggregate before each shuffle, so a station that holds a
tenth of all lines costs one small partial row per task, not a hot reducer.
Sums are 64-bit; means divide the sum by the count only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LAYOUT_BUCKETS = 10


def _mean_of(element: str) -> Column:
    is_el = F.col("element") == element
    total = F.sum(F.when(is_el, F.col("value").cast("bigint")))
    n = F.count(F.when(is_el, F.lit(1)))
    return F.try_divide(total.cast("double"), n)


def temperature_readings(obs: DataFrame, elements: tuple[str, ...] = ("TMIN", "TMAX")) -> DataFrame:
    """Typed observations whose element is exactly one of ``elements``."""
    return obs.where(F.col("element").isin(*elements))


def station_means(readings: DataFrame) -> DataFrame:
    """Mean TMIN and TMAX per station; a mean is null when the station has no such reading."""
    return readings.groupBy("station").agg(
        _mean_of("TMIN").alias("mean_tmin"), _mean_of("TMAX").alias("mean_tmax")
    )


def station_tmax_stats(readings: DataFrame) -> DataFrame:
    """Sum, count and truncated integer mean of each station's TMAX readings."""
    return (
        readings.where(F.col("element") == "TMAX")
        .groupBy("station")
        .agg(F.sum(F.col("value").cast("bigint")).alias("total"), F.count(F.lit(1)).alias("n"))
        .select("station", "total", "n", F.expr("total div n").alias("mean_int"))
    )


def file_station_summaries(readings: DataFrame) -> DataFrame:
    """Partial sums and counts per input file, station and element, to be merged later."""
    return readings.groupBy("file", "station", "element").agg(
        F.sum(F.col("value").cast("bigint")).alias("total"), F.count(F.lit(1)).alias("n")
    )


def merge_station_summaries(*summaries: DataFrame) -> DataFrame:
    """Merge stored summaries: add totals and counts, then divide once."""
    if not summaries:
        raise ValueError("need at least one summary table")
    merged = summaries[0].select("station", "element", "total", "n")
    for s in summaries[1:]:
        merged = merged.unionByName(s.select("station", "element", "total", "n"))
    return (
        merged.groupBy("station", "element")
        .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        .select("station", "element", "total", "n", F.try_divide(F.col("total").cast("double"), F.col("n")).alias("mean"))
    )


def station_year_means(readings: DataFrame) -> DataFrame:
    """Mean TMIN and TMAX per station and year of the reading's own date."""
    return (
        readings.where(F.col("year").isNotNull())
        .groupBy("station", "year")
        .agg(_mean_of("TMIN").alias("mean_tmin"), _mean_of("TMAX").alias("mean_tmax"))
    )


def station_year_series(year_means: DataFrame) -> DataFrame:
    """One row per station with its yearly means as an array ascending by year.

    A station has at most one element per year, so the collected list is
    bounded by the span of years, whatever the number of readings.
    """
    entry = F.struct(
        F.col("year").cast("int").alias("year"),
        F.col("mean_tmin").cast("double").alias("mean_tmin"),
        F.col("mean_tmax").cast("double").alias("mean_tmax"),
    )
    return year_means.groupBy("station").agg(F.sort_array(F.collect_list(entry)).alias("series"))


def station_bucket(station: Column, buckets: int = LAYOUT_BUCKETS) -> Column:
    """Output bucket of a station: a hash of the id alone, so all its years share one bucket."""
    return F.pmod(F.xxhash64(station), F.lit(buckets)).cast("int")


def station_year_layout(year_means: DataFrame, buckets: int = LAYOUT_BUCKETS) -> DataFrame:
    """Yearly means clustered by station into ``buckets`` outputs.

    ``position`` counts from 0 within a bucket in (station, year) order. It
    is computed by ``number_rows``, so numbering a bucket is spread over many
    tasks rather than one task per bucket.
    """
    from quarry.operators.graph import number_rows

    with_bucket = year_means.withColumn("bucket", station_bucket(F.col("station"), buckets))
    numbered = number_rows(with_bucket, ["station", "year"], ["bucket"], name="position")
    return numbered.select("bucket", "position", "station", "year", "mean_tmin", "mean_tmax")


def series_report_line(station: Column, series: Column) -> Column:
    """``station,[(year,mean_tmin,mean_tmax),...]`` with ``NaN`` for a missing mean."""
    from quarry.functions.fields import format_double

    entry = F.transform(
        series,
        lambda s: F.concat(
            F.lit("("),
            s["year"].cast("string"),
            F.lit(","),
            format_double(s["mean_tmin"]),
            F.lit(","),
            format_double(s["mean_tmax"]),
            F.lit(")"),
        ),
    )
    return F.concat(station, F.lit(",["), F.array_join(entry, ","), F.lit("]"))


def _mean_sql(element: str, where: str = "") -> str:
    cond = f"element = '{element}'{where}"
    return (
        f"CAST(sum(value) FILTER (WHERE {cond}) AS DOUBLE) / "
        f"nullif(count(*) FILTER (WHERE {cond}), 0)"
    )


def _readings_sql() -> str:
    from quarry.sources.weather import TEMPERATURE_LINES_SQL

    return TEMPERATURE_LINES_SQL


# Reference answers in DuckDB SQL over the ``station_obs`` line table.
STATION_MEANS_SQL = _readings_sql() + f"""
SELECT station, {_mean_sql('TMIN')} AS mean_tmin, {_mean_sql('TMAX')} AS mean_tmax
FROM readings GROUP BY station
"""

STATION_MEANS_BLANK_SKIP_SQL = _readings_sql() + f"""
SELECT station, {_mean_sql('TMIN')} AS mean_tmin, {_mean_sql('TMAX')} AS mean_tmax
FROM readings WHERE NOT blank GROUP BY station
"""

STATION_TMAX_STATS_SQL = _readings_sql() + r"""
, t AS (SELECT station, CAST(sum(value) AS BIGINT) AS total, count(*)::BIGINT AS n
        FROM readings WHERE element = 'TMAX' GROUP BY station)
SELECT station, total, n,
       CASE WHEN total >= 0 THEN total // n ELSE -((-total) // n) END AS mean_int
FROM t
"""

FILE_STATION_SUMMARIES_SQL = _readings_sql() + r"""
SELECT "file", station, element, CAST(sum(value) AS BIGINT) AS total, count(*)::BIGINT AS n
FROM readings GROUP BY "file", station, element
"""

MERGE_STATION_SUMMARIES_SQL = _readings_sql() + r"""
SELECT station, element, CAST(sum(value) AS BIGINT) AS total, count(*)::BIGINT AS n,
       CAST(sum(value) AS DOUBLE) / count(*) AS mean
FROM readings GROUP BY station, element
"""

STATION_YEAR_MEANS_SQL = _readings_sql() + f"""
SELECT station, year, {_mean_sql('TMIN')} AS mean_tmin, {_mean_sql('TMAX')} AS mean_tmax
FROM readings WHERE year IS NOT NULL GROUP BY station, year
"""


def late_readings(obs: DataFrame) -> DataFrame:
    """Per station: temperature readings, and those filed late.

    Observation files are delivered per year (``.../by_year/YYYY/...``); a
    reading is late when its own year is earlier than the year of the file it
    arrived in. This sizes the late data that yearly statistics must absorb.
    Input: typed observations with ``file``, ``station``, ``year``, ``element``.
    """
    file_year = F.regexp_extract(F.col("file"), r"by_year/([0-9]{4})/", 1)
    filed = F.when(file_year != "", file_year.cast("int"))
    return (
        obs.where(F.col("element").isin("TMIN", "TMAX"))
        .groupBy("station")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.count(F.when(F.col("year") < filed, F.lit(1))).alias("n_late"),
        )
    )


LATE_READINGS_SQL = r"""
WITH obs_split AS (
  SELECT "file", string_split(rtrim(line, ','), ',') AS p FROM station_obs
), obs AS (
  SELECT "file", p[1] AS station, trim(p[3]) AS element, trim(p[4]) AS vt,
         CASE WHEN regexp_matches(p[2], '^[0-9]{4}') THEN CAST(left(p[2], 4) AS INTEGER) END AS year
  FROM obs_split WHERE len(p) >= 4
), ok AS (
  SELECT * FROM obs
  WHERE (vt = '' OR (regexp_full_match(vt, '[+-]?[0-9]+') AND TRY_CAST(vt AS INTEGER) IS NOT NULL))
    AND year IS NOT NULL AND element IN ('TMIN', 'TMAX')
)
SELECT station, count(*)::BIGINT AS n_readings,
       count(*) FILTER (WHERE year < TRY_CAST(nullif(regexp_extract("file", 'by_year/([0-9]{4})/', 1), '') AS INTEGER))::BIGINT AS n_late
FROM ok GROUP BY station
"""


def station_trends(year_means: DataFrame) -> DataFrame:
    """``station, n_tmin, trend_tmin, n_tmax, trend_tmax``: how fast each station warms or cools.

    A trend is the slope of the least-squares line through a station's yearly
    means, in their unit per year, each year weighing the same. Years without a
    mean are left out; with fewer than two there is no trend.
    """

    def trend(mean: str) -> Column:
        return F.regr_slope(F.col(mean), F.col("year").cast("double"))

    return year_means.groupBy("station").agg(
        F.count("mean_tmin").alias("n_tmin"),
        trend("mean_tmin").alias("trend_tmin"),
        F.count("mean_tmax").alias("n_tmax"),
        trend("mean_tmax").alias("trend_tmax"),
    )


STATION_TRENDS_SQL = f"""
WITH means AS ({STATION_YEAR_MEANS_SQL})
SELECT station, count(mean_tmin)::BIGINT AS n_tmin,
       CASE WHEN count(mean_tmin) > 1 THEN regr_slope(mean_tmin, year) END AS trend_tmin,
       count(mean_tmax)::BIGINT AS n_tmax,
       CASE WHEN count(mean_tmax) > 1 THEN regr_slope(mean_tmax, year) END AS trend_tmax
FROM means GROUP BY station
"""

"""Crawl log lines: ``crawled_at~~~page~~~a,b,c``, one crawl of one page each.

``crawled_at`` is a UTC time such as ``2023-05-17T08:04:59Z``; a page without
links ends after the second separator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.fields import computed_once
from quarry.sources.graph_text import SEPARATOR, link_list

# A UTC time to the second; the calendar is checked by the cast that follows.
UTC_TIME = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"


def crawl_fields(lines: DataFrame) -> DataFrame:
    """One row per line: ``file, offset, crawled_at, page, targets`` and ``reason``.

    A line is split at its first two separators and each part trimmed.
    ``reason`` tells why a line is no crawl: ``fields`` (a part is missing),
    ``time`` (not a valid UTC time) or ``page`` (empty name); null means accepted.
    """
    time_text = F.trim(F.get("_p", 0))
    parts = lines.select("file", "offset", computed_once(F.split("line", SEPARATOR, 3)).alias("_p"))
    fields = parts.select(
        "file",
        "offset",
        F.size("_p").alias("_n"),
        F.when(time_text.rlike(UTC_TIME), time_text.try_cast("timestamp")).alias("crawled_at"),
        F.trim(F.get("_p", 1)).alias("page"),
        F.get("_p", 2).alias("targets"),
    )
    reason = (
        F.when(F.col("_n") < 3, F.lit("fields")).when(F.col("crawled_at").isNull(), F.lit("time")).when(F.col("page") == "", F.lit("page"))
    )
    return fields.withColumn("reason", reason).drop("_n")


def read_crawls(lines: DataFrame) -> DataFrame:
    """``page, crawled_at, links`` of every accepted line; links are a sorted set."""
    links = F.sort_array(F.array_distinct(link_list(F.col("targets"))))
    return crawl_fields(lines).where(F.col("reason").isNull()).select("page", "crawled_at", links.alias("links"))


# The same crawls in DuckDB SQL over the ``crawl_feed`` line table; several
# lines of one page and time are one crawl, the smallest link list winning.
CRAWLS_SQL = r"""
WITH crawl_parts AS (
  SELECT trim(split_part(line, '~~~', 1)) AS time_text,
         trim(split_part(line, '~~~', 2)) AS page,
         substr(line, length(split_part(line, '~~~', 1)) + length(split_part(line, '~~~', 2)) + 7) AS targets
  FROM crawl_feed WHERE len(string_split(line, '~~~')) >= 3
), crawl_lines AS (
  SELECT page, TRY_CAST(replace(replace(time_text, 'T', ' '), 'Z', '') AS TIMESTAMP) AS crawled_at,
         list_sort(list_distinct(list_filter(list_transform(string_split(targets, ','), lambda x: trim(x)), lambda x: x <> ''))) AS links
  FROM crawl_parts
  WHERE regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
    AND time_text NOT LIKE '0000%' AND page <> ''
), crawls AS (
  SELECT page, crawled_at, min(links) AS links FROM crawl_lines WHERE crawled_at IS NOT NULL GROUP BY ALL
)"""

"""Accepted and rejected lines of every delivered file."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.fields import split_fields
from quarry.operators.links import dump_line_reasons
from quarry.sources.crawl_log import crawl_fields
from quarry.sources.graph_text import adjacency_parts
from quarry.sources.matrix_text import coo_parts, vector_parts
from quarry.sources.sales import COUNTRY_FIELD
from quarry.sources.weather import observation_fields


def _without_reason(parts: DataFrame) -> DataFrame:
    return parts.select("file", F.col("reason").isNull().alias("accepted"))


# For each feed, how its lines become rows of ``file`` and whether the feed's reader accepts the line.
FEEDS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "sales_feed": lambda lines: lines.select("file", (F.size(split_fields(F.col("line"))) > COUNTRY_FIELD).alias("accepted")),
    "station_obs": lambda lines: _without_reason(observation_fields(lines)),
    "page_dump": lambda lines: _without_reason(dump_line_reasons(lines)),
    "adjacency_feed": lambda lines: _without_reason(adjacency_parts(lines)),
    "coo_feed": lambda lines: _without_reason(coo_parts(lines)),
    "vector_feed": lambda lines: vector_parts(lines).select("file", (F.col("id").isNotNull() & F.col("value").isNotNull()).alias("accepted")),
    "crawl_feed": lambda lines: _without_reason(crawl_fields(lines)),
}


def feed_delivery_audit(feeds: dict[str, DataFrame]) -> DataFrame:
    """``feed, file, n_lines, n_accepted, n_rejected`` for every file of the named feeds.

    ``feeds`` maps a feed's name to its lines (``file, offset, line``). Each feed is
    read once; lines are judged by the same rules as in its reader and counted
    where they are read.
    """

    def audited(name: str, lines: DataFrame) -> DataFrame:
        counts = FEEDS[name](lines).groupBy("file").agg(F.count("accepted").alias("n_lines"), F.count_if("accepted").alias("n_accepted"))
        return counts.select(F.lit(name).alias("feed"), "file", "n_lines", "n_accepted", (F.col("n_lines") - F.col("n_accepted")).alias("n_rejected"))

    return reduce(DataFrame.unionByName, [audited(name, lines) for name, lines in feeds.items()])

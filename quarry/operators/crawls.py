"""Link graphs that change over time, built from a crawl log.

All operators take crawls as ``page, crawled_at, links`` (links a sorted set),
one row per log line, in any order and with repeats. Lines of one page and one
time are one crawl; the smallest list wins, so no result depends on the order in
which lines arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.pagerank import pagerank
from quarry.sources.crawl_log import CRAWLS_SQL

NO_LINKS = "cast(array() as array<string>)"


def latest_crawl() -> Column:
    """Aggregate that keeps a page's latest crawl, of several at one time the smallest list.

    It is a minimum, so partial results can be merged in any order and any
    number of times: per task, per micro-batch, or over published tables.
    """
    return F.min(F.struct((-F.unix_micros("crawled_at")).alias("age"), "crawled_at", "links"))


def current_graph(crawls: DataFrame) -> DataFrame:
    """``page, crawled_at, links``: every page with the links of its latest crawl."""
    return crawls.groupBy("page").agg(latest_crawl().alias("_last")).select("page", "_last.crawled_at", "_last.links")


def graph_at(crawls: DataFrame, moment: str) -> DataFrame:
    """The link graph as it was at ``moment`` (such as ``2024-01-01T00:00:00Z``): crawl time decides, not arrival."""
    return current_graph(crawls.where(F.col("crawled_at") <= F.lit(moment).cast("timestamp")))


def distinct_crawls(crawls: DataFrame) -> DataFrame:
    """One row per page and crawl time."""
    return crawls.groupBy("page", "crawled_at").agg(F.min("links").alias("links"))


def with_previous_links(crawls: DataFrame) -> DataFrame:
    """Add ``before``: the links of the page's previous crawl, none for its first.

    Crawls are compared within months, so a page that is crawled all the time
    is spread over many tasks. Each month starts with a copy of the last crawl
    of the month before it.
    """
    monthly = distinct_crawls(crawls).withColumn("month", F.trunc(F.to_date("crawled_at"), "month"))
    last = monthly.groupBy("page", "month").agg(F.max(F.struct("crawled_at", "links")).alias("_last"))
    following = F.lead("month").over(Window.partitionBy("page").orderBy("month"))
    carried = last.select("page", "_last.crawled_at", "_last.links", following.alias("month"), F.lit(True).alias("_carried"))
    rows = monthly.withColumn("_carried", F.lit(False)).unionByName(carried.where(F.col("month").isNotNull()))
    before = F.lag("links").over(Window.partitionBy("page", "month").orderBy("crawled_at"))
    compared = rows.withColumn("before", F.coalesce(before, F.expr(NO_LINKS)))
    return compared.where(~F.col("_carried")).select("page", "crawled_at", "links", "before")


def link_history(crawls: DataFrame) -> DataFrame:
    """``page, link, since, until``: when each page carried each link.

    One row per unbroken run of a page's successive crawls that list the link.
    ``since`` is the first of them, ``until`` the first crawl without it, null
    while it lasts. The rows with ``since <= t`` and ``until`` null or after
    ``t`` are the link graph at ``t``.

    Only changes are shuffled: a crawl gives a row for each link that it adds
    or drops, and the next change of a link ends its run.
    """

    def changes(left: str, right: str, added: bool) -> Column:
        return F.transform(F.array_except(left, right), lambda link: F.struct(link.alias("link"), F.lit(added).alias("added")))

    changed = with_previous_links(crawls).select(
        "page", F.col("crawled_at").alias("since"), F.inline(F.concat(changes("links", "before", True), changes("before", "links", False)))
    )
    until = F.lead("since").over(Window.partitionBy("page", "link").orderBy("since"))
    return changed.withColumn("until", until).where("added").select("page", "link", "since", "until")


def rank_changes(crawls: DataFrame, since: str, rounds: int = 10) -> DataFrame:
    """``page, old_rank, new_rank, gain``: how standard PageRank moved since ``since``.

    The old graph is the one known at that time, the new one the latest. Each
    has its own vertices and its ranks sum to 1. A rank is null where a name is
    no vertex, which counts as 0 in ``gain``.
    """
    old = pagerank(graph_at(crawls, since), rounds=rounds).withColumnRenamed("rank", "old_rank")
    new = pagerank(current_graph(crawls), rounds=rounds).withColumnRenamed("rank", "new_rank")
    gain = F.coalesce("new_rank", F.lit(0.0)) - F.coalesce("old_rank", F.lit(0.0))
    return old.join(new, "page", "full").select("page", "old_rank", "new_rank", gain.alias("gain"))


# Reference answers in DuckDB SQL over the ``crawl_feed`` line table.
CURRENT_GRAPH_SQL = CRAWLS_SQL + r"""
SELECT page, crawled_at, links FROM crawls
QUALIFY row_number() OVER (PARTITION BY page ORDER BY crawled_at DESC) = 1
"""

LINK_HISTORY_SQL = CRAWLS_SQL + r""",
numbered AS (
  SELECT page, crawled_at, links, row_number() OVER w AS k, lead(crawled_at) OVER w AS next_at
  FROM crawls WINDOW w AS (PARTITION BY page ORDER BY crawled_at)
), listed AS (
  SELECT page, unnest(links) AS link, crawled_at, k, next_at FROM numbered
), runs AS (
  SELECT *, k - row_number() OVER (PARTITION BY page, link ORDER BY k) AS run FROM listed
)
SELECT page, link, min(crawled_at) AS since, last(next_at ORDER BY k) AS until
FROM runs GROUP BY page, link, run
"""

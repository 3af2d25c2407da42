"""From a wiki page dump to a link graph: valid names, anchors inside the
body, relative links resolved to page names, one sorted link set per page.

Only anchor extraction runs in Python (a UDF); name
filtering happens before it, so invalid pages are never parsed, and every
other step is a Spark SQL expression or aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.fields import computed_once
from quarry.functions.xml_anchors import body_anchors


def article_pages(pages: DataFrame) -> DataFrame:
    """Pages whose name is not empty and holds no ``~`` (user and talk pages go)."""
    return pages.where((F.col("page") != "") & ~F.col("page").contains("~"))


def extract_anchors(pages: DataFrame) -> DataFrame:
    """``hrefs``: every anchor href inside the bodyContent div; malformed pages give no row.

    The parser runs once per page: its result passes a compute-once boundary,
    so the null test that drops malformed pages is not pushed below it as a
    second evaluation.
    """
    return (
        pages.select("file", "offset", "page", computed_once(body_anchors(F.col("html"))).alias("hrefs"))
        .where(F.col("hrefs").isNotNull())
    )


def resolve_links(hrefs: F.Column) -> F.Column:
    """Page names that relative hrefs point to, in order, repeats kept.

    Each href is decoded as UTF-8 form encoding (the raw text is kept when
    decoding fails). It must start with ``.`` and end with ``.html``; the name
    is the last path segment without ``.html`` and must be non-empty and hold
    no ``~``. Each step is its own array pass, so every href is decoded once.
    """
    decoded = F.transform(hrefs, lambda h: F.coalesce(F.try_url_decode(h), h))
    relative = F.filter(decoded, lambda d: d.startswith(".") & d.endswith(".html"))
    names = F.transform(relative, lambda d: F.substring_index(d, "/", -1))
    names = F.transform(names, lambda seg: F.left(seg, F.length(seg) - 5))
    return F.filter(names, lambda n: (n != "") & ~n.contains("~"))


def link_name(href: F.Column) -> F.Column:
    """The page name one href points to, or null (see ``resolve_links``)."""
    return F.get(resolve_links(F.array(href)), 0)


def normalize_links(anchors: DataFrame) -> DataFrame:
    """``links``: linked page names in document order, repeats kept."""
    return anchors.select("file", "offset", "page", resolve_links(F.col("hrefs")).alias("links"))


def distinct_links(rows: DataFrame) -> DataFrame:
    """Each list as a set, ascending by code point."""
    return rows.select("file", "offset", "page", F.sort_array(F.array_distinct("links")).alias("links"))


def dedupe_pages(rows: DataFrame) -> DataFrame:
    """One row per page name; the smallest list wins (a proper prefix is smaller)."""
    return rows.groupBy("page").agg(F.min("links").alias("links"))


def link_graph(dump: DataFrame) -> DataFrame:
    """Adjacency rows ``page, links`` of the valid pages of a parsed dump (``page, html``)."""
    return dedupe_pages(distinct_links(normalize_links(extract_anchors(article_pages(dump)))))


def dump_line_reasons(lines: DataFrame) -> DataFrame:
    """Dump lines with ``reason``, the first reason why a line gives no row to the link graph:
    ``no_colon``, ``name`` (empty or holding ``~``) or ``xml`` (not well-formed); null when it gives one."""
    colon = F.instr(F.col("line"), ":") > 0
    name = F.substring_index(F.col("line"), ":", 1)
    html = F.expr("substr(line, instr(line, ':') + 1)")
    reason = F.when(~colon, F.lit("no_colon")).when((name == "") | name.contains("~"), F.lit("name"))
    # The parser gets null for lines that are rejected already, and gives null back.
    hrefs = computed_once(body_anchors(F.when(reason.isNull(), html)))
    parsed = lines.select("file", "offset", "line", hrefs.alias("_hrefs"))
    return parsed.select("file", "offset", "line", F.when(F.col("_hrefs").isNull(), F.coalesce(reason, F.lit("xml"))).alias("reason"))


def page_dump_rejects(lines: DataFrame) -> DataFrame:
    """The dump lines that give no row to the link graph, with the first reason."""
    return dump_line_reasons(lines).where(F.col("reason").isNotNull())

"""Link-graph text layouts: page dumps and adjacency lists.

* page dump: ``name:xhtml``, split at the first colon;
* adjacency: ``page~~~a,b,c`` (``page~~~`` is a page without links);
* initial layout: ``INITIAL~~~page~~~a,b``, written before the first round;
* ranked layout: ``page~~~rank~~~a,b``, written after every round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quarry.functions.fields import DECIMAL_TEXT
from quarry.sources.lines import counting_rejects

SEPARATOR = "~~~"
INITIAL_TAG = "INITIAL"


def link_list(text: Column) -> Column:
    """Comma-separated targets, each trimmed, empty entries removed, order and repeats kept."""
    return F.filter(F.transform(F.split(text, ",", -1), lambda t: F.trim(t)), lambda t: t != "")


def read_page_dump(lines: DataFrame) -> DataFrame:
    """Page name and XHTML of every dump line that holds a colon.

    The name is the text before the first colon and the XHTML the text after
    it, both unchanged; lines without a colon give no row.
    """
    colon = F.instr(F.col("line"), ":")
    return lines.where(colon > 0).select(
        "file",
        "offset",
        F.substring_index(F.col("line"), ":", 1).alias("page"),
        F.expr("substr(line, instr(line, ':') + 1)").alias("html"),
    )


def adjacency_parts(lines: DataFrame) -> DataFrame:
    sep = F.instr(F.col("line"), SEPARATOR)
    return lines.select(
        "file",
        "offset",
        "line",
        F.when(sep > 0, F.trim(F.expr(f"substr(line, 1, instr(line, '{SEPARATOR}') - 1)"))).alias("page"),
        F.when(sep > 0, F.expr(f"substr(line, instr(line, '{SEPARATOR}') + {len(SEPARATOR)})")).alias("rest"),
    ).withColumn(
        "reason",
        F.when(F.col("page").isNull(), F.lit("no_separator")).when(F.col("page") == "", F.lit("empty_page")),
    )


def read_adjacency(lines: DataFrame, count_as: Observation | str | None = None) -> DataFrame:
    """Page and link targets of every ``page~~~a,b,c`` line.

    The page is the trimmed text before the first separator and must not be
    empty; targets are trimmed, empty entries dropped, order and repeats
    kept. ``INITIAL`` is an ordinary page name here. ``count_as`` names an
    observation that counts the rejected lines while the rows are read.
    """
    return (
        counting_rejects(adjacency_parts(lines), count_as)
        .where(F.col("reason").isNull())
        .select("file", "offset", "page", link_list(F.col("rest")).alias("links"))
    )


def adjacency_rejects(lines: DataFrame) -> DataFrame:
    """The lines ``read_adjacency`` does not accept: ``no_separator`` or ``empty_page``."""
    return adjacency_parts(lines).where(F.col("reason").isNotNull()).select("file", "offset", "line", "reason")


def read_ranked_adjacency(lines: DataFrame, layout: str) -> DataFrame:
    """Read back the adjacency layouts the ranking jobs write.

    ``layout='initial'`` reads ``INITIAL~~~page~~~a,b`` (rank is null);
    ``layout='ranked'`` reads ``page~~~rank~~~a,b``. A folder holds one
    layout, so it is named by the caller rather than guessed per line (a page
    called ``INITIAL`` would otherwise be ambiguous).
    """
    parts = F.split(F.col("line"), SEPARATOR, 3)
    rows = lines.select(parts.alias("_p")).where(F.size("_p") == 3)
    if layout == "initial":
        rows = rows.where(F.get("_p", 0) == INITIAL_TAG).select(
            F.get("_p", 1).alias("page"), F.lit(None).cast("double").alias("rank"), F.get("_p", 2).alias("_l")
        )
    elif layout == "ranked":
        rank_text = F.trim(F.get("_p", 1))
        rows = rows.where(rank_text.rlike(DECIMAL_TEXT)).select(
            F.get("_p", 0).alias("page"), rank_text.cast("double").alias("rank"), F.get("_p", 2).alias("_l")
        )
    else:
        raise ValueError(f"layout must be 'initial' or 'ranked', not {layout!r}")
    return rows.select("page", "rank", F.filter(F.split("_l", ",", -1), lambda t: t != "").alias("links"))


def fits_adjacency_layout(page: Column, links: Column) -> Column:
    """True when neither the name nor any link holds a comma or the separator,
    so the row can be written in the text adjacency layouts and read back."""

    def clean(c: Column) -> Column:
        return ~c.contains(",") & ~c.contains(SEPARATOR)

    return clean(page) & F.forall(links, clean)


def initial_layout_line(page: Column, links: Column) -> Column:
    return F.concat_ws(SEPARATOR, F.lit(INITIAL_TAG), page, F.array_join(links, ","))


def ranked_layout_line(page: Column, rank: Column, links: Column) -> Column:
    return F.concat_ws(SEPARATOR, page, rank.cast("string"), F.array_join(links, ","))


# Reference answers in DuckDB SQL over the ``adjacency_feed`` and
# ``page_dump`` line tables.
ADJACENCY_ROWS_SQL = r"""
WITH adj_sep AS (
  SELECT "file", "offset", line, strpos(line, '~~~') AS sep FROM adjacency_feed
), adj_parts AS (
  SELECT "file", "offset", line,
         CASE WHEN sep > 0 THEN trim(left(line, sep - 1)) END AS page,
         CASE WHEN sep > 0 THEN substr(line, sep + 3) END AS rest,
         CASE WHEN sep = 0 THEN 'no_separator' WHEN trim(left(line, sep - 1)) = '' THEN 'empty_page' END AS reason
  FROM adj_sep
), adj_rows AS (
  SELECT "file", "offset", page,
         list_filter(list_transform(string_split(rest, ','), lambda x: trim(x)), lambda x: x <> '') AS links
  FROM adj_parts WHERE reason IS NULL
)"""

READ_ADJACENCY_SQL = ADJACENCY_ROWS_SQL + r"""
SELECT "file", "offset", page, links FROM adj_rows
"""

ADJACENCY_REJECTS_SQL = ADJACENCY_ROWS_SQL + r"""
SELECT "file", "offset", line, reason FROM adj_parts WHERE reason IS NOT NULL
"""

READ_PAGE_DUMP_SQL = r"""
SELECT "file", "offset", left(line, strpos(line, ':') - 1) AS page, substr(line, strpos(line, ':') + 1) AS html
FROM page_dump WHERE strpos(line, ':') > 0
"""

ARTICLE_PAGES_SQL = r"""
WITH d AS (
  SELECT "file", "offset", left(line, strpos(line, ':') - 1) AS page, substr(line, strpos(line, ':') + 1) AS html
  FROM page_dump WHERE strpos(line, ':') > 0
)
SELECT * FROM d WHERE page <> '' AND strpos(page, '~') = 0
"""

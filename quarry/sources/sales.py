"""Sales export lines: the country field, read naively or as quoted CSV."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.fields import computed_once, field, split_fields

COUNTRY_FIELD = 7
SALES_HEADER = "order_ref,sku,channel,qty,unit_price,sold_at,store,country"
_CSV_SCHEMA = ", ".join(f"f{k} string" for k in range(COUNTRY_FIELD + 1))
# Text between quotes, to be left out when fields are counted.
# A doubled quote inside one simply starts the next match; no match recurses, so fields may be of any length.
_QUOTED_FIELD = r'"[^"]*"'


def read_sales_feed(lines: DataFrame) -> DataFrame:
    """Country of each sales line, split at every comma with no quote handling.

    Trailing empty fields are dropped first; lines left with fewer than eight
    fields give no row. Header lines are data (country ``country``) and quoted
    commas shift the fields, exactly as a plain line-splitting counter sees
    them. The value is kept as written.
    """
    fields = split_fields(F.col("line"))
    return (
        lines.select("file", "offset", computed_once(fields).alias("_f"))
        .where(F.size("_f") > COUNTRY_FIELD)
        .select("file", "offset", field(F.col("_f"), COUNTRY_FIELD).alias("country"))
    )


def csv_fields(lines: DataFrame, *keep: str | Column) -> DataFrame:
    """``keep`` and the first eight fields ``f0`` to ``f7`` of each sales line parsed as RFC 4180 CSV.

    Empty lines, exact header lines and lines with fewer than eight fields
    give no row. A comma inside double quotes does not split and the quotes
    are removed. Extra fields are ignored.
    """
    line = F.col("line")
    n_fields = F.size(F.split(F.regexp_replace(line, _QUOTED_FIELD, ""), ",", -1))
    parsed = F.from_csv(line, _CSV_SCHEMA, {"escape": '"', "mode": "PERMISSIVE"})
    kept = lines.where((line != "") & (line != SALES_HEADER) & (n_fields > COUNTRY_FIELD))
    return kept.select(*keep, parsed.alias("_fields")).select("*", "_fields.*").drop("_fields")


def read_sales_csv(lines: DataFrame) -> DataFrame:
    """Country of each line that ``csv_fields`` accepts; an empty country is null."""
    country = F.nullif(F.col(f"f{COUNTRY_FIELD}"), F.lit(""))
    return csv_fields(lines, "file", "offset").select("file", "offset", country.alias("country"))


# Reference answers in DuckDB SQL over the ``sales_feed`` line table.
READ_SALES_FEED_SQL = r"""
WITH f AS (
  SELECT "file", "offset", string_split(regexp_replace(line, ',+$', ''), ',') AS parts FROM sales_feed
)
SELECT "file", "offset", parts[8] AS country FROM f WHERE len(parts) >= 8
"""

READ_SALES_CSV_SQL = r"""
WITH l AS (
  SELECT "file", "offset", line FROM sales_feed
  WHERE line <> '' AND line <> 'order_ref,sku,channel,qty,unit_price,sold_at,store,country'
), f AS (
  SELECT "file", "offset",
         len(string_split(regexp_replace(line, '"([^"]|"")*"', '', 'g'), ',')) AS n_fields,
         regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS fields
  FROM l
)
SELECT "file", "offset",
       nullif(CASE WHEN fields[8] LIKE '"%"' AND length(fields[8]) >= 2
                   THEN replace(fields[8][2:length(fields[8]) - 1], '""', '"')
                   ELSE fields[8] END, '') AS country
FROM f WHERE n_fields >= 8
"""

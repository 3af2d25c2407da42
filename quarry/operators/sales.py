"""Sales per country: line counts, and monthly orders, units and revenue."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarry.functions.fields import parse_int
from quarry.sources.sales import csv_fields

# A price: optional sign, at most 12 digits before the point and 2 after.
PRICE_TEXT = r"^[+-]?([0-9]{1,12}(\.[0-9]{0,2})?|\.[0-9]{1,2})$"

# Reference answer in DuckDB SQL over the ``sales_feed`` line table: the
# naive split keeps field 7 of lines with at least eight fields once trailing
# empty fields are dropped.
SALES_BY_COUNTRY_SQL = r"""
WITH f AS (
  SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS parts FROM sales_feed
)
SELECT parts[8] AS country, count(*)::BIGINT AS n
FROM f WHERE len(parts) >= 8
GROUP BY parts[8]
"""

# Same counts with CSV quoting honoured and header lines skipped.
SALES_BY_COUNTRY_CSV_SQL = r"""
WITH l AS (
  SELECT line FROM sales_feed
  WHERE line <> '' AND line <> 'order_ref,sku,channel,qty,unit_price,sold_at,store,country'
), f AS (
  SELECT line,
         len(string_split(regexp_replace(line, '"([^"]|"")*"', '', 'g'), ',')) AS n_fields,
         regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS fields
  FROM l
), c AS (
  SELECT CASE WHEN fields[8] LIKE '"%"' AND length(fields[8]) >= 2
              THEN replace(fields[8][2:length(fields[8]) - 1], '""', '"')
              ELSE fields[8] END AS raw
  FROM f WHERE n_fields >= 8
)
SELECT nullif(raw, '') AS country, count(*)::BIGINT AS n FROM c GROUP BY 1
"""


def sales_by_country(sales: DataFrame) -> DataFrame:
    """Number of sales lines per exact country value (case, spaces and
    Unicode form matter; a null country is its own group). Counts lines, not
    distinct orders: map-side partial counts keep a dominant country cheap."""
    return sales.groupBy("country").agg(F.count(F.lit(1)).alias("n"))


@F.pandas_udf(StringType())
def composed(names: pd.Series) -> pd.Series:
    """Names in Unicode form NFC, so that an accent typed as a mark of its own makes no difference."""
    return names.map(lambda name: None if name is None else unicodedata.normalize("NFC", name))


def sales_revenue_monthly(lines: DataFrame) -> DataFrame:
    """``country, month, n_orders, units, revenue`` from sales lines read as CSV.

    Lines that are equal in every character are one order, so delivering a file
    twice changes nothing; they are told apart by a digest, and only the four fields
    that count are shuffled with it. ``country`` ignores case, outer spaces and
    Unicode form and is null when empty. ``month`` is the first day of the sale's own
    month. ``revenue`` is an exact decimal. Lines without a whole quantity, a plain
    price and a valid date are left out.

    Sums are made per spelling first, so only the distinct spellings of each
    month are composed in Python.
    """
    price, day = F.trim("f4"), F.substring(F.trim("f5"), 1, 10)
    orders = csv_fields(lines, F.sha2("line", 256).alias("digest")).select(
        "digest",
        F.nullif(F.lower(F.trim("f7")), F.lit("")).alias("spelling"),
        F.trunc(F.when(day.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), day.try_cast("date")), "month").alias("month"),
        parse_int(F.trim("f3")).alias("qty"),
        F.when(price.rlike(PRICE_TEXT), price.try_cast("decimal(14,2)")).alias("price"),
    )
    usable = orders.where("qty is not null and price is not null and month is not null").distinct()
    spelled = usable.groupBy("spelling", "month").agg(
        F.count("qty").alias("n_orders"), F.sum(F.col("qty").cast("bigint")).alias("units"), F.sum(F.col("qty") * F.col("price")).alias("revenue")
    )
    return (
        spelled.withColumn("country", composed("spelling"))
        .groupBy("country", "month")
        .agg(F.sum("n_orders").alias("n_orders"), F.sum("units").alias("units"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    )


SALES_REVENUE_MONTHLY_SQL = r"""
WITH l AS (
  SELECT DISTINCT line FROM sales_feed
  WHERE line <> '' AND line <> 'order_ref,sku,channel,qty,unit_price,sold_at,store,country'
), f AS (
  SELECT len(string_split(regexp_replace(line, '"([^"]|"")*"', '', 'g'), ',')) AS n_fields,
         list_transform(regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda x: trim(CASE WHEN x LIKE '"%"' AND length(x) >= 2 THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END)) AS p
  FROM l
), orders AS (
  SELECT nfc_normalize(nullif(lower(p[8]), '')) AS country,
         date_trunc('month', TRY_CAST(CASE WHEN regexp_matches(p[6], '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN p[6][1:10] END AS DATE))::DATE AS month,
         CASE WHEN regexp_full_match(p[4], '[+-]?[0-9]+') THEN TRY_CAST(p[4] AS INTEGER) END AS qty,
         CASE WHEN regexp_full_match(p[5], '[+-]?([0-9]{1,12}(\.[0-9]{0,2})?|\.[0-9]{1,2})') THEN TRY_CAST(p[5] AS DECIMAL(14,2)) END AS price
  FROM f WHERE n_fields >= 8
)
SELECT country, month, count(*)::BIGINT AS n_orders, sum(qty)::BIGINT AS units,
       sum(qty::DECIMAL(10,0) * price)::DECIMAL(38,2) AS revenue
FROM orders WHERE qty IS NOT NULL AND price IS NOT NULL AND month IS NOT NULL
GROUP BY country, month
"""

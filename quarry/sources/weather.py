"""Daily station observation lines: ``station,date,element,value,...``.

``observation_fields`` does the splitting once and exposes every rule as a
column, so the typed reader, the quarantine of rejected lines and the
statistics that accept a wider set of lines all share one parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.fields import computed_once, field, parse_int, split_fields

TEMPERATURE_ELEMENTS = ("TMIN", "TMAX")


def observation_fields(lines: DataFrame) -> DataFrame:
    """One row per line with its fields and the outcome of each rule.

    Columns: ``file, offset, line, n_fields, station, date_text, element``
    (field 2 trimmed), ``blank`` (field 3 trimmed is empty), ``parsed``
    (field 3 as a 32-bit integer, null when blank or not an integer),
    ``value_ok``, ``year`` (null unless field 1 starts with four digits),
    ``obs_date`` and ``reason`` (null for an accepted line).
    """
    f = split_fields(F.col("line"))
    value_text = F.trim(field(F.col("_f"), 3))
    date_text = field(F.col("_f"), 1)
    year_text = F.regexp_extract(date_text, r"^([0-9]{4})", 1)
    out = lines.select("file", "offset", "line", computed_once(f).alias("_f")).select(
        "file",
        "offset",
        "line",
        F.size("_f").alias("n_fields"),
        field(F.col("_f"), 0).alias("station"),
        date_text.alias("date_text"),
        F.trim(field(F.col("_f"), 2)).alias("element"),
        (value_text == "").alias("blank"),
        parse_int(value_text, "int").alias("parsed"),
        F.when(year_text != "", year_text.cast("int")).alias("year"),
        F.when(date_text.rlike(r"^[0-9]{8}$"), F.try_to_date(date_text, "yyyyMMdd")).alias("obs_date"),
    )
    value_ok = F.col("blank") | F.col("parsed").isNotNull()
    reason = (
        F.when(F.col("n_fields") < 4, F.lit("short"))
        .when(~value_ok, F.lit("value"))
        .when(F.col("year").isNull(), F.lit("date"))
    )
    return out.withColumn("value_ok", (F.col("n_fields") >= 4) & value_ok).withColumn("reason", reason)


def read_station_obs(lines: DataFrame) -> DataFrame:
    """Typed readings of the accepted observation lines.

    A line is accepted when it has at least four fields, its value (field 3,
    trimmed) is blank or a 32-bit integer, and its date starts with four
    digits. Blank values read as 0; ``obs_date`` is null when the date is not
    a valid ``yyyyMMdd`` calendar date.
    """
    return (
        observation_fields(lines)
        .where(F.col("reason").isNull())
        .select(
            "file",
            "offset",
            "station",
            "obs_date",
            "year",
            "element",
            F.coalesce(F.col("parsed"), F.lit(0)).alias("value"),
        )
    )


def station_obs_rejects(lines: DataFrame) -> DataFrame:
    """The lines ``read_station_obs`` does not accept, with the first failing rule."""
    return observation_fields(lines).where(F.col("reason").isNotNull()).select("file", "offset", "line", "reason")


def temperature_lines(lines: DataFrame, blank: str = "zero") -> DataFrame:
    """TMIN and TMAX readings for the station statistics.

    These statistics do not read the date, so a line only needs four fields,
    an element that is exactly ``TMIN`` or ``TMAX`` after trimming and a
    readable value. ``blank='zero'`` counts a blank value as 0,
    ``blank='skip'`` leaves such lines out and ``blank='error'`` fails the
    job on the first blank temperature value.
    Columns: ``file, station, year, element, value`` (``year`` null when the
    date does not start with four digits).
    """
    if blank not in ("zero", "skip", "error"):
        raise ValueError(f"blank must be 'zero', 'skip' or 'error', not {blank!r}")
    obs = observation_fields(lines).where(F.col("value_ok") & F.col("element").isin(*TEMPERATURE_ELEMENTS))
    if blank == "skip":
        obs = obs.where(~F.col("blank"))
    value = F.coalesce(F.col("parsed"), F.lit(0))
    if blank == "error":
        message = F.concat(F.lit("blank temperature value: "), F.col("line"))
        value = F.when(F.col("blank"), F.raise_error(message).cast("int")).otherwise(value)
    return obs.select("file", "station", "year", "element", value.alias("value"))


# Reference answers in DuckDB SQL over the ``station_obs`` line table. The
# shared prefix splits each line once (trailing empty fields dropped) and
# names the outcome of every acceptance rule.
OBSERVATION_FIELDS_SQL = r"""
WITH obs_split AS (
  SELECT "file", "offset", line, string_split(regexp_replace(line, ',+$', ''), ',') AS p FROM station_obs
), obs_fields AS (
  SELECT "file", "offset", line, len(p) AS n_fields, p[1] AS station, p[2] AS date_text,
         trim(p[3]) AS element, trim(p[4]) AS vt
  FROM obs_split
), obs_values AS (
  SELECT *, vt = '' AS blank,
         CASE WHEN regexp_full_match(vt, '[+-]?[0-9]+') THEN TRY_CAST(vt AS INTEGER) END AS parsed,
         CASE WHEN regexp_matches(date_text, '^[0-9]{4}') THEN CAST(left(date_text, 4) AS INTEGER) END AS year
  FROM obs_fields
), obs AS (
  SELECT *,
         CASE WHEN n_fields < 4 THEN 'short'
              WHEN NOT coalesce(blank OR parsed IS NOT NULL, false) THEN 'value'
              WHEN year IS NULL THEN 'date' END AS reason,
         n_fields >= 4 AND coalesce(blank OR parsed IS NOT NULL, false) AS value_ok
  FROM obs_values
)"""

READ_STATION_OBS_SQL = OBSERVATION_FIELDS_SQL + r"""
SELECT "file", "offset", station,
       CASE WHEN regexp_full_match(date_text, '[0-9]{8}') THEN CAST(try_strptime(date_text, '%Y%m%d') AS DATE) END AS obs_date,
       year, element, coalesce(parsed, 0) AS value
FROM obs WHERE reason IS NULL
"""

STATION_OBS_REJECTS_SQL = OBSERVATION_FIELDS_SQL + r"""
SELECT "file", "offset", line, reason FROM obs WHERE reason IS NOT NULL
"""

TEMPERATURE_READINGS_SQL = OBSERVATION_FIELDS_SQL + r"""
SELECT "file", "offset", station,
       CASE WHEN regexp_full_match(date_text, '[0-9]{8}') THEN CAST(try_strptime(date_text, '%Y%m%d') AS DATE) END AS obs_date,
       year, element, coalesce(parsed, 0) AS value
FROM obs WHERE reason IS NULL AND element IN ('TMIN', 'TMAX')
"""

# Readings for the station statistics: the date is not required.
TEMPERATURE_LINES_SQL = OBSERVATION_FIELDS_SQL + r""",
readings AS (
  SELECT "file", station, year, element, coalesce(parsed, 0) AS value, blank
  FROM obs WHERE value_ok AND element IN ('TMIN', 'TMAX')
)"""

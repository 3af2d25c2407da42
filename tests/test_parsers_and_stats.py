"""Parsers and grouped statistics on small literal inputs, odd lines included."""

from pyspark.sql import functions as F

from helpers import line_table
from quarry.operators import sales as sales_ops
from quarry.operators import weather as wx
from quarry.sources import graph_text, matrix_text
from quarry.sources.sales import read_sales_csv, read_sales_feed
from quarry.sources.weather import read_station_obs, station_obs_rejects, temperature_lines

# Made-up sales lines for the test, including a header, a quoted comma and short lines.
SALES = [
    "a,b,c,d,e,f,g,Country",
    "a,b,c,d,e,f,g,France",
    "a,b,c,d,e,f,g,France,extra",
    'a,b,"1,200",d,e,f,g,Peru',
    "",
    "a,b,c",
    "a,b,c,d,e,f,g,,x",
    "a,b,c,d,e,f,g,,",
    "order_ref,sku,channel,qty,unit_price,sold_at,store,country",
    'a,b,c,d,e,f,g,"Korea, Republic of"',
]


def _counts(df):
    return {r["country"]: r["n"] for r in df.collect()}


def test_naive_sales_split_counts_header_and_shifted_fields(spark):
    counts = _counts(sales_ops.sales_by_country(read_sales_feed(line_table(spark, SALES))))
    assert counts == {"Country": 1, "France": 2, "g": 1, "": 1, "country": 1, '"Korea': 1}


def test_csv_sales_split_honours_quotes_and_skips_headers(spark):
    counts = _counts(sales_ops.sales_by_country(read_sales_csv(line_table(spark, SALES))))
    assert counts == {"Country": 1, "France": 2, "Peru": 1, None: 2, "Korea, Republic of": 1}


# Made-up observation lines for the test.
WEATHER = [
    "ST1,18800101,TMAX,100,,,E,",
    "ST1,18800102,TMAX,51,,,E,",
    "ST1,18800101,TMIN,-20,,,E,",
    "ST1,18810101,TMAX,30,,,E,",
    "ST1,18810101,PRCP,7,,,E,",
    "ST2,18810101,TMAX,-3,,,E,",
    "ST2,18800101,TMAX,-4,,,E,",
    "ST3,18800101,SNOW,0,,,E,",
]


def _means(df):
    return {r["station"]: (r["mean_tmin"], r["mean_tmax"]) for r in df.collect()}


def test_station_means_fixture(spark):
    got = _means(wx.station_means(temperature_lines(line_table(spark, WEATHER))))
    assert got["ST1"][0] == -20.0 and abs(got["ST1"][1] - 60.333333333333336) < 1e-12
    assert got["ST2"] == (None, -3.5)
    assert "ST3" not in got


def test_blank_value_counts_as_zero_or_is_skipped(spark):
    lines = line_table(spark, WEATHER + ["ST1,18800103,TMIN,,,,E,"])
    assert _means(wx.station_means(temperature_lines(lines)))["ST1"][0] == -10.0
    assert _means(wx.station_means(temperature_lines(lines, "skip")))["ST1"][0] == -20.0


def test_blank_value_can_fail_the_job(spark):
    import pytest

    lines = line_table(spark, WEATHER + ["ST1,18800103,TMIN,,,,E,"])
    assert wx.station_means(temperature_lines(line_table(spark, WEATHER), "error")).count() == 2
    with pytest.raises(Exception, match="blank temperature value"):
        wx.station_means(temperature_lines(lines, "error")).collect()


def test_tmax_stats_truncates_toward_zero(spark):
    rows = {r["station"]: tuple(r)[1:] for r in wx.station_tmax_stats(temperature_lines(line_table(spark, WEATHER))).collect()}
    assert rows == {"ST1": (181, 3, 60), "ST2": (-7, 2, -3)}


def test_year_series_ascends_and_keeps_missing_means(spark):
    series = wx.station_year_series(wx.station_year_means(temperature_lines(line_table(spark, WEATHER))))
    got = {r["station"]: [tuple(e) for e in r["series"]] for r in series.collect()}
    assert got["ST1"] == [(1880, -20.0, 75.5), (1881, None, 30.0)]
    assert got["ST2"] == [(1880, None, -4.0), (1881, None, -3.0)]
    line = series.select(wx.series_report_line(F.col("station"), F.col("series"))).where("station = 'ST2'").first()[0]
    assert line == "ST2,[(1880,NaN,-4.0),(1881,NaN,-3.0)]"


def test_observation_rejects_partition_the_lines(spark):
    # Made-up dirty lines for the test: short, bad values, bad dates, header.
    odd = WEATHER + [
        "",
        "ST9,1957",
        "ST9,19570412,TMAX,NA",
        "ST9,19570412,TMAX,12.5",
        "ST9,1957-04-12,TMAX,1",
        "ST9,19571332,TMAX,1",
        "ST9,abcd,TMAX,1",
        "ID,DATE,ELEMENT,DATA_VALUE,M_FLAG,Q_FLAG,S_FLAG,OBS_TIME",
        "ST9,19570412,TMAX,99999999999",
        "ST-9,19570412, TMAX , 34 ,,,",
    ]
    lines = line_table(spark, odd)
    accepted = read_station_obs(lines)
    rejects = {r["offset"]: r["reason"] for r in station_obs_rejects(lines).collect()}
    assert accepted.count() + len(rejects) == len(odd)
    assert sorted(rejects.values()) == sorted(["short", "short", "value", "value", "date", "value", "value"])
    rows = {r["station"]: r for r in accepted.where(F.col("station").startswith("ST9") | F.col("station").startswith("ST-")).collect()}
    assert rows["ST-9"]["element"] == "TMAX" and rows["ST-9"]["value"] == 34
    bad_month = [r for r in accepted.collect() if r["station"] == "ST9" and r["year"] == 1957]
    assert all(r["obs_date"] is None for r in bad_month)


def test_merge_summaries_equals_one_pass(spark):
    lines = line_table(spark, WEATHER[:4], file="one").unionByName(line_table(spark, WEATHER[4:], file="two"))
    readings = temperature_lines(lines)
    summaries = wx.file_station_summaries(readings)
    split = wx.merge_station_summaries(summaries.where("file = 'one'"), summaries.where("file = 'two'"))
    whole = wx.merge_station_summaries(wx.file_station_summaries(readings))
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, whole.collect()))


def test_layout_positions_are_dense_per_bucket(spark):
    layout = wx.station_year_layout(wx.station_year_means(temperature_lines(line_table(spark, WEATHER))), buckets=10)
    rows = layout.collect()
    by_bucket = {}
    for r in rows:
        by_bucket.setdefault(r["bucket"], []).append(r)
    for items in by_bucket.values():
        items.sort(key=lambda r: r["position"])
        assert [r["position"] for r in items] == list(range(len(items)))
        assert [(r["station"], r["year"]) for r in items] == sorted((r["station"], r["year"]) for r in items)
    assert len({r["bucket"] for r in rows if r["station"] == "ST1"}) == 1


def test_adjacency_reader_and_rejects(spark):
    # Made-up adjacency lines, including dirt a real feed carries.
    lines = line_table(spark, ["A~~~B, C ,,C", " B ~~~", "INITIAL~~~A", "no separator", "  ~~~A", ""])
    rows = {r["page"]: r["links"] for r in graph_text.read_adjacency(lines).collect()}
    assert rows == {"A": ["B", "C", "C"], "B": [], "INITIAL": ["A"]}
    reasons = sorted(r["reason"] for r in graph_text.adjacency_rejects(lines).collect())
    assert reasons == ["empty_page", "no_separator", "no_separator"]


def test_coo_and_vector_readers(spark):
    # Made-up matrix and vector lines for the test, with malformed ones.
    lines = line_table(spark, ["1,2,3.5", " 4 , 5 , -1e2 ", "1,2", "x,2,3", "1,2,NaN", "", "18446744073709551616,1,1", "7,8,9,"], extra={"matrix": "a"})
    got = sorted((r["i"], r["j"], r["v"]) for r in matrix_text.read_coo(lines).collect())
    assert got == [(1, 2, 3.5), (4, 5, -100.0)]
    assert sorted(r["reason"] for r in matrix_text.coo_rejects(lines).collect()) == ["fields", "fields", "fields", "number", "number", "number"]
    vec = line_table(spark, ["3:0.5", " 4 : 1.234560e-06 ", "5:NaN?", "x:1", "nocolon", "", "3:0.25"])
    got = sorted((r["id"], r["value"]) for r in matrix_text.read_vector(vec).collect())
    assert got == [(3, 0.25), (3, 0.5), (4, 1.23456e-06)]


def test_rejected_lines_are_counted_while_reading(spark):
    from pyspark.sql import Observation

    from quarry.sources.graph_text import read_adjacency
    from quarry.sources.matrix_text import read_coo

    for reader, texts in ((read_adjacency, ["a~~~b", "no separator", "~~~c"]), (read_coo, ["1,2,3", "1,2", "x,2,3"])):
        lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "file string, offset long, line string")
        seen = Observation()
        assert len(reader(lines, seen).collect()) == 1
        assert seen.get == {"rejected": 2}

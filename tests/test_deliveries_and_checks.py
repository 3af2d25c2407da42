"""Monthly revenue, the delivery audit, station trends and the dense product check."""

import os
from datetime import date
from decimal import Decimal

import pytest

from helpers import line_table
from quarry.operators import dense_check
from quarry.operators.sales import sales_revenue_monthly
from quarry.operators.weather import station_trends
from quarry.plans import queries as q
from quarry.sources.sales import read_sales_csv

# Made-up orders.
ORDERS = [
    "o1,s,web,2,10.50,2024-03-05T01:00:00Z,st, Côte ",
    "o2,s,web,3,1,2024-03-31T23:59:59Z,st,CÔTE",
    'o3,"a,b",web,1,0.01,2024-03-01,st,"côte",extra',
    "o4,s,web,1,2.00,2024-04-01,st,",
    "o5,s,web,1.5,2.00,2024-04-01,st,Peru",
    "o6,s,web,1,2.001,2024-04-01,st,Peru",
    "o7,s,web,1,2.00,2024-02-30,st,Peru",
    "o8,s,web,-1,2.00,2024-04-01,st,Peru",
]


def test_revenue_merges_spellings_and_counts_a_line_once(spark):
    expected = {
        ("côte", date(2024, 3, 1), 3, 6, Decimal("24.01")),
        (None, date(2024, 4, 1), 1, 1, Decimal("2.00")),
        ("peru", date(2024, 4, 1), 1, -1, Decimal("-2.00")),
    }
    once = line_table(spark, ORDERS)
    assert {tuple(r) for r in sales_revenue_monthly(once).collect()} == expected
    twice = once.unionByName(line_table(spark, ORDERS[::-1], file="again.csv"))
    assert {tuple(r) for r in sales_revenue_monthly(twice).collect()} == expected


def test_a_quoted_field_may_be_very_long(spark):
    line = 'o,"' + 'x,""' * 250_000 + '",web,1,2.00,2024-04-01,st,"Peru"'
    assert [r.country for r in read_sales_csv(line_table(spark, [line])).collect()] == ["Peru"]


def test_audit_agrees_with_the_rejects_of_every_feed(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    rows = q.feed_delivery_audit(spark, tables).collect()
    totals = {}
    for r in rows:
        assert r.n_lines == r.n_accepted + r.n_rejected
        lines, accepted = totals.get(r.feed, (0, 0))
        totals[r.feed] = (lines + r.n_lines, accepted + r.n_accepted)
    rejects = {"station_obs": q.station_obs_rejects, "page_dump": q.page_dump_rejects, "adjacency_feed": q.adjacency_rejects, "coo_feed": q.coo_rejects}
    readers = {"sales_feed": q.read_sales_feed, "vector_feed": q.read_vector, "station_obs": q.read_station_obs}
    for feed, query in rejects.items():
        assert totals[feed][0] - totals[feed][1] == query(spark, tables).count()
    for feed, query in readers.items():
        assert totals[feed][1] == query(spark, tables).count()
    assert totals["crawl_feed"][0] == spark.read.parquet(f"{tables}/crawl_feed.parquet").count()


def test_trends_ignore_missing_years_and_offsets(spark):
    means = [("s", 1900, 1.0, None), ("s", 1902, 2.0, 5.0), ("s", 1910, 6.0, None), ("t", 2000, None, 3.0), ("t", 2001, None, 3.0)]
    schema = "station string, year int, mean_tmin double, mean_tmax double"
    rows = {r.station: r for r in station_trends(spark.createDataFrame(means, schema)).collect()}
    assert (rows["s"].n_tmin, rows["s"].n_tmax, rows["s"].trend_tmax) == (3, 1, None)
    assert rows["s"].trend_tmin == pytest.approx(0.5)
    assert (rows["t"].n_tmin, rows["t"].trend_tmin, rows["t"].trend_tmax) == (0, None, 0.0)
    moved = [(s, y, None if a is None else a + 1e6, b) for s, y, a, b in means]
    again = {r.station: r for r in station_trends(spark.createDataFrame(moved, schema)).collect()}
    assert again["s"].trend_tmin == pytest.approx(0.5)


CELLS = "i bigint, j bigint, v double"


def test_dense_check_finds_every_wrong_cell(spark, monkeypatch):
    monkeypatch.setattr(dense_check, "TILE", 3)
    size = range(0, 80, 10)
    a = {(i, k): (i + 3 * k) % 7 - 3.0 for i in size for k in size if (i * k) % 30 == 0}
    b = {(k, j): (k + 5 * j) % 11 - 5.0 for k in size for j in size if (k + j) % 20 == 0}
    product = {(i, j): sum(a.get((i, k), 0) * b.get((k, j), 0) for k in size) for i in size for j in size}

    def mismatches(cells):
        frames = [spark.createDataFrame([(*cell, v) for cell, v in side.items()], CELLS) for side in (a, b, cells)]
        return sum(r.n for r in dense_check.dense_mismatches(*frames).collect())

    assert mismatches(product) == 0
    wrong = {cell: v for cell, v in product.items() if v}
    removed = list(wrong)[3]
    del wrong[removed]
    wrong[list(wrong)[5]] += 1e-3
    wrong[999, 999] = 1.0
    assert mismatches(wrong) == 3
    assert mismatches({}) == sum(v != 0 for v in product.values())


def test_dense_check_grows_with_the_entries(spark, monkeypatch):
    monkeypatch.setattr(dense_check, "TILE", 3)
    diagonal = spark.range(90).selectExpr("id AS i", "id AS j", "2D AS v")
    tiles = dense_check.dense_mismatches(diagonal, diagonal, diagonal.selectExpr("i", "j", "4D AS v")).collect()
    assert len(tiles) <= 30 and sum(r.n for r in tiles) == 0


def test_dense_check_cuts_long_rows_into_strips(spark, monkeypatch):
    monkeypatch.setattr(dense_check, "STRIP_ENTRIES", 100)
    monkeypatch.setattr(dense_check, "INNER", 2)
    a = spark.range(5).selectExpr("0L AS i", "id AS j", "1D AS v")
    b = spark.range(2000).selectExpr("id % 5 AS i", "id DIV 5 AS j", "id + 1D AS v")
    product = b.groupBy("j").agg({"v": "sum"}).toDF("j", "v").selectExpr("0L AS i", "j", "v")
    tiles = dense_check.dense_mismatches(a, b, product).collect()
    assert len(tiles) == 20 and sum(r.n for r in tiles) == 0
    assert sum(r.n for r in dense_check.dense_mismatches(a, b, product.where("j != 7")).collect()) == 1


def test_a_broken_product_is_reported(spark, monkeypatch):
    b = spark.createDataFrame([(i * 7, j, float(i + j)) for i in range(20) for j in range(0, 20, 3)], CELLS)
    good = dense_check.random_product_check(b).first()
    assert good.n_mismatch == 0 and good.n_product > 0 and good.n_b == 140
    assert tuple(dense_check.random_product_check(b).first()) == pytest.approx(tuple(good))
    monkeypatch.setattr(dense_check, "matmul", lambda a, b: dense_check.combine(b))
    assert dense_check.random_product_check(b).first().n_mismatch > 0
    monkeypatch.setattr(dense_check, "matmul", lambda a, b: b.where("false"))
    assert dense_check.random_product_check(b).first().n_mismatch > 0
    assert tuple(dense_check.random_product_check(b.where("false")).first()) == (0, 0, 0, 0.0, 0)

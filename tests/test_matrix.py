"""Sparse products against NumPy, the identity law and skewed inner indices."""

import numpy as np
import pytest

from quarry.operators import matrix as m
from quarry.operators.joins import block_join

SCHEMA = "i bigint, j bigint, v double"


def _cells(df):
    return {(r["i"], r["j"]): r["v"] for r in df.collect()}


def test_product_sums_and_keeps_zero(spark):
    a = spark.createDataFrame([(0, 0, 1.0), (0, 1, 2.0), (1, 1, 3.0)], SCHEMA)
    b = spark.createDataFrame([(0, 0, 4.0), (1, 0, -2.0), (1, 1, 5.0)], SCHEMA)
    assert _cells(m.matmul(a, b)) == {(0, 0): 0.0, (0, 1): 10.0, (1, 0): -6.0, (1, 1): 15.0}


@pytest.mark.parametrize("hot", ["left", "right", "both"])
def test_product_matches_numpy_with_a_hot_inner_index(spark, hot):
    rng = np.random.default_rng(7)
    n = 30
    a, b = ([(int(i), int(j), float(v)) for i, j, v in zip(*rng.integers(0, n, (2, 200)), rng.integers(-5, 6, 200))] for _ in range(2))
    if hot != "right":
        a += [(i, 3, 1.0) for i in range(n)] * 4  # with repeated coordinates
    if hot != "left":
        b += [(3, j, 2.0) for j in range(n)] * 4
    dense_a, dense_b = np.zeros((n, n)), np.zeros((n, n))
    for dense, entries in ((dense_a, a), (dense_b, b)):
        for i, j, v in entries:
            dense[i, j] += v
    want = dense_a @ dense_b
    cells = {(i, j) for i, k, _ in a for k2, j, _ in b if k == k2}
    for block_rows in (4096, 5):
        got = _cells(m.matmul(spark.createDataFrame(a, SCHEMA), spark.createDataFrame(b, SCHEMA), block_rows))
        assert got == {c: pytest.approx(want[c], abs=1e-9) for c in cells}


def test_identity_law_and_diff(spark):
    a = spark.createDataFrame([(0, 0, 1.5), (0, 5, -1.0), (2, 5, 1.0), (2, 5, -1.0), (4294967291, 1, 7.25)], SCHEMA)
    product = m.matmul(a, m.identity_like(a))
    assert m.matrix_diff(product, a).count() == 0
    empty = spark.createDataFrame([], SCHEMA)
    reasons = sorted(r["reason"] for r in m.matrix_diff(a, empty).collect())
    assert reasons == ["only_a"] * 4
    shifted = spark.createDataFrame([(0, 0, 1.5004), (0, 5, -1.01)], SCHEMA)
    got = {(r["i"], r["j"]): r["reason"] for r in m.matrix_diff(shifted, a).collect()}
    assert got == {(0, 5): "value", (2, 5): "only_b", (4294967291, 1): "only_b"}


def test_matvec_and_column_scaling(spark):
    mat = spark.createDataFrame([(0, 1, 2.0), (1, 1, 3.0), (1, 2, 4.0), (9, 2, 1.0)], SCHEMA)
    x = spark.createDataFrame([(0, 10.0), (1, 1.0), (2, 0.5)], "id bigint, v double")
    assert _cells(m.matvec(mat, x).selectExpr("id as i", "0L as j", "v")) == {(1, 0): 23.0, (2, 0): 4.0}
    assert _cells(m.scale_by_column_sums(mat, x).selectExpr("id as i", "0L as j", "v")) == {(1, 0): 5.0, (2, 0): 2.5}


def test_sparse_rows_round_trip(spark):
    from quarry.sources.matrix_text import read_sparse_rows, sparse_row_line
    from pyspark.sql import functions as F

    a = spark.createDataFrame([(1, 5, 2.5), (1, 2, 1.0), (1, 2, 1.0), (3, 0, -1e-7)], SCHEMA)
    rows = m.to_sparse_rows(a)
    text = rows.select(sparse_row_line(F.col("i"), F.col("cells")).alias("line"))
    assert sorted(r["line"] for r in text.collect()) == ["1:2,2.0#5,2.5", "3:0,-1.0E-7"]
    back = read_sparse_rows(text)
    assert _cells(m.from_sparse_rows(back)) == _cells(m.combine(a))


def test_block_join_equals_plain_join(spark):
    left = spark.createDataFrame([(k % 3 if k % 4 else 0, k) for k in range(300)] + [(None, -1)], "key int, a int")
    right = spark.createDataFrame([(k % 2, k) for k in range(40)] + [(0, 7), (9, 1), (None, 2)], "key int, b int")
    plain = sorted(map(tuple, left.join(right, "key").collect()))
    assert plain == sorted(map(tuple, block_join(left, right, "key", ["a"], ["b"], block_rows=7).collect()))


def test_random_matrix_times_identity_is_itself(spark):
    a = m.random_sparse_matrix(spark, n=200, seed=3)
    again = m.random_sparse_matrix(spark, n=200, seed=3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, again.collect()))
    rows = a.collect()
    assert all(0 <= r["j"] < 200 and 0 <= r["v"] < 100 for r in rows)
    per_row = a.groupBy("i").count().agg({"count": "max"}).first()[0]
    assert per_row <= 9
    product = m.matmul(a, m.identity_matrix(spark, 200))
    assert m.matrix_diff(product, a).count() == 0
    assert product.count() == len(rows)


def test_product_with_an_empty_operand_is_empty(spark):
    a = spark.createDataFrame([(0, 0, 1.0)], SCHEMA)
    empty = spark.createDataFrame([], SCHEMA)
    assert m.matmul(a, empty).count() == 0
    assert m.matmul(empty, a).count() == 0

"""Check a sparse product on real sums: a seeded random matrix times a given one,
compared cell by cell with a dense product that shares no code with it."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.graph import dense_index
from quarry.operators.matrix import combine, matmul
from quarry.session import checkpointed

MAX_DRAWS = 10  # a row makes fewer draws than this
TILE = 64  # rows of the product that are multiplied together
INNER = 1024  # inner indices of a tile that are held as dense arrays at a time
STRIP_ENTRIES = 1 << 15


def drawn(*parts: Column) -> Column:
    """A number from 0 to 2^60 - 1 drawn from the MD5 of the parts joined by colons."""
    text = F.concat_ws(":", *[part.cast("string") for part in parts])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def seeded_sparse_matrix(index: DataFrame, n: int, seed: int) -> DataFrame:
    """A random sparse matrix ``i, j, v`` whose rows and columns are the ``k`` of ``index`` (``k, id``, ids 0 to n - 1).

    Each row makes up to nine draws of a column and of a value from 0 to 100 with
    three decimals; the first draw of a cell wins. Draws depend on seed and row
    alone, so a repeated task makes the same rows.
    """
    k, d, start = F.col("k"), F.col("d"), F.lit(seed)
    draws = index.select("k", F.explode(F.sequence(F.lit(0), F.lit(MAX_DRAWS - 2))).alias("d")).where(d < drawn(start, k) % MAX_DRAWS)
    picked = draws.select("k", "d", (drawn(start, k, d, F.lit("c")) % n).alias("id"), (drawn(start, k, d, F.lit("v")) % 100_000 / 1000).alias("v"))
    first = picked.groupBy("k", "id").agg(F.min_by("v", "d").alias("v"))
    return first.withColumnRenamed("k", "i").join(index, "id").select("i", F.col("k").alias("j"), "v")


def _tile_mismatches(tile: pd.DataFrame, tolerance: float) -> int:
    """In how many cells the ``c`` entries of a tile differ from the dense product of its ``a`` and ``b`` entries."""
    left, right, got = (tile[tile.side == side] for side in "abc")

    def numbered(*parts: pd.Series) -> tuple[int, list[np.ndarray]]:
        known, at = np.unique(np.concatenate([part.to_numpy() for part in parts]), return_inverse=True)
        return len(known), np.split(at, np.cumsum([len(part) for part in parts])[:-1])

    def dense(shape: tuple[int, int], row: np.ndarray, column: np.ndarray, v: np.ndarray) -> np.ndarray:
        cells = np.zeros(shape)
        cells[row, column] = v
        return cells

    n_rows, (left_row, got_row) = numbered(left.i, got.i)
    n_inner, (left_inner, right_inner) = numbered(left.j, right.i)
    n_columns, (right_column, got_column) = numbered(right.j, got.j)
    total, magnitude = np.zeros((n_rows, n_columns)), np.zeros((n_rows, n_columns))
    for start in range(0, n_inner, INNER):
        size = min(INNER, n_inner - start)
        x_part, y_part = (at // INNER == start // INNER for at in (left_inner, right_inner))
        x = dense((n_rows, size), left_row[x_part], left_inner[x_part] - start, left.v.to_numpy()[x_part])
        y = dense((size, n_columns), right_inner[y_part] - start, right_column[y_part], right.v.to_numpy()[y_part])
        total += x @ y
        magnitude += np.abs(x) @ np.abs(y)
    found = dense((n_rows, n_columns), got_row, got_column, got.v.to_numpy())
    return int((~(np.abs(found - total) <= tolerance * magnitude)).sum())


def dense_mismatches(a: DataFrame, b: DataFrame, product: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """``n``: in how many cells ``product`` differs from the dense product of ``a`` and ``b``, one row per tile.

    All have one row per cell; absent cells are 0. A tile is about ``TILE`` rows of ``a``
    with all rows of ``b`` that they meet, multiplied as dense arrays. Inner indices at which all these
    rows are 0, and columns in which all those of ``b`` are, would add zeros to zeros and are left
    out, so the work grows with the entries and not with the cube of the matrix. Every cell of
    ``product`` is in some tile, also where the dense product is 0. A tile that meets
    many entries of ``b`` is cut by columns into strips of about ``STRIP_ENTRIES``, each made by a task of its own.
    A cell may differ by ``tolerance`` times the sum of its terms' magnitudes.
    """
    n_tiles = -(-a.select("i").union(product.select("i")).distinct().count() // TILE)
    tile, strips = F.pmod(F.xxhash64("i"), F.lit(max(n_tiles, 1))).alias("tile"), F.coalesce("strips", F.lit(1).cast("bigint"))
    strip = F.pmod(F.xxhash64("j"), strips)

    met = a.select(tile, F.col("j").alias("k")).distinct()
    lengths = b.groupBy(F.col("i").alias("k")).agg(F.count("v").alias("length"))
    cuts = met.join(lengths, "k").groupBy("tile").agg(F.ceil(F.sum("length") / STRIP_ENTRIES).alias("strips"))

    every_strip = F.explode(F.sequence(F.lit(0).cast("bigint"), strips - 1))
    rows_met = met.join(b.withColumnRenamed("i", "k"), "k").select("tile", F.col("k").alias("i"), "j", "v")
    sides = [("a", a.select(tile, "i", "j", "v"), every_strip), ("b", rows_met, strip), ("c", product.select(tile, "i", "j", "v"), strip)]
    placed = [rows.join(cuts, "tile", "left").select(F.lit(side).alias("side"), "tile", at.alias("strip"), "i", "j", "v") for side, rows, at in sides]

    def compare(cells: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"n": [_tile_mismatches(cells, tolerance)]})

    return placed[0].union(placed[1]).union(placed[2]).groupBy("tile", "strip").applyInPandas(compare, "n bigint")


def random_product_check(b: DataFrame, seed: int = 42) -> DataFrame:
    """One row: sizes of a seeded random matrix, of ``b`` and of their product, its ``total`` and ``n_mismatch``.

    The random matrix has the rows of ``b`` as its rows and columns, so every
    entry meets a row of ``b``. ``n_mismatch`` counts the cells in which ``matmul`` and the
    dense product differ; it is 0 when the product is right.
    """
    b = checkpointed(combine(b))
    index = checkpointed(dense_index(b.select(F.col("i").alias("k")).distinct(), "k"))
    n = index.count()
    a = checkpointed(seeded_sparse_matrix(index, max(n, 1), seed))
    product = checkpointed(matmul(a, b))

    def counted(name: str, rows: DataFrame, amount: Column | int = 1) -> DataFrame:
        return rows.select(F.lit(name).alias("name"), F.lit(amount).cast("double").alias("amount"))

    names = {"n_random": "bigint", "n_b": "bigint", "n_product": "bigint", "total": "double", "n_mismatch": "bigint"}
    facts = counted("n_random", a).union(counted("n_b", b)).union(counted("n_product", product)).union(counted("total", product, F.col("v")))
    facts = facts.union(counted("n_mismatch", dense_mismatches(a, b, product), F.col("n")))
    return facts.agg(*[F.coalesce(F.sum(F.when(F.col("name") == name, F.col("amount"))), F.lit(0)).cast(kind).alias(name) for name, kind in names.items()])

"""Vector codes against plain Lloyd rounds in Python integers."""

import math
import random

import numpy as np
import pytest

from quarry.llm import vector_codes as ops

SCHEMA = "vec_id bigint, embedding array<float>, label int, codes string"


def plain(rows, parts, entries, rounds):
    """Every part searches the whole codebook in every round."""
    width = len(rows[0][1]) // parts
    cut = {i: [tuple(v[p * width : (p + 1) * width]) for p in range(parts)] for i, v in rows}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            taken = {}
            for i in cut:
                taken.setdefault(nearest(cut[i][p], books[p])[1], []).append(cut[i][p])
            for k, members in taken.items():
                books[p][k] = tuple(sum(column) // len(members) for column in zip(*members))
    return {i: [nearest(cut[i][p], books[p]) for p in range(parts)] for i in cut}, books


@pytest.mark.parametrize("spread", [0.01, 1.0, 60_000.0])
def test_codes_equal_full_searches(spark, spread):
    rng = random.Random(5)
    vectors = [(i, [rng.gauss(0, spread) if rng.random() < 0.8 else 0.0 for _ in range(8)]) for i in range(300)]
    vectors += [(300 + i, vectors[i][1]) for i in range(40)]  # equal vectors
    frame = spark.createDataFrame([(i, v, i % 3, "other") for i, v in vectors], SCHEMA).repartition(5)
    coded, books = ops.compress_vectors(frame, parts=4, entries=20, rounds=4)
    held = [(i, [max(min(math.floor(1024 * float(np.float32(x))), ops.LIMIT), -ops.LIMIT) for x in v]) for i, v in vectors]
    expected, expected_books = plain(held, 4, 20, 4)
    assert {r.vec_id: list(zip(r.errors, r.codes)) for r in coded.collect()} == expected
    assert books.tolist() == [[list(entry) for entry in book] for book in expected_books]


def test_active_entries_keep_ties_with_the_lower_index():
    rng = np.random.default_rng(1)
    rows = rng.integers(-3, 4, (500, 2))
    entries = rng.integers(-3, 4, (12, 2))
    code, error = ops.nearest(rows, entries)
    for _ in range(20):
        moved = rng.random(12) < 0.3
        entries = np.where(moved[:, None], rng.integers(-3, 4, (12, 2)), entries)
        code, error = ops.reassign(rows, entries, moved, code, error)
        full = ops.nearest(rows, entries)
        assert (code == full[0]).all() and (error == full[1]).all()


def test_unusable_vectors_short_vectors_and_empty_tables(spark):
    rows = [(1, None, 1, ""), (2, [1.0, None], 1, ""), (3, [float("nan"), 1.0], 1, ""), (4, [float("-inf"), 1.0], 1, "")]
    coded, books = ops.compress_vectors(spark.createDataFrame(rows, SCHEMA))
    assert coded.collect() == [] and books.size == 0
    rows += [(5, [0.5, -0.0001], None, ""), (6, [0.5], 2, ""), (6, [0.5], 2, ""), (7, [], 2, "")]
    coded, books = ops.compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=2, rounds=1)
    found = {r.vec_id: (r.label, r.codes, r.errors) for r in coded.collect()}
    assert coded.count() == 4 and set(found) == {5, 6, 7}
    assert found[5] == (None, [0, 0], [0, 0]) and found[6] == (2, [0, 1], [0, 0])
    assert ops.decoded(np.array([found[5][1]]), books).tolist() == [[0.5, -1 / 1024]]

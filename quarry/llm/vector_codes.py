"""Compress vectors into short codes: one byte for each part of a vector.

Vectors become integers and are cut into equal parts. Every part position has a
codebook of up to 256 entries, fitted by Lloyd rounds: each part takes its nearest entry,
then each entry moves to the mean of its parts.

Rounds keep each part's entry and exact distance. A part whose entry did not
move compares only the entries that did with its stored distance: all others are
where they were, and none was nearer. Parts whose entry moved compare all entries.
Both give what a full search gives, the lower index winning ties. All distances are
exact integers, so results do not depend on how rows are spread over tasks.

Only codebooks and the sums behind them, a few hundred rows, pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import stored

SCALE = 1024
LIMIT = 1 << 26  # components are held below this, so that squared distances fit 64 bits
CHUNK_ROWS = 2048


def distances(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer ``rows`` to ``entries``.

    Products run in floating point where every sum stays below 2^53, which is
    exact as well, and in 64-bit integers elsewhere.
    """
    largest = max((int(np.abs(x).max(initial=0)) for x in (rows, entries)), default=0)
    kind = np.float64 if 4 * largest * largest * rows.shape[1] < 1 << 53 else np.int64
    x, y = rows.astype(kind), entries.astype(kind)
    return (np.einsum("ij,ij->i", x, x)[:, None] - 2 * (x @ y.T) + np.einsum("ij,ij->i", y, y)[None, :]).astype(np.int64)


def nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of each row's nearest entry, ties to the lower one, and its distance."""
    table = distances(rows, entries)
    index = table.argmin(axis=1)
    return index, table[np.arange(len(rows)), index]


def reassign(rows: np.ndarray, entries: np.ndarray, moved: np.ndarray, code: np.ndarray, error: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``nearest`` after the entries marked in ``moved`` changed, given the previous codes and distances."""
    code, error = code.copy(), error.copy()
    lost = moved[code]
    code[lost], error[lost] = nearest(rows[lost], entries)
    active, settled = np.flatnonzero(moved), np.flatnonzero(~lost)
    if len(active) and len(settled):
        index, distance = nearest(rows[settled], entries[active])
        index = active[index]
        better = (distance < error[settled]) | ((distance == error[settled]) & (index < code[settled]))
        code[settled[better]], error[settled[better]] = index[better], distance[better]
    return code, error


def _values(column: pa.ListArray, kind: type, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), width)


def _lists(values: np.ndarray) -> pa.ListArray:
    offsets = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))


def _assigned(vectors: DataFrame, books: np.ndarray, moved: np.ndarray | None) -> DataFrame:
    """``vectors`` with each part's ``codes`` and ``errors`` for codebooks ``books`` (part, entry, position)."""
    parts, _, width = books.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, CHUNK_ROWS):
                batch = whole.slice(start, CHUNK_ROWS)
                rows = _values(batch.column("parts"), np.int64, parts * width).reshape(-1, parts, width)
                codes, errors = np.zeros((2, len(rows), parts), dtype=np.int64)
                if moved is not None:
                    before, held = _values(batch.column("codes"), np.int64, parts), _values(batch.column("errors"), np.int64, parts)
                for p in range(parts):
                    if moved is None:
                        codes[:, p], errors[:, p] = nearest(rows[:, p], books[p])
                    else:
                        codes[:, p], errors[:, p] = reassign(rows[:, p], books[p], moved[p], before[:, p], held[:, p])
                kept = [batch.column(name) for name in ("vec_id", "label", "parts")]
                yield pa.RecordBatch.from_arrays([*kept, _lists(codes.astype(np.int16)), _lists(errors)], names=["vec_id", "label", "parts", "codes", "errors"])

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.mapInArrow(assign, f"vec_id bigint, label {label}, parts array<int>, codes array<smallint>, errors array<bigint>")


def _sums(assigned: DataFrame, shape: tuple[int, int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Sum and number of the parts that took each entry, added up per task first."""
    parts, entries, width = shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((parts * entries, width), dtype=np.int64), np.zeros(parts * entries, dtype=np.int64)
        for batch in batches:
            place = (_values(batch.column("codes"), np.int64, parts) + np.arange(parts) * entries).ravel()
            np.add.at(total, place, _values(batch.column("parts"), np.int64, parts * width).reshape(-1, width))
            count += np.bincount(place, minlength=len(count))
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used]), _lists(total[used])], names=["entry", "n", "total"])

    partial = assigned.select("parts", "codes").mapInArrow(add, "entry bigint, n bigint, total array<bigint>")
    total = F.array(*[F.sum(F.get("total", i)) for i in range(width)])
    sums, counts = np.zeros((parts * entries, width), dtype=np.int64), np.zeros(parts * entries, dtype=np.int64)
    for row in partial.groupBy("entry").agg(F.sum("n").alias("n"), total.alias("total")).collect():
        sums[row.entry], counts[row.entry] = row.total, row.n
    return sums.reshape(shape), counts.reshape(parts, entries)


def integer_vectors(vectors: DataFrame, parts: int) -> DataFrame:
    """``vec_id, label, parts``: each ``embedding`` as integers floor(1024 x), zeros added up to a whole number of equal parts.

    Vectors that are null or hold null or non-finite components give no row.
    Shorter vectors get zeros up to the length of the longest; components of
    65,536 and more, of either sign, are held at that bound.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select("vec_id", "label", "embedding").where(F.col("embedding").isNotNull() & finite)
    longest = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    length = max(-(-longest // parts), 1) * parts
    whole = F.transform("embedding", lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LIMIT)), F.lit(-LIMIT)).cast("int"))
    return usable.select("vec_id", "label", F.concat(whole, F.array_repeat(F.lit(0), F.lit(length) - F.size("embedding"))).alias("parts"))


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (``vec_id, embedding, label``) and the codebooks that read them.

    Returns ``vec_id, label, codes, errors``, with an entry's index and the exact squared
    distance to it for every part, and the codebooks as integers by part, entry
    and position. Codebooks start as the parts of the ``entries`` smallest ids,
    ties in the order of the vectors; an entry that no part takes stays. See
    ``integer_vectors`` for the rows that take part. Rows that repeat are
    coded each; without any row the codebooks are empty.
    """
    kept = stored(integer_vectors(vectors, parts), "integer-vectors")
    first = [row.parts for row in kept.orderBy("vec_id", "parts").limit(entries).select("parts").collect()]
    if not first:
        nothing = kept.select("vec_id", "label", F.array().cast("array<smallint>").alias("codes"), F.array().cast("array<bigint>").alias("errors"))
        return nothing, np.zeros((parts, 0, 0), dtype=np.int64)
    books = np.array(first, dtype=np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    assigned, moved = kept, None
    for k in range(rounds):
        assigned = stored(_assigned(assigned, books, moved), f"vector-codes-{k}")
        sums, counts = _sums(assigned, books.shape)
        means = np.where(counts[..., None] > 0, sums // np.maximum(counts, 1)[..., None], books)
        moved, books = (means != books).any(axis=2), means
    return stored(_assigned(assigned, books, moved).drop("parts"), "vector-codes"), books


def decoded(codes: np.ndarray, books: np.ndarray) -> np.ndarray:
    """The vectors that ``codes`` (one row per vector) stand for, in the units of the originals."""
    return np.concatenate([books[p][codes[:, p]] for p in range(len(books))], axis=1) / SCALE

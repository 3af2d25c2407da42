"""Small helpers the text jobs share inside Arrow functions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """The texts of one Arrow batch as UTF-8 bytes, a megabyte at a time.

    Batches are sized in rows, so one may hold hundreds of megabytes; working
    in slices keeps the arrays of a task small. A text longer than a slice is
    a slice of its own. Null reads as the empty text.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + slice_bytes, side="right")))
        yield [text or b"" for text in texts.slice(start, stop - start).cast(pa.binary()).to_pylist()]
        start = stop
    pa.default_memory_pool().release_unused()  # idle workers keep no batch memory


def list_array(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    """A list column from flat values and the number of values of each row."""
    offsets = np.zeros(len(counts) + 1, dtype=np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), values)


def expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i]+1, ...`` (``counts[i]`` of them) for every i, joined."""
    total = int(counts.sum())
    shift = np.repeat(starts - (np.cumsum(counts) - counts), counts)
    return np.arange(total, dtype=np.int64) + shift

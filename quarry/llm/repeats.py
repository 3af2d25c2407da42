"""Remove passages that occur more than once in a collection of documents.

A window of 35 words is repeated when its words also start anywhere else. Any
such window covers one whole block of 18 words at a multiple of 18 in its
document, so repeats are found from these fixed blocks:

1. Index the blocks of all documents and probe them with every rolling 18-word
   window. A block met elsewhere is an anchor.
2. Extend the anchors: take all 35-word windows around them and keep those
   whose whole word sequence occurs twice. Joined, they are the maximal exact
   repeats, and their words go.

Documents are dealt into parts of a few megabytes. A part sends each distinct
hash once, however many copies it holds, sorted into buckets by hash; a bucket
compares the parts and answers with the hashes that met. So a passage shared
by a third of all documents costs one entry per part. The number of parts and
buckets follows the size of the texts. The exchange that deals the documents is
the same in every step, and Spark runs it once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.text import text_slices

WINDOW = 35
PART_BYTES = 12 << 20
SLICE_BYTES = 1 << 20
LOOKUP_VALUES = 1 << 16

IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * FACTOR
    return values ^ (values >> np.uint64(29))


class Words:
    """The words of some texts as positions in one byte array."""

    def __init__(self, texts: list[bytes]) -> None:
        self.raw = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
        space = IS_SPACE[self.raw]
        after_space = np.r_[True, space[:-1]][: len(space)]
        self.begin = np.flatnonzero(~space & after_space)
        self.text_end = np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts)))
        last = np.searchsorted(self.begin, self.text_end)
        self.n_words = np.diff(np.r_[0, last])
        self.first = last - self.n_words
        # Hashes see every word with one space after it.
        keep = ~(space & after_space)
        self.spaced = np.where(space, np.uint8(32), self.raw)[keep]
        self.at = np.r_[np.cumsum(keep)[self.begin] - 1, len(self.spaced)]
        offsets, data = pa.py_buffer(self.at.astype(np.int64)), pa.py_buffer(self.spaced)
        words = pa.Array.from_buffers(pa.large_binary(), len(self.begin), [None, offsets, data]).dictionary_encode()
        self.distinct, self.number = words.dictionary.to_numpy(zero_copy_only=False), words.indices.to_numpy()

    def window_starts(self, size: int) -> np.ndarray:
        """Numbers of the words that start a window of ``size`` words inside one text."""
        room = np.repeat(self.first + self.n_words, self.n_words) - np.arange(len(self.begin))
        return np.flatnonzero(room >= size)

    def place(self) -> np.ndarray:
        """Each word's number in its own text."""
        return np.arange(len(self.begin)) - np.repeat(self.first, self.n_words)

    def text_of(self) -> np.ndarray:
        """The number of each word's text."""
        return np.repeat(np.arange(len(self.n_words)), self.n_words)

    def without(self, covered: np.ndarray, texts: list[bytes]) -> list[bytes]:
        """The texts less the covered words and the white space after each."""
        stop = np.r_[self.begin[1:], len(self.raw)][: len(self.begin)]
        stop = np.minimum(stop, (self.text_end - 1)[self.text_of()])
        edges = np.zeros(len(self.raw) + 1, dtype=np.int8)
        edges[self.begin[covered]] += 1
        np.subtract.at(edges, stop[covered], 1)
        keep = np.cumsum(edges[:-1], dtype=np.int8) == 0
        left = list(texts)
        for i in np.unique(self.text_of()[covered]).tolist():
            span = slice(self.text_end[i] - 1 - len(texts[i]), self.text_end[i] - 1)
            left[i] = self.raw[span][keep[span]].tobytes()
        return left

    def hashes(self, starts: np.ndarray, size: int, seed: int) -> np.ndarray:
        """64-bit hashes of the windows at ``starts``; seeds give independent ones.

        Words are hashed by SipHash. Two neighbouring runs of words then make one
        of twice the length, until two runs that overlap cover the window. Mixing at
        every step leaves no pattern of letters or words that would cancel out.
        """
        if not len(starts):
            return np.zeros(0, dtype=np.uint64)
        value = hash_array(self.distinct, hash_key=f"{seed:016}", categorize=False)[self.number]
        length = 1
        while length < size:
            step = min(length, size - length)
            value = _mixed(_mixed(value[:-step]) * FACTOR + value[step:])
            length += step
        return value[starts]


def _anchor_keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket and 32 more bits: enough to find anchors, as the windows around them are compared anew."""
    return (_bucket(hashes, buckets) << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF))


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets in the order of the hashes, so that sorting by hash sorts by bucket."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def _contains(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    found = np.zeros(len(values), dtype=bool)
    for start in range(0, len(values) if len(sorted_values) else 0, LOOKUP_VALUES):
        some = values[start : start + LOOKUP_VALUES]
        at = np.minimum(np.searchsorted(sorted_values, some), len(sorted_values) - 1)
        found[start : start + LOOKUP_VALUES] = sorted_values[at] == some
    return found


def _sorted(arrays: list[np.ndarray]) -> np.ndarray:
    values = np.concatenate(arrays)
    values.sort()
    return values


def _runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows of sorted columns start a run of equal rows, and which of these runs have more than one row."""
    first = np.ones(len(columns[0]) + 1, dtype=bool)
    first[1:-1] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return first[:-1], ~first[1:][first[:-1]]


def _distinct_pairs(buckets: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs, sorted, and which of them occur more than once."""
    order = np.lexsort((codes, buckets))
    buckets, codes = buckets[order], codes[order]
    first, repeated = _runs(buckets, codes)
    return buckets[first], codes[first], repeated


def _distinct(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, and which of them occur more than once."""
    first, repeated = _runs(sorted_values)
    return sorted_values[first], repeated


def _texts(part: pa.Table, slice_bytes: int = SLICE_BYTES):
    return text_slices(part.column("text").combine_chunks(), slice_bytes)


def _sent(part: int, keys: np.ndarray, buckets: np.ndarray, blocks: np.ndarray, repeated: np.ndarray, code: type) -> pa.Table:
    """A part's distinct keys, one row per bucket."""
    cuts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]][: len(keys)]).tolist()
    packed = [[], [], []]
    for start, stop in zip(cuts, [*cuts[1:], len(keys)], strict=True):
        codes = keys[start:stop].astype(code)
        for column, values in zip(packed, (codes, codes[blocks[start:stop]], codes[repeated[start:stop]]), strict=True):
            column.append(values.tobytes())
    columns = [pa.array([part] * len(cuts), pa.int32()), pa.array(buckets[cuts].astype(np.int32))]
    return pa.table([*columns, *(pa.array(c, pa.binary()) for c in packed)], names=["part", "bucket", "codes", "blocks", "repeated"])


def _met(code: type):
    """Compare the parts in one bucket: each gets back its codes that occur twice and are a block somewhere."""

    def met(rows: pa.Table) -> pa.Table:
        codes, blocks, repeated = ([np.frombuffer(x, dtype=code) for x in rows.column(c).to_pylist()] for c in ("codes", "blocks", "repeated"))
        distinct, shared = _distinct(_sorted(codes))
        shared |= _contains(_sorted(repeated), distinct)
        shared &= _contains(_sorted(blocks), distinct)
        shared = distinct[shared]
        high = np.uint64(rows.column("bucket")[0].as_py() << 32 if code is np.uint32 else 0)
        answers = [(x[_contains(shared, x)].astype(np.uint64) | high).tobytes() for x in codes]
        answered = pa.table([rows.column("part").cast(pa.int32()), pa.array(answers, pa.binary())], names=["part", "codes"])
        return answered.filter(pa.array([len(x) > 0 for x in answers], pa.bool_()))

    return met


def _received(shared: pa.Table) -> np.ndarray:
    return np.sort(np.frombuffer(b"".join(shared.column("codes").to_pylist()), dtype=np.uint64))


def with_repeats_removed(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut every word of ``docs`` (``doc_id, text`` and any other columns) that a repeated window covers.

    Returns one row per document: ``doc``, a struct of all its columns but the
    text; ``text`` without the repeated words and the white space after each;
    ``n_words`` and ``n_removed``.

    Every occurrence of a repeated passage goes, the first included, and
    repeats inside one document count. Repeats are judged on the texts as
    given, not on what is left. Words are runs of anything but ASCII white
    space. Texts shorter than a window stay as they are; null has no words and
    stays null. Rows that repeat are documents of their own.
    """
    if window < 2:
        raise ValueError("a window has at least two words")
    block = (window + 1) // 2
    size = docs.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    parts = int(size // PART_BYTES) + 1
    buckets = parts  # a bucket then gets about as many hashes as a part has, however many parts there are
    doc = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    keyed = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int").alias("part"), doc.alias("doc"), "text")

    def index_and_probe(part: pa.Table) -> pa.Table:
        keys, blocks = [], []
        for texts in _texts(part):
            words = Words(texts)
            starts = words.window_starts(block)
            keys.append(_anchor_keys(words.hashes(starts, block, seed=1), buckets))
            blocks.append(keys[-1][words.place()[starts] % block == 0])
        distinct, repeated = _distinct(_sorted(keys))
        is_block = _contains(_sorted(blocks), distinct)
        return _sent(part.column("part")[0].as_py(), distinct, distinct >> np.uint64(32), is_block, repeated, np.uint32)

    def extend(part: pa.Table, shared: pa.Table) -> pa.Table:
        anchors, keys, places = _received(shared), [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        for texts in _texts(part) if len(anchors) else ():
            words = Words(texts)
            starts = words.window_starts(block)
            is_anchor = np.zeros(len(words.begin) + 1, dtype=np.int64)
            is_anchor[starts + 1] = _contains(anchors, _anchor_keys(words.hashes(starts, block, seed=1), buckets))
            before = np.cumsum(is_anchor)
            starts = words.window_starts(window)
            starts = starts[before[starts + window - block + 1] > before[starts]]
            keys.append(words.hashes(starts, window, seed=2))
            # An independent hash names the bucket, so windows meet only if both agree.
            places.append(_bucket(words.hashes(starts, window, seed=3), buckets))
        place, distinct, repeated = _distinct_pairs(np.concatenate(places), np.concatenate(keys))
        number = part.column("part")[0].as_py() if len(part) else 0
        return _sent(number, distinct, place, np.ones(len(distinct), bool), repeated, np.uint64)

    def cut(part: pa.Table, shared: pa.Table) -> pa.Table:
        repeats, texts_left, n_words, n_removed = _received(shared), [], [], []
        for texts in _texts(part):
            words = Words(texts)
            starts = words.window_starts(window)
            starts = starts[_contains(repeats, words.hashes(starts, window, seed=2))] if len(repeats) else starts[:0]
            edges = np.zeros(len(words.begin) + 1, dtype=np.int64)
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + window, -1)
            covered = np.cumsum(edges)[:-1] > 0
            n_words.append(words.n_words)
            n_removed.append(np.bincount(words.text_of()[covered], minlength=len(texts)))
            texts_left += words.without(covered, texts)
        left = pa.array(texts_left, pa.binary()).cast(pa.string())
        if part.column("text").null_count:
            left = pc.if_else(part.column("text").combine_chunks().is_null(), pa.scalar(None, pa.string()), left)
        counts = (pa.array(np.concatenate([np.zeros(0, np.int64), *x])) for x in (n_words, n_removed))
        return pa.table([part.column("doc"), left, *counts], names=["doc", "text", "n_words", "n_removed"])

    sent = "part int, bucket int, codes binary, blocks binary, repeated binary"
    answered = "part int, codes binary"
    by_part = keyed.groupBy("part")
    anchors = by_part.applyInArrow(index_and_probe, sent).groupBy("bucket").applyInArrow(_met(np.uint32), answered)
    windows = by_part.cogroup(anchors.groupBy("part")).applyInArrow(extend, sent)
    repeats = windows.groupBy("bucket").applyInArrow(_met(np.uint64), answered)
    result = f"doc {keyed.schema['doc'].dataType.simpleString()}, text string, n_words bigint, n_removed bigint"
    return by_part.cogroup(repeats.groupBy("part")).applyInArrow(cut, result)

"""Find benchmark passages in training documents with suffix arrays.

Each task turns a few megabytes of documents into one sequence of word numbers
and sorts its suffixes: that is the suffix array of this shard of the training
data. Every suffix of every benchmark item is then looked up by binary search.
Neighbouring hits join into the longest verbatim matches, with their places in
the document and in the item.

Suffixes that cannot start a match are left out before sorting: all word pairs
of a match must occur in some item. The benchmark travels to the documents, in
blocks of bounded size, so documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.text import list_array, text_slices

WINDOW = 13
BLOCK_BYTES = 8 << 20
PAIR_BITS = 22
WORD_BITS = 21  # three word numbers fit one 64-bit sort key

MATCHES = "struct<n_words:bigint,matches:array<struct<item_id:bigint,item_start:int,doc_start:int,n_words:int>>>"
MATCH_TYPE = pa.struct([("item_id", pa.int64()), ("item_start", pa.int32()), ("doc_start", pa.int32()), ("n_words", pa.int32())])

# Lower-cases A-Z and turns every ASCII character that is no letter or digit into a space.
WORD_BYTES = bytes(b | 0x20 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters and digits and of all other non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


class ItemIndex:
    """The suffixes of a block of benchmark items, as sort keys of ``window`` words."""

    def __init__(self, items: list[tuple[int | None, bytes]], window: int) -> None:
        self.window = window
        texts = [words_of(text) for _, text in items]
        self.vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for t in texts for w in t), start=1)}
        if len(self.vocabulary) >= (1 << WORD_BITS) - 1:
            raise ValueError("a block of benchmark items holds too many distinct words")
        self.item_ids = [item_id for item_id, _ in items]
        flat, owner, place, size = [], [], [], []
        self.shortest = np.full(len(self.vocabulary) + 1, np.iinfo(np.int64).max)
        pairs = []
        for k, text in enumerate(texts):
            numbers = [self.vocabulary[w] for w in text]
            length = min(window, len(numbers))
            pairs += zip(numbers[:-1], numbers[1:], strict=True)
            for start in range(len(numbers) - length + 1 if numbers else 0):
                flat.append(numbers[start : start + length] + [0] * (window - length))
                owner.append(k)
                place.append(start)
                size.append(length)
                self.shortest[numbers[start]] = min(self.shortest[numbers[start]], length)
        self.owner, self.place, self.size = (np.array(x, dtype=np.int64) for x in (owner, place, size))
        rows = np.array(flat, dtype=np.int64).reshape(-1, window)
        self.low = sort_keys(rows)
        self.high = sort_keys(np.where(np.arange(window) >= self.size[:, None], (1 << WORD_BITS) - 1, rows))
        self.pairs = np.zeros(1 << PAIR_BITS, dtype=bool)
        if pairs:
            left, right = np.array(pairs, dtype=np.int64).T
            self.pairs[pair_slot(left, right)] = True


def pair_slot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * 0x9E3779B1 + right * 0x85EBCA6B) >> 7 & ((1 << PAIR_BITS) - 1)


def sort_keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers packed so that comparing the columns compares the words in order."""
    wide = np.pad(rows, ((0, 0), (0, -rows.shape[1] % 3)))
    return (wide[:, 0::3] << 2 * WORD_BITS) | (wide[:, 1::3] << WORD_BITS) | wide[:, 2::3]


def lower_bound(array: np.ndarray, keys: np.ndarray, after_equal: bool) -> np.ndarray:
    """Where each key would go in the sorted ``array``, all binary searches side by side."""
    low, high = np.zeros(len(keys), dtype=np.int64), np.full(len(keys), len(array))
    while (active := low < high).any():
        middle = (low + high) // 2
        probe = array[np.minimum(middle, len(array) - 1)]
        differs = probe != keys
        column = np.argmax(differs, axis=1)
        row = np.arange(len(keys))
        goes_right = np.where(differs.any(axis=1), probe[row, column] < keys[row, column], after_equal)
        low = np.where(active & goes_right, middle + 1, low)
        high = np.where(active & ~goes_right, middle, high)
    return low


def find_matches(texts: list[bytes], index: ItemIndex) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, matches per text, and the matches as rows (item, item_start, doc_start, n_words)."""
    words: list[bytes] = []
    counts = []
    for text in texts:
        found = words_of(text)
        counts.append(len(found))
        words += found
        words.append(b"")  # no match crosses from one text into the next
    n_words = np.array(counts, dtype=np.int64)
    ids = np.fromiter(map(index.vocabulary.get, words, repeat(0)), np.int64, len(words))
    ids = np.r_[ids, np.zeros(index.window, dtype=np.int64)]

    linked = index.pairs[pair_slot(ids[:-1], ids[1:])] & (ids[:-1] > 0) & (ids[1:] > 0)
    breaks = np.flatnonzero(~np.r_[linked, False])
    starts = np.flatnonzero(index.shortest[ids] < np.iinfo(np.int64).max)
    reach = breaks[np.searchsorted(breaks, starts)] - starts + 1
    starts = starts[reach >= index.shortest[ids[starts]]]
    none = np.zeros(len(texts), dtype=np.int64), np.zeros((0, 4), dtype=np.int64)
    if not len(starts) or not len(index.owner):
        return n_words, *none

    suffixes = sort_keys(ids[starts[:, None] + np.arange(index.window)])
    order = np.lexsort(suffixes.T[::-1])
    starts, suffixes = starts[order], suffixes[order]
    first = lower_bound(suffixes, index.low, after_equal=False)
    hits = lower_bound(suffixes, index.high, after_equal=True) - first
    which = np.repeat(np.arange(len(hits)), hits)
    if not len(which):
        return n_words, *none
    at = starts[np.repeat(first - (np.cumsum(hits) - hits), hits) + np.arange(len(which))]
    item, place, size = index.owner[which], index.place[which], index.size[which]

    # Hits one word apart on both sides belong to one longer match.
    order = np.lexsort((at, at - place, item))
    at, item, place, size = at[order], item[order], place[order], size[order]
    opens = np.r_[True, (np.diff(item) != 0) | (np.diff(at - place) != 0) | (np.diff(at) != 1)]
    first = np.flatnonzero(opens)
    length = np.diff(np.r_[first, len(at)]) - 1 + size[first]
    at, item, place = at[first], item[first], place[first]
    text_start = np.r_[0, np.cumsum(n_words + 1)[:-1]]
    text = np.searchsorted(text_start, at, side="right") - 1
    order = np.lexsort((item, at, text))
    rows = np.stack([item, place, at - text_start[text], length], axis=1)[order]
    return n_words, np.bincount(text, minlength=len(texts)), rows


def matches_with(text: Column, index: ItemIndex) -> Column:
    """``n_words`` of each text and its verbatim ``matches`` with one block of items."""

    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [find_matches(texts, index) for texts in text_slices(batch)]
            n_words, counts, rows = (np.concatenate(x) for x in zip(*parts or [find_matches([], index)], strict=True))
            item_ids = pa.array(index.item_ids, pa.int64()).take(pa.array(rows[:, 0]))
            columns = [item_ids, *(pa.array(rows[:, i].astype(np.int32)) for i in (1, 2, 3))]
            matches = list_array(pa.StructArray.from_arrays(columns, fields=list(MATCH_TYPE)), counts)
            yield pa.StructArray.from_arrays([pa.array(n_words), matches], names=["n_words", "matches"])

    return F.arrow_udf(found, MATCHES)(text)


def item_blocks(benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> Iterator[ItemIndex]:
    """The benchmark (``item_id, text``) as indexes of at most ``block_bytes`` of text each.

    An item without words is in no index; there is always at least one index.
    """
    block: list[tuple[int | None, bytes]] = []
    held, made = 0, False
    for row in benchmark.select("item_id", "text").where(F.col("text").isNotNull()).toLocalIterator():
        text = row["text"].encode("utf-8", "replace")
        if block and held + len(text) > block_bytes:
            yield ItemIndex(block, window)
            block, held, made = [], 0, True
        block.append((row["item_id"], text))
        held += len(text)
    if block or not made:
        yield ItemIndex(block, window)


def covered_words(matches: Column) -> Column:
    """How many words of a document lie inside at least one match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["doc_start"].alias("start"), (m["doc_start"] + m["n_words"]).alias("stop"))))
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("end"))

    def add(total: Column, span: Column) -> Column:
        fresh = F.greatest(F.lit(0), span["stop"] - F.greatest(span["start"], total["end"]))
        return F.struct((total["n"] + fresh).alias("n"), F.greatest(total["end"], span["stop"]).alias("end"))

    return F.aggregate(spans, start, add, lambda total: total["n"])


def with_contamination(docs: DataFrame, benchmark: DataFrame, column: str, window: int = WINDOW, one_in: int = 20) -> DataFrame:
    """``docs`` plus ``column``: what each document shares with the benchmark.

    The column is a struct of ``n_words``, ``n_hit`` (words inside a verbatim
    match of at least ``window`` words, or of a whole shorter item), ``matches``
    (item, place in the item, place in the document, length), ``items`` (ids of
    the matching items, once each) and ``contaminated``: at least one word
    in ``one_in`` is hit.

    All rows and other columns of ``docs`` stay. A null or empty text has no
    words and is clean. Items without words match nothing; items that repeat a
    text all match. With an empty benchmark every document is clean.
    """
    found = [matches_with(F.col("text"), index) for index in item_blocks(benchmark, window)]
    per_block = docs.withColumn(column, F.array(*found))
    hits = F.flatten(F.transform(F.col(column), lambda b: b["matches"]))
    measured = per_block.withColumn(
        column, F.struct(F.col(column)[0]["n_words"].alias("n_words"), covered_words(hits).alias("n_hit"), hits.alias("matches"))
    )
    n_words, n_hit, matches = (F.col(column)[name] for name in ("n_words", "n_hit", "matches"))
    return measured.withColumn(
        column,
        F.struct(
            n_words.alias("n_words"),
            n_hit.alias("n_hit"),
            matches.alias("matches"),
            F.array_distinct(F.transform(matches, lambda m: m["item_id"])).alias("items"),
            ((n_hit > 0) & (n_hit * one_in >= n_words)).alias("contaminated"),
        ),
    )

"""Group near-duplicate documents by their SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's
shingles. Fingerprints that differ in few bits belong together.

Equal fingerprints are one class from the start, so copies never meet in pairs.
To find close classes, a fingerprint is cut into blocks, four more than bits may
differ. By the pigeonhole principle two close fingerprints agree on at least four blocks, so they
share one of the keys made of four blocks. Classes that share a key are compared
bit by bit. With two differing bits a key fixes at least 40 bits, which bounds
the fingerprints below one key at any input size; in a large group each looks up
the few values within reach instead of comparing itself with all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.tables import stored
from quarry.llm.text import text_slices

SHINGLE = 3
MAX_BITS = 2
SHARED_BLOCKS = 4
SEED = 42
PAIRWISE = 64
COUNTER_LIMIT = 60_000


def fingerprints(texts: list[bytes], shingle: int) -> np.ndarray:
    """The 64-bit fingerprint of each text (see ``fingerprint``)."""
    hashes: list[int] = []
    counts = []
    for text in texts:
        words = text.lower().split()
        joined = b" ".join(words)
        stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = np.r_[0, stops[:-1]][: len(words)]
        n = max(len(words) - shingle + 1, min(len(words), 1))
        ends = stops[len(words) - n :] - 1
        hashes += [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends.tolist(), strict=True)]
        counts.append(n)
    flat, size = np.array(hashes, dtype=np.uint64), np.array(counts, dtype=np.int64)
    result = np.zeros(len(texts), dtype=np.uint64)
    if not len(flat):
        return result
    # Four 16-bit counters fit one number; long texts are summed in runs that can't overflow them.
    first = np.cumsum(size) - size
    runs = np.maximum(1, -(-size // COUNTER_LIMIT))[size > 0]
    owner = np.repeat(np.flatnonzero(size), runs)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
    run_start = first[owner] + nth * COUNTER_LIMIT
    lanes = np.uint64(0x0001000100010001)
    for shift in range(16):
        sums = np.add.reduceat((flat >> np.uint64(shift)) & lanes, run_start)
        for lane in range(4):
            ones = np.bincount(owner, ((sums >> np.uint64(16 * lane)) & np.uint64(0xFFFF)).astype(np.float64), len(texts))
            result |= (2 * ones > size).astype(np.uint64) << np.uint64(shift + 16 * lane)
    return result


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """SimHash of a text as a bigint that holds 64 unsigned bits.

    Words are runs of anything but ASCII white space, with A-Z lower-cased;
    shingles are ``shingle`` words joined by a space, repeats included, hashed
    with XXH64. A text of fewer words is one shingle. Null and texts without
    words have fingerprint zero.
    """

    def computed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [fingerprints(texts, shingle) for texts in text_slices(batch)]
            yield pa.array(np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64))

    return F.arrow_udf(computed, "bigint")(text)


def _blocks(max_bits: int) -> list[int]:
    """Masks of the blocks: near-equal runs of bits that cover all 64."""
    n = max_bits + SHARED_BLOCKS
    cuts = [64 * i // n for i in range(n + 1)]
    return [(1 << high) - (1 << low) for low, high in zip(cuts[:-1], cuts[1:], strict=True)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >= 1 << 63 else mask


def close_in_group(values: np.ndarray, max_bits: int, free: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a sorted group of distinct fingerprints that differ in at most ``max_bits`` of the ``free`` bits."""
    bits = [np.uint64(1 << i) for i in range(64) if free >> i & 1]
    flips = [sum(chosen) for n in range(1, max_bits + 1) for chosen in combinations([int(b) for b in bits], n)]
    left, right = [], []
    for flip in flips:
        other = values ^ np.uint64(flip)
        at = np.minimum(np.searchsorted(values, other), len(values) - 1)
        found = np.flatnonzero((values[at] == other) & (other > values))
        left.append(values[found])
        right.append(other[found])
    return np.concatenate(left), np.concatenate(right)


def close_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a, b`` of the ``distinct`` fingerprints that differ in at most ``max_bits`` bits.

    A pair may come more than once, one time for each key it shares.
    """
    masks = [sum(chosen) for chosen in combinations(_blocks(max_bits), SHARED_BLOCKS)]
    keys = F.array(*[F.struct(F.lit(i).alias("k"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("bits")) for i, m in enumerate(masks)])
    groups = (
        distinct.select("fingerprint", F.explode(keys).alias("key"))
        .groupBy("key")
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select(F.col("key.k").alias("k"), "members")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            which, members = batch.column("k").to_numpy(), batch.column("members")
            size = members.value_lengths().to_numpy()
            values = members.flatten().to_numpy().view(np.uint64)
            left, right = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
            # All small groups side by side: each member against the next, the next but one, ...
            to_end = np.repeat(np.cumsum(size), size) - np.arange(len(values))
            small = np.repeat(size <= PAIRWISE, size)
            at, step = np.flatnonzero(small & (to_end > 1)), 1
            while len(at):
                close = np.bitwise_count(values[at] ^ values[at + step]) <= max_bits
                left.append(values[at[close]])
                right.append(values[at[close] + step])
                step += 1
                at = at[to_end[at] > step]
            ends = np.cumsum(size)
            for g in np.flatnonzero(size > PAIRWISE):
                group = np.sort(values[ends[g] - size[g] : ends[g]])
                a, b = close_in_group(group, max_bits, ~masks[which[g]])
                left.append(a)
                right.append(b)
            yield pa.record_batch([pa.array(np.concatenate(x).view(np.int64)) for x in (left, right)], names=["a", "b"])

    return groups.mapInArrow(compare, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """The group of every document of ``docs`` (``doc_id, text``).

    Returns ``doc_id, fingerprint, component_id``. Documents belong to one group
    when a chain of fingerprints that differ in at most ``max_bits`` bits links
    them; ``component_id`` is the smallest ``doc_id`` of the group, the
    document's own if it is alone.

    Texts without words share fingerprint zero, which links like any other.
    Repeated rows stay. A row whose ``doc_id`` is null belongs to its group and
    never names it, unless all ids there are null. Other columns are ignored.
    """
    marked = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    classes = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "fingerprint-classes")
    joined = connected_components(close_fingerprints(classes.select("fingerprint"), max_bits))
    linked = classes.join(joined, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    names = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    named = linked.join(names, "component").select(F.col("fingerprint").alias("of"), "component_id")
    return marked.join(named, F.col("fingerprint") == F.col("of")).select("doc_id", "fingerprint", "component_id")

"""Conversations that start alike, as a tree of shared turns.

A node is a distinct sequence of first turns. Conversations that pass through it
share these turns, so their tokens need to be stored or computed only once.

Equal conversations are counted once, with the digest of their ids. The distinct
ones are sorted and cut into shards of neighbouring sequences, so one shard
holds almost all of a node's conversations, however many share their first turn. Each shard packs its
tree into a double array: the child of node s by turn t lies at ``base[s] + t``,
and ``check`` there names s. Walking the array with every conversation gives the nodes'
totals. Only the turns that two neighbouring shards both start with, such as the root,
have nodes in several shards. Their totals are sums, with each node counted by the first
shard that holds it, so one aggregation merges them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tables import stored

SHARD_TURNS = 50_000
ID_BITS = 8  # ids of equal conversations are joined in runs of up to 2^8
FREE = -1
TRIES = 256


class DoubleArray:
    """A tree over dense turn numbers in two arrays; node 0 is the root."""

    def __init__(self) -> None:
        self.base = np.zeros(16, dtype=np.int64)
        self.check = np.full(16, FREE, dtype=np.int64)
        self.check[0] = 0
        self.end = 1  # all places from here on are free
        self.gaps = np.zeros(0, dtype=np.int64)  # free places before it

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.r_[self.base, np.zeros(more, dtype=np.int64)]
            self.check = np.r_[self.check, np.full(more, FREE, dtype=np.int64)]

    def _take(self, parent: np.ndarray | int, places: np.ndarray) -> None:
        self.check[places] = parent
        if places[-1] >= self.end:
            between = np.arange(self.end, places[-1])
            self.gaps = np.r_[self.gaps, between[self.check[between] == FREE]]
            self.end = int(places[-1]) + 1

    def add(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Give nodes without children theirs: pairs of parent and turn, distinct and sorted."""
        start = np.flatnonzero(np.r_[True, parents[1:] != parents[:-1]])
        count = np.diff(np.r_[start, len(parents)])
        for at, n in zip(start[count > 1].tolist(), count[count > 1].tolist(), strict=True):
            steps = turns[at : at + n] - turns[at]
            self._grow(self.end + int(steps[-1]) + 1)
            tried = self.gaps[:TRIES]
            fits = (self.check[tried[:, None] + steps] == FREE).all(axis=1)
            place = int(tried[fits.argmax()]) if fits.any() else self.end
            self.base[parents[at]] = place - turns[at]
            self._take(parents[at], place + steps)
        single = start[count == 1]
        if len(single):
            self.gaps = self.gaps[self.check[self.gaps] == FREE]
            filled, self.gaps = self.gaps[: len(single)], self.gaps[len(single) :]
            places = np.r_[filled, self.end + np.arange(len(single) - len(filled))]
            self._grow(int(places[-1]) + 1)
            self.base[parents[single]] = places - turns[single]
            self.check[places] = parents[single]
            self.end = max(self.end, int(places[-1]) + 1)

    def step(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The child of each node by each turn, or ``FREE``."""
        place = self.base[nodes] + turns
        known = (place > 0) & (place < len(self.check))
        known[known] = self.check[place[known]] == nodes[known]
        return np.where(known, place, FREE)


def pack(turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[DoubleArray, np.ndarray]:
    """The double array of some sequences, longest first, and the dense number it gives each turn.

    Turns are numbered by the depth and parent at which they first appear, so
    most siblings have neighbouring numbers and fill the array without gaps.
    """
    trie, dense, numbered = DoubleArray(), np.full(int(turns.max(initial=-1)) + 1, FREE), 0
    node = np.zeros(len(starts), dtype=np.int64)
    for depth in range(int(lengths.max(initial=0))):
        alive = int(np.searchsorted(-lengths, -depth))
        turn = turns[starts[:alive] + depth]
        order = np.lexsort((turn, node[:alive]))
        new = turn[order][dense[turn[order]] == FREE]
        new = new[np.sort(np.unique(new, return_index=True)[1])]
        dense[new] = numbered + np.arange(len(new))
        numbered += len(new)
        pairs = np.unique(node[:alive] * len(dense) + dense[turn])
        trie.add(pairs // len(dense), pairs % len(dense))
        node[:alive] = trie.step(node[:alive], dense[turn])
    return trie, dense


NODES = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ends string, prefix binary, parent_prefix binary"
)


def _shard_nodes(paths: pa.Table, ends: pa.Table) -> pa.Table:
    """All nodes of one shard. ``prefix`` names the nodes that other shards hold as well."""
    path = paths.column("path").combine_chunks()
    lengths, flat = path.value_lengths().to_numpy(), path.flatten()
    longest_first = np.argsort(-lengths, kind="stable")
    starts, lengths = (np.cumsum(lengths) - lengths)[longest_first], lengths[longest_first].astype(np.int64)
    named = flat.field("turn").dictionary_encode()
    turns = named.indices.to_numpy().astype(np.int64)
    text_bytes = flat.field("bytes").to_numpy()
    trie, dense = pack(turns, starts, lengths)
    members, first_id = (paths.column(c).to_numpy()[longest_first] for c in ("n", "conv_id"))

    size = trie.end
    n_convs, first, width, ended = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max), np.zeros(size, np.int64), np.full(size, FREE)
    node, levels = np.zeros(len(starts), dtype=np.int64), []
    for depth in range(int(lengths.max(initial=0)) + 1):
        alive = int(np.searchsorted(-lengths, -depth, side="right"))
        if depth:
            at = starts[:alive] + depth - 1
            node = trie.step(node[:alive], dense[turns[at]])
            width[node] = text_bytes[at]
        np.add.at(n_convs, node, members[:alive])
        np.minimum.at(first, node, first_id[:alive])
        done = lengths[:alive] == depth
        ended[node[done]] = longest_first[:alive][done]
        levels.append(np.unique(node))

    # Nodes shared with the shard before (counted there) and the shard after.
    number = {turn: i for i, turn in enumerate(named.dictionary.to_pylist())}
    names, counted, goes_on = {}, np.ones(size, np.int64), np.zeros(size, bool)
    for side in ("before", "after"):
        shared = ends.column(side)[0].as_py()
        if shared is None:
            continue
        at, digest = np.zeros(1, np.int64), hashlib.sha256()
        for turn in [None, *shared]:
            if turn is not None:
                at = trie.step(at, dense[[number[turn]]])
                digest.update(turn)
            names[int(at[0])] = digest.digest()
            if side == "before":
                counted[at] = 0
            else:
                goes_on[at] = True

    children, leaves, saved = np.zeros(size, np.int64), np.zeros(size, np.int64), (n_convs - counted) * width
    has_child = np.zeros(size, bool)
    has_child[trie.check[np.concatenate([levels[0][:0], *levels[1:]])]] = True
    leaves[~has_child & ~goes_on] = 1
    for level in reversed(levels[1:]):
        parents = trie.check[level]
        for total, part in ((children, counted), (leaves, leaves), (saved, saved)):
            np.add.at(total, parents, part[level])
    nodes = np.concatenate(levels)
    depth = np.repeat(np.arange(len(levels)), [len(level) for level in levels])
    parents = trie.check[nodes]
    prefix = [names.get(i) for i in nodes.tolist()]
    parent_prefix = [names.get(p) if d else None for p, d in zip(parents.tolist(), depth.tolist(), strict=True)]
    ended = ended[nodes]
    digests = paths.column("ends").combine_chunks().take(pa.array(ended, mask=ended == FREE))
    columns = [first[nodes], depth, pa.array(first[parents], mask=depth == 0), n_convs[nodes], children[nodes], leaves[nodes], saved[nodes]]
    columns = [c if isinstance(c, pa.Array) else pa.array(c) for c in columns]
    columns += [digests, pa.array(prefix, pa.binary()), pa.array(parent_prefix, pa.binary())]
    return pa.table(columns, names=[field.split()[0] for field in NODES.split(", ")])


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of the ids of equal conversations, from sorted runs of ids; holds one run at a time."""
    path_type = pa.list_(pa.struct([("turn", pa.binary()), ("bytes", pa.int64())]))
    names, types = ["path", "n", "conv_id", "ends"], [path_type, pa.int64(), pa.int64(), pa.string()]

    def row() -> list:
        return [path, n, first, digest.hexdigest()]

    key = None
    for batch in batches:
        rows = []
        for i, (name, ids, count, low) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("key", "ids", "n", "conv_id")), strict=True)):
            if name != key:
                if key is not None:
                    rows.append(row())
                key, path, n, first, digest = name, batch.column("path")[i].as_py(), 0, low, hashlib.sha256()
            digest.update((("," if n else "") + ids).encode())
            n += count
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * 4, types, strict=True)], names=names)
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(row(), types, strict=True)], names=names)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path, key``: each conversation's turns in order, as digests of role and text, and the digest of them all."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 16)
    said = F.struct("turn", role.alias("role"), digest.alias("digest"), F.octet_length(text).cast("bigint").alias("bytes"))
    rows = turns.select("conv_id", said.alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["said"].dataType).alias("said")))
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    path = F.transform("said", lambda s: F.struct(s["digest"].alias("turn"), s["bytes"].alias("bytes")))
    joined = F.array_join(F.transform("said", lambda s: F.hex(s["digest"])), "")
    return ordered.select("conv_id", path.alias("path"), F.sha2(joined, 256).alias("key"))


def _common(left: Column, right: Column) -> Column:
    """The turns that both paths start with; null when there is no other path."""
    differs = F.array_position(F.zip_with(left, right, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(right.isNotNull(), F.slice(left, 1, F.when(differs > 0, differs - 1).otherwise(F.size(left)).cast("int")))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct sequence of first turns of the conversations ``conv_id, turn, role, text``.

    Turns are ordered by ``turn``, null first, then role and text; null role or text counts as
    empty, and a null ``conv_id`` is a conversation of its own. ``conversations`` may name further ones
    (``conv_id``) that have no turns. Other columns are ignored. Without conversations there is no row.

    ``conv_id`` is the smallest member and stands for the node; ``depth`` its
    number of turns, 0 for the root; ``parent_conv_id`` its parent's smallest
    member; ``n_convs`` its members; ``n_children`` and ``n_leaves`` count below it; ``saved_tokens``
    adds up, over the subtree, the UTF-8 bytes of each node's last text times the members beyond the first;
    ``ends_sha256`` is the digest of the sorted ids, joined by commas, of members that end here.

    A conversation's turns come together in one task as digests, 24 bytes a turn, never as texts.
    """
    spark = turns.sparkSession
    paths = conversation_paths(turns, conversations)
    run = F.shiftright("conv_id", ID_BITS).alias("run")
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    runs = paths.groupBy("key", run).agg(ids.alias("ids"), F.count("key").alias("n"), F.min("conv_id").alias("conv_id"), F.first("path").alias("path"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path_type = "array<struct<turn:binary,bytes:bigint>>"
    together = runs.repartition(partitions, "key").sortWithinPartitions("key", "run").select("key", "ids", "n", "conv_id", "path")
    distinct = stored(together.mapInArrow(_digest_ids, f"path {path_type}, n bigint, conv_id bigint, ends string"), "conversations")

    shards = int((distinct.agg(F.sum(F.size("path") + 1)).first()[0] or 0) // shard_turns) + 1
    # The bounds of a range partitioning are sampled, so its outcome is stored.
    sharded = stored(distinct.repartitionByRange(shards, "path").withColumn("shard", F.spark_partition_id()), "conversation-shards")
    order = Window.orderBy("shard")
    bounds = sharded.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    bounds = bounds.select("shard", "low", "high", F.lag("high").over(order).alias("previous"), F.lead("low").over(order).alias("next"))
    before, after = (_common(F.col(a), F.col(b)).getField("turn") for a, b in (("low", "previous"), ("high", "next")))
    ends = bounds.select("shard", before.alias("before"), after.alias("after"))
    nodes = stored(sharded.groupBy("shard").cogroup(ends.groupBy("shard")).applyInArrow(_shard_nodes, NODES), "prefix-nodes")

    totals = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    same = [F.max(c).alias(c) for c in ("depth", "ends", "parent_prefix")]
    shared = nodes.where("prefix is not null").groupBy("prefix").agg(F.min("conv_id").alias("conv_id"), *totals, *same)
    inner = nodes.where("prefix is null")
    parents = shared.select(F.col("prefix").alias("parent_prefix"), F.col("conv_id").alias("parent_conv_id"))
    below = inner.where("parent_prefix is not null").drop("parent_conv_id").unionByName(shared)
    whole = inner.where("parent_prefix is null").unionByName(below.join(parents, "parent_prefix", "left"))
    return whole.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )

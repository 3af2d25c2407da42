"""The tree of shared openings against a dictionary of prefixes. All turns are made up."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from quarry.llm import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string"


def plain(rows, without_turns=()):
    said = defaultdict(list, {i: [] for i in without_turns})
    for conv, turn, role, text in rows:
        said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in said.items():
        path = tuple(turn[2:] for turn in sorted(turns))
        ends[path].append(conv)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = leaves[path] or 1
        if path:
            saved[path] += (len(members[path]) - 1) * len(path[-1][1].encode())
            children[path[:-1]] += 1
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
    return {
        (min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p], hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest())
        for p, m in members.items()
    }


def nodes(spark, rows, more=(), shard_turns=50_000):
    turns = spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA)
    ids = spark.createDataFrame([(i,) for i in more], "conv_id bigint") if more else None
    found = prefix_trie.prefix_nodes(turns, ids, shard_turns).collect()
    assert len(found) == len(set(found))
    return {tuple(r) for r in found}


@pytest.mark.parametrize("shard_turns", [50_000, 60, 5])
def test_nodes_equal_a_dictionary_of_prefixes(spark, shard_turns):
    rng = random.Random(3)
    rows = []
    for conv in range(-20, 150):
        for turn in range(rng.choice([1, 2, 3, 3, 4, 9])):
            rows.append((conv, turn, rng.choice(["user", "assistant", None]), rng.choice(["yes", "no", "é" * (turn + 1), None]) if turn < 6 else f"{rng.random()}"))
    rows += [(1000 + i, turn, "user", "the same opening") for i in range(600) for turn in range(2)]  # copies, more than one run of ids
    rows += [(5000, turn, "user", "again") for turn in range(300)]  # one long conversation
    assert nodes(spark, rows, (2000, 2001, -20), shard_turns) == plain(rows, (2000, 2001))


def test_null_turns_come_first_and_repeats_count(spark):
    rows = [(1, 2, "user", "b"), (1, None, "user", "a"), (1, 2, "user", "b"), (2, 0, "user", "a"), (2, 1, "", None), (3, 0, "user:", "a")]
    assert nodes(spark, rows) == plain(rows)


def test_empty_table_and_conversations_without_turns(spark):
    assert nodes(spark, []) == set()
    assert nodes(spark, [], (4, 9)) == {(4, 0, None, 2, 0, 1, 0, hashlib.sha256(b"4,9").hexdigest())}


def test_double_array_finds_every_sequence_and_no_other():
    rng = np.random.default_rng(2)
    sequences = {tuple(rng.integers(0, 40, rng.integers(1, 7)).tolist()) for _ in range(3000)}
    ordered = sorted(sequences, key=len, reverse=True)
    lengths = np.array([len(s) for s in ordered])
    trie, dense = prefix_trie.pack(np.concatenate([np.array(s) for s in ordered]), np.cumsum(lengths) - lengths, lengths)
    prefixes = {s[:d] for s in sequences for d in range(len(s) + 1)}
    assert (trie.check != prefix_trie.FREE).sum() == len(prefixes)

    def walk(sequence):
        node = np.zeros(1, np.int64)
        for turn in sequence:
            node = trie.step(node, dense[[turn]])
            if node[0] == prefix_trie.FREE:
                return None
        return int(node[0])

    assert len({walk(p) for p in prefixes} - {None}) == len(prefixes)
    others = {tuple(rng.integers(0, 40, 3).tolist()) for _ in range(500)} - prefixes
    assert {walk(o) for o in others} == {None}

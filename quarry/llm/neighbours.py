"""Approximate nearest neighbours by inner product: NN-descent and greedy graph search.

The neighbour graph starts from exact neighbours within random blocks. A row of
the graph holds a vector's neighbours together with their coordinates. Each round of
NN-descent compares the neighbours of every vector with each other, where one
of the two is new to it, and tells them what beats their own links, until hardly
any link changes. So a round sends a bounded number of rows for every vector.

A query starts at the nearest vectors of a bounded sample and walks the graph: it always
looks at the neighbours of the best vectors it has not looked at yet, until its
beam stops changing. It sends the places it wants to look at to the parts of
the graph that hold them. Vectors near the same pivot share a part, so a
query asks few parts, however many there are.
Equal vectors are one node, so copies neither crowd the graph nor the beams.
Coordinates travel in half precision with a scale for each vector, so large
vectors cost small ones no precision; final scores are computed from the
original vectors in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tables import stored
from quarry.llm.text import list_array

LINKS = 16
BLOCK = 4096
START_BLOCKS = 3
SETTLED = 0.001  # share of links that may still change when NN-descent ends
BEAM = 800
STEP = 200
ENTRIES = 4096
PART_NODES = 4096
MOST_PIVOTS = 4096
PART_SHIFT = 32  # a node's number holds its part above these bits
PART_SEARCHERS = 1024
ROWS_AT_ONCE = 1024
COMPARED = 256  # so many vectors of one length need no graph

STATE = "home int, searcher bigint, vector binary, nodes array<bigint>, scores array<double>, looked array<boolean>"


def packed(vectors: np.ndarray) -> list[bytes]:
    """Each row as its largest component and, in half precision, its components as shares of that."""
    scale = np.abs(vectors).max(axis=1, initial=0).astype(np.float64)
    shares = (vectors / scale[:, None]).astype(np.float16)
    return [size.tobytes() + row.tobytes() for size, row in zip(scale, shares, strict=True)]


def _rows(vectors: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Packed vectors as a matrix of half-precision shares, and their scales."""
    rows = np.frombuffer(b"".join(vectors), np.dtype([("scale", np.float64), ("shares", np.float16, (width,))]))
    return rows["shares"], rows["scale"]


def _flat(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _counts(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).combine_chunks().value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)


def _best(owner: np.ndarray, node: np.ndarray, score: np.ndarray, looked: np.ndarray, n: int, keep: int):
    """For each owner its ``keep`` best distinct nodes, best first; a node looked at once stays so."""
    order = np.lexsort((~looked, node, owner))
    owner, node, score, looked = owner[order], node[order], score[order], looked[order]
    new = np.r_[True, (owner[1:] != owner[:-1]) | (node[1:] != node[:-1])][: len(owner)]
    owner, node, score, looked = owner[new], node[new], score[new], looked[new]
    order = np.lexsort((node, -score, owner))
    owner = owner[order]
    nth = np.arange(len(owner)) - np.searchsorted(owner, owner)
    order = order[nth < keep]
    return node[order], score[order], looked[order], np.bincount(owner[nth < keep], minlength=n)


def _state(home, searcher, vector, best) -> pa.Table:
    node, score, looked, counts = best
    lists = [list_array(pa.array(x), counts) for x in (node.astype(np.int64), score.astype(np.float64), looked)]
    return pa.table([home, searcher, vector, *lists], names=["home", "searcher", "vector", "nodes", "scores", "looked"])


def _start(nodes: DataFrame, total: int, width: int) -> DataFrame:
    """Beams of all nodes: their nearest within a few random blocks."""
    blocks = total // BLOCK + 1
    draws = F.array(*[F.struct(F.lit(i).alias("i"), F.pmod(F.xxhash64("node", F.lit(i)), F.lit(blocks)).alias("b")) for i in range(START_BLOCKS)])
    dealt = nodes.select("node", "vector", F.explode(draws if blocks > 1 else F.slice(draws, 1, 1)).alias("block"))

    def nearest(block: pa.Table) -> pa.Table:
        shares, scale = _rows(block.column("vector").to_pylist(), width)
        vectors, names = shares.astype(np.float32), block.column("node").to_numpy()
        found = []
        for start in range(0, len(names), ROWS_AT_ONCE):
            scores = (vectors[start : start + ROWS_AT_ONCE] @ vectors.T) * scale
            scores *= scale[start : start + ROWS_AT_ONCE, None]
            scores[np.arange(len(scores)), np.arange(start, start + len(scores))] = -np.inf
            at = np.argpartition(-scores, min(LINKS, len(names)) - 1, axis=1)[:, :LINKS]
            at_score = np.take_along_axis(scores, at, 1)
            rows, columns = np.nonzero(np.isfinite(at_score))
            found.append((rows + start, names[at[rows, columns]], at_score[rows, columns]))
        owner, node, score = (np.concatenate(x) for x in zip(*found, strict=True))
        best = _best(owner, node, score, np.zeros(len(owner), bool), len(names), LINKS)
        return _state(pa.array(np.zeros(len(names), np.int32)), block.column("node"), block.column("vector"), best)

    per_block = dealt.groupBy("block").applyInArrow(nearest, STATE)
    homes = total // PART_SEARCHERS + 1
    home = F.pmod(F.xxhash64("searcher"), F.lit(homes)).cast("int")

    def merged(rows: pa.Table) -> pa.Table:
        searchers, first, owner = np.unique(rows.column("searcher").to_numpy(), return_index=True, return_inverse=True)
        flat_owner = np.repeat(owner, _counts(rows, "nodes"))
        best = _best(flat_owner, _flat(rows, "nodes"), _flat(rows, "scores"), _flat(rows, "looked"), len(searchers), LINKS)
        kept = rows.take(pa.array(first))
        return _state(kept.column("home"), kept.column("searcher"), kept.column("vector"), best)

    return per_block.withColumn("home", home).groupBy("home").applyInArrow(merged, STATE)


def _graph(beams: DataFrame) -> DataFrame:
    """``part, node, others, vectors, floors, joined``: each node's neighbours and the nearest of those it is a neighbour of.

    ``floors`` are the scores that a new link of each must beat; ``joined``
    tells which were there in the round before.
    """
    links = beams.select(F.col("searcher").alias("a"), F.explode(F.arrays_zip("nodes", "scores", "looked")).alias("to"))
    links = links.select("a", F.col("to.nodes").alias("b"), F.col("to.scores").alias("score"), F.col("to.looked").alias("joined"))
    nearest_first = Window.partitionBy("b").orderBy(F.desc("score"), "a")
    back = links.withColumn("nth", F.row_number().over(nearest_first)).where(F.col("nth") <= LINKS)
    both = links.select("a", "b", "joined").unionByName(back.select(F.col("b").alias("a"), F.col("a").alias("b"), "joined"))
    both = both.groupBy("a", "b").agg(F.bool_and("joined").alias("joined"))
    held = beams.select(F.col("searcher").alias("b"), "vector", _floor(LINKS).alias("floor"))
    rows = both.join(held, "b").groupBy("a").agg(F.collect_list(F.struct("b", "vector", "floor", "joined")).alias("to"))
    return rows.select(
        _part("a").alias("part"),
        F.col("a").alias("node"),
        F.col("to.b").alias("others"),
        F.col("to.vector").alias("vectors"),
        F.col("to.floor").alias("floors"),
        F.col("to.joined").alias("joined"),
    )


def _floor(beam: int) -> Column:
    """The score that a new entry of a beam must beat."""
    return F.when(F.size("scores") >= beam, F.element_at("scores", -1)).otherwise(F.lit(float("-inf"))).cast("double")


def _part(node: str) -> Column:
    """The part of the graph that holds a node."""
    return F.shiftright(node, PART_SHIFT).cast("int")


def _introduced(graph: DataFrame, width: int) -> DataFrame:
    """``searcher, nodes, scores``: what the neighbours of each node learn from meeting each other."""

    def meet(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        counts = rows.column("others").value_lengths().to_numpy().astype(np.int64)
        others, floors, joined = (rows.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("others", "floors", "joined"))
        shares, scale = _rows(rows.column("vectors").flatten().to_pylist(), width)
        place = np.full((len(rows), counts.max(initial=0)), len(others))
        place[np.arange(place.shape[1]) < counts[:, None]] = np.arange(len(others))
        vectors = np.vstack([shares, np.zeros((1, width), np.float16)]).astype(np.float32)[place]
        scale, floors, joined = (np.r_[x, x.dtype.type(end)][place] for x, end in ((scale, 0), (floors, np.inf), (joined, True)))
        scores = (vectors @ vectors.transpose(0, 2, 1)) * scale[:, :, None] * scale[:, None, :]
        useful = (scores > floors[:, :, None]) & ~(joined[:, :, None] & joined[:, None, :]) & (place < len(others))[:, None, :]
        useful[:, np.arange(place.shape[1]), np.arange(place.shape[1])] = False
        row, one, other = np.nonzero(useful)
        return others[place[row, one]], others[place[row, other]], scores[row, one, other]

    def introduce(batches):
        for batch in batches:
            met = [meet(batch.slice(start, ROWS_AT_ONCE // 2)) for start in range(0, len(batch), ROWS_AT_ONCE // 2)]
            who, node, score = (np.concatenate(x) for x in zip(*met, strict=True))
            searchers, owner = np.unique(who, return_inverse=True)
            node, score, _, counts = _best(owner, node, score, np.zeros(len(owner), bool), len(searchers), LINKS)
            lists = [list_array(pa.array(x), counts) for x in (node.astype(np.int64), score.astype(np.float64))]
            yield pa.RecordBatch.from_arrays([pa.array(searchers), *lists], names=["searcher", "nodes", "scores"])

    return graph.select("others", "vectors", "floors", "joined").mapInArrow(introduce, "searcher bigint, nodes array<bigint>, scores array<double>")


def _advance(state: DataFrame, graph: DataFrame, width: int, beam: int, step: int) -> DataFrame:
    """One hop of all searchers: look at the neighbours of the ``step`` best nodes not looked at yet."""
    next_up = F.slice(F.filter(F.arrays_zip("nodes", "looked"), lambda x: ~x["looked"]), 1, step)
    places = (
        state.select("home", "searcher", "vector", _floor(beam).alias("floor"), F.explode(next_up["nodes"]).alias("place"))
        .groupBy("home", "searcher", _part("place").alias("part"))
        .agg(F.first("vector").alias("vector"), F.first("floor").alias("floor"), F.collect_list("place").alias("places"))
    )

    def look(asked: pa.Table, part: pa.Table) -> pa.Table:
        names = ["home", "searcher", "nodes", "scores"]
        if not len(asked) or not len(part):
            return pa.table([pa.array([], t) for t in (pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64()))], names=names)
        order = np.argsort(part.column("node").to_numpy())
        known = part.column("node").to_numpy()[order]
        counts = _counts(part, "others")
        start, others = np.cumsum(counts) - counts, _flat(part, "others")
        vectors, scale = _rows(part.column("vectors").combine_chunks().flatten().to_pylist(), width)
        asking, asking_scale = _rows(asked.column("vector").to_pylist(), width)
        asking, floors = asking.astype(np.float32), asked.column("floor").to_numpy()
        searcher = asked.column("searcher").to_numpy()
        owner, place = np.repeat(np.arange(len(asked)), _counts(asked, "places")), _flat(asked, "places")
        at = np.minimum(np.searchsorted(known, place), len(known) - 1)
        found = known[at] == place
        owner, at = owner[found], order[at[found]]
        kept = []
        for a in range(0, len(owner), ROWS_AT_ONCE):
            who, row = owner[a : a + ROWS_AT_ONCE], at[a : a + ROWS_AT_ONCE]
            size = counts[row]
            flat = np.repeat(start[row] - (np.cumsum(size) - size), size) + np.arange(size.sum())
            who = np.repeat(who, size)
            score = np.einsum("ij,ij->i", vectors[flat].astype(np.float32), asking[who]) * scale[flat] * asking_scale[who]
            better = (score > floors[who]) & (others[flat] != searcher[who])
            kept.append((who[better], others[flat[better]], score[better]))
        who, node, score = (np.concatenate(x) for x in zip(*kept, strict=True)) if kept else (np.zeros(0, int),) * 3
        node, score, _, counts = _best(who, node, score, np.zeros(len(who), bool), len(asked), beam)
        lists = [list_array(pa.array(x), counts) for x in (node.astype(np.int64), score.astype(np.float64))]
        return pa.table([asked.column("home"), asked.column("searcher"), *lists], names=names).filter(pa.array(counts > 0))

    known = graph.select("part", "node", "others", "vectors").groupBy("part")
    seen = places.groupBy("part").cogroup(known).applyInArrow(look, "home int, searcher bigint, nodes array<bigint>, scores array<double>")
    return _merged(state, seen, beam, step)


def _merged(state: DataFrame, seen: DataFrame, beam: int, step: int) -> DataFrame:
    """``state`` with the nodes of ``seen`` (``home, searcher, nodes, scores``) in its beams and the ``step`` best open ones looked at."""

    def waiting(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Which beam entries were next, and the searcher row of every entry."""
        owner = np.repeat(np.arange(len(table)), _counts(table, "nodes"))
        open_ = ~_flat(table, "looked").astype(bool)
        before = np.cumsum(open_) - open_
        first = before[np.searchsorted(owner, owner)] if len(owner) else before
        return open_ & (before - first < step), owner

    def merge(old: pa.Table, new: pa.Table) -> pa.Table:
        taken, owner = waiting(old)
        looked = _flat(old, "looked").astype(bool) | taken
        searcher = old.column("searcher").to_numpy()
        order = np.argsort(searcher)
        new_owner = order[np.searchsorted(searcher[order], new.column("searcher").to_numpy())] if len(new) else np.zeros(0, int)
        new_owner = np.repeat(new_owner, _counts(new, "nodes")) if len(new) else new_owner
        new_nodes, new_scores = (_flat(new, "nodes"), _flat(new, "scores")) if len(new) else (np.zeros(0, int), np.zeros(0))
        best = _best(
            np.concatenate([owner, new_owner]),
            np.concatenate([_flat(old, "nodes"), new_nodes]),
            np.concatenate([_flat(old, "scores"), new_scores]),
            np.concatenate([looked, np.zeros(len(new_owner), bool)]),
            len(old),
            beam,
        )
        return _state(old.column("home"), old.column("searcher"), old.column("vector"), best)

    return state.groupBy("home").cogroup(seen.groupBy("home")).applyInArrow(merge, STATE)


def neighbour_graph(nodes: DataFrame, total: int, width: int) -> DataFrame:
    """NN-descent over ``nodes`` (``node, vector``): the graph as rows for ``search``.

    Links only ever get better, so the rounds come to an end.
    """
    home = F.pmod(F.xxhash64("searcher"), F.lit(total // PART_SEARCHERS + 1)).cast("int")
    beams = stored(_start(nodes, total, width), "neighbours")
    changed = total * LINKS if total > BLOCK else 0  # a single block holds the exact neighbours
    while changed > SETTLED * total * LINKS:
        beams = stored(_merged(beams, _introduced(_graph(beams), width).withColumn("home", home), LINKS, LINKS), "neighbours")
        changed = beams.agg(F.sum(F.size(F.filter("looked", lambda x: ~x)))).first()[0]
    return stored(_graph(beams), "neighbour-graph")


def search(graph: DataFrame, nodes: DataFrame, queries: DataFrame, width: int) -> DataFrame:
    """Greedy search for ``queries`` (``searcher, vector``): beams of at most ``BEAM`` nodes, best first."""
    sample = nodes.orderBy(F.xxhash64("node", F.lit(-1))).limit(ENTRIES).toArrow()
    names, (entries, scale) = sample.column("node").to_numpy(), _rows(sample.column("vector").to_pylist(), width)
    entries = entries.astype(np.float32)
    homes = queries.count() // PART_SEARCHERS + 1

    def enter(batches):
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                rows = pa.Table.from_batches([batch.slice(start, ROWS_AT_ONCE)])
                shares, own_scale = _rows(rows.column("vector").to_pylist(), width)
                scores = (shares.astype(np.float32) @ entries.T) * scale * own_scale[:, None]
                scores[rows.column("searcher").to_numpy()[:, None] == names] = -np.inf
                owner, at = np.nonzero(np.isfinite(scores))
                best = _best(owner, names[at], scores[owner, at], np.zeros(len(at), bool), len(rows), BEAM)
                yield from _state(rows.column("home"), rows.column("searcher"), rows.column("vector"), best).to_batches()

    home = F.pmod(F.xxhash64("searcher"), F.lit(homes)).cast("int")
    state = stored(queries.select(home.alias("home"), "searcher", "vector").mapInArrow(enter, STATE), "beams")
    while state.where(F.exists("looked", lambda x: ~x)).limit(1).count():
        state = stored(_advance(state, graph, width, BEAM, STEP), "beams")
    return state


def inner_product(a: Column, b: Column) -> Column:
    """Inner product of two arrays in double precision."""
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)


def numbered(classes: DataFrame, total: int, width: int) -> DataFrame:
    """``node, name, vector``: nodes with numbers that tell their part, and their packed vectors.

    A node belongs to its nearest pivot, by angle; pivots are a bounded sample of
    the nodes. A pivot with many nodes gets several parts.
    """
    sample = classes.select("node", "embedding").orderBy(F.xxhash64("node", F.lit(-2)), "node").limit(min(total // PART_NODES + 1, MOST_PIVOTS))
    pivots = np.array([row.embedding for row in sample.collect()], dtype=np.float64)
    pivots /= np.abs(pivots).max(axis=1, keepdims=True)
    pivots = (pivots / np.linalg.norm(pivots, axis=1, keepdims=True)).astype(np.float32)

    def place(batches):
        for batch in batches:
            values = np.asarray(batch.column("embedding").flatten().to_numpy(zero_copy_only=False), np.float64).reshape(-1, width)
            shares = (values / np.abs(values).max(axis=1, initial=0, keepdims=True)).astype(np.float32)
            near = [np.argmax(shares[i : i + ROWS_AT_ONCE] @ pivots.T, axis=1) for i in range(0, len(shares), ROWS_AT_ONCE)]
            pivot = np.concatenate([np.zeros(0, np.int64), *near])
            yield pa.record_batch([batch.column("node"), pa.array(packed(values), pa.binary()), pa.array(pivot.astype(np.int32))], names=["name", "vector", "pivot"])

    placed = stored(classes.select("node", "embedding").mapInArrow(place, "name bigint, vector binary, pivot int"), "vectors-by-pivot")
    pieces = placed.groupBy("pivot").agg(F.ceil(F.count("name") / PART_NODES).alias("pieces"))
    first = F.coalesce(F.sum("pieces").over(Window.orderBy("pivot").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = placed.join(F.broadcast(pieces.withColumn("first", first)), "pivot")  # one row per pivot
    dealt = parts.select("name", "vector", (F.col("first") + F.pmod(F.xxhash64("name"), F.col("pieces"))).alias("part"))
    number = F.row_number().over(Window.partitionBy("part").orderBy("name"))
    return stored(dealt.select((F.shiftleft("part", PART_SHIFT) + number).alias("node"), "name", "vector"), "nodes")


def _near(classes: DataFrame, asking: DataFrame, total: int, width: int, k: int) -> DataFrame:
    """``searcher, node``: what a search finds near the ``asking`` among ``classes``, all (``node, embedding``) of one length."""
    nodes = numbered(classes, total, width)
    searchers = nodes.join(asking.select(F.col("node").alias("name")), "name").select(F.col("node").alias("searcher"), "vector")
    beams = search(neighbour_graph(nodes, total, width), nodes, searchers, width)
    # A class is a neighbour of its own members; k + 1 more classes are enough for any of them.
    found = beams.select("searcher", F.explode(F.array_append(F.slice("nodes", 1, 2 * k + 1), F.col("searcher"))).alias("node"))
    names = [nodes.select(F.col("node").alias(number), F.col("name").alias(name)) for number, name in (("searcher", "from"), ("node", "to"))]
    return found.join(names[0], "searcher").join(names[1], "node").select(F.col("from").alias("searcher"), F.col("to").alias("node"))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest other rows of every query row of ``vectors`` (``vec_id, embedding``).

    ``is_query`` tells the query rows by ``vec_id``. Returns ``query_id, rank``
    (from 1), ``vec_id, score`` with the largest inner product first and ties to
    the smaller ``vec_id``; fewer rows when there are fewer vectors
    of that length.

    Null and zero vectors and vectors with null or non-finite components take no
    part, and neither do null ids. Vectors are neighbours only of vectors of
    their own length. Equal vectors are neighbours of each other like any two vectors. Other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.select("vec_id", "embedding").where(finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
    classes = stored(good.groupBy("embedding").agg(F.min("vec_id").alias("node")), "vectors")
    length = F.size("embedding")
    sizes = {row["width"]: row["count"] for row in classes.groupBy(length.alias("width")).count().collect()}
    member_order = Window.partitionBy("node").orderBy("vec_id")
    of_class = stored(good.join(classes, "embedding").select("vec_id", "node"), "members")
    first_members = of_class.withColumn("nth", F.row_number().over(member_order)).where(F.col("nth") <= k + 1).drop("nth")
    queries = of_class.where(is_query)
    asking = classes.join(queries.select("node").distinct(), "node", "left_semi")

    # Few vectors of one length are all compared.
    few = [width for width, total in sizes.items() if total <= COMPARED]
    of_few = classes.where(length.isin(few)).select("node", length.alias("width"))
    pairs = asking.where(length.isin(few)).select(F.col("node").alias("searcher"), length.alias("width")).join(of_few, "width").select("searcher", "node")
    for width in sizes.keys() - few:
        pairs = pairs.unionByName(_near(classes.where(length == width), asking.where(length == width), sizes[width], width, k))
    exact = (
        pairs.join(classes.select(F.col("node").alias("searcher"), F.col("embedding").alias("x")), "searcher")
        .join(classes.select("node", F.col("embedding").alias("y")), "node")
        .select("searcher", "node", inner_product(F.col("x"), F.col("y")).alias("score"))
    )
    best_first = [F.desc("score"), "vec_id"]
    per_class = exact.join(first_members, "node").withColumn("nth", F.row_number().over(Window.partitionBy("searcher").orderBy(*best_first)))
    top = per_class.where(F.col("nth") <= k + 1).select("searcher", "vec_id", "score")
    found = queries.select(F.col("vec_id").alias("query_id"), F.col("node").alias("searcher")).join(top, "searcher").where("query_id <> vec_id")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*best_first)))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

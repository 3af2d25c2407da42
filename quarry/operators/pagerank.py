"""PageRank by power iteration in four recurrences, plus the single-round
building blocks.

Notation: V is every vertex (pages and ghosts), P the pages, ``deg(u)`` the
size of u's link list (repeats and self-links included) and
``c(v) = sum of r(u) / deg(u)`` over links u -> v. Ten rounds, damping 0.85,
no convergence test.

* ``standard``: N = |V|, start 1/N on V, ``L`` = rank on dangling vertices,
  ``r' = (1-d)/N + d (c + L/N)``. Ranks sum to 1. The default.
* ``crawled``: N = |P|, start 1/N on P, ``b = (1-d)/N + d c`` on V,
  ``L`` = b on dangling vertices, ``r' = b + L/N`` on P only.
* ``frontier``: N = |P|, start 1/N on P, ``L = w * (rank on sinks) + c on
  ghosts``, ``r' = (1-d)/N + d (c + L/N)`` on V (``w = 2`` counts a sink's
  rank twice, matching rankings made that way; ``w = 1`` counts it once).
* ``column_scaled``: as standard with ``c(v) = r(v) * sum of 1/deg(u)``
  over links u -> v: each vertex's own rank scaled by its column sum, kept
  for compatibility with rankings computed that way; not a true PageRank.

Plan shape per round. Rank tables are cut from their lineage with reliable
checkpoints (computed once: a table is persisted before its checkpoint is
written), so a lost executor costs at most the rounds since the last one. A
reliable checkpoint forgets how its rows were partitioned, so the working copy is
then hash-partitioned by key and cached: the weighted edges by source once for
all rounds, the rank table by vertex after every round, both with
``spark.sql.shuffle.partitions`` partitions. The join of edges and ranks and
the join of ranks and contributions then need no exchange; the only shuffle
of a round is the partially aggregated sum per destination (plus the rank
table's own repartition, V rows, never the E edge rows). Scalars (N and L)
are the only values brought to the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.graph import adjacency_to_edges, vertex_degrees
from quarry.session import checkpoint_root, checkpointed

VARIANTS = ("standard", "crawled", "frontier", "column_scaled")


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def graph_vertices(graph: DataFrame) -> DataFrame:
    """``node, crawled, dangling`` for every page and ghost of an adjacency graph."""
    degree = F.col("degree")
    return vertex_degrees(graph).select(
        F.col("page").alias("node"), degree.isNotNull().alias("crawled"), (F.coalesce(degree, F.lit(0)) == 0).alias("dangling")
    )


def graph_edges(graph: DataFrame) -> DataFrame:
    """Weighted edges ``src, dst, w`` of an adjacency graph, one per link (``w`` = 1 / out-degree).

    Repeated links stay rows of their own: their weights add up in every sum.
    """
    return adjacency_to_edges(graph).select("src", "dst", (F.lit(1.0) / F.col("out_degree")).alias("w"))


def uniform_ranks(vertices: DataFrame, n: int | None = None) -> DataFrame:
    """Every vertex gets 1/N (N the number of vertices unless given)."""
    if n is None:
        n = vertices.count()
    return vertices.select("node", F.lit(1.0 / n if n else 0.0).alias("rank"))


def rank_contributions(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """``dst, c``: rank each vertex receives along its in-links."""
    return (
        edges.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
        .groupBy("dst")
        .agg(F.sum(F.col("rank") * F.col("w")).alias("c"))
    )


def dangling_mass(ranks: DataFrame) -> DataFrame:
    """One row: ``lost``, the rank held by dangling vertices (0 when none)."""
    return ranks.where(F.col("dangling")).agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("lost"))


def _scalar(df: DataFrame) -> float:
    value = df.first()[0]
    return float(value) if value is not None else 0.0


def _cached(df: DataFrame, key: str | None = None) -> DataFrame:
    """Working copy, hash-partitioned by ``key`` and cached, so joins on that key need no exchange."""
    if key is not None:
        df = df.repartition(_partitions(df), key)
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.count()
    return df


def _cached_ranks(df: DataFrame) -> tuple[DataFrame, float]:
    """Cache a rank table partitioned by vertex; the job that fills the cache
    also returns the rank held by dangling vertices (the next round's L)."""
    df = df.repartition(_partitions(df), "node").persist(StorageLevel.MEMORY_AND_DISK)
    lost = df.agg(F.sum(F.when(F.col("dangling"), F.col("rank")))).first()[0]
    return df, float(lost or 0.0)


def prepare_edges(edges: DataFrame) -> DataFrame:
    """Edges hash-partitioned by source and cached for all rounds."""
    return _cached(edges, "src")


def initial_state(vertices: DataFrame, variant: str, n: float) -> DataFrame:
    """Starting rank table ``node, crawled, dangling, rank`` for ``variant``."""
    start = F.lit(1.0 / n if n else 0.0)
    if variant in ("crawled", "frontier"):
        start = F.when(F.col("crawled"), start)
    return vertices.select("node", "crawled", "dangling", start.alias("rank"))


def column_sums(edges: DataFrame) -> DataFrame:
    """``dst, s``: sum of 1/deg(u) over links u -> dst (the matrix's column sums)."""
    return edges.groupBy("dst").agg(F.sum("w").alias("s"))


def pagerank_round(
    state: DataFrame,
    edges: DataFrame,
    variant: str,
    n: float,
    damping: float,
    sink_weight: float,
    sums: DataFrame | None = None,
    scratch: list | None = None,
    lost: float | None = None,
) -> DataFrame:
    """One round of ``variant``: the next rank table ``node, crawled, dangling, rank``.

    The result is lazy; the caller stores it. ``crawled`` and ``frontier``
    need a total over values computed in the same round, so they cache that
    intermediate table (appended to ``scratch`` for the caller to release
    once the round is stored) before taking the total. ``lost``, the rank
    on dangling vertices of ``state``, is computed when not given.
    """
    scratch = scratch if scratch is not None else []
    base = round(1.0 - damping, 12) / n if n else 0.0
    if lost is None and variant in ("standard", "column_scaled"):
        lost = _scalar(dangling_mass(state))
    if variant == "column_scaled":
        scaled = state.join(sums, F.col("node") == F.col("dst"), "left")
        return scaled.select(
            "node", "crawled", "dangling",
            (F.lit(base) + damping * (F.col("rank") * F.coalesce(F.col("s"), F.lit(0.0)) + F.lit(lost / n if n else 0.0))).alias("rank"),
        )
    contrib = rank_contributions(edges, state.where(F.col("rank").isNotNull()))
    joined = state.join(contrib, F.col("node") == F.col("dst"), "left").select(
        "node", "crawled", "dangling", "rank", F.coalesce(F.col("c"), F.lit(0.0)).alias("c")
    )
    if variant == "standard":
        return joined.select(
            "node", "crawled", "dangling", (F.lit(base) + damping * (F.col("c") + F.lit(lost / n if n else 0.0))).alias("rank")
        )
    if variant == "crawled":
        staged = _cached(joined.select("node", "crawled", "dangling", (F.lit(base) + damping * F.col("c")).alias("b")))
        scratch.append(staged)
        lost = _scalar(staged.where(F.col("dangling")).agg(F.sum("b")))
        return staged.select(
            "node", "crawled", "dangling", F.when(F.col("crawled"), F.col("b") + F.lit(lost / n if n else 0.0)).alias("rank")
        )
    if variant == "frontier":
        staged = _cached(joined)
        scratch.append(staged)
        sinks = F.when(F.col("crawled") & F.col("dangling"), F.col("rank"))
        ghosts = F.when(~F.col("crawled"), F.col("c"))
        lost_row = staged.agg(F.sum(sinks).alias("s"), F.sum(ghosts).alias("g")).first()
        lost = sink_weight * float(lost_row["s"] or 0.0) + float(lost_row["g"] or 0.0)
        return staged.select(
            "node", "crawled", "dangling", (F.lit(base) + damping * (F.col("c") + F.lit(lost / n if n else 0.0))).alias("rank")
        )
    raise ValueError(f"unknown PageRank variant {variant!r}; expected one of {VARIANTS}")


def iterate(
    vertices: DataFrame,
    edges: DataFrame,
    variant: str = "standard",
    rounds: int = 10,
    damping: float = 0.85,
    sink_weight: float = 2.0,
    start_state: DataFrame | None = None,
    start_round: int = 0,
    persist_round: Callable[[int, DataFrame], DataFrame] | None = None,
    on_round: Callable[[int, DataFrame], None] | None = None,
    checkpoint_every: int = 1,
) -> DataFrame:
    """Run rounds ``start_round+1 .. rounds`` of ``variant`` over ``vertices``
    (``node, crawled, dangling``) and weighted ``edges`` (``src, dst, w``).
    Both should come from stored tables: they are cached, and a lost executor
    computes its share again.

    Returns the final rank table ``node, crawled, dangling, rank`` (ghosts
    keep a null rank under ``crawled``) as stored; no cached table is left behind. ``start_state`` resumes from a stored
    round. ``persist_round(k, state)`` materializes round k and returns the
    stored table (default: a reliable checkpoint); jobs pass one that writes
    the round to their own folder. ``on_round(k, state)`` runs after each
    round. Without ``persist_round``, ``checkpoint_every`` rounds share
    one reliable checkpoint (the rounds between are cached only, so a lost
    executor recomputes at most that many rounds); the last round is always
    checkpointed.
    """
    if variant not in VARIANTS:
        raise ValueError(f"unknown PageRank variant {variant!r}; expected one of {VARIANTS}")
    checkpoint_root(vertices.sparkSession)
    vertices = _cached(vertices, "node")
    if variant in ("crawled", "frontier"):
        n = float(vertices.where(F.col("crawled")).count())
    else:
        n = float(vertices.count())
    sums = None
    if variant == "column_scaled":
        sums = _cached(column_sums(edges), "dst")
    else:
        edges = prepare_edges(edges)
    if start_state is None:
        state = initial_state(vertices, variant, n)
        start_round = 0
    else:
        state = start_state.select("node", "crawled", "dangling", "rank")
    store = persist_round or (lambda k, df: checkpointed(df))
    behind = [vertices]  # cached tables that ``state`` is computed from
    for k in range(start_round, rounds):
        current, lost = _cached_ranks(state)
        for df in behind:
            df.unpersist()
        behind = [current]
        nxt = pagerank_round(current, edges, variant, n, damping, sink_weight, sums, behind, lost)
        cut = persist_round is not None or (k + 1) % checkpoint_every == 0 or k + 1 == rounds
        state = store(k + 1, nxt) if cut else nxt
        if on_round is not None:
            on_round(k + 1, state)
    for df in [*behind, edges if sums is None else sums]:
        df.unpersist()
    return state.select("node", "crawled", "dangling", "rank")


def pagerank(
    graph: DataFrame,
    variant: str = "standard",
    rounds: int = 10,
    damping: float = 0.85,
    sink_weight: float = 2.0,
) -> DataFrame:
    """Ranks ``page, rank`` of an adjacency graph (``page, links``).

    The graph is stored once (reliable checkpoint), so its vertices and edges
    are derived from the stored rows rather than from a second parse.

    ``standard``, ``frontier`` and ``column_scaled`` give one row per vertex
    (pages and ghosts); ``crawled`` gives one row per page.
    """
    checkpoint_root(graph.sparkSession)
    graph = checkpointed(graph)
    state = iterate(graph_vertices(graph), graph_edges(graph), variant, rounds, damping, sink_weight)
    if variant == "crawled":
        state = state.where(F.col("crawled"))
    return state.select(F.col("node").alias("page"), "rank")


def damped_update(state: DataFrame, contributions: DataFrame, lost: float, n: float, damping: float = 0.85) -> DataFrame:
    """One standard update: ``(1-d)/N + d (incoming + lost/N)`` for every vertex."""
    return state.join(contributions, F.col("node") == F.col("dst"), "left").select(
        F.col("node").alias("page"),
        (F.lit(round(1.0 - damping, 12) / n if n else 0.0) + damping * (F.coalesce(F.col("c"), F.lit(0.0)) + F.lit(lost / n if n else 0.0))).alias("rank"),
    )


def _unrolled_standard_sql(rounds: int, damping: float = 0.85) -> str:
    """Standard PageRank as ``rounds`` chained CTEs over the graph CTEs."""
    from quarry.operators.graph import GRAPH_SQL

    parts = [
        GRAPH_SQL + ",",
        "n_vertices AS (SELECT count(*)::DOUBLE AS n FROM vertices),",
        "r0 AS MATERIALIZED (SELECT v.page, v.dangling, 1.0 / n.n AS rank FROM vertices v, n_vertices n),",
    ]
    for k in range(1, rounds + 1):
        prev = f"r{k - 1}"
        parts.append(
            f"""r{k} AS MATERIALIZED (
  SELECT v.page, v.dangling,
         {round(1 - damping, 12)!r} / n.n + {damping!r} * (coalesce(c.c, 0) + l.lost / n.n) AS rank
  FROM {prev} v CROSS JOIN n_vertices n
  CROSS JOIN (SELECT coalesce(sum(rank) FILTER (WHERE dangling), 0) AS lost FROM {prev}) l
  LEFT JOIN (SELECT e.dst, sum(p.rank / e.out_degree) AS c FROM edges e JOIN {prev} p ON e.src = p.page GROUP BY e.dst) c
    ON c.dst = v.page
),"""
        )
    parts[-1] = parts[-1].rstrip(",")
    return "\n".join(parts) + f"\nSELECT page, rank FROM r{rounds}\n"


# Reference answers in DuckDB SQL over the ``adjacency_feed`` line table.
PAGERANK_STANDARD_SQL = _unrolled_standard_sql(10)
DAMPED_UPDATE_SQL = _unrolled_standard_sql(1)
TOP_RANKED_PAGES_SQL = (
    "SELECT page, rank, CAST(row_number() OVER (ORDER BY rank DESC, page) AS INTEGER) AS position FROM ("
    + PAGERANK_STANDARD_SQL
    + ") ORDER BY rank DESC, page LIMIT 100"
)
def _decode_top_sql() -> str:
    body = _unrolled_standard_sql(10).rsplit("SELECT page, rank FROM r10", 1)[0]
    return body + r"""
SELECT x.id, t.page, t.rank, CAST(row_number() OVER (ORDER BY t.rank DESC, x.id) AS INTEGER) AS position
FROM r10 t JOIN vindex x ON x.page = t.page
ORDER BY t.rank DESC, x.id LIMIT 100
"""


DECODE_TOP_RANKS_SQL = _decode_top_sql()

UNIFORM_RANKS_SQL = (
    _unrolled_standard_sql(0).rsplit("SELECT page, rank FROM r0", 1)[0] + "SELECT page, rank FROM r0\n"
)
RANK_CONTRIBUTIONS_SQL = (
    _unrolled_standard_sql(0).rsplit("SELECT page, rank FROM r0", 1)[0]
    + "SELECT e.dst AS page, sum(p.rank / e.out_degree) AS incoming FROM edges e JOIN r0 p ON e.src = p.page GROUP BY e.dst\n"
)
DANGLING_MASS_SQL = (
    _unrolled_standard_sql(0).rsplit("SELECT page, rank FROM r0", 1)[0]
    + "SELECT coalesce(sum(rank) FILTER (WHERE dangling), 0) AS lost FROM r0\n"
)


def convergence(graph: DataFrame, rounds: int = 10, damping: float = 0.85) -> DataFrame:
    """Per round of standard PageRank: the L1 change of the rank vector and the total rank.

    Shows whether a fixed round count is enough. Consecutive rank tables are
    both cached and hash-partitioned by vertex, so their join needs no
    exchange; one pair of scalars per round reaches the driver.
    """
    spark = graph.sparkSession
    graph = checkpointed(graph)
    previous: dict = {}
    rows = []

    def measure(k: int, state: DataFrame) -> None:
        ranks = _cached(state.select("node", "rank"), "node")
        if "ranks" in previous:
            diff = ranks.alias("cur").join(previous["ranks"].alias("old"), "node").agg(
                F.sum(F.abs(F.col("cur.rank") - F.col("old.rank"))), F.sum("cur.rank")
            ).first()
            rows.append((k, float(diff[0] or 0.0), float(diff[1] or 0.0)))
            previous["ranks"].unpersist()
        previous["ranks"] = ranks

    vertices, edges = graph_vertices(graph), graph_edges(graph)
    start = checkpointed(initial_state(vertices, "standard", float(vertices.count())))
    measure(0, start)
    iterate(vertices, edges, "standard", rounds, damping, start_state=start, on_round=measure)
    previous["ranks"].unpersist()
    return spark.createDataFrame(rows, "round int, l1_change double, total double")

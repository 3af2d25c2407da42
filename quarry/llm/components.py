"""Connected components of a graph held as a table of edges.

Alternates two steps until nothing changes. The large-star step links every
node's larger neighbours to the smallest node of its neighbourhood; the
small-star step does the same with its smaller neighbours. Each keeps the
components as they are, and together they turn every component into a star
around its smallest node in a number of rounds that grows with the logarithm
of the longest path.

A node with a great many edges is safe: minima are aggregated before the
shuffle, and the joins are ones that Spark splits when a key is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpointed


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """One star step on directed ``node, other`` rows that give each edge from its larger end."""
    if larger:
        around = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    else:
        around = edges
    smallest = around.groupBy("node").agg(F.min("other").alias("least"))
    smallest = smallest.select("node", F.least("node", "least").alias("least"))
    linked = around.where(F.col("other") > F.col("node")) if larger else around
    moved = linked.join(smallest, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    if not larger:
        # The node itself moves to its smallest neighbour as well.
        moved = moved.unionByName(smallest.select("node", F.col("least").alias("other")))
    return moved.where(F.col("node") != F.col("other")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the undirected ``edges`` (``a, b``).

    ``component`` is the smallest node that can be reached. Repeated edges and
    both directions are fine; edges with a null end are left out, and so are
    nodes that only link to themselves.
    """
    directed = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct()
    current = checkpointed(directed)
    state = None
    while True:
        current = checkpointed(_star(_star(current, larger=True), larger=False))
        n, total = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if (n, total) == state:
            return current.select("node", F.col("other").alias("component")).unionByName(
                current.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
            )
        state = (n, total)

"""quarry: batch analytics on delivered text feeds, built on Spark DataFrames.

The library reads line-oriented feeds (sales exports, station observations,
wiki page dumps, adjacency lists, sparse matrices in coordinate form and
stored vectors), parses them with Spark SQL expressions, and runs grouped
statistics, link-graph construction, PageRank variants, top-k rankings and
sparse matrix algebra as distributed Spark jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]

"""Related pages: names that the same pages link to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.graph import dense_index
from quarry.operators.joins import BLOCK_ROWS, block_join
from quarry.session import checkpointed


def related_pages(graph: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``page, related, n_common, score, position``: the ``k`` names most related to each name.

    S(x) is the set of pages of ``graph`` that list x. Two names are related when
    their sets share a page; ``score`` is the Jaccard similarity of the sets, ties going
    to the smaller name. Names without related ones give no row.

    The link lists are the inverted index: names in one list share its page.
    Equal lists are joined once and weighted, names are replaced by dense ids in
    name order, and a long list is cut into blocks whose pairs are made in
    different tasks (``block_join``). Every pair is made in one direction and
    counted per task before the shuffle. Set sizes travel with the links, so
    pairs need no further join, and each task keeps only the ``k`` best per name
    before they are ranked.
    """
    lists = graph.groupBy(F.array_sort(F.array_distinct("links")).alias("links")).agg(F.min("page").alias("source"), F.count("page").alias("weight"))
    listed = checkpointed(lists.where(F.size("links") > 0))
    sizes = listed.select(F.explode("links").alias("page"), "weight").groupBy("page").agg(F.sum("weight").alias("size"))
    names = checkpointed(dense_index(sizes.select("page")).join(sizes, "page"))

    entries = listed.select("source", "weight", F.explode("links").alias("page")).join(names, "page")

    def side(suffix: str, *more: str) -> DataFrame:
        return entries.select("source", F.col("id").alias(f"id{suffix}"), F.col("size").alias(f"size{suffix}"), *more)

    pairs = block_join(side("_a", "weight"), side("_b"), "source", ["id_a", "size_a", "weight"], ["id_b", "size_b"], block_rows)
    common = pairs.where("id_a < id_b").groupBy("id_a", "size_a", "id_b", "size_b").agg(F.sum("weight").alias("n_common"))

    def seen_from(one: str, other: str) -> Column:
        return F.struct(F.col(one).alias("id"), F.col(other).alias("other"), "n_common", score.alias("score"))

    score = F.col("n_common") / (F.col("size_a") + F.col("size_b") - F.col("n_common"))
    both = common.select(F.inline(F.array(seen_from("id_a", "id_b"), seen_from("id_b", "id_a"))))
    position = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "other"))
    best = both.withColumn("position", position).where(F.col("position") <= k)
    named = best.join(names.select("id", "page"), "id").join(names.select(F.col("id").alias("other"), F.col("page").alias("related")), "other")
    return named.select("page", "related", "n_common", "score", "position")

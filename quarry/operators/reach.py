"""How far pages lie from a start page, by links followed from page to target."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quarry.operators.graph import all_vertices
from quarry.session import checkpointed, scratch_dir

REACHED = "page string, depth int"


def most_linked_page(graph: DataFrame) -> str | None:
    """Among the pages that link to another name, the one that most other pages list.

    A page counts once however often it lists a name; ties go to the smaller
    name. None when no page links to another.
    """
    others = F.array_distinct(F.filter("links", lambda name: name != F.col("page")))
    own = F.array(F.struct("page", (F.size(others) > 0).alias("leads_on"), F.lit(0).alias("listed")))
    named = F.transform(others, lambda name: F.struct(name.alias("page"), F.lit(False).alias("leads_on"), F.lit(1).alias("listed")))
    names = graph.select(F.inline(F.concat(own, named))).groupBy("page").agg(F.max("leads_on").alias("leads_on"), F.sum("listed").alias("listed"))
    first = names.where("leads_on").orderBy(F.desc("listed"), "page").select("page").first()
    return first["page"] if first else None


def click_depth(graph: DataFrame, start: str | None = None) -> DataFrame:
    """``page, depth`` for every page and link target: the fewest links that lead to it from ``start``.

    ``start`` is the most linked page unless given; its depth is 0. Names that
    no path reaches have a null depth, which is all of them when ``start`` is
    no vertex.

    A breadth-first search that runs until a round reaches nothing new, however
    long the longest path is. Links are cut to distinct pairs, hash-partitioned by source
    and cached once. A round joins only the names reached last with them and
    stores the new ones as a Parquet table of its own, so a lost executor costs
    at most the round at hand. While few names are new, Spark broadcasts them
    and no link and no earlier name is shuffled.
    """
    spark = graph.sparkSession
    graph = checkpointed(graph)
    names = all_vertices(graph).select("page")
    start = start if start is not None else most_linked_page(graph)
    folder = scratch_dir(spark, "click-depth")
    links = graph.select(F.col("page").alias("src"), F.explode(F.array_distinct("links")).alias("dst")).where("src <> dst")
    links = links.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "src").persist(StorageLevel.MEMORY_AND_DISK)

    new, tables = names.where(F.col("page") == F.lit(start)), []
    while True:
        tables.append(f"{folder}/depth-{len(tables)}")
        count = Observation()
        new.select("page", F.lit(len(tables) - 1).alias("depth")).observe(count, F.count("page").alias("n")).write.parquet(tables[-1])
        if not count.get["n"]:
            break
        reached = spark.read.schema(REACHED).parquet(*tables)
        last = spark.read.schema(REACHED).parquet(tables[-1]).select(F.col("page").alias("src"))
        named = links.join(last, "src").select(F.col("dst").alias("page")).distinct()
        known = reached.select("page").join(named, "page", "left_semi")
        new = named.join(known, "page", "left_anti")
    links.unpersist()
    return names.join(spark.read.schema(REACHED).parquet(*tables), "page", "left").select("page", "depth")

"""From raw documents to token ids: the corpus pipeline.

Five stages run one after the other. Each reads what the one before has kept,
as a stored table, and its decisions hold for all that follow:

1. quality: drop junk and toxic documents;
2. near duplicates: keep one document of each group;
3. repeated passages: cut passages that several documents share;
4. benchmark: drop documents that hold benchmark passages;
5. tokens: encode what is left, with the text that the ids decode to.

A stage takes ``(spark, docs, tables)`` and returns a DataFrame; ``tables`` is the
folder with the labels and the benchmark. All but the last return the columns
of ``docs``, whatever they are called. Empty inputs pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.fields import computed_once
from quarry.llm import contamination, near_duplicates, pieces, quality, repeats
from quarry.llm.queries import piece_model_bytes, table
from quarry.llm.tables import stored


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.fit(docs, table(spark, tables, "labels"))
    scored = _free_name(docs, "scored")
    return quality.with_quality(docs, model, scored).where(~F.col(scored)["rejected"]).drop(scored)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the first row of each group of near duplicates.

    Rows are told apart by a number of their own, so null and repeated ids are
    no special case.
    """
    row = _free_name(docs, "row")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates.near_duplicate_groups(numbered.select(F.col(row).alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias(row))
    return numbered.join(first, row, "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut the passages that occur more than once; documents stay, if need be with an empty text."""
    left = repeats.with_repeats_removed(docs)
    return left.select(*[F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents in which benchmark passages make up a notable share."""
    found = _free_name(docs, "found")
    matched = contamination.with_contamination(docs, table(spark, tables, "benchmark"), found)
    return matched.where(~F.col(found)["contaminated"]).drop(found)


def encode_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """``doc_id, ids, n_tokens, decoded``: token ids with the end id, and the text they stand for."""
    encoded = docs.select("doc_id", computed_once(pieces.encode_and_decode(F.col("text"), piece_model_bytes())).alias("text"))
    return encoded.select("doc_id", "text.ids", F.size("text.ids").cast("bigint").alias("n_tokens"), "text.decoded")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents in ``tables``; each stage's result is stored for the next."""
    docs = table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs

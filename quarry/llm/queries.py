"""The training-data jobs over a folder of tables.

Each function takes a SparkSession and ``tables``, a folder with
``documents.parquet``, ``pages.parquet`` and so on, runs one job over the
whole table with its production parameters, and returns one row per input row.
Texts and lists come back as digests, so results are small enough to compare
and to keep.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.fields import computed_once
from quarry.llm import contamination, main_text, near_duplicates, neighbours, page_layouts, pieces, quality, repeats, sharding, url_rules, warc
from quarry.llm import vector_codes as vector_code_ops
from quarry.session import scratch_dir

SHARDS = 24
# Host, path and verdict of each URL rule.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
CRAWL_TIME = "2024-01-01T00:00:00Z"  # the pages table has no capture times: one crawl


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def sha256(text: Column) -> Column:
    """Lower-case hex digest of a text in UTF-8; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def piece_model_bytes(folder: str | None = None) -> bytes:
    """The SentencePiece model in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Find the 20 nearest vectors of every twentieth embedding."""
    return neighbours.nearest_neighbours(table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def judged_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every page by the URL rules and by its redirects and canonical links."""
    pages = table(spark, tables, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(pages, rules, url_rules.page_links(pages))


def piece_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every document into SentencePiece ids and decode them again."""
    model = piece_model_bytes()
    encoded = table(spark, tables, "documents").select("doc_id", computed_once(pieces.encode_and_decode(F.col("text"), model)).alias("text"))
    return encoded.select(
        "doc_id",
        F.size("text.ids").cast("bigint").alias("n_tokens"),
        sha256(F.array_join("text.ids", " ")).alias("ids_sha256"),
        sha256(F.col("text.decoded")).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint every document and name the group of near duplicates it belongs to."""
    groups = near_duplicates.near_duplicate_groups(table(spark, tables, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Count the words of every document that lie in verbatim benchmark passages."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    found = contamination.with_contamination(docs, table(spark, tables, "benchmark"), "found")
    names = F.array_sort(F.transform("found.items", lambda item: item.cast("string")))
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("bigint").alias("n_items"),
        sha256(F.array_join(names, ",")).alias("items_sha256"),
        "found.contaminated",
    )


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages, read the archives back and merge their capture histories."""
    folder = scratch_dir(spark, "archives")
    warc.write_archives(table(spark, tables, "pages"), folder, CRAWL_TIME)
    history = warc.capture_history(warc.read_captures(spark, folder))
    return history.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive", "offset")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document; junk and toxic documents are to be rejected."""
    docs = table(spark, tables, "documents")
    model = quality.fit(docs, table(spark, tables, "labels"))
    return quality.with_quality(docs, model, "scored").select("doc_id", "scored.*")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Deal all documents into shards that hold the same mixture of sources."""
    dealt = sharding.interleaved_shards(table(spark, tables, "documents"), SHARDS)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Cut all passages that occur more than once from every document."""
    left = repeats.with_repeats_removed(table(spark, tables, "documents").select("doc_id", "text"))
    one_space = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return left.select("doc.doc_id", "n_words", "n_removed", sha256(one_space).alias("kept_sha256"))


def vector_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Compress all embeddings into four bytes each and add up the errors of every label."""
    coded, books = vector_code_ops.compress_vectors(table(spark, tables, "embeddings"))
    entries = ",".join(str(x) for x in books.ravel().tolist())
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    rows = coded.select("vec_id", "label", code.alias("code"), F.aggregate("errors", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("error"))
    labels = rows.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    joined = rows.join(labels, F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select("vec_id", "code", "error", "label_error", sha256(F.lit(entries)).alias("codebooks_sha256"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the main text of every page with a model trained on layouts made from the pages' own texts."""
    pages = table(spark, tables, "pages")
    model = main_text.fit(page_layouts.labelled_layouts(pages))
    texts = pages.select("page_id", "url", main_text.main_text(F.col("html"), model).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))

"""Queries that run each corpus operator with production settings on the full tables in a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.clock import REPORTING_TIME
from tillhouse.functions import alias_columns
from tillhouse.llm.classifier import NeighbourClassifier, add_scores, fit_classifier
from tillhouse.llm.columns import text_or_empty, split_words
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.divergence import apply_rules, fit_language_references
from tillhouse.llm.jaccard import JaccardJoin
from tillhouse.llm.line_chunks import remove_repeated_chunks
from tillhouse.llm.mixing import cyclic_weights, plan_mix
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.substrings import remove_repeated_passages
from tillhouse.llm.tokens import count_tokens
from tillhouse.llm.warc import WebArchive
from tillhouse.sources.scratch import create_scratch_folder

MIN_QUALITY_SCORE = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET_SHARE, MAX_EPOCHS = 1.5, 2
SHARDS = 24
# Storage overhead per document in bytes, in addition to its text.
RECORD_OVERHEAD = 8
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit_production_classifier(spark: SparkSession, folder: str) -> NeighbourClassifier:
    """Train the quality classifier on the labelled documents, excluding the holdout set."""
    labels = (
        read_table(spark, folder, "labels")
        .filter(~is_held_out())
        .select("doc_id", F.col("quality").alias("label"))
    )
    return fit_classifier(read_table(spark, folder, "documents"), labels)


def plan_production_mix(docs: DataFrame) -> DataFrame:
    """Build the sampling plan for the training mix."""
    return plan_mix(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET_SHARE, MAX_EPOCHS
    )


def assign_production_shards(docs: DataFrame) -> DataFrame:
    """Build the training shard manifest. Identical texts share a shard; null text is treated as empty."""
    text = text_or_empty()
    metadata_columns = alias_columns(
        size=F.octet_length(text).cast("bigint") + RECORD_OVERHEAD,
        text_crc32=F.crc32(text),
    )
    entries = docs.select(
        "doc_id", *metadata_columns, F.xxhash64(text).alias("text_hash")
    )
    sharded = assign_shards(
        entries, SHARDS, size="size", group="text_hash", order="doc_id"
    )
    # Shards are balanced by bytes, so a document's shard at a higher shard count cannot be predicted.
    strategy, grown_shard = alias_columns(
        law=F.lit("bytes"), grown_shard=F.lit(None).cast("int")
    )
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_production_mix(read_table(spark, folder, "documents")).drop("row_key")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words overlapping benchmark passages, and a digest of the matched item ids."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    item_columns = alias_columns(
        n_items=F.size("item_ids").cast("bigint"),
        items_sha256=F.sha2(F.array_join("item_ids", ","), 256),
    )
    return contamination.select(
        "doc_id", "n_words", "n_hit", *item_columns, "contaminated"
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates into connected components at 85% Jaccard similarity on four-word shingles."""
    similarity_join = JaccardJoin(
        read_table(spark, folder, "documents"), shingle_words=4, percent=85
    )
    return similarity_join.classes().select("doc_id", "n_shingles", "component_id")


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot."""
    return assign_production_shards(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words removed by passage deduplication, and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(read_table(spark, folder, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.array_join(split_words(), " "), 256).alias("kept_sha256"),
    )


def repeated_line_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with duplicate line chunks removed."""
    return remove_repeated_chunks(read_table(spark, folder, "documents"))


def token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Count tokens and flag documents over the context length. The tokenizer folder defaults to ``TOKENIZER_DIR``."""
    tokenizer_folder = (
        tokenizer_folder or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    )
    with_counts = count_tokens(
        read_table(spark, folder, "documents"), f"{tokenizer_folder}/{TOKENIZER_FILE}"
    )
    n_bytes = F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes")
    return with_counts.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, and read each page's record back through the capture index."""
    pages = read_table(spark, folder, "pages")
    archive = WebArchive(spark, create_scratch_folder(spark))
    archive.write(pages, captured_at=REPORTING_TIME)
    return archive.fetch(pages).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether it meets the threshold."""
    scored = add_scores(
        read_table(spark, folder, "documents"), fit_production_classifier(spark, folder)
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics, its distances from the nearest language, and whether it passes the quality rules."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    return apply_rules(docs, fit_language_references(docs)).drop("text", "lang")

"""Pipeline that turns raw documents into the shard manifest of a training corpus.

Each stage takes a SparkSession, the output of the previous stage, and the directory containing the
corpus tables. Every stage except the last preserves its input columns, regardless of their names.
All stages return an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import queries
from tillhouse.llm.classifier import add_scores
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.jaccard import drop_near_duplicates
from tillhouse.llm.mixing import apply_mix
from tillhouse.sources.scratch import ScratchTables, materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold. Null and blank texts get the mean label as their score."""
    scored_df = add_scores(
        _wrap_in_struct(docs), queries.fit_production_classifier(spark, sf_dir)
    )
    return scored_df.filter(F.col("score") >= queries.MIN_QUALITY_SCORE).select(
        "document.*"
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate cluster. Null and blank texts never count as duplicates."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words match benchmark passages. Texts with no words are kept."""
    flagged_df = find_contamination(
        _wrap_in_struct(docs), queries.read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~F.col("contaminated")).select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit zero, one or two copies of each document according to the mix plan. Null counts as a separate source."""
    return apply_mix(docs, queries.plan_production_mix(docs))


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the shard and slot of each row. All copies of a document are assigned to the same shard."""
    return queries.assign_production_shards(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", keep_uncontaminated),
    ("source_mix", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, last_stage) = STAGES
    with ScratchTables() as scratch:
        previous_outputs: list[DataFrame] = []
        for _, stage in intermediate_stages:
            docs = scratch.write(stage(spark, docs, sf_dir))
            scratch.release(*previous_outputs)
            previous_outputs = [docs]
        return materialize(last_stage(spark, docs, sf_dir))


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``document`` struct so that columns added by an operator cannot overwrite input columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))

"""SCD Type 2 history of each customer's status, city and email, built from periodic extracts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import alias_columns
from tillhouse.functions.labels import first_matching_label
from tillhouse.functions.text import surrogate_key
from tillhouse.functions.times import time_literal
from tillhouse.models.versions import (
    ATTRIBUTES,
    extract_customer_observations,
    build_customer_versions,
)
from tillhouse.sources.table import Table

_MICROSECOND = timedelta(microseconds=1)


class HistoryTable(Table):
    """SCD Type 2 customer table. Open versions have their own partition, so closed versions are written only once."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark, path, partition_by="version_state", sort_by=["customer_id"]
        )

    def read(self) -> DataFrame:
        return super().read().drop(self.partition_by)


def apply_extracts(history: HistoryTable, extracts_df: DataFrame) -> None:
    """Merge extracts newer than the last applied extract into the history, in a single commit.

    All extracts are applied in one pass, with the same result as applying them sequentially. Closed versions
    are neither read nor rewritten. A customer missing from an extract keeps their open version.
    """
    head = history.head()
    watermark = (
        None
        if head.position is None
        else time_literal(datetime.min + head.position * _MICROSECOND)
    )
    if watermark is not None:
        extracts_df = extracts_df.filter(F.col("extracted_at") > watermark)
    max_extracted_at = extracts_df.agg(F.max("extracted_at")).first()[0]
    if max_extracted_at is None and head.number:
        return

    observations_df = extract_customer_observations(extracts_df)
    if head.number:
        observations_df = observations_df.unionByName(
            history.read_partitions(["open"]).select(observations_df.columns)
        )
    scd_columns = alias_columns(
        scd_id=surrogate_key("customer_id", "valid_from"), updated_at="valid_from"
    )
    version_state = first_matching_label(
        {"open": F.isnull("valid_to")}, "closed"
    ).alias(history.partition_by)
    versions_df = build_customer_versions(observations_df).select(
        "customer_id",
        *ATTRIBUTES,
        "source_loaded_at",
        *scd_columns,
        "valid_from",
        "valid_to",
        version_state,
    )
    history.replace_partitions(
        ["open"],
        versions_df,
        (
            None
            if max_extracted_at is None
            else (max_extracted_at - datetime.min) // _MICROSECOND
        ),
    )


def take_snapshot(
    history: HistoryTable, raw_customers_df: DataFrame, now: datetime
) -> None:
    """Merge a snapshot of the customer table, timestamped ``now``, into the history."""
    apply_extracts(
        history, raw_customers_df.withColumn("extracted_at", time_literal(now))
    )

"""Streaming jobs that maintain the current state or history of individual records."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import alias_columns
from tillhouse.ingestion.loader import EventLoader
from tillhouse.models.orders import aggregate_payments
from tillhouse.models.staging import clean_events, clean_orders, clean_payments
from tillhouse.models.versions import (
    extract_customer_observations,
    build_customer_versions,
)
from tillhouse.operators.joins import union_all
from tillhouse.operators.latest import get_latest_rows
from tillhouse.sources.landing import ARRIVAL_COLUMNS
from tillhouse.streaming.job import StreamJob, UpsertJob

PAYMENT_STATE_COLUMNS = """
    order_id primary_payment_id primary_payment_method primary_payment_status total_payment_attempts
    failed_attempt_count total_amount_collected total_amount_refunded net_amount_collected first_attempt_at
    last_attempt_at minutes_to_payment_success had_payment_retry
""".split()


class PageIngestion(StreamJob):
    """Appends the events from each landed API page once. Invalid pages are logged and skipped."""

    def stream(self) -> DataFrame:
        return self.landing.read_stream("raw_event_pages")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        EventLoader(self.spark, self.folder).append(batch_df)

    def read(self) -> DataFrame:
        return EventLoader(self.spark, self.folder).events.read()


class _LatestRowsJob(UpsertJob):
    """Upserts the latest version of each record after cleaning it.

    Versions are ranked by their raw values, so any values that cleaning changes or drops are stored
    in the ``_raw`` column. The state store holds only the time partitions seen for each key.
    """

    source: str
    source_key: str
    clean: Callable[..., DataFrame]

    def stream(self) -> DataFrame:
        raw_df = self.landing.read_stream(self.source)
        periods_df = self.clean(raw_df).groupBy(self.key).agg(self.periods_seen())
        return union_all([periods_df, raw_df.select(F.struct("*").alias("_raw"))])

    def updated(
        self, changes_df: DataFrame, outdated_df: DataFrame | None
    ) -> DataFrame:
        raw_df = changes_df.filter(F.isnotnull("_raw")).select("_raw.*")
        raw_fields = {name: F.col("_raw")[name] for name in raw_df.columns}
        common_columns = [
            name
            for name, dtype in self.clean(raw_df).dtypes
            if (name, dtype) in raw_df.dtypes
        ]
        if outdated_df is not None:
            restored_fields = raw_fields | {
                name: F.coalesce(raw_fields[name], name) for name in common_columns
            }
            raw_df = raw_df.unionByName(
                outdated_df.select(alias_columns(**restored_fields))
            )
        latest_df = get_latest_rows(
            raw_df, self.source_key, ARRIVAL_COLUMNS[self.source]
        ).withColumn("_raw", F.struct("*"))
        diff_fields = raw_fields | {
            name: F.nullif(raw_fields[name], name) for name in common_columns
        }
        return self.clean(latest_df, "_raw").withColumn(
            "_raw", F.struct(alias_columns(**diff_fields))
        )

    def read(self) -> DataFrame:
        return self.current.read().drop("_raw")


class CurrentOrders(_LatestRowsJob):
    """Maintains the latest state of each order."""

    source, source_key, key = "raw_orders", "id", "order_id"
    timed_by = "coalesce(_loaded_at, created_at)"
    clean = staticmethod(clean_orders)


class CurrentEvents(_LatestRowsJob):
    """Maintains the most recently fetched version of each marketing event."""

    source, source_key, key = "raw_marketing_events", "event_id", "event_id"
    timed_by = "coalesce(_fetched_at, occurred_at)"
    clean = staticmethod(clean_events)


class PaymentStates(UpsertJob):
    """Maintains payment totals by order. Keeps one small state row per order, as refunds can arrive at any time."""

    key, timed_by = "order_id", "_arrived_at"

    def stream(self) -> DataFrame:
        payments_df = clean_payments(self.landing.read_stream("raw_payments"))
        payments_df = payments_df.withColumn(
            self.timed_by, F.coalesce("_loaded_at", "processed_at")
        )
        return aggregate_payments(
            payments_df, F.max(self.timed_by).alias(self.timed_by), self.periods_seen()
        )

    def updated(
        self, changes_df: DataFrame, outdated_df: DataFrame | None
    ) -> DataFrame:
        return changes_df.select(*PAYMENT_STATE_COLUMNS, self.timed_by)

    def read(self) -> DataFrame:
        return self.current.read().drop(self.timed_by)


class CustomerHistory(UpsertJob):
    """Maintains SCD Type 2 customer history, allowing extract rows to arrive out of order.

    A late-arriving row can turn a previously unchanged row into the start of a new version, so the
    state store retains each customer's row from every extract. All versions are rebuilt for the
    customers in each micro-batch.
    """

    key, timed_by = "customer_id", "valid_from"

    def stream(self) -> DataFrame:
        observations_df = extract_customer_observations(
            self.landing.read_stream("raw_customer_extracts")
        )
        return observations_df.groupBy(self.key).agg(
            F.collect_set(F.struct("*")).alias("observed"), self.periods_seen()
        )

    def updated(
        self, changes_df: DataFrame, outdated_df: DataFrame | None
    ) -> DataFrame:
        return build_customer_versions(changes_df.select(F.inline("observed")))

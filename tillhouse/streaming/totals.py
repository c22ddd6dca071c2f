"""Streaming jobs that incrementally update aggregate reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import alias_columns
from tillhouse.functions.numbers import null_to_zero, sum_money
from tillhouse.functions.times import period_start
from tillhouse.models.orders import is_completed
from tillhouse.models.reports import funnel_metric_columns, with_funnel_rates
from tillhouse.models.staging import clean_events, clean_orders, clean_payments
from tillhouse.operators.joins import union_all
from tillhouse.operators.latest import recency_order, sort_key
from tillhouse.streaming.job import StreamJob, UpsertJob, deduplicate_stream
from tillhouse.streaming.records import CurrentEvents
from tillhouse.streaming.tables import update_totals


class CampaignFunnel(CurrentEvents):
    """Maintains the monthly campaign funnel. A corrected event retracts its previous version's contribution."""

    groups = ("campaign_id", "event_month")

    def before_storing(
        self, updated_df: DataFrame, outdated_df: DataFrame | None, batch_id: int
    ) -> None:
        def select_metrics(df: DataFrame) -> DataFrame:
            return df.filter(F.isnotnull("campaign_id")).select(
                *self.groups, *alias_columns(**funnel_metric_columns())
            )

        totals_table = self.timed_table("totals", "event_month")
        retracted_df = None if outdated_df is None else select_metrics(outdated_df)
        update_totals(
            totals_table,
            batch_id,
            self.groups,
            select_metrics(updated_df),
            retracted_df,
            with_funnel_rates,
        )

    def read(self) -> DataFrame:
        return self.timed_table("totals", "event_month").read()


class DailyRevenue(UpsertJob):
    """Maintains daily revenue from completed orders.

    Orders and payments are unioned and aggregated by order ID, so either can arrive first. The job
    stores each completed order's contribution to its daily total and retracts it on a refund, return
    or order date change.
    """

    key, timed_by = "order_id", "coalesce(_loaded_at, order_date)"

    def stream(self) -> DataFrame:
        raw_df = self.landing.read_stream("raw_orders")
        orders_df = clean_orders(
            raw_df.withColumn(
                "recency", sort_key(*recency_order(raw_df, "id", "_loaded_at"))
            ),
            "recency",
        )
        payments_df = clean_payments(self.landing.read_stream("raw_payments")).filter(
            F.isnotnull("order_id")
        )
        agg_exprs = alias_columns(
            latest=F.max_by(
                F.struct("order_date", "order_status", "order_total", "_loaded_at"),
                "recency",
            ),
            any_success=F.count_if("is_successful") > 0,
            any_refund=F.count_if("is_refunded") > 0,
            collected=sum_money(
                F.when(F.col("is_successful"), F.col("payment_amount"))
            ),
        )
        is_order_completed = is_completed(
            F.col("latest.order_status"), F.col("any_success"), F.col("any_refund")
        )
        measures = alias_columns(
            total_orders=is_order_completed.cast("bigint"),
            priced_orders=F.isnotnull("latest.order_total").cast("bigint"),
            gross_revenue=null_to_zero("latest.order_total"),
            net_revenue=null_to_zero("collected"),
        )
        order_state_df = (
            union_all([orders_df, payments_df])
            .groupBy(self.key)
            .agg(*agg_exprs, self.periods_seen())
        )
        contributions_df = order_state_df.select(
            "*", "latest.order_date", "latest._loaded_at", *measures
        )
        return contributions_df.drop("latest", "any_success", "any_refund", "collected")

    def updated(
        self, changes_df: DataFrame, outdated_df: DataFrame | None
    ) -> DataFrame:
        return changes_df.filter(F.col("total_orders") > 0)

    def before_storing(
        self, updated_df: DataFrame, outdated_df: DataFrame | None, batch_id: int
    ) -> None:
        def nullify_unpriced_revenue(daily_df: DataFrame) -> DataFrame:
            return daily_df.withColumn(
                "gross_revenue",
                F.when(F.col("priced_orders") > 0, F.col("gross_revenue")),
            )

        totals_table = self.timed_table("totals", "order_date")
        added_df, retracted_df = (
            None if df is None else df.drop(self.key, "_loaded_at")
            for df in (updated_df, outdated_df)
        )
        update_totals(
            totals_table,
            batch_id,
            ["order_date"],
            added_df,
            retracted_df,
            nullify_unpriced_revenue,
        )

    def read(self) -> DataFrame:
        return self.timed_table("totals", "order_date").read().drop("priced_orders")


class HourlyActivity(StreamJob):
    """Maintains distinct event counts per hour and funnel stage. Late events are always accepted."""

    groups = ("hour_start", "event_category")

    def stream(self) -> DataFrame:
        events_df = clean_events(
            self.landing.read_stream("raw_marketing_events")
        ).filter(F.isnotnull("occurred_at"))
        hourly_df = events_df.withColumn(
            "hour_start", period_start("occurred_at", 3600)
        )
        return deduplicate_stream(hourly_df.select(*self.groups, "event_id"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        added_df = batch_df.select(
            *self.groups, F.lit(1).cast("bigint").alias("events")
        )
        update_totals(
            self.timed_table("totals", "hour_start"), batch_id, self.groups, added_df
        )

    def read(self) -> DataFrame:
        return self.timed_table("totals", "hour_start").read()

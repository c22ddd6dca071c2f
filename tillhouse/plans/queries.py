"""Jobs that build marts from a folder of raw tables and return the stored results.

Tables are written to ``warehouse_dir``, or to a scratch folder by default. Replay jobs simulate
scheduled runs: one on the data that had landed a quarter earlier, then one on all the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.clock import recent_month_starts
from tillhouse.functions.times import time_literal
from tillhouse.models.graph import MARTS, STAGING_MODELS, Models, ModelSource
from tillhouse.plans.backfill import backfill_customer_states
from tillhouse.plans.incremental import DRIFT_COLUMNS, detect_fact_drift
from tillhouse.plans.nightly import run_schedule
from tillhouse.plans.replay import (
    replay_builds,
    replay_columns,
    replay_fact,
    get_scheduled_run_models,
    get_stored_and_rebuilt_facts,
)
from tillhouse.plans.snapshot import apply_extracts
from tillhouse.plans.warehouse import Warehouse, compute_control_totals


def _rebuild(
    spark: SparkSession, shop: ModelSource, warehouse_dir: str | None, name: str
) -> DataFrame:
    return (
        Warehouse(spark, warehouse_dir)
        .table(name)
        .replace(Models.afresh(spark, shop)[name])
    )


def dim_customers(
    spark: SparkSession, shop: ModelSource, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the customer dimension: lifetime totals, value tier, segment and churn status."""
    return _rebuild(spark, shop, warehouse_dir, "dim_customers")


def dim_products(
    spark: SparkSession, shop: ModelSource, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the product dimension: sales, profit, review signals and quality alerts."""
    return _rebuild(spark, shop, warehouse_dir, "dim_products")


def fact_orders(
    spark: SparkSession, shop: ModelSource, warehouse_dir: str | None = None
) -> DataFrame:
    """Fully rebuild the order fact table: one row per current, non-voided order."""
    models = Models.afresh(spark, shop)
    models.share_orders()
    return (
        Warehouse(spark, warehouse_dir).table("fact_orders").replace(models.fact_orders)
    )


def agg_revenue_daily(
    spark: SparkSession, shop: ModelSource, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the daily revenue report, with month-to-date totals and a rolling mean."""
    return _rebuild(spark, shop, warehouse_dir, "agg_revenue_daily")


def agg_cohort_retention(
    spark: SparkSession, shop: ModelSource, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the retention report, and return it sorted by cohort and month."""
    report_df = _rebuild(spark, shop, warehouse_dir, "agg_cohort_retention")
    return report_df.orderBy(
        "cohort_month", F.asc_nulls_last("months_since_first_order")
    )


def agg_customer_ltv(
    spark: SparkSession, shop: ModelSource, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the lifetime value report, and return it sorted by total lifetime value, descending."""
    return _rebuild(spark, shop, warehouse_dir, "agg_customer_ltv").orderBy(
        F.desc("total_ltv")
    )


def agg_funnel_conversion(
    spark: SparkSession, shop: ModelSource, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the channel and campaign funnel report, and return it sorted by total revenue, descending."""
    return _rebuild(spark, shop, warehouse_dir, "agg_funnel_conversion").orderBy(
        F.desc("total_revenue")
    )


def fact_orders_incremental(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Replay incremental order fact loads that add only orders newer than the latest stored date."""
    return fact_orders_lookback(spark, shop, lookback_days=0)


def fact_orders_lookback(
    spark: SparkSession, shop: ModelSource, lookback_days: int = 30
) -> DataFrame:
    """Replay incremental order fact loads that also reprocess a lookback window for late-arriving changes."""
    return replay_fact(spark, shop, lookback_days)


def fact_orders_schema_sync(
    spark: SparkSession,
    shop: ModelSource,
    dropped: tuple[str, ...] = ("coupon_code",),
    added: tuple[str, ...] = ("payment_method", "delivery_speed"),
) -> DataFrame:
    """Replay schema evolution on a narrow order fact table, dropping and adding columns between the two runs."""

    def select_fact_columns(
        models: Models, extra_columns: tuple[str, ...]
    ) -> DataFrame:
        base_columns = (
            "order_id",
            "customer_id",
            "order_date",
            "order_total",
            "net_revenue",
        )
        return models.live_orders.select(
            *base_columns, time_literal(models.now).alias("loaded_at"), *extra_columns
        )

    previous_models, current_models = get_scheduled_run_models(spark, shop)
    return replay_columns(
        select_fact_columns(previous_models, dropped),
        select_fact_columns(current_models, added),
    )


def fact_orders_drift(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Return the orders that differ between a full rebuild and the stored fact table (replayed if none is stored)."""
    return detect_fact_drift(
        *get_stored_and_rebuilt_facts(spark, shop, ("order_id", *DRIFT_COLUMNS))
    )


def snap_customer_status(
    spark: SparkSession, shop: ModelSource, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the extracts of the previous and current runs, and return the customer history."""
    history = Warehouse(spark, warehouse_dir).customer_history()
    for run_models in get_scheduled_run_models(spark, shop):
        apply_extracts(history, run_models.landing.read("raw_customer_extracts"))
    return history.read()


def warehouse_build(
    spark: SparkSession, shop: ModelSource, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the whole warehouse, and return each view's and table's row count and control total."""
    run_models = Models.over(spark, shop)
    built_models = Warehouse(spark, warehouse_dir).build(
        run_models.landing, run_models.now
    )
    return compute_control_totals(built_models, (*STAGING_MODELS, *MARTS))


def warehouse_refresh(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Replay a build and a refresh, and return each table's row count and control total."""
    return compute_control_totals(replay_builds(Warehouse(spark), shop), MARTS).drop(
        "layer"
    )


def nightly_run(
    spark: SparkSession, shop: ModelSource, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the full nightly pipeline on one warehouse, and return the report for each step."""
    run_models = Models.over(spark, shop)
    return run_schedule(
        Warehouse(spark, warehouse_dir), run_models.landing, run_models.now
    )


def customer_state_backfill(
    spark: SparkSession,
    shop: ModelSource,
    warehouse_dir: str | None = None,
    run_times: Sequence[datetime] | None = None,
) -> DataFrame:
    """Backfill customer states as of past run times: by default, the first day of each of the last 24 months."""
    models = Models.over(spark, shop)
    table = Warehouse(spark, warehouse_dir).table("customer_states")
    return table.replace(
        backfill_customer_states(
            models.landing, run_times or recent_month_starts(models.now, 24)
        )
    )

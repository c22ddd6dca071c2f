"""Replay two scheduled runs over one landing zone to reproduce the resulting table state."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.clock import quarter_before
from tillhouse.models.graph import Models, ModelSource
from tillhouse.plans.incremental import merge_recent
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize


def get_scheduled_run_models(
    spark: SparkSession, shop: ModelSource
) -> tuple[Models, Models]:
    """Return the models as of the previous run (a quarter earlier) and as of the current run."""
    current_models = Models.afresh(spark, shop)
    previous_run_time = quarter_before(current_models.now)
    return (
        Models(current_models.landing.as_of(previous_run_time), previous_run_time),
        current_models,
    )


def replay_fact(
    spark: SparkSession, shop: ModelSource, lookback_days: int
) -> DataFrame:
    """Merge each run's recent orders into the order fact table, and return its final contents."""
    runs = get_scheduled_run_models(spark, shop)
    table = Warehouse(spark).table("fact_orders")

    def build_customer_dimension(models: Models) -> DataFrame:
        if models is runs[0]:
            models.share_orders()
        else:
            models.share_order_outcomes()
        return models.dim_customers

    # Only the merges need to run sequentially.
    run_concurrently(
        spark, *(partial(build_customer_dimension, models) for models in runs)
    )
    for models in runs:
        stored_df = merge_recent(
            table, models.fact_after, "order_id", "order_date", lookback_days
        )
    return stored_df


def replay_builds(warehouse: Warehouse, shop: ModelSource) -> Models:
    """Build or refresh the warehouse for each run, and return the final models."""
    for run_models in get_scheduled_run_models(warehouse.spark, shop):
        built_models = warehouse.build(run_models.landing, run_models.now)
    return built_models


def get_stored_and_rebuilt_facts(
    spark: SparkSession, shop: ModelSource, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return ``columns`` from the stored order fact table (replayed if none is stored) and from a full rebuild."""
    models, (previous_models, current_models) = Models.over(
        spark, shop
    ), get_scheduled_run_models(spark, shop)
    rebuilt_df = materialize(current_models.order_history(columns))
    if "fact_orders" in models.given:
        return models.fact_orders.select(*columns), rebuilt_df
    return (
        replay_columns(previous_models.order_history(columns), rebuilt_df),
        rebuilt_df,
    )


def replay_columns(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Replay both merges like ``replay_fact``, using a subset of each run's order fact columns."""
    table = Warehouse(previous_df.sparkSession).table("slim_orders")
    merge_recent(table, lambda _: previous_df, "order_id", "order_date")
    return merge_recent(table, lambda _: current_df, "order_id", "order_date")

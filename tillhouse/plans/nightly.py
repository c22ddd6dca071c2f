"""Run the full nightly pipeline as a single job and report the status of each step."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, alias_columns
from tillhouse.functions.labels import first_matching_label
from tillhouse.ingestion.runs import summarize_runs
from tillhouse.models.graph import MARTS, STAGING_MODELS
from tillhouse.operators.joins import union_all
from tillhouse.plans.seeding import load_seeds
from tillhouse.plans.snapshot import apply_extracts, take_snapshot
from tillhouse.plans.warehouse import HISTORY, Warehouse, compute_control_totals
from tillhouse.quality import audits, declared, suite
from tillhouse.session import run_concurrently
from tillhouse.sources.landing import Landing
from tillhouse.sources.seeds import SEEDS

log = logging.getLogger(__name__)

REPORT_COLUMNS = ("step", "item", "status", "row_count", "control_total", "latest_at")


def run_schedule(
    warehouse: Warehouse, landing: Landing, now: datetime, lookback_days: int = 0
) -> DataFrame:
    """Ingest, check freshness, seed, snapshot, build and validate; write and return one row per step and item.

    A failed status does not block later steps. Each step is idempotent and commits each table change
    atomically, so an interrupted run can be retried, and rerunning a completed one changes nothing.
    """
    ingest_report_df = _ingest(warehouse, landing)
    seed_report_df, snapshot_report_df, _ = run_concurrently(
        warehouse.spark,
        partial(_load_seeds, warehouse, landing),
        partial(_snapshot_customers, warehouse, landing, now),
        partial(warehouse.build, landing, now, lookback_days=lookback_days),
    )
    models = warehouse.open(landing, now)
    failure_counts_df = (
        suite.run_checks(models, declared.CHECKS)
        .groupBy("model")
        .agg(F.sum("failures").alias("row_count"))
    )
    step_reports = (
        ingest_report_df,
        _check_freshness(models.landing, now),
        seed_report_df,
        snapshot_report_df,
        _build_step_report(
            compute_control_totals(models, (*STAGING_MODELS, *MARTS)), "build", "model"
        ),
        _build_step_report(
            failure_counts_df, "check", "model", fails=F.col("row_count") > 0
        ),
    )
    return warehouse.table("nightly_report").replace(
        union_all(step_reports).select(*REPORT_COLUMNS)
    )


def _ingest(warehouse: Warehouse, landing: Landing) -> DataFrame:
    """Load event pages and report on each source. A source fails if its latest run failed."""
    loader = warehouse.event_loader()
    loader.load(landing.read("raw_event_pages"))
    aggregations = alias_columns(
        row_count=F.sum("events_loaded"),
        is_up=F.max_by("succeeded", F.struct("started_at", "batch_id")),
    )
    sources_df = (
        summarize_runs(loader.pages.read()).groupBy("source_name").agg(*aggregations)
    )
    watermarks_df = loader.watermarks.read().select(
        "source_name", F.col("last_fetched_at").alias("latest_at")
    )
    return _build_step_report(
        sources_df.join(watermarks_df, "source_name", "left"),
        "ingest",
        "source_name",
        fails=~F.col("is_up"),
    )


def _check_freshness(landing: Landing, now: datetime) -> DataFrame:
    freshness_df = audits.check_freshness(landing, now).select(
        "status", *alias_columns(item="source_table", latest_at="max_loaded_at")
    )
    counts_df = _count_rows(
        {table: landing.read(table) for table in audits.FRESHNESS_LIMITS}
    )
    return freshness_df.join(counts_df, "item").withColumn("step", F.lit("freshness"))


def _load_seeds(warehouse: Warehouse, landing: Landing) -> DataFrame:
    """Load the seeds. If validation fails, report the failure and keep the existing seed tables."""
    validation_failed = False
    try:
        load_seeds(warehouse, landing.folder)
    except suite.QualityError as error:
        log.error("The lists were not loaded:\n%s", error)
        validation_failed = True
    return _build_step_report(
        _count_rows({name: landing.read(name) for name in SEEDS}),
        "seed",
        "item",
        F.lit(validation_failed),
    )


def _snapshot_customers(
    warehouse: Warehouse, landing: Landing, now: datetime
) -> DataFrame:
    history = warehouse.customer_history()
    if landing.holds("raw_customer_extracts"):
        apply_extracts(history, landing.as_of(now).read("raw_customer_extracts"))
    take_snapshot(history, landing.read("raw_customers"), now)
    return _build_step_report(
        _count_rows({HISTORY: history.read()}), "snapshot", "item"
    )


def _count_rows(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        df.agg(*alias_columns(item=F.lit(name), row_count=F.count("*")))
        for name, df in tables.items()
    )


def _build_step_report(
    items_df: DataFrame,
    step: str,
    item_column: ColumnOrName,
    fails: Column | None = None,
) -> DataFrame:
    status = (
        F.lit("pass")
        if fails is None
        else first_matching_label({"fail": fails}, "pass")
    )
    metric_columns = [name for name in REPORT_COLUMNS[3:] if name in items_df.columns]
    return items_df.select(
        *alias_columns(step=F.lit(step), item=item_column, status=status),
        *metric_columns,
    )

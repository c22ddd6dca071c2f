"""The warehouse: a folder of mart tables, and the job that builds and refreshes them."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import alias_columns
from tillhouse.functions.numbers import to_money, null_to_zero, sum_money
from tillhouse.functions.times import as_utc
from tillhouse.ingestion.loader import EventLoader
from tillhouse.models.graph import MARTS, REPORTS, STAGING_MODELS, Models
from tillhouse.operators.joins import union_all
from tillhouse.plans.incremental import merge_recent
from tillhouse.plans.snapshot import HistoryTable
from tillhouse.session import run_concurrently
from tillhouse.sources import metastore
from tillhouse.sources.constants import create_literal_df
from tillhouse.sources.files import Folder
from tillhouse.sources.landing import Landing
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.seeds import SEEDS
from tillhouse.sources.table import Table

log = logging.getLogger(__name__)

# The column summed to produce each model's control total.
CONTROL_COLUMNS = {
    "stg_customer": "is_active",
    "stg_orders": "order_total",
    "stg_order_items": "line_total",
    "stg_payments": "payment_amount",
    "stg_products": "retail_price",
    "stg_reviews": "rating",
    "stg_sessions": "session_duration_seconds",
    "stg_marketing_events": "revenue",
    "dim_customers": "lifetime_value",
    "dim_products": "total_revenue",
    "fact_orders": "net_revenue",
    "agg_revenue_daily": "net_revenue",
    "agg_cohort_retention": "retained_customers",
    "agg_customer_ltv": "total_ltv",
    "agg_funnel_conversion": "total_revenue",
}

HISTORY = "snap_customer_status"
_STORED_MODELS = (*MARTS, *SEEDS, HISTORY)
_LAST_BUILD = (
    "landing_folder string, arrived_before timestamp_ntz, run_at timestamp_ntz"
)


class Warehouse:
    """Tables stored under one folder. Defaults to a scratch folder that lasts for the application's lifetime."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = folder or create_scratch_folder(spark)

    def path(self, name: str) -> str:
        """Return the storage path of the named table or job."""
        return f"{self.folder}/{name}"

    def table(self, name: str) -> Table:
        """Return a model's table. The order fact table is partitioned by month and sorted by date."""
        if name == "fact_orders":
            return Table(
                self.spark,
                self.path(name),
                partition_by="order_month",
                sort_by=["order_date"],
            )
        return (
            self.customer_history()
            if name == HISTORY
            else Table(self.spark, self.path(name))
        )

    def event_loader(self) -> EventLoader:
        """Return the loader that ingests events from API pages."""
        return EventLoader(self.spark, self.path("event_loader"))

    def customer_history(self) -> HistoryTable:
        """Return the SCD Type 2 table that tracks each customer's status, city and email."""
        return HistoryTable(self.spark, self.path(HISTORY))

    def with_loaded_events(self, landing: Landing) -> Landing:
        """Return the landing zone extended with ingested events, as read by all jobs on this warehouse.

        Until this warehouse has loaded events, the landing zone keeps any attached by another warehouse.
        """
        events = self.event_loader().events
        return replace(
            landing,
            loaded_events=(
                events if events.exists() else landing.loaded_events or events
            ),
        )

    def build(
        self,
        landing: Landing,
        now: datetime,
        *,
        lookback_days: int = 0,
        full_refresh: bool = False,
        marts: Collection[str] = MARTS,
    ) -> Models:
        """Build or refresh ``marts`` as of ``now``, publish the models as views, and return them.

        Dimensions and reports are overwritten. The order fact table is fully built on the first run or on
        ``full_refresh``, and otherwise loaded incrementally by ``merge_recent``. Unselected marts
        are read from their existing tables. Each table is updated in a single commit, so an interrupted
        build leaves all tables readable and is safe to retry.
        """
        if unknown := set(marts) - set(MARTS):
            raise ValueError(f"There are no marts named {sorted(unknown)}")
        models = Models(self.with_loaded_events(landing), now)

        def build_or_read_mart(name: str) -> None:
            table = self.table(name)
            if name in marts:
                if name == "fact_orders" and not full_refresh:
                    models[name] = merge_recent(
                        table,
                        models.fact_after,
                        "order_id",
                        "order_date",
                        lookback_days,
                    )
                else:
                    models[name] = table.replace(models[name])
                log.info("Stored %s", name)
            elif table.exists():
                models[name] = table.read()

        def build_order_marts() -> None:
            if "fact_orders" in marts:
                is_incremental = self.table("fact_orders").exists() and not full_refresh
                prepare_shared_orders = (
                    models.share_order_outcomes
                    if is_incremental
                    else models.share_orders
                )
                prepare_shared_orders()
            build_or_read_mart("dim_customers")
            build_or_read_mart("fact_orders")

        def materialize_campaign_funnel() -> None:
            if "agg_funnel_conversion" in marts:
                models["campaign_funnel"] = materialize(
                    models.campaign_funnel.drop("unique_customers")
                )

        run_concurrently(
            self.spark,
            build_order_marts,
            partial(build_or_read_mart, "dim_products"),
            materialize_campaign_funnel,
        )
        run_concurrently(
            self.spark,
            *(partial(build_or_read_mart, name) for name in REPORTS),
            partial(self._note_build, landing, now),
        )
        publish_views(models, (*STAGING_MODELS, *self._stored(MARTS)))
        return models

    def is_built(self) -> bool:
        """Return whether all mart tables exist."""
        return len(self._stored(MARTS)) == len(MARTS)

    def open(
        self, landing: Landing | None = None, now: datetime | None = None
    ) -> Models:
        """Return a built warehouse's models and publish them as views, along with any stored seeds and history.

        ``landing``, which the staging views read, and ``now`` default to the values from the last build.
        """
        stored_names = self._stored(_STORED_MODELS)
        if missing := [name for name in MARTS if name not in stored_names]:
            raise FileNotFoundError(
                f"{', '.join(missing)} have not been built in {self.folder}"
            )
        if landing is None or now is None:
            folder, arrived_before, run_at = self.table("last_build").read().first()
            landing = landing or Landing(self.spark, folder, arrived_before)
            now = now or run_at
        models = Models(self.with_loaded_events(landing), now)
        for name in stored_names:
            models[name] = self.table(name).read()
        publish_views(models, (*STAGING_MODELS, *stored_names))
        return models

    def register(self, schema: str, include_staging: bool = False) -> None:
        """Register the current versions of the marts, seeds and history as permanent views in a metastore schema.

        Staging models are defined in Python, so a metastore cannot store their definitions. With ``include_staging``,
        their current rows are materialized and registered too, for clients that cannot call ``open``.
        """
        tables = {name: self.table(name) for name in self._stored(_STORED_MODELS)}
        if include_staging:
            models = self.open()
            staging_tables = {
                name: self.table(f"staging/{name}") for name in STAGING_MODELS
            }
            run_concurrently(
                self.spark,
                *(
                    partial(table.replace, models[name])
                    for name, table in staging_tables.items()
                ),
            )
            tables |= staging_tables
        for name, table in tables.items():
            metastore.register(table, schema, name)

    def _stored(self, names: Iterable[str]) -> list[str]:
        return [name for name in names if self.table(name).exists()]

    def _note_build(self, landing: Landing, now: datetime) -> None:
        arrival_cutoff = landing.arrived_before and as_utc(landing.arrived_before)
        build_metadata = (
            Folder(self.spark, landing.folder).absolute_path(),
            arrival_cutoff,
            as_utc(now),
        )
        self.table("last_build").replace(
            create_literal_df(self.spark, [build_metadata], _LAST_BUILD)
        )


def publish_views(models: Models, names: Iterable[str]) -> None:
    """Register each named model as a session-scoped temporary view of the same name."""
    for name in names:
        models[name].createOrReplaceTempView(name)


def compute_control_totals(models: Models, names: Iterable[str]) -> DataFrame:
    """Return one row per model with its layer, row count and control total, for build reconciliation."""

    def compute_model_totals(name: str) -> DataFrame:
        layer = "staging" if name in STAGING_MODELS else "marts"
        return compute_control_total(
            models[name], CONTROL_COLUMNS[name], model=name, layer=layer
        )

    return union_all(map(compute_model_totals, names))


def compute_control_total(df: DataFrame, column: str, **labels: str) -> DataFrame:
    """Return one row with the given labels, the ``row_count``, and the sum of ``column`` as ``control_total``."""
    aggregations = alias_columns(
        row_count=F.count("*"), control_total=null_to_zero(sum_money(to_money(column)))
    )
    return df.agg(
        *(F.lit(value).alias(name) for name, value in labels.items()), *aggregations
    )

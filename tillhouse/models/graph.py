"""Dependency graph of the warehouse models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.clock import REPORTING_TIME
from tillhouse.functions.times import as_utc
from tillhouse.models import customers, orders, products, reports, staging, versions
from tillhouse.operators.joins import semi_join
from tillhouse.operators.running import SliceBoundaries
from tillhouse.sources.landing import Landing
from tillhouse.sources.scratch import materialize

STAGING_MODELS = (
    "stg_customer",
    "stg_orders",
    "stg_order_items",
    "stg_payments",
    "stg_products",
    "stg_reviews",
    "stg_sessions",
    "stg_marketing_events",
)

REPORTS = (
    "agg_revenue_daily",
    "agg_cohort_retention",
    "agg_customer_ltv",
    "agg_funnel_conversion",
)
MARTS = ("dim_customers", "dim_products", "fact_orders", *REPORTS)

# Models that provide a subset of a stored table's columns more cheaply than building the table.
MODEL_SUBSTITUTES = {
    "fact_orders": ("live_orders", "live_order_states"),
    "dim_customers": ("customer_profiles",),
    "snap_customer_status": ("status_history",),
}


class Models:
    """All models for one landing zone and run time, each defined lazily on first access.

    ``models[name] = df`` overrides a model with a DataFrame, such as a stored table, and models defined
    afterwards read the override. A stored table also overrides its ``MODEL_SUBSTITUTES``. The order fact
    must therefore be set only after the customer dimension, which is built from one of those substitutes.
    """

    def __init__(self, landing: Landing, now: datetime) -> None:
        self.landing = landing
        self.now = as_utc(now)
        self.given: set[str] = set()

    @classmethod
    def over(
        cls, spark: SparkSession, source: ModelSource, now: datetime = REPORTING_TIME
    ) -> Models:
        """Create models from a folder of raw tables as of ``now``, or return an existing instance unchanged."""
        return (
            source if isinstance(source, Models) else cls(Landing(spark, source), now)
        )

    @classmethod
    def afresh(cls, spark: SparkSession, source: ModelSource) -> Models:
        """Like ``over``, but recompute every model from the raw tables, ignoring overrides."""
        models = cls.over(spark, source)
        return cls(models.landing, models.now)

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def __setitem__(self, name: str, df: DataFrame) -> None:
        self.given.add(name)
        for model in (name, *MODEL_SUBSTITUTES.get(name, ())):
            setattr(self, model, df)

    def share_orders(self, lines: bool = True) -> None:
        """Materialize ``live_orders`` for jobs that build both the full fact table and other models from it.

        If ``lines`` is false, line item totals are computed only for consumers that select them.
        """
        live_orders = self.paid_orders.filter(~F.col("is_voided")).drop(
            *orders.LEDGER_DETAIL_COLUMNS
        )
        if lines:
            self["live_orders"] = materialize(
                orders.with_line_totals(live_orders, self.stg_order_items)
            )
        else:
            self["live_orders"] = orders.with_line_totals(
                materialize(live_orders), self.stg_order_items
            )

    def share_order_outcomes(self) -> None:
        """Materialize the few columns that an incremental fact load needs from historical orders."""
        self["order_outcomes"] = materialize(self.order_outcomes)

    def order_history(
        self, columns: Sequence[str], with_customers: bool = False
    ) -> DataFrame:
        """Select columns from live orders and their customer history, more cheaply than building the fact table."""
        if "fact_orders" in self.given and set(columns) <= set(
            self.fact_orders.columns
        ):
            return self.fact_orders.select(*columns)
        input_columns = [
            name
            for name in self.live_orders.columns
            if name in (*columns, *orders.HISTORY_INPUT_COLUMNS)
        ]
        live_orders = self.history_slices.computed_once(
            self.live_orders.select(input_columns)
        )
        attributes = (
            orders.customer_attributes(self.stg_customer) if with_customers else None
        )
        return orders.with_order_history(
            live_orders, self.history_slices, attributes
        ).select(*columns)

    def fact_after(self, cutoff_date: date | None) -> DataFrame:
        """Build the order fact rows dated after ``cutoff_date``, or all rows if it is None.

        Only those orders are built in full, from the raw rows that match their ids.
        """
        if cutoff_date is None:
            return orders.build_order_fact(
                self.live_orders, self.history_slices, self.dim_customers, self.now
            )
        order_date = F.col("order_date")
        read = self.landing.read
        recent_orders = materialize(
            self.order_outcomes.filter(order_date > cutoff_date).select(
                "order_id", "customer_id", order_date
            )
        )
        raw_orders = semi_join(
            read("raw_orders"),
            recent_orders.select(F.col("order_id").alias("id")),
            "id",
        )
        ledger = orders.with_payments(
            staging.current_orders(raw_orders),
            semi_join(self.stg_payments, recent_orders, "order_id"),
        )
        # A correction may move a line item to another order, so every loaded version of these items is needed.
        item_ids = materialize(
            semi_join(read("raw_order_items"), recent_orders, "order_id")
            .select("id")
            .distinct()
        )
        ledger = orders.with_line_totals(
            ledger,
            staging.current_order_items(
                semi_join(read("raw_order_items"), item_ids, "id")
            ),
        )

        slices = orders.history_slices(recent_orders)
        prior_orders = self.order_outcomes.filter(order_date <= cutoff_date)
        fact_input = slices.computed_once(ledger.drop(*orders.LEDGER_DETAIL_COLUMNS))
        return orders.build_order_fact(
            fact_input, slices, self.dim_customers, self.now, prior_orders
        )

    @cached_property
    def country_codes(self) -> DataFrame:
        return self.landing.read("country_codes")

    @cached_property
    def tax_rates(self) -> DataFrame:
        return self.landing.read("tax_rates")

    @cached_property
    def raw_marketing_events(self) -> DataFrame:
        return self.landing.read("raw_marketing_events")

    @cached_property
    def stg_customer(self) -> DataFrame:
        return staging.clean_customers(self.landing.read("raw_customers"))

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.clean_orders(self.landing.read("raw_orders"))

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.current_order_items(self.landing.read("raw_order_items"))

    @cached_property
    def stg_payments(self) -> DataFrame:
        return staging.clean_payments(self.landing.read("raw_payments"))

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.clean_products(self.landing.read("raw_products"))

    @cached_property
    def stg_reviews(self) -> DataFrame:
        return staging.clean_reviews(self.landing.read("raw_reviews"))

    @cached_property
    def stg_sessions(self) -> DataFrame:
        return staging.clean_sessions(self.landing.read("raw_sessions"))

    @cached_property
    def stg_marketing_events(self) -> DataFrame:
        return staging.current_events(self.raw_marketing_events)

    @cached_property
    def orders_current(self) -> DataFrame:
        return staging.current_orders(self.landing.read("raw_orders"))

    @cached_property
    def order_states(self) -> DataFrame:
        return staging.current_order_states(self.landing.read("raw_orders"))

    @cached_property
    def event_contents(self) -> DataFrame:
        return staging.current_event_contents(self.raw_marketing_events)

    @cached_property
    def event_steps(self) -> DataFrame:
        return staging.current_event_steps(self.raw_marketing_events)

    @cached_property
    def paid_orders(self) -> DataFrame:
        return orders.with_payments(self.orders_current, self.stg_payments)

    @cached_property
    def order_ledger(self) -> DataFrame:
        return orders.with_line_totals(self.paid_orders, self.stg_order_items)

    @cached_property
    def live_orders(self) -> DataFrame:
        """The order ledger without voided orders, which are excluded from customer history."""
        return self.order_ledger.filter(~F.col("is_voided"))

    @cached_property
    def live_order_states(self) -> DataFrame:
        return self.order_states.filter(~F.col("is_voided"))

    @cached_property
    def order_outcomes(self) -> DataFrame:
        return self.live_orders.select(*orders.TOTALS_INPUT_COLUMNS)

    @cached_property
    def history_slices(self) -> SliceBoundaries:
        """Slice boundaries from live orders if materialized; otherwise staged orders work as well and cost less."""
        is_materialized = self.given & {"live_orders", "fact_orders"}
        return orders.history_slices(
            self.live_orders if is_materialized else self.stg_orders
        )

    @cached_property
    def customer_orders(self) -> DataFrame:
        return self.order_history(orders.CUSTOMER_ORDER_COLUMNS, with_customers=True)

    @cached_property
    def status_history(self) -> DataFrame:
        """The customer version history without untracked attributes."""
        observations = versions.extract_customer_observations(
            self.landing.read("raw_customer_extracts")
        )
        return versions.build_customer_versions(
            observations.select("customer_id", *versions.TRACKED_COLUMNS, "valid_from")
        )

    @cached_property
    def fact_orders(self) -> DataFrame:
        return self.fact_after(None)

    @cached_property
    def buyers(self) -> DataFrame:
        return customers.aggregate_buyer_totals(self.order_outcomes)

    @cached_property
    def customer_profiles(self) -> DataFrame:
        """The customer dimension without quartile and segment, which require ranking all buyers."""
        return customers.customer_profiles(
            self.stg_customer, self.buyers, self.stg_reviews, self.now.date()
        )

    @cached_property
    def dim_customers(self) -> DataFrame:
        return customers.build_customer_dimension(
            self.stg_customer, self.buyers, self.stg_reviews, self.now.date()
        )

    @cached_property
    def dim_products(self) -> DataFrame:
        return products.build_product_dimension(
            self.stg_products, self.stg_order_items, self.stg_reviews
        )

    @cached_property
    def channel_funnel(self) -> DataFrame:
        return reports.channel_funnel(
            self.stg_sessions, self.order_history(reports.CHANNEL_INPUT_COLUMNS)
        )

    @cached_property
    def campaign_funnel(self) -> DataFrame:
        return reports.campaign_funnel(self.event_contents)

    @cached_property
    def agg_revenue_daily(self) -> DataFrame:
        return reports.build_daily_revenue(
            self.order_history(reports.REVENUE_INPUT_COLUMNS, with_customers=True)
        )

    @cached_property
    def agg_cohort_retention(self) -> DataFrame:
        return reports.build_cohort_retention(self.live_orders)

    @cached_property
    def agg_customer_ltv(self) -> DataFrame:
        return reports.build_customer_ltv(self.dim_customers)

    @cached_property
    def agg_funnel_conversion(self) -> DataFrame:
        return reports.build_funnel_conversion(
            self.channel_funnel, self.campaign_funnel
        )


# Input to a predefined query: a landing folder path, or a Models instance with its own run time and stored tables.
ModelSource = str | Models

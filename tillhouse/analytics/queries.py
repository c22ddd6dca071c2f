"""Analytics queries that run on the raw tables in a landing folder or the models of an open warehouse."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics import (
    attribution,
    customers,
    estimates,
    marketing,
    operations,
    sales,
)
from tillhouse.models.graph import Models, ModelSource
from tillhouse.models.queries import channel_funnel
from tillhouse.operators.joins import union_all
from tillhouse.plans.queries import fact_orders_drift, snap_customer_status
from tillhouse.plans.replay import replay_builds
from tillhouse.plans.seeding import load_seeds
from tillhouse.plans.warehouse import Warehouse, compute_control_total
from tillhouse.session import run_concurrently
from tillhouse.sources.seeds import build_country_lookup


def category_sales_monthly(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Return monthly sales, profit and price range by product category for completed orders."""
    models = Models.over(spark, shop)
    return sales.category_sales(
        models.stg_order_items, models.stg_products, models.live_orders
    )


def top_products_per_category(
    spark: SparkSession, shop: ModelSource, count: int = 10
) -> DataFrame:
    """Return the top ``count`` products by revenue in each category, with their ratings."""
    return sales.best_sellers(Models.over(spark, shop).dim_products, count)


def product_return_rates(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Compute product return rates, which the marts cannot provide because they exclude returned orders."""
    models = Models.over(spark, shop)
    return sales.return_rates(models.stg_order_items, models.order_states)


def products_bought_together(
    spark: SparkSession, shop: ModelSource, min_orders: int = 3
) -> DataFrame:
    """Return product pairs bought together in at least ``min_orders`` orders, with their lift."""
    models = Models.over(spark, shop)
    return sales.find_frequent_product_pairs(
        models.stg_order_items, models.live_order_states, min_orders
    )


def coupon_performance(
    spark: SparkSession, shop: ModelSource, reorder_days: int = 90
) -> DataFrame:
    """Return each coupon's total discount, net revenue and reorder rate within ``reorder_days``."""
    return sales.coupon_results(
        Models.over(spark, shop).order_history(sales.COUPON_INPUT_COLUMNS), reorder_days
    )


def payment_method_performance(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Return monthly success, failure and recovery metrics for each payment method."""
    return sales.payment_method_results(Models.over(spark, shop).stg_payments)


def regional_tax_report(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Compare tax charged with tax expected at the country's rate, per quarter and country."""
    models = Models.over(spark, shop)
    countries = build_country_lookup(models.country_codes, models.tax_rates)
    return sales.tax_by_country(models.live_orders, models.stg_customer, countries)


def order_status_durations(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Compute the time between order statuses, using the superseded order versions that the marts discard."""
    return operations.status_durations(Models.over(spark, shop).stg_orders)


def order_arrival_delays(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Return the distribution of days until order data is final, for sizing the order fact's lookback window."""
    models = Models.over(spark, shop)
    return operations.lookback_coverage(models.order_states, models.stg_payments)


def cohort_revenue_curves(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Return cumulative revenue per customer by cohort and months since first order."""
    return customers.cohort_revenue(Models.over(spark, shop).live_orders)


def customer_growth_monthly(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Break down monthly customer growth into new, retained, returning and lapsed customers."""
    models = Models.over(spark, shop)
    return customers.monthly_growth(models.live_orders, models.now.date())


def revenue_concentration(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Rank paying customers by lifetime value, with their cumulative share of revenue."""
    return customers.rank_customers_by_value(Models.over(spark, shop).customer_profiles)


def orders_with_status_at_purchase(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Return each order with its customer's status and city as of the order time."""
    models = Models.over(spark, shop)
    return customers.status_at_purchase(models.orders_current, models.status_history)


def account_status_transitions(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Count account status transitions per extract, with the average time spent in the previous status."""
    return customers.status_transitions(Models.over(spark, shop).status_history)


def event_properties_breakdown(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Return monthly event counts and revenue by device and country."""
    return marketing.events_by_device_and_country(
        Models.over(spark, shop).event_contents
    )


def session_event_funnel(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Return each event session's progress through the ordered funnel: view, cart, checkout and purchase."""
    return marketing.session_funnel(Models.over(spark, shop).event_steps)


def identity_stitching(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Map each browser to its household so that anonymous activity can be attributed to customers."""
    landing = Models.over(spark, shop).landing
    return marketing.resolve_households(
        landing.read("raw_sessions"), landing.read("raw_marketing_events")
    )


def campaign_last_touch(
    spark: SparkSession, shop: ModelSource, window: timedelta = timedelta(days=7)
) -> DataFrame:
    """Attribute each completed order to its customer's last campaign touchpoint in the preceding ``window``."""
    models = Models.over(spark, shop)
    return attribution.attribute_last_touch(
        models.order_ledger, models.event_contents, window
    )


def tracked_purchase_matching(
    spark: SparkSession, shop: ModelSource, window: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Match purchase events to orders to reconcile tracked revenue with booked revenue."""
    models = Models.over(spark, shop)
    return attribution.match_purchases_to_orders(
        models.event_contents, models.orders_current, window
    )


def channel_removal_attribution(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Attribute conversions to channels by their Markov chain removal effect."""
    return attribution.attribute_by_removal_effect(
        Models.over(spark, shop).stg_sessions
    )


def approx_campaign_reach(
    spark: SparkSession, shop: ModelSource, warehouse_dir: str | None = None
) -> DataFrame:
    """Store monthly reach sketches and return each campaign's estimated reach per month and overall (period "all")."""
    monthly_sketches = estimates.monthly_reach_sketches(
        Models.over(spark, shop).event_contents
    )
    stored_sketches = (
        Warehouse(spark, warehouse_dir)
        .table("campaign_reach_sketches")
        .replace(monthly_sketches)
    )
    monthly_reach = estimates.reach_by_period(
        stored_sketches, F.date_format("month", "yyyy-MM")
    )
    return monthly_reach.unionByName(
        estimates.reach_by_period(stored_sketches, F.lit("all"))
    )


def approx_active_customers(
    spark: SparkSession, shop: ModelSource, days: int = 30
) -> DataFrame:
    """Estimate distinct customers and browsers for each day over a trailing window of ``days`` days."""
    return estimates.rolling_audience(Models.over(spark, shop).stg_sessions, days)


def approx_ltv_segments(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Segment buyers by approximate lifetime value quartile, avoiding a global ranking."""
    return estimates.segment_customers_by_value(
        Models.over(spark, shop).customer_profiles
    )


def approx_session_durations(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Estimate p50, p90 and p99 session duration by channel and device."""
    return estimates.session_durations(Models.over(spark, shop).stg_sessions)


def approx_top_event_products(
    spark: SparkSession, shop: ModelSource, share: float = 0.01
) -> DataFrame:
    """Estimate each month's top products by intent events, without counting every product."""
    return estimates.estimate_top_products(
        Models.over(spark, shop).event_contents, share
    )


def warehouse_analyses(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Run nine analyses against a stored warehouse and return the row count and a control total for each.

    Given a landing folder, first replay the scheduled runs, then open the resulting warehouse in a new session.
    """
    models = Models.over(spark, shop)
    if "fact_orders" not in models.given:
        warehouse = Warehouse(spark)
        run_concurrently(
            spark,
            partial(replay_builds, warehouse, shop),
            partial(load_seeds, warehouse, models.landing.folder),
            partial(snap_customer_status, spark, shop, warehouse.folder),
        )
        models = Warehouse(spark.newSession(), warehouse.folder).open()

    control_columns = {
        cohort_revenue_curves: "cumulative_revenue",
        category_sales_monthly: "gross_profit",
        regional_tax_report: "tax_expected",
        channel_funnel: "total_revenue",
        revenue_concentration: "lifetime_value",
        top_products_per_category: "total_revenue",
        payment_method_performance: "recovered_failures",
        account_status_transitions: "customers",
        fact_orders_drift: "revenue_gap",
    }
    totals = (
        compute_control_total(
            analysis(models.landing.spark, models), column, analysis=analysis.__name__
        )
        for analysis, column in control_columns.items()
    )
    return Warehouse(spark).table("analysis_totals").replace(union_all(totals))

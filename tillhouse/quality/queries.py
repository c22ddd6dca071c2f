"""Query entry points for checks and audits, run against a folder of raw tables or an open warehouse's models."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import alias_columns
from tillhouse.models.graph import Models, ModelSource
from tillhouse.plans.replay import get_stored_and_rebuilt_facts
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality import audits, declared, duplicates, suite
from tillhouse.quality.checks import Rule
from tillhouse.sources.scratch import materialize


def _prepare_models(spark: SparkSession, shop: ModelSource) -> Models:
    """Prepare the models so orders, events and the customer dimension are computed once for all checks."""
    if "fact_orders" in Models.over(spark, shop).given:
        return shop
    models = Models.afresh(spark, shop)
    models.share_orders(lines=False)
    models["dim_customers"] = materialize(models.dim_customers)
    models["event_contents"] = models.stg_marketing_events
    return models


def _find_violating_orders(
    rule: Rule, spark: SparkSession, shop: ModelSource
) -> DataFrame:
    """Return orders that violate a row-level rule. These rules need no order history or customer data."""
    return rule.violations({"fact_orders": Models.over(spark, shop).live_orders})


def quality_suite(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Return the failure count and status of every declared check."""
    return suite.run_checks(_prepare_models(spark, shop), declared.CHECKS)


def dq_not_null(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Return the row count and null count for each required column."""
    return suite.count_nulls(_prepare_models(spark, shop), declared.NOT_NULL_CHECKS)


def dq_unique(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Return duplicate values in columns that must be unique."""
    return suite.find_failing_values(
        _prepare_models(spark, shop), declared.UNIQUE_CHECKS
    )


def dq_accepted_values(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Return values outside the accepted set for each categorical column."""
    return suite.find_failing_values(
        _prepare_models(spark, shop), declared.ACCEPTED_VALUES_CHECKS
    )


def dq_relationships(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Return rows whose foreign key has no matching parent row."""
    return suite.find_orphan_rows(_prepare_models(spark, shop), declared.RELATIONSHIPS)


def dq_customer_lifespan(
    spark: SparkSession, shop: ModelSource, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize customer lifespans and write customers with a negative lifespan to ``dq_customer_lifespan``."""
    rule = declared.CUSTOMER_LIFESPAN
    lifespan_days = F.col("customer_lifespan_days")
    customers = materialize(
        Models.over(spark, shop).customer_profiles.select(*rule.shows)
    )
    Warehouse(spark, warehouse_dir).table(rule.name).replace(
        rule.violations({rule.model: customers})
    )
    summary = alias_columns(
        checked_customers=F.count("*"),
        offending_customers=F.count_if(F.expr(rule.forbids)),
        min_lifespan_days=F.min(lifespan_days),
        max_lifespan_days=F.max(lifespan_days),
    )
    return customers.agg(*summary)


def dq_delivered_has_payment(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Return delivered orders without a successful payment."""
    return _find_violating_orders(declared.DELIVERED_HAS_PAYMENT, spark, shop)


def dq_order_total(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Return orders with a negative total."""
    return _find_violating_orders(declared.ORDER_TOTAL, spark, shop)


def dq_payment_overage(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Return orders overcharged by more than one dollar."""
    return _find_violating_orders(declared.PAYMENT_OVERAGE, spark, shop)


def dq_net_revenue(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Return completed orders with negative net revenue."""
    return _find_violating_orders(declared.NET_REVENUE, spark, shop)


def dq_ratings(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Return reviews whose rating is null or outside the range 1 to 5."""
    return declared.RATINGS.violations(Models.over(spark, shop))


def dq_one_first_order(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Return customers with multiple first orders in the rebuilt or incrementally replayed fact table."""
    incremental, rebuilt = get_stored_and_rebuilt_facts(
        spark, shop, ("order_id", "order_date", "customer_id", "is_first_order")
    )
    facts = {"fact_orders": rebuilt, "fact_orders_incremental": incremental}
    violations = suite.find_failing_values(
        facts, [replace(declared.ONE_FIRST_ORDER, model=name) for name in facts]
    )
    report_columns = alias_columns(
        customer_id=F.col("bad_value").cast("bigint"), first_order_count="occurrences"
    )
    return violations.select("model", *report_columns)


def source_freshness(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Return the freshness status of each raw source, based on its latest row."""
    models = Models.over(spark, shop)
    return audits.check_freshness(models.landing, models.now)


def source_volume_audit(
    spark: SparkSession, shop: ModelSource, usual_days: int = 28, factor: int = 3
) -> DataFrame:
    """Compare each source's daily row count with its baseline to catch partial loads that pass freshness checks."""
    return audits.audit_daily_volumes(
        Models.over(spark, shop).landing, usual_days, factor
    )


def parse_failure_audit(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Count the raw dates and timestamps that staging silently converts to null, per column."""
    return audits.count_parse_failures(Models.over(spark, shop).landing)


def orders_quarantine(
    spark: SparkSession, shop: ModelSource, warehouse_dir: str | None = None
) -> DataFrame:
    """Write valid and invalid orders to separate tables, and return the invalid ones with their failure reasons."""
    models = Models.over(spark, shop)
    warehouse = Warehouse(spark, warehouse_dir)
    quarantine_table = warehouse.table("orders_quarantine")
    audits.quarantine_orders(
        models.orders_current,
        models.stg_customer,
        warehouse.table("orders_clean"),
        quarantine_table,
    )
    return quarantine_table.read().select(
        "order_id",
        "customer_id",
        "order_date",
        "order_status",
        "order_total",
        "reasons",
    )


def order_reconciliation(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Return orders whose header, line items and payments don't reconcile, with each discrepancy."""
    return audits.find_unreconciled_orders(Models.over(spark, shop).order_ledger)


def unbacked_reviews(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Return reviews marked as verified that have no matching purchase."""
    models = Models.over(spark, shop)
    return audits.find_reviews_without_purchase(
        models.stg_reviews, models.order_states, models.stg_order_items
    )


def duplicate_accounts(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Return accounts linked by a shared email or phone number, each with the oldest account in its group."""
    return duplicates.find_linked_accounts(Models.over(spark, shop).stg_customer)


def duplicate_charges(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Return orders overpaid because of duplicate charges, with the refundable amount."""
    models = Models.over(spark, shop)
    return duplicates.find_duplicate_charges(models.order_ledger, models.stg_payments)


def duplicate_reviews(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Return reviews resubmitted under a new ID, which are double-counted in product ratings."""
    return duplicates.find_duplicate_reviews(Models.over(spark, shop).stg_reviews)

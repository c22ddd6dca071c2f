"""Query entry points for the staging and intermediate models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import alias_columns
from tillhouse.functions.text import surrogate_key
from tillhouse.models import customers, orders
from tillhouse.models.graph import Models, ModelSource


def stg_customer(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Return customers with normalised contact data, city and status."""
    return Models.over(spark, shop).stg_customer


def stg_orders(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Return every loaded version of each order, with parsed dates and dollar amounts."""
    return Models.over(spark, shop).stg_orders


def orders_current(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Return the latest version of each order."""
    return Models.over(spark, shop).orders_current


def stg_order_items(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Return the latest version of each order line, with amounts in dollars."""
    return Models.over(spark, shop).stg_order_items


def stg_payments(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Return payment attempts and refunds with normalised method and status."""
    return Models.over(spark, shop).stg_payments


def stg_products(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Return the product catalogue with dollar prices and gross margins at list price."""
    return Models.over(spark, shop).stg_products


def stg_reviews(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Return product reviews with sentiment derived from the rating."""
    return Models.over(spark, shop).stg_reviews


def stg_sessions(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Return website sessions with parsed timestamps and session duration."""
    return Models.over(spark, shop).stg_sessions


def stg_marketing_events(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Return the most recently fetched version of each marketing event, with its funnel stage."""
    return Models.over(spark, shop).stg_marketing_events


def order_line_surrogate_keys(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Return order lines with MD5 surrogate keys that other systems can reproduce from the same IDs."""
    keys = alias_columns(
        line_key=surrogate_key("order_id", "product_id", "order_item_id"),
        order_product_key=surrogate_key("order_id", "product_id"),
    )
    return stg_order_items(spark, shop).select(
        "order_item_id", "order_id", "product_id", *keys
    )


def int_orders_enriched(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Return current orders with line totals, payment outcome, net revenue and fulfilment status."""
    return Models.over(spark, shop).order_ledger.select(orders.ENRICHED_ORDER_COLUMNS)


def int_payment_rollups(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Return current orders with their primary payment and totals across all payment attempts."""
    return Models.over(spark, shop).order_ledger.select(orders.PAYMENT_ROLLUP_COLUMNS)


def int_customer_orders(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Return non-voided orders with per-customer sequence numbers and running totals."""
    return Models.afresh(spark, shop).customer_orders


def int_customer_lifetime(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Return each customer's lifetime order and review metrics, with their value quartile among all buyers."""
    return Models.over(spark, shop).dim_customers.select(customers.LIFETIME_COLUMNS)


def channel_funnel(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Return conversion, revenue and customer acquisition metrics per marketing channel."""
    return Models.over(spark, shop).channel_funnel


def campaign_funnel(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Return view, cart, checkout and purchase counts with conversion rates per campaign and month."""
    return Models.over(spark, shop).campaign_funnel

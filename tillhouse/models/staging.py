"""Staging models that rename, clean and cast raw columns. Unparseable values become null; their rows are kept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.labels import first_matching_label, holds, map_to_label
from tillhouse.functions.numbers import cents_to_dollars, null_to_zero, percentage
from tillhouse.functions.text import (
    blank_to_null,
    lower_trimmed,
    parse_flag,
    title_case,
    upper_trimmed,
)
from tillhouse.functions.times import (
    month_start,
    parse_any_date,
    parse_date,
    parse_time,
    seconds_between,
)
from tillhouse.operators.latest import get_latest_rows

# Known order statuses, in lifecycle order.
ORDER_STATUSES = ("pending", "placed", "shipped", "delivered", "returned", "cancelled")

# Statuses of voided orders, which are excluded from revenue.
VOIDED_STATUSES = ["cancelled", "returned"]

# The funnel stage of each marketing event type.
EVENT_CATEGORIES = {
    "page_view": "awareness",
    "search": "awareness",
    "add_to_cart": "consideration",
    "wishlist_add": "consideration",
    "checkout_started": "intent",
    "purchase": "conversion",
    "email_open": "retention",
    "email_click": "retention",
}


def clean_customers(raw: DataFrame, *keep: str) -> DataFrame:
    """Clean customers without deduplicating; ``keep`` lists extra columns to pass through."""
    status = lower_trimmed("account_status")
    return raw.select(
        F.col("id").alias("customer_id"),
        "first_name",
        "last_name",
        F.concat("first_name", F.lit(" "), "last_name").alias("full_name"),
        lower_trimmed("email").alias("email"),
        F.trim("phone").alias("phone"),
        upper_trimmed("country_code").alias("country_code"),
        title_case("city").alias("city"),
        parse_date("signup_date").alias("signup_date"),
        status.alias("account_status"),
        blank_to_null("referral_code").alias("referral_code"),
        holds(status == "active").alias("is_active"),
        "_loaded_at",
        *keep,
    )


def clean_orders(raw: DataFrame, *keep: str) -> DataFrame:
    """Clean orders without deduplicating; ``keep`` lists extra columns to pass through."""
    status = lower_trimmed("status")
    return raw.select(
        F.col("id").alias("order_id"),
        "customer_id",
        parse_any_date("order_date").alias("order_date"),
        parse_time("created_at").alias("created_at"),
        parse_time("updated_at").alias("updated_at"),
        status.alias("order_status"),
        "shipping_address",
        "billing_address",
        blank_to_null("coupon_code").alias("coupon_code"),
        cents_to_dollars("subtotal_cents").alias("subtotal"),
        cents_to_dollars("discount_cents").alias("discount_amount"),
        cents_to_dollars("tax_cents").alias("tax_amount"),
        cents_to_dollars("total_cents").alias("order_total"),
        holds(status.isin(VOIDED_STATUSES)).alias("is_voided"),
        holds(status == "returned").alias("is_returned"),
        "_loaded_at",
        *keep,
    )


def current_orders(raw: DataFrame) -> DataFrame:
    """Return the latest version of each order, which fully replaces earlier versions."""
    return clean_orders(get_latest_rows(raw, "id", "_loaded_at"))


def current_order_states(raw: DataFrame) -> DataFrame:
    """Return each order's latest customer, date and status without reading address or amount columns."""
    latest_orders = clean_orders(
        get_latest_rows(raw, "id", "_loaded_at", through="status")
    )
    status_columns = ("order_status", "is_voided", "is_returned")
    return latest_orders.select(
        "order_id", "customer_id", "order_date", *status_columns, "_loaded_at"
    )


def current_order_items(raw: DataFrame) -> DataFrame:
    """Return the latest version of each order line, with amounts in dollars."""
    line_cents = F.col("unit_price_cents") * F.col("quantity") - F.col("discount_cents")
    return get_latest_rows(raw, "id", "_loaded_at").select(
        F.col("id").alias("order_item_id"),
        "order_id",
        "product_id",
        "quantity",
        cents_to_dollars("unit_price_cents").alias("unit_price"),
        cents_to_dollars("discount_cents").alias("item_discount"),
        cents_to_dollars(line_cents).alias("line_total"),
        "_loaded_at",
    )


def clean_payments(raw: DataFrame) -> DataFrame:
    """Clean payments, returning one row per payment attempt or refund."""
    status = lower_trimmed("status")
    return raw.select(
        F.col("id").alias("payment_id"),
        "order_id",
        lower_trimmed("payment_method").alias("payment_method"),
        status.alias("payment_status"),
        upper_trimmed("currency").alias("currency"),
        cents_to_dollars("amount_cents").alias("payment_amount"),
        parse_time("processed_at").alias("processed_at"),
        blank_to_null("gateway_ref").alias("gateway_ref"),
        holds(status == "success").alias("is_successful"),
        holds(status == "refunded").alias("is_refunded"),
        "_loaded_at",
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Clean catalogue products and compute the gross margin at list price."""
    return raw.select(
        F.col("id").alias("product_id"),
        F.trim("name").alias("product_name"),
        title_case("category").alias("category"),
        title_case("subcategory").alias("subcategory"),
        upper_trimmed("sku").alias("sku"),
        cents_to_dollars("cost_cents").alias("cost_price"),
        cents_to_dollars("price_cents").alias("retail_price"),
        percentage(F.col("price_cents") - F.col("cost_cents"), "price_cents").alias(
            "gross_margin_pct"
        ),
        parse_flag("is_active").alias("is_active"),
        parse_date("created_at").alias("created_at"),
        "_loaded_at",
    )


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Clean reviews and derive sentiment from the rating. A null rating is labelled negative."""
    rating = F.col("rating")
    return raw.select(
        F.col("id").alias("review_id"),
        "product_id",
        "customer_id",
        "order_id",
        "rating",
        blank_to_null("review_text").alias("review_text"),
        first_matching_label(
            {"positive": rating >= 4, "neutral": rating == 3}, "negative"
        ).alias("sentiment"),
        parse_date("submitted_at").alias("submitted_at"),
        parse_flag("is_verified").alias("is_verified"),
        "_loaded_at",
    )


def clean_sessions(raw: DataFrame) -> DataFrame:
    """Clean website sessions. A session that ends before it starts has a negative duration."""
    parsed = raw.withColumns(
        {
            "session_started_at": parse_time("session_start"),
            "session_ended_at": parse_time("session_end"),
        }
    )
    return parsed.select(
        F.col("id").alias("session_id"),
        "anonymous_id",
        "customer_id",
        "session_started_at",
        "session_ended_at",
        seconds_between("session_started_at", "session_ended_at").alias(
            "session_duration_seconds"
        ),
        lower_trimmed("channel").alias("channel"),
        *(
            blank_to_null(name).alias(name)
            for name in ("utm_source", "utm_medium", "utm_campaign", "landing_page")
        ),
        lower_trimmed("device_type").alias("device_type"),
        upper_trimmed("country_code").alias("country_code"),
        parse_flag("converted").alias("did_convert"),
        "order_id",
        "_loaded_at",
    )


def clean_events(raw: DataFrame, *keep: str) -> DataFrame:
    """Clean marketing events without deduplicating; ``keep`` lists extra columns to pass through.

    The category is derived from the raw event type, so "Purchase" is normalised to
    "purchase" but still categorised as "other".
    """
    return raw.withColumn("occurred_at", parse_time("occurred_at")).select(
        "event_id",
        lower_trimmed("event_type").alias("event_type"),
        "customer_id",
        "anonymous_id",
        "session_id",
        "occurred_at",
        month_start("occurred_at").alias("event_month"),
        first_matching_label({"known": F.isnotnull("customer_id")}, "anonymous").alias(
            "customer_type"
        ),
        blank_to_null("page_url").alias("page_url"),
        "product_id",
        blank_to_null("campaign_id").alias("campaign_id"),
        blank_to_null("email_subject").alias("email_subject"),
        cents_to_dollars(null_to_zero("revenue_cents")).alias("revenue"),
        "properties",
        map_to_label("event_type", EVENT_CATEGORIES, "other").alias("event_category"),
        "_fetched_at",
        "_batch_id",
        *keep,
    )


def current_events(raw: DataFrame) -> DataFrame:
    """Return the most recently fetched version of each marketing event."""
    return clean_events(get_latest_rows(raw, "event_id", "_fetched_at"))


def current_event_contents(raw: DataFrame) -> DataFrame:
    """Return ``current_events`` without ``_batch_id``, to avoid reading or shuffling lineage metadata."""
    return clean_events(
        get_latest_rows(raw, "event_id", "_fetched_at", through="revenue_cents")
    ).drop("_batch_id")


def current_event_steps(raw: DataFrame) -> DataFrame:
    """Return each event's latest type, session and timestamp without reading properties or URLs."""
    latest_events = clean_events(
        get_latest_rows(raw, "event_id", "_fetched_at", through="occurred_at")
    )
    return latest_events.select("event_id", "event_type", "session_id", "occurred_at")

"""Data quality check definitions for the warehouse models."""

from __future__ import annotations

from tillhouse.models.staging import ORDER_STATUSES
from tillhouse.quality.checks import (
    AcceptedValues,
    AtMostOne,
    Check,
    NotNull,
    Relationship,
    Rule,
    Unique,
)

# Columns that must not be null, by model.
NOT_NULL_COLUMNS = {
    "stg_customer": "customer_id email account_status signup_date country_code",
    "stg_orders": "order_id customer_id order_status order_total order_date",
    "stg_order_items": "order_item_id order_id product_id quantity unit_price",
    "stg_products": "product_id sku retail_price category is_active",
    "stg_payments": "payment_id order_id payment_method payment_status payment_amount",
    "stg_sessions": "session_id channel device_type did_convert",
    "stg_reviews": "review_id product_id customer_id rating sentiment",
    "stg_marketing_events": "event_id event_type occurred_at event_category",
    "dim_customers": "customer_id full_name email customer_segment customer_tier churn_status lifetime_value",
    "dim_products": "product_id sku",
    "fact_orders": "order_id customer_id order_date order_status net_revenue is_first_order loaded_at",
    "agg_revenue_daily": "order_date net_revenue",
    "agg_cohort_retention": "cohort_month months_since_first_order retention_rate_pct",
    "agg_funnel_conversion": "channel",
    "agg_customer_ltv": "customer_segment",
    "country_codes": "country_code",
    "tax_rates": "country_code tax_rate_pct",
}

# Columns that must be unique individually (not as a composite key), by model.
UNIQUE_COLUMNS = {
    "stg_customer": "customer_id email",
    "stg_orders": "order_id",
    "stg_order_items": "order_item_id",
    "stg_products": "product_id sku",
    "stg_payments": "payment_id",
    "stg_sessions": "session_id",
    "stg_reviews": "review_id",
    "stg_marketing_events": "event_id",
    "dim_customers": "customer_id email",
    "dim_products": "product_id sku",
    "fact_orders": "order_id",
    "agg_revenue_daily": "order_date",
    "agg_funnel_conversion": "channel",
    "country_codes": "country_code",
    "tax_rates": "country_code",
}

# Accepted values for each categorical column.
ACCEPTED_VALUES = {
    ("stg_customer", "account_status"): ("active", "churned", "suspended"),
    ("stg_orders", "order_status"): ORDER_STATUSES,
    ("stg_payments", "payment_method"): (
        "credit_card",
        "paypal",
        "upi",
        "bank_transfer",
    ),
    ("stg_payments", "payment_status"): ("pending", "success", "failed", "refunded"),
    ("stg_sessions", "channel"): (
        "organic",
        "paid_search",
        "email",
        "social",
        "direct",
    ),
    ("stg_reviews", "rating"): (1, 2, 3, 4, 5),
    ("stg_reviews", "sentiment"): ("positive", "neutral", "negative"),
    ("stg_marketing_events", "event_type"): (
        "page_view",
        "add_to_cart",
        "checkout_started",
        "purchase",
        "email_open",
        "email_click",
        "wishlist_add",
        "search",
    ),
    ("stg_marketing_events", "event_category"): (
        "awareness",
        "consideration",
        "intent",
        "conversion",
        "retention",
        "other",
    ),
    ("dim_customers", "customer_segment"): ("vip", "loyal", "potential", "new"),
    ("dim_customers", "customer_tier"): (
        "gold",
        "silver",
        "bronze",
        "starter",
        "no_purchase",
    ),
    ("dim_customers", "churn_status"): (
        "churned",
        "at_risk",
        "active",
        "highly_active",
        "never_ordered",
    ),
    ("dim_products", "performance_tier"): (
        "hero",
        "strong",
        "average",
        "weak",
        "no_sales",
    ),
    ("dim_products", "price_tier"): ("premium", "mid_range", "value", "budget"),
    ("fact_orders", "order_status"): ORDER_STATUSES,
    ("fact_orders", "delivery_speed"): ("same_day", "fast", "standard", "slow"),
}

RELATIONSHIPS = (
    Relationship("stg_orders", "customer_id", parent="stg_customer", row_id="order_id"),
    Relationship(
        "stg_order_items", "order_id", parent="stg_orders", row_id="order_item_id"
    ),
    Relationship(
        "stg_order_items", "product_id", parent="stg_products", row_id="order_item_id"
    ),
    Relationship("stg_payments", "order_id", parent="stg_orders", row_id="payment_id"),
    Relationship(
        "stg_reviews", "product_id", parent="stg_products", row_id="review_id"
    ),
    Relationship(
        "stg_reviews", "customer_id", parent="stg_customer", row_id="review_id"
    ),
    Relationship(
        "fact_orders", "customer_id", parent="dim_customers", row_id="order_id"
    ),
)

_ORDER_COLUMNS = ("order_id", "customer_id", "order_date")

CUSTOMER_LIFESPAN = Rule(
    "dq_customer_lifespan",
    "dim_customers",
    forbids="customer_lifespan_days < 0",
    shows=(
        "customer_id",
        "full_name",
        "first_order_date",
        "most_recent_order_date",
        "customer_lifespan_days",
    ),
)
DELIVERED_HAS_PAYMENT = Rule(
    "dq_delivered_has_payment",
    "fact_orders",
    forbids="order_status = 'delivered' AND payment_is_successful IS NOT TRUE",
    shows=(
        *_ORDER_COLUMNS,
        "order_status",
        "payment_is_successful",
        "payment_status",
        "total_amount_collected",
    ),
)
ORDER_TOTAL = Rule(
    "dq_order_total",
    "fact_orders",
    forbids="order_total < 0",
    shows=(*_ORDER_COLUMNS, "order_total", "subtotal", "discount_amount"),
)
PAYMENT_OVERAGE = Rule(
    "dq_payment_overage",
    "fact_orders",
    forbids="payment_is_successful AND total_amount_collected - order_total > 1.00",
    shows=(
        "order_id",
        "order_total",
        "total_amount_collected",
        "CAST(total_amount_collected - order_total AS DECIMAL(18, 2)) AS overage",
    ),
)
NET_REVENUE = Rule(
    "dq_net_revenue",
    "fact_orders",
    forbids="is_completed_order AND net_revenue < 0",
    shows=(
        *_ORDER_COLUMNS,
        "net_revenue",
        "order_status",
        "total_amount_refunded",
        "total_amount_collected",
    ),
)
RATINGS = Rule(
    "dq_ratings",
    "stg_reviews",
    forbids="(rating BETWEEN 1 AND 5) IS NOT TRUE",
    shows=("review_id", "product_id", "customer_id", "rating"),
)
ONE_FIRST_ORDER = AtMostOne(
    "dq_one_first_order", "fact_orders", where="is_first_order", per="customer_id"
)

NOT_NULL_CHECKS = tuple(
    NotNull(model, column)
    for model, columns in NOT_NULL_COLUMNS.items()
    for column in columns.split()
)
UNIQUE_CHECKS = tuple(
    Unique(model, column)
    for model, columns in UNIQUE_COLUMNS.items()
    for column in columns.split()
)
ACCEPTED_VALUES_CHECKS = tuple(
    AcceptedValues(model, column, values)
    for (model, column), values in ACCEPTED_VALUES.items()
)
RULES = (
    CUSTOMER_LIFESPAN,
    DELIVERED_HAS_PAYMENT,
    ORDER_TOTAL,
    PAYMENT_OVERAGE,
    NET_REVENUE,
    RATINGS,
)

CHECKS: tuple[Check, ...] = (
    *NOT_NULL_CHECKS,
    *UNIQUE_CHECKS,
    *ACCEPTED_VALUES_CHECKS,
    *RELATIONSHIPS,
    *RULES,
    ONE_FIRST_ORDER,
)

"""Order models.

All per-order columns are computed once, in the order ledger, with a single pass over payments and
one over line items. Both are aggregated to one row per order before they are joined, so those
joins cannot be skewed, and Spark eliminates a join when none of its columns is selected.
The published order models are projections of the ledger, before or after the customer history
columns are added.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import alias_columns
from tillhouse.functions.labels import first_matching_label, holds, map_to_label
from tillhouse.functions.numbers import to_money, null_to_zero, sum_money
from tillhouse.functions.times import day_of, minutes_between, time_literal
from tillhouse.operators.joins import union_all
from tillhouse.operators.latest import sort_key
from tillhouse.operators.running import SliceBoundaries, with_running_values

# Priority for choosing an order's primary payment: lowest rank first, unlisted statuses last.
PAYMENT_STATUS_RANKS = {"success": 1, "refunded": 2, "pending": 3, "failed": 4}

# Fulfilment status for each order status. Unlisted statuses, including "placed", map to "unknown".
FULFILMENT_STATUSES = {
    "delivered": "fulfilled",
    "shipped": "in_transit",
    "returned": "returned",
    "cancelled": "cancelled",
    "pending": "pending",
}

# Maximum days to resolution for each delivery speed. Longer or unknown durations are "slow".
DELIVERY_SPEEDS = {"same_day": 1, "fast": 3, "standard": 7}

ENRICHED_ORDER_COLUMNS = """
    order_id customer_id order_date created_at updated_at order_status is_returned is_voided coupon_code
    subtotal discount_amount tax_amount order_total item_count total_units items_subtotal items_discount_total
    payment_attempt_count has_successfull_payment has_refund successfull_payment_method total_collected
    total_refunded net_revenue fulfilment_status days_to_resolution is_completed_order _loaded_at
""".split()

PAYMENT_ROLLUP_COLUMNS = """
    order_id order_total order_date primary_payment_id primary_payment_method primary_payment_status
    primary_payment_amount primary_processed_at payment_is_successful payment_is_refunded
    total_payment_attempts total_amount_collected total_amount_refunded failed_attempt_count first_attempt_at
    last_attempt_at minutes_to_payment_success net_amount_collected is_fully_paid had_payment_retry _loaded_at
""".split()

CUSTOMER_ORDER_COLUMNS = """
    order_id customer_id order_date order_status fulfilment_status is_voided order_total subtotal
    discount_amount tax_amount net_revenue item_count items_subtotal items_discount_total total_units
    payment_attempt_count has_successfull_payment has_refund successfull_payment_method total_collected
    total_refunded is_completed_order is_returned coupon_code days_to_resolution customer_order_number
    is_first_order previous_order_date days_since_previous_order running_lifetime_value
    running_completed_order_count customer_name customer_email country_code customer_signup_date
    customer_account_status days_since_signup _loaded_at
""".split()

FACT_COLUMNS = """
    order_id customer_id order_date order_month order_quarter order_year order_day_of_week is_weekend_order
    order_status fulfilment_status is_completed_order is_returned is_voided coupon_code has_coupon
    customer_name customer_email country_code customer_signup_date customer_account_status days_since_signup
    customer_order_number is_first_order previous_order_date days_since_previous_order customer_segment
    customer_tier churn_status is_referred order_total subtotal discount_amount tax_amount net_revenue
    item_count total_units items_subtotal items_discount_total payment_method payment_status
    payment_is_successful payment_is_refunded total_payment_attempts total_amount_collected
    total_amount_refunded net_amount_collected failed_attempt_count had_payment_retry is_fully_paid
    minutes_to_payment_success days_to_resolution delivery_speed loaded_at
""".split()

# Ledger columns required to compute customer history and customer totals, respectively.
HISTORY_INPUT_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "coupon_code",
    "net_revenue",
    "is_completed_order",
)
TOTALS_INPUT_COLUMNS = (
    *HISTORY_INPUT_COLUMNS,
    "is_returned",
    "successfull_payment_method",
)

# Ledger columns not needed by the customer dimension or the order fact.
LEDGER_DETAIL_COLUMNS = """
    created_at updated_at shipping_address billing_address primary_payment_id primary_payment_method
    primary_payment_status primary_payment_amount primary_processed_at first_attempt_at last_attempt_at
    last_success_at any_refund payment_attempt_count has_successfull_payment has_refund total_collected
    total_refunded _loaded_at
""".split()


def aggregate_payments(payments: DataFrame, *also: Column) -> DataFrame:
    """Aggregate payments per order: primary payment, amounts, timings and any extra aggregates in ``also``.

    This is a single aggregation, so it also works on a streaming DataFrame.
    """
    is_successful = F.col("is_successful")
    is_refunded = F.col("is_refunded")
    amount = F.col("payment_amount")
    processed_at = F.col("processed_at")
    primary_columns = alias_columns(
        primary_payment_id="payment_id",
        primary_payment_method="payment_method",
        primary_payment_status="payment_status",
        primary_payment_amount=amount,
        primary_processed_at=processed_at,
    )
    priority = sort_key(
        map_to_label("payment_status", PAYMENT_STATUS_RANKS), processed_at, "payment_id"
    )
    aggregates = alias_columns(
        primary=F.min_by(F.struct(*primary_columns), priority),
        payment_is_successful=F.bool_or(is_successful),
        any_refund=F.bool_or(is_refunded),
        successfull_payment_method=F.min(
            F.when(is_successful, F.col("payment_method"))
        ),
        total_payment_attempts=F.count("*"),
        failed_attempt_count=F.count_if(F.col("payment_status") == "failed"),
        total_amount_collected=sum_money(F.when(is_successful, amount).otherwise(0)),
        total_amount_refunded=sum_money(F.when(is_refunded, amount).otherwise(0)),
        first_attempt_at=F.min(processed_at),
        last_attempt_at=F.max(processed_at),
        last_success_at=F.max(F.when(is_successful, processed_at)),
    )
    derived_columns = alias_columns(
        payment_is_refunded=F.col("any_refund") & ~F.col("payment_is_successful"),
        net_amount_collected=to_money(
            F.col("total_amount_collected") - F.col("total_amount_refunded")
        ),
        minutes_to_payment_success=minutes_between(
            "first_attempt_at", "last_success_at"
        ),
        had_payment_retry=F.col("total_payment_attempts") > 1,
    )
    order_payments = (
        payments.filter(F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(*aggregates, *also)
    )
    return order_payments.select("*", "primary.*", *derived_columns).drop("primary")


def is_completed(status: Column, any_success: Column, any_refund: Column) -> Column:
    """Return whether an order was delivered and paid for, with no refunds. Never null."""
    return holds((status == "delivered") & any_success & ~any_refund)


def with_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add payment, calendar and fulfilment columns to each current order.

    For an order without payments the ``total_amount_*`` columns stay null, while ``total_collected``
    and ``total_refunded`` are 0.
    """
    order_date = F.col("order_date")
    resolution_days = F.datediff(
        F.coalesce(day_of("updated_at"), order_date), order_date
    )
    payment_columns = {
        "payment_method": F.col("primary_payment_method"),
        "payment_status": F.col("primary_payment_status"),
        "payment_attempt_count": null_to_zero("total_payment_attempts"),
        "has_successfull_payment": holds("payment_is_successful").cast("int"),
        "has_refund": holds("any_refund").cast("int"),
        "total_collected": null_to_zero("total_amount_collected"),
        "total_refunded": null_to_zero("total_amount_refunded"),
        "net_revenue": to_money(
            null_to_zero("total_amount_collected")
            - null_to_zero("total_amount_refunded")
        ),
        "is_fully_paid": holds(F.col("total_amount_collected") >= F.col("order_total")),
        "had_payment_retry": holds("had_payment_retry"),
        "has_coupon": F.isnotnull("coupon_code"),
    }
    calendar_columns = {
        **{
            f"order_{period}": F.trunc(order_date, period)
            for period in ("month", "quarter", "year")
        },
        "order_day_of_week": F.dayname(order_date),
        "is_weekend_order": holds(F.weekday(order_date) >= 5),
    }
    fulfilment_columns = {
        "fulfilment_status": map_to_label(
            "order_status", FULFILMENT_STATUSES, "unknown"
        ),
        "days_to_resolution": resolution_days,
        "delivery_speed": first_matching_label(
            {
                speed: resolution_days <= max_days
                for speed, max_days in DELIVERY_SPEEDS.items()
            },
            "slow",
        ),
        "is_completed_order": is_completed(
            F.col("order_status"), F.col("payment_is_successful"), F.col("any_refund")
        ),
    }
    return orders.join(aggregate_payments(payments), "order_id", "left").withColumns(
        payment_columns | calendar_columns | fulfilment_columns
    )


def with_line_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add or replace each order's line item count, units and amounts, using 0 for orders without items."""
    aggregates = {
        "item_count": F.count("*"),
        "total_units": F.sum("quantity"),
        "items_subtotal": sum_money("line_total"),
        "items_discount_total": sum_money("item_discount"),
    }
    line_totals = items.groupBy("order_id").agg(*alias_columns(**aggregates))
    return (
        orders.drop(*aggregates)
        .join(line_totals, "order_id", "left")
        .withColumns({name: null_to_zero(name) for name in aggregates})
    )


def history_slices(reference_orders: DataFrame) -> SliceBoundaries:
    """Return slice boundaries by customer, ordered by date (nulls last), then id. Null customer ids form one group."""
    return SliceBoundaries(
        reference_orders, ["customer_id"], ["order_date", "order_id"]
    )


def with_order_history(
    orders: DataFrame,
    slices: SliceBoundaries,
    customers: DataFrame | None = None,
    prior_orders: DataFrame | None = None,
) -> DataFrame:
    """Add the per-customer order sequence number, days since the previous order and running totals.

    Args:
        customers: Optional ``customer_attributes`` to join; they are null for an unknown customer.
        prior_orders: Orders that precede all of ``orders`` and are excluded from the output. They are
            aggregated into one opening balance row per customer, instead of being shuffled and sorted.
    """
    order_date = F.col("order_date")
    increments = {
        "customer_order_number": F.lit(1),
        "running_lifetime_value": F.col("net_revenue"),
        "running_completed_order_count": F.col("is_completed_order").cast("int"),
    }
    history_input = orders.withColumns(increments)
    if prior_orders is not None:
        latest_values = alias_columns(
            order_date=F.max(order_date),
            coupon_code=F.max_by("coupon_code", F.struct(order_date, "order_id")),
        )
        sums = (F.sum(name).alias(name) for name in increments)
        history_input = union_all(
            [
                history_input,
                prior_orders.withColumns(increments)
                .groupBy("customer_id")
                .agg(*latest_values, *sums),
            ]
        )

    # Wrap in a struct so that a null date or coupon still counts as the previous order's value.
    lag_columns = {
        "previous_order_date": F.struct(order_date),
        "previous_coupon_code": F.struct("coupon_code"),
    }
    history = with_running_values(
        history_input,
        slices,
        sums={name: name for name in increments},
        previous=lag_columns,
        attributes=customers,
    )
    derived_columns = {
        "is_first_order": F.col("customer_order_number") == 1,
        "running_lifetime_value": to_money("running_lifetime_value"),
        "previous_order_date": F.col("previous_order_date.order_date"),
        "previous_coupon_code": F.col("previous_coupon_code.coupon_code"),
        "days_since_previous_order": F.datediff(
            order_date, "previous_order_date.order_date"
        ),
    }
    if customers is not None:
        derived_columns["days_since_signup"] = F.datediff(
            order_date, "customer_signup_date"
        )
    return (
        history if prior_orders is None else history.filter(F.isnotnull("order_id"))
    ).withColumns(derived_columns)


def customer_attributes(customers: DataFrame, *also: str) -> DataFrame:
    """Select the customer attributes to denormalise onto orders, plus any extra columns in ``also``."""
    attributes = alias_columns(
        customer_name="full_name",
        customer_email="email",
        customer_signup_date="signup_date",
        customer_account_status="account_status",
    )
    return customers.select("customer_id", "country_code", *attributes, *also)


def build_order_fact(
    orders: DataFrame,
    slices: SliceBoundaries,
    customer_dimension: DataFrame,
    now: datetime,
    prior_orders: DataFrame | None = None,
) -> DataFrame:
    """Build the order fact table, with order history and customer status as of the run time ``now``."""
    status_columns = (
        "customer_segment",
        "customer_tier",
        "churn_status",
        "is_referred",
    )
    fact = with_order_history(
        orders,
        slices,
        customer_attributes(customer_dimension, *status_columns),
        prior_orders,
    )
    return fact.withColumn("loaded_at", time_literal(now)).select(FACT_COLUMNS)

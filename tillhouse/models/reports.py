"""The reporting marts: daily revenue, cohort retention, lifetime value and funnels.

Window functions in this module run only on data already aggregated to a daily or monthly grain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import alias_columns
from tillhouse.functions.labels import holds
from tillhouse.functions.numbers import (
    mean,
    mean_money,
    to_money,
    null_to_zero,
    percentage,
    ratio,
    sum_money,
)
from tillhouse.functions.times import months_between

# The payment methods that the daily report counts separately.
REPORTED_PAYMENT_METHODS = ("upi", "credit_card", "paypal")

# Maps each campaign funnel metric to the event type it counts.
FUNNEL_COUNTS = {
    "page_views": "page_view",
    "add_to_carts": "add_to_cart",
    "checkouts_started": "checkout_started",
    "purchases": "purchase",
}

# Order fact columns required by the daily revenue report and the channel funnel, respectively.
REVENUE_INPUT_COLUMNS = """
    order_date customer_id country_code is_completed_order is_first_order is_returned has_coupon order_total
    net_revenue discount_amount tax_amount total_amount_refunded total_units payment_method had_payment_retry
    days_to_resolution
""".split()
CHANNEL_INPUT_COLUMNS = (
    "order_id",
    "customer_id",
    "is_completed_order",
    "is_first_order",
    "order_total",
    "net_revenue",
)


def build_daily_revenue(order_fact: DataFrame) -> DataFrame:
    """Aggregate completed orders by day. Orders with a null date form one group, ordered last in windows.

    The rolling average covers seven rows (days with orders), not seven calendar days.
    """
    is_first_order = F.col("is_first_order")
    revenue = F.col("net_revenue")
    metrics = alias_columns(
        total_orders=F.count("*"),
        order_count=F.count("*"),
        returned_orders=F.count_if("is_returned"),
        first_orders=F.count_if(is_first_order),
        repeat_orders=F.count_if(~is_first_order),
        coupon_orders=F.count_if("has_coupon"),
        gross_revenue=sum_money("order_total"),
        net_revenue=sum_money(revenue),
        total_discounts=sum_money("discount_amount"),
        total_tax=sum_money("tax_amount"),
        total_refunds=sum_money("total_amount_refunded"),
        avg_order_value=mean_money("order_total"),
        avg_items_per_order=mean("total_units"),
        new_customer_revenue=null_to_zero(sum_money(F.when(is_first_order, revenue))),
        repeat_customer_revenue=null_to_zero(
            sum_money(F.when(~is_first_order, revenue))
        ),
        unique_customers=F.count_distinct("customer_id"),
        unique_countries=F.count_distinct("country_code"),
        **{
            f"{name}_orders": F.count_if(F.col("payment_method") == name)
            for name in REPORTED_PAYMENT_METHODS
        },
        retry_orders=F.count_if("had_payment_retry"),
        avg_days_to_resolution=mean("days_to_resolution"),
    )
    daily_df = (
        order_fact.filter("is_completed_order").groupBy("order_date").agg(*metrics)
    )

    periods = {
        f"order_{unit}": F.trunc("order_date", unit)
        for unit in ("month", "quarter", "year", "week")
    }
    date_window = Window.orderBy(F.asc_nulls_last("order_date"))
    mtd_window = date_window.partitionBy(periods["order_month"]).rowsBetween(
        Window.unboundedPreceding, 0
    )
    rolling_window = date_window.rowsBetween(-6, 0)
    trends = alias_columns(
        running_revenue_mtd=to_money(F.sum(revenue).over(mtd_window)),
        running_orders_mtd=F.sum("total_orders").over(mtd_window),
        revenue_7day_avg=ratio(
            F.sum(revenue).over(rolling_window), F.count(revenue).over(rolling_window)
        ),
    )
    return daily_df.select(
        "order_date",
        *alias_columns(**periods, day_name=F.dayname("order_date")),
        *daily_df.columns[1:],
        *trends,
    )


def build_cohort_activity(order_fact: DataFrame) -> DataFrame:
    """Aggregate completed orders into customer counts and revenue per cohort and activity month.

    A customer's cohort is the month of their first completed order with a non-null date. Orders are
    pre-aggregated to one row per customer and month before the cohort is assigned.
    """
    customer_months = (
        order_fact.filter(F.col("is_completed_order") & F.isnotnull("customer_id"))
        .groupBy("customer_id", F.col("order_month").alias("activity_month"))
        .agg(sum_money("net_revenue").alias("net_revenue"))
        .withColumn(
            "cohort_month",
            F.min("activity_month").over(Window.partitionBy("customer_id")),
        )
    )
    activity = (
        customer_months.filter(F.isnotnull("cohort_month"))
        .groupBy("cohort_month", "activity_month")
        .agg(
            *alias_columns(
                retained_customers=F.count("*"), net_revenue=sum_money("net_revenue")
            )
        )
    )
    return activity.withColumns(
        {
            "months_since_first_order": months_between(
                "cohort_month", "activity_month"
            ),
            # Every customer is active in their cohort month, so the maximum count is the cohort size.
            "cohort_size": F.max("retained_customers").over(
                Window.partitionBy("cohort_month")
            ),
        }
    )


def build_cohort_retention(order_fact: DataFrame) -> DataFrame:
    """Compute the percentage of each monthly cohort with a completed order in each activity month."""
    return build_cohort_activity(order_fact).select(
        "cohort_month",
        "cohort_size",
        "months_since_first_order",
        "retained_customers",
        percentage("retained_customers", "cohort_size", 1).alias("retention_rate_pct"),
        "activity_month",
    )


def build_customer_ltv(customer_dimension: DataFrame) -> DataFrame:
    """Aggregate lifetime value and churn by segment, tier and country.

    The revenue share denominator includes only positive lifetime values, so shares may not sum to 100.
    """
    ltv = F.col("lifetime_value")
    metrics = alias_columns(
        customer_count=F.count("*"),
        ordering_customers=F.count_if("has_ever_ordered"),
        churning_customers=F.count_if("is_churning"),
        active_customers=F.count_if("is_active"),
        total_ltv=sum_money(ltv),
        avg_ltv=mean_money(ltv),
        min_ltv=F.min(ltv),
        max_ltv=F.max(ltv),
        avg_order_value=mean("avg_order_value"),
        avg_orders_per_customer=mean("total_orders"),
        avg_return_rate=mean("return_rate_pct"),
        avg_coupon_usage=mean("coupon_usage_pct"),
        avg_days_since_last_order=mean("days_since_last_order", 0).cast("bigint"),
        churn_rate_pct=percentage(F.count_if("is_churning"), F.count("*"), 1),
    )
    segment_stats = customer_dimension.groupBy(
        "customer_segment", "customer_tier", "country_code"
    ).agg(*metrics)
    total_revenue = customer_dimension.filter(ltv > 0).agg(sum_money(ltv)).scalar()
    return segment_stats.withColumn(
        "pct_of_total_revenue", percentage("total_ltv", total_revenue)
    )


def channel_funnel(sessions: DataFrame, order_fact: DataFrame) -> DataFrame:
    """Compute conversion, revenue and customer acquisition metrics per channel.

    An order counts once for each session that references it. Sessions are pre-aggregated by channel
    and order before the join to avoid skew: the many sessions without an order collapse to one row
    per channel, and no order can become a hot key.
    """
    session_metrics = alias_columns(
        sessions=F.count("*"),
        converted=F.count_if("did_convert"),
        mobile=F.count_if(F.col("device_type") == "mobile"),
        desktop=F.count_if(F.col("device_type") == "desktop"),
        seconds=F.sum("session_duration_seconds"),
        timed=F.count("session_duration_seconds"),
    )
    completed_orders = order_fact.select(*CHANNEL_INPUT_COLUMNS).filter(
        "is_completed_order"
    )
    traffic = (
        sessions.groupBy("channel", "order_id")
        .agg(*session_metrics)
        .join(completed_orders, "order_id", "left")
    )

    total_sessions = F.sum("sessions")
    converted_sessions = F.sum("converted")
    revenue = null_to_zero(sum_money(F.col("net_revenue") * F.col("sessions")))
    new_customers = F.sum(
        F.when(F.col("is_first_order"), F.col("sessions")).otherwise(0)
    )
    conversions_with_total = F.sum(
        F.when(F.isnotnull("order_total"), F.col("converted"))
    )
    metrics = alias_columns(
        total_sessions=total_sessions,
        converted_sessions=converted_sessions,
        conversion_rate_pct=percentage(converted_sessions, total_sessions, 1),
        avg_session_duration_secs=ratio(F.sum("seconds"), F.sum("timed"), 0).cast(
            "bigint"
        ),
        total_revenue=revenue,
        avg_order_value=ratio(
            sum_money(F.col("order_total") * F.col("converted")), conversions_with_total
        ),
        revenue_per_session=ratio(revenue, total_sessions),
        unique_customers=F.count_distinct("customer_id"),
        new_customers_acquired=new_customers,
        pct_new_customer_orders=percentage(new_customers, converted_sessions, 1),
        mobile_sessions=F.sum("mobile"),
        desktop_sessions=F.sum("desktop"),
        mobile_pct=percentage(F.sum("mobile"), total_sessions, 1),
    )
    return traffic.groupBy("channel").agg(*metrics)


def funnel_metric_columns() -> dict[str, Column]:
    """Return expressions for a cleaned event's contribution to each campaign funnel metric."""
    step_flags = {
        name: holds(F.col("event_type") == kind).cast("bigint")
        for name, kind in FUNNEL_COUNTS.items()
    }
    return {
        "total_events": F.lit(1).cast("bigint"),
        **step_flags,
        "api_revenue": F.col("revenue"),
    }


def with_funnel_rates(totals: DataFrame) -> DataFrame:
    """Add conversion rates to aggregated funnel totals. A rate is null when its denominator is zero."""
    return totals.withColumns(
        {
            "api_revenue": to_money("api_revenue"),
            "add_to_cart_rate": percentage("add_to_carts", "page_views", 1),
            "checkout_conversion_rate": percentage("purchases", "checkouts_started", 1),
        }
    )


def campaign_funnel(events: DataFrame) -> DataFrame:
    """Aggregate views, carts, checkouts and purchases per campaign and month."""
    total_events, *metrics = (
        F.sum(value).alias(name) for name, value in funnel_metric_columns().items()
    )
    grouped = events.filter(F.isnotnull("campaign_id")).groupBy(
        "campaign_id", "event_month"
    )
    return with_funnel_rates(
        grouped.agg(
            total_events,
            F.count_distinct("customer_id").alias("unique_customers"),
            *metrics,
        )
    )


def build_funnel_conversion(channels: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Left join channels to monthly campaign metrics, matching channel to campaign ID case-insensitively.

    A channel is repeated for each matching campaign and month.
    """
    event_metrics = alias_columns(
        total_marketing_events=null_to_zero("total_events"),
        total_page_views=null_to_zero("page_views"),
        total_add_to_carts=null_to_zero("add_to_carts"),
        total_checkouts_started=null_to_zero("checkouts_started"),
        total_purchases_from_events=null_to_zero("purchases"),
        api_tracked_revenue=null_to_zero("api_revenue"),
        add_to_cart_rate=null_to_zero("add_to_cart_rate"),
        checkout_conversion_rate=null_to_zero("checkout_conversion_rate"),
    )
    joined = channels.join(
        campaigns.drop("unique_customers"),
        F.lower("channel") == F.lower("campaign_id"),
        "left",
    )
    return joined.select(*channels.columns, *event_metrics)

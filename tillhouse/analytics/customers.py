"""Customer analytics: cohort revenue, growth, revenue concentration and account status changes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import alias_columns
from tillhouse.functions.numbers import mean, to_money, percentage, ratio
from tillhouse.functions.times import day_of, months_between
from tillhouse.models.reports import build_cohort_activity
from tillhouse.operators.history import filter_changed_rows
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.running import SliceBoundaries, with_running_values
from tillhouse.sources.scratch import materialize


def cohort_revenue(fact_orders: DataFrame) -> DataFrame:
    """Return monthly, cumulative and per-customer revenue for each cohort, filling in months without orders."""
    month_offset = F.col("months_since_first_order")
    cohort_window = Window.partitionBy("cohort_month").orderBy(month_offset)
    cohort_months = build_cohort_activity(
        fact_orders.filter(F.isnotnull("order_date"))
    ).withColumns(
        {
            "cumulative_revenue": to_money(F.sum("net_revenue").over(cohort_window)),
            "quiet_until": F.coalesce(
                F.lead(month_offset).over(cohort_window) - 1, month_offset
            ),
        }
    )
    return cohort_months.withColumn(
        "month", F.explode(F.sequence(month_offset, "quiet_until"))
    ).select(
        "cohort_month",
        F.col("month").alias("months_since_first_order"),
        "cohort_size",
        F.when(F.col("month") == month_offset, F.col("net_revenue"))
        .otherwise(0)
        .alias("net_revenue"),
        "cumulative_revenue",
        ratio("cumulative_revenue", "cohort_size").alias(
            "cumulative_revenue_per_customer"
        ),
    )


def monthly_growth(fact_orders: DataFrame, today: date) -> DataFrame:
    """Count monthly active customers, split into new, retained from the previous month and returning after a gap.

    Only completed orders count. ``lapsed_customers`` ordered in the previous month but not in this one,
    so the month-over-month change in active customers is new + returning - lapsed.
    The lapsed count is only known at month end, so it is null for months that have not ended by ``today``.
    """
    month = F.col("order_month")
    customer_window = Window.partitionBy("customer_id").orderBy(month)
    activity = (
        fact_orders.filter("is_completed_order")
        .select("customer_id", month)
        .dropna()
        .distinct()
    )
    gap_months = F.col("gap")
    counts = alias_columns(
        active_customers=F.count("*"),
        new_customers=F.count_if(gap_months.isNull()),
        retained_customers=F.count_if(gap_months == 1),
        returning_customers=F.count_if(gap_months > 1),
    )
    monthly = (
        activity.withColumn(
            "gap", months_between(F.lag(month).over(customer_window), month)
        )
        .groupBy(month)
        .agg(*counts)
    )
    monthly = materialize(monthly)
    previous_month = monthly.select(
        *alias_columns(
            order_month=F.add_months(month, 1), active_before="active_customers"
        )
    )
    has_ended = month < F.lit(today.replace(day=1))
    lapsed = F.when(
        has_ended, F.col("active_before") - F.col("retained_customers")
    ).alias("lapsed_customers")
    return (
        monthly.join(previous_month.filter(has_ended), "order_month", "full")
        .fillna(0)
        .select(*monthly.columns, lapsed)
    )


def rank_customers_by_value(customers: DataFrame) -> DataFrame:
    """Rank paying customers by descending lifetime value, with the cumulative revenue share at each rank."""
    ltv = F.col("lifetime_value")
    buyers = materialize(customers.filter(ltv > 0).select("customer_id", ltv))
    buyer_count, total_ltv = buyers.agg(F.count("*"), F.sum(ltv)).first()
    running_sums = {"value_rank": F.lit(1), "cumulative_value": ltv}
    return with_running_values(
        buyers, SliceBoundaries(buyers, [], [-ltv, "customer_id"]), sums=running_sums
    ).withColumns(
        {
            "cumulative_value": to_money("cumulative_value"),
            "cumulative_revenue_pct": percentage(
                "cumulative_value", F.lit(total_ltv or 0), 4
            ),
            "cumulative_customer_pct": percentage("value_rank", F.lit(buyer_count), 4),
        }
    )


def status_at_purchase(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Join each order to the customer version that was valid when it was placed, if any (a point-in-time join).

    A customer has at most one version per extract, which bounds the number of join candidates per order.
    """
    created_at = F.col("created_at")
    valid_to = F.col("valid_to")
    is_valid_at_purchase = (F.col("valid_from") <= created_at) & (
        valid_to.isNull() | (valid_to > created_at)
    )
    return lookup_join(
        orders.select("order_id", "customer_id", "created_at", "order_total"),
        history.select(
            "customer_id", "account_status", "city", "valid_from", "valid_to"
        ),
        "customer_id",
        where=is_valid_at_purchase,
    ).drop("valid_to")


def status_transitions(history: DataFrame) -> DataFrame:
    """Count customers per extract and status transition, with the average days spent in the previous status."""
    status_changes = filter_changed_rows(
        history, "customer_id", "valid_from", ["account_status"]
    )
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    previous_status = F.lag(F.struct("account_status", "valid_from")).over(
        customer_window
    )
    days_in_status = F.datediff(day_of("valid_from"), day_of("before.valid_from"))
    return (
        status_changes.withColumn("before", previous_status)
        .filter(F.isnotnull("before"))
        .groupBy(
            *alias_columns(
                changed_at="valid_from",
                from_status="before.account_status",
                to_status="account_status",
            )
        )
        .agg(
            *alias_columns(
                customers=F.count("*"), avg_days_in_status=mean(days_in_status, 1)
            )
        )
    )

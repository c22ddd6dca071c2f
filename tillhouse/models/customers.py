"""Customer models: lifetime totals, value segments, tiers and churn."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, alias_columns
from tillhouse.functions.labels import first_matching_label, holds, map_to_label
from tillhouse.functions.numbers import (
    mean,
    mean_money,
    null_to_zero,
    percentage,
    sum_money,
)
from tillhouse.operators.running import (
    SliceBoundaries,
    with_running_values,
    ntile_from_position,
)
from tillhouse.sources.scratch import materialize

# Segment for each lifetime value quartile. The lowest quartile and customers without orders are "new".
SEGMENTS = {4: "vip", 3: "loyal", 2: "potential"}

# Minimum lifetime value in dollars for each tier. Any lower positive value is "starter".
TIERS = {"gold": 400, "silver": 200, "bronze": 50}

# Minimum days since the last order for each churn status. Anything lower is "highly_active".
CHURN_DAYS = {"churned": 90, "at_risk": 60, "active": 30}

# Minimum number of reviews for a customer to count as an active reviewer.
ACTIVE_REVIEW_COUNT = 3

LIFETIME_COLUMNS = """
    customer_id full_name email country_code city signup_date account_status is_active referral_code
    total_orders completed_orders returned_orders lifetime_value avg_order_value highest_order_value
    first_order_date most_recent_order_date customer_lifespan_days return_rate_pct preferred_payment_method
    coupon_usage_pct days_since_last_order has_ever_ordered customer_segment ltv_quartile review_count
    avg_rating_given
""".split()

DIMENSION_COLUMNS = """
    customer_id full_name email country_code city customer_lifespan_days referral_code is_referred signup_date
    account_status is_active days_as_member signup_year signup_month total_orders completed_orders
    returned_orders has_ever_ordered first_order_date most_recent_order_date days_since_last_order
    lifetime_value avg_order_value highest_order_value return_rate_pct coupon_usage_pct customer_segment
    ltv_quartile customer_tier churn_status is_churning preferred_payment_method review_count avg_rating_given
    is_active_reviewer
""".split()

_ZERO_FILL_COLUMNS = """
    total_orders completed_orders returned_orders lifetime_value avg_order_value highest_order_value
    customer_lifespan_days return_rate_pct coupon_usage_pct review_count
""".split()


def aggregate_buyer_totals(orders: DataFrame) -> DataFrame:
    """Aggregate order ledger rows to one row per customer id, including unknown and null ids."""
    order_count = F.count("*")
    returned_count = F.count_if("is_returned")
    first_order_date = F.min("order_date")
    last_order_date = F.max("order_date")
    aggregates = alias_columns(
        total_orders=order_count,
        completed_orders=F.count_if("is_completed_order"),
        returned_orders=returned_count,
        lifetime_value=sum_money("net_revenue"),
        avg_order_value=mean_money("net_revenue", 6),
        highest_order_value=F.max("net_revenue"),
        first_order_date=first_order_date,
        most_recent_order_date=last_order_date,
        customer_lifespan_days=F.datediff(last_order_date, first_order_date),
        return_rate_pct=percentage(returned_count, order_count),
        coupon_usage_pct=percentage(F.count("coupon_code"), order_count),
        preferred_payment_method=F.mode(
            "successfull_payment_method", deterministic=True
        ),
    )
    return orders.groupBy("customer_id").agg(*aggregates)


def with_value_quartile(buyers: DataFrame) -> DataFrame:
    """Add the exact ``ntile(4)`` ordered by lifetime value, then id, avoiding a single-partition sort."""
    buyers = materialize(buyers)
    slices = SliceBoundaries(buyers, [], ["lifetime_value", "customer_id"])
    ranked = with_running_values(buyers, slices, sums={"_place": F.lit(1)})
    return ranked.withColumn(
        "ltv_quartile", ntile_from_position("_place", slices.guide_rows, 4)
    ).drop("_place")


def segment_from_quartile(quartile: ColumnOrName) -> Column:
    """Map a lifetime value quartile to its customer segment."""
    return map_to_label(quartile, SEGMENTS, "new")


def customer_status_columns(as_of_date: Column) -> dict[str, Column]:
    """Derive tier, churn status and tenure columns at ``as_of_date`` from customer totals and signup date."""
    lifetime_value = F.col("lifetime_value")
    inactive_days = F.datediff(as_of_date, "most_recent_order_date")
    tier_rules = {
        tier: lifetime_value >= threshold for tier, threshold in TIERS.items()
    } | {"starter": lifetime_value > 0}
    churn_rules = {
        status: inactive_days >= threshold for status, threshold in CHURN_DAYS.items()
    }
    return {
        "has_ever_ordered": F.col("total_orders") > 0,
        "customer_tier": first_matching_label(tier_rules, "no_purchase"),
        "days_since_last_order": inactive_days,
        "churn_status": first_matching_label(
            churn_rules | {"never_ordered": inactive_days.isNull()}, "highly_active"
        ),
        "is_churning": holds(churn_rules["churned"]),
        "days_as_member": F.datediff(as_of_date, "signup_date"),
    }


def customer_profiles(
    customers: DataFrame, buyers: DataFrame, reviews: DataFrame, as_of_date: date
) -> DataFrame:
    """Return one row per customer with all ``buyers`` columns, review statistics, tier and churn status."""
    review_stats = reviews.groupBy("customer_id").agg(
        *alias_columns(review_count=F.count("*"), avg_rating_given=mean("rating", 6))
    )
    membership_columns = {
        "is_active_reviewer": F.col("review_count") >= ACTIVE_REVIEW_COUNT,
        "is_referred": F.isnotnull("referral_code"),
        "signup_year": F.year("signup_date"),
        "signup_month": F.trunc("signup_date", "month"),
    }
    return (
        customers.join(buyers, "customer_id", "left")
        .join(review_stats, "customer_id", "left")
        .withColumns({name: null_to_zero(name) for name in _ZERO_FILL_COLUMNS})
        .withColumns(customer_status_columns(F.lit(as_of_date)) | membership_columns)
    )


def build_customer_dimension(
    customers: DataFrame, buyers: DataFrame, reviews: DataFrame, as_of_date: date
) -> DataFrame:
    """Build the customer dimension: profiles segmented by lifetime value quartile across all buyers."""
    profiles = customer_profiles(
        customers, with_value_quartile(buyers), reviews, as_of_date
    )
    return profiles.withColumn(
        "customer_segment", segment_from_quartile("ltv_quartile")
    ).select(DIMENSION_COLUMNS)

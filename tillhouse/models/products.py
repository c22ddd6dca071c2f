"""The product dimension: catalogue data with sales, profit and review metrics."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import alias_columns
from tillhouse.functions.labels import first_matching_label
from tillhouse.functions.numbers import (
    mean,
    mean_money,
    to_money,
    null_to_zero,
    percentage,
    sum_money,
)

# Minimum list price in dollars for each price tier. Lower or null prices are "budget".
PRICE_TIERS = {"premium": 100, "mid_range": 50, "value": 20}

# Minimum revenue in dollars for each performance tier. Lower positive revenue is "weak".
PERFORMANCE_TIERS = {"hero": 1000, "strong": 500, "average": 100}

# Thresholds for the top-rated flag (minimum mean rating) and the quality alert (high revenue, low rating).
TOP_RATING = Decimal("4.5")
ALERT_REVENUE_THRESHOLD = 500
ALERT_RATING_THRESHOLD = 3

DIMENSION_COLUMNS = """
    product_id product_name category subcategory sku is_active created_at cost_price retail_price
    gross_margin_pct price_tier times_ordered total_units_sold total_revenue avg_selling_price
    total_discounts_given pct_orders_discounted total_gross_profit performance_tier has_been_ordered
    review_count avg_rating five_star_count one_star_count review_score is_top_rated has_quality_alert
""".split()


def build_product_dimension(
    products: DataFrame, order_items: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Build one row per product. Every order line counts as a sale, regardless of order status.

    A missing rating is treated as 0, so unrated high-revenue products also trigger the quality alert.
    """
    row_count = F.count("*")
    five_star_count = F.count_if(F.col("rating") == 5)
    one_star_count = F.count_if(F.col("rating") == 1)
    sales_metrics = {
        "line_count": row_count,
        "times_ordered": F.count_distinct("order_id"),
        "total_units_sold": F.sum("quantity"),
        "total_revenue": sum_money("line_total"),
        "avg_selling_price": mean_money("unit_price", 6),
        "total_discounts_given": sum_money("item_discount"),
        "pct_orders_discounted": percentage(
            F.count_if(F.col("item_discount") > 0), row_count
        ),
    }
    review_metrics = {
        "review_count": row_count,
        "five_star_count": five_star_count,
        "one_star_count": one_star_count,
        "review_score": percentage(five_star_count - one_star_count, row_count),
    }
    price = F.col("retail_price")
    revenue = F.col("total_revenue")
    rating = null_to_zero("avg_rating")
    performance_rules = {
        tier: revenue >= cutoff for tier, cutoff in PERFORMANCE_TIERS.items()
    } | {"weak": revenue > 0}
    derived_columns = {
        "price_tier": first_matching_label(
            {tier: price >= cutoff for tier, cutoff in PRICE_TIERS.items()}, "budget"
        ),
        "performance_tier": first_matching_label(performance_rules, "no_sales"),
        "total_gross_profit": to_money(
            revenue - to_money(F.col("cost_price") * F.col("total_units_sold"))
        ),
        "has_been_ordered": F.col("line_count") > 0,
        "is_top_rated": rating >= TOP_RATING,
        "has_quality_alert": (revenue >= ALERT_REVENUE_THRESHOLD)
        & (rating < ALERT_RATING_THRESHOLD),
    }
    sales_by_product = order_items.groupBy("product_id").agg(
        *alias_columns(**sales_metrics)
    )
    reviews_by_product = reviews.groupBy("product_id").agg(
        *alias_columns(**review_metrics, avg_rating=mean("rating"))
    )
    return (
        products.join(sales_by_product, "product_id", "left")
        .join(reviews_by_product, "product_id", "left")
        .withColumns(
            {name: null_to_zero(name) for name in (*sales_metrics, *review_metrics)}
        )
        .withColumns(derived_columns)
        .select(DIMENSION_COLUMNS)
    )

"""Sales analytics: product performance, returns, coupons, payments and tax."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import alias_columns
from tillhouse.functions.numbers import null_to_zero, percentage, ratio, sum_money
from tillhouse.functions.times import day_of
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.operators.latest import top_n_per_key
from tillhouse.operators.pairs import frequent_pairs
from tillhouse.sources.scratch import materialize

# Allowed rounding difference between charged and expected tax, in dollars.
TAX_TOLERANCE = Decimal("0.01")

# Order history columns required by the coupon report.
COUPON_INPUT_COLUMNS = """
    customer_id coupon_code previous_coupon_code days_since_previous_order is_first_order discount_amount net_revenue
""".split()


def category_sales(
    items: DataFrame, products: DataFrame, fact_orders: DataFrame
) -> DataFrame:
    """Aggregate sales, profit and price range of completed orders by month and product category."""
    completed_orders = fact_orders.filter("is_completed_order").select(
        "order_id", "order_month"
    )
    product_lookup = products.select("product_id", "category", "cost_price")
    line_items = lookup_join(
        lookup_join(items, completed_orders, "order_id", how="inner"),
        product_lookup,
        "product_id",
    )
    measures = alias_columns(
        order_count=F.count_distinct("order_id"),
        units=null_to_zero(F.sum("quantity")),
        revenue=null_to_zero(sum_money("line_total")),
        gross_profit=null_to_zero(
            sum_money(F.col("line_total") - F.col("cost_price") * F.col("quantity"))
        ),
        min_selling_price=F.min("unit_price"),
        max_selling_price=F.max("unit_price"),
    )
    revenue_share = percentage(
        "revenue", F.sum("revenue").over(Window.partitionBy("order_month"))
    )
    return (
        line_items.groupBy("order_month", "category")
        .agg(*measures)
        .withColumn("revenue_share_pct", revenue_share)
    )


def best_sellers(dim_products: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` products by revenue in each category, breaking ties by lowest product ID."""
    sold_products = dim_products.filter(F.col("total_revenue") > 0)
    top_products = top_n_per_key(
        sold_products,
        ["category"],
        [F.desc("total_revenue"), F.asc("product_id")],
        top_n,
        "sales_rank",
    )
    detail_columns = (
        "product_name",
        "total_revenue",
        "total_units_sold",
        "avg_rating",
        "has_quality_alert",
    )
    return top_products.select("category", "sales_rank", "product_id", *detail_columns)


def return_rates(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each product's return rate, returned units and returned value across delivered and returned orders."""
    received_orders = orders.filter(
        F.col("order_status").isin("delivered", "returned")
    ).select("order_id", "is_returned")
    order_products = (
        items.filter(F.isnotnull("product_id"))
        .groupBy("order_id", "product_id")
        .agg(*alias_columns(units=F.sum("quantity"), value=sum_money("line_total")))
    )
    is_returned = F.col("is_returned")
    measures = alias_columns(
        received_orders=F.count("*"),
        returned_orders=F.count_if(is_returned),
        return_rate_pct=percentage(F.count_if(is_returned), F.count("*")),
        returned_units=null_to_zero(F.sum(F.when(is_returned, F.col("units")))),
        returned_value=null_to_zero(sum_money(F.when(is_returned, F.col("value")))),
    )
    return (
        lookup_join(order_products, received_orders, "order_id", how="inner")
        .groupBy("product_id")
        .agg(*measures)
    )


def find_frequent_product_pairs(
    items: DataFrame, live_orders: DataFrame, min_orders: int
) -> DataFrame:
    """Return product pairs found in at least ``min_orders`` orders; ``lift`` is observed over expected co-occurrence."""
    order_products = (
        items.filter(F.isnotnull("product_id"))
        .select("order_id", "product_id")
        .distinct()
    )
    basket_items = materialize(
        lookup_join(order_products, live_orders, "order_id", how="left_semi").toDF(
            "basket", "item"
        )
    )
    basket_count = basket_items.agg(F.count_distinct("basket").cast("double")).scalar()
    output_columns = alias_columns(
        product_a="item_a",
        product_b="item_b",
        pair_orders="support",
        orders_a="support_a",
        orders_b="support_b",
        lift=F.col("support")
        * basket_count
        / (F.col("support_a").cast("double") * F.col("support_b")),
    )
    return frequent_pairs(basket_items, min_orders).select(*output_columns)


def coupon_results(history: DataFrame, reorder_days: int) -> DataFrame:
    """Aggregate discount, revenue and reorder rate by coupon code, which is null for orders without a coupon.

    An order placed within ``reorder_days`` of the previous one emits a second row that attributes the reorder to that order's coupon.
    """
    is_reorder = F.isnotnull("customer_id") & (
        F.col("days_since_previous_order") <= reorder_days
    )
    order_entry = F.struct(*alias_columns(coupon="coupon_code", is_order=F.lit(True)))
    reorder_entry = F.struct(
        *alias_columns(coupon="previous_coupon_code", is_order=F.lit(False))
    )
    entries = history.select(
        "*",
        F.inline(
            F.when(is_reorder, F.array(order_entry, reorder_entry)).otherwise(
                F.array(order_entry)
            )
        ),
    )

    is_order = F.col("is_order")
    measures = alias_columns(
        order_count=F.count_if(is_order),
        first_orders=F.count_if(is_order & F.col("is_first_order")),
        customers=F.count_distinct("customer_id"),
        total_discount=null_to_zero(
            sum_money(F.when(is_order, F.col("discount_amount")))
        ),
        net_revenue=null_to_zero(sum_money(F.when(is_order, F.col("net_revenue")))),
        reordered=F.count_if(~is_order),
        reorder_rate_pct=percentage(F.count_if(~is_order), F.count_if(is_order), 1),
    )
    return entries.groupBy(F.col("coupon").alias("coupon_code")).agg(*measures)


def payment_method_results(payments: DataFrame) -> DataFrame:
    """Aggregate payment successes, failures and refunds by month and payment method.

    A failure counts as recovered if the same order has a later successful payment by any method.
    """
    is_successful = F.col("is_successful")
    is_refunded = F.col("is_refunded")
    is_failed = F.col("payment_status").eqNullSafe("failed")
    last_success = (
        payments.filter(is_successful)
        .groupBy("order_id")
        .agg(F.max("processed_at").alias("last_success_at"))
    )
    attempts = union_all(
        [
            payments.filter(~is_failed),
            lookup_join(payments.filter(is_failed), last_success, "order_id"),
        ]
    )
    measures = alias_columns(
        attempts=F.count("*"),
        successes=F.count_if(is_successful),
        failures=F.count_if(is_failed),
        refunds=F.count_if(is_refunded),
        success_rate_pct=percentage(
            F.count_if(is_successful), F.count_if(is_successful | is_failed), 1
        ),
        recovered_failures=F.count_if(F.col("last_success_at") > F.col("processed_at")),
        amount_collected=null_to_zero(
            sum_money(F.when(is_successful, F.col("payment_amount")))
        ),
        amount_refunded=null_to_zero(
            sum_money(F.when(is_refunded, F.col("payment_amount")))
        ),
    )
    month = F.trunc(day_of("processed_at"), "month").alias("payment_month")
    return attempts.groupBy(month, "payment_method").agg(*measures)


def tax_by_country(
    fact_orders: DataFrame, customers: DataFrame, countries: DataFrame
) -> DataFrame:
    """Compare tax charged on completed orders with tax expected at the country's rate, per quarter and country.

    A stored fact table has each order's country as of write time. Otherwise, the country is looked up from the customer.
    """
    tax_rates = countries.select("country_code", "region", "tax_rate_pct")
    taxable_amount = F.col("subtotal") - F.col("discount_amount")
    orders = fact_orders.filter("is_completed_order")
    if "country_code" in orders.columns:
        orders = lookup_join(orders, tax_rates, "country_code")
    else:
        customer_tax_rates = lookup_join(
            customers.select("customer_id", "country_code"), tax_rates, "country_code"
        )
        orders = lookup_join(orders, customer_tax_rates, "customer_id")
    measures = alias_columns(
        order_count=F.count("*"),
        taxable_amount=sum_money(taxable_amount),
        tax_charged=sum_money("tax_amount"),
        tax_expected=sum_money("expected"),
        mismatched_orders=F.count_if(
            F.abs(F.col("tax_amount") - F.col("expected")) > TAX_TOLERANCE
        ),
    )
    return (
        orders.withColumn(
            "expected", ratio(taxable_amount * F.col("tax_rate_pct"), F.lit(100))
        )
        .groupBy("order_quarter", *tax_rates.columns)
        .agg(*measures)
    )

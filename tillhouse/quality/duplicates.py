"""Detect duplicate records with different IDs, which uniqueness checks cannot catch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import alias_columns
from tillhouse.functions.numbers import to_money, null_to_zero
from tillhouse.functions.text import empty_to_null
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize


def find_linked_accounts(customers: DataFrame) -> DataFrame:
    """Return accounts linked, directly or transitively, by a shared email or digits-only phone number.

    Each account is linked to the oldest account with the same contact, so a widely shared contact
    produces one edge per account rather than one per pair.
    """
    phone_digits = F.regexp_replace("phone", r"\D", "")
    match_keys = F.array(
        *(
            F.concat(F.lit(prefix), empty_to_null(column))
            for prefix, column in (("e", "email"), ("p", phone_digits))
        )
    )
    contacts = customers.select(
        "customer_id", F.explode(match_keys).alias("contact")
    ).dropna()
    contact_stats = contacts.groupBy("contact").agg(
        *alias_columns(oldest=F.min("customer_id"), accounts=F.count("*"))
    )
    edges = lookup_join(
        contacts, contact_stats.filter(F.col("accounts") > 1), "contact", how="inner"
    )
    components = materialize(
        connected_components(edges.select(*alias_columns(a="customer_id", b="oldest")))
    )
    component_stats = components.groupBy("component").agg(
        *alias_columns(primary_customer_id=F.min("node"), accounts=F.count("*"))
    )
    return (
        lookup_join(components, component_stats, "component")
        .drop("component")
        .withColumnRenamed("node", "customer_id")
    )


def find_duplicate_charges(ledger: DataFrame, payments: DataFrame) -> DataFrame:
    """Return amounts charged more than once for the same order, with the amount still refundable.

    Duplicates count only up to the order's overpayment net of refunds, which excludes payments split
    into equal parts and duplicates that were already refunded. If an order has several duplicated
    amounts, the overpayment is allocated to the largest first.
    """
    duplicate_charges = (
        payments.filter(F.col("is_successful") & (F.col("payment_amount") > 0))
        .groupBy("order_id", F.col("payment_amount").alias("charge_amount"))
        .agg(F.count("*").alias("charges"))
        .filter(F.col("charges") > 1)
    )
    orders = ledger.select("order_id", "customer_id", "order_total", "net_revenue")
    amount = F.col("charge_amount")
    overpayment = F.col("net_revenue") - F.col("order_total")

    def calculate_refund(limit: Column) -> Column:
        return to_money(
            F.least(F.call_function("div", limit, amount), F.col("charges") - 1)
            * amount
        )

    larger_charges_window = (
        Window.partitionBy("order_id")
        .orderBy(amount.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    refundable = calculate_refund(
        overpayment
        - null_to_zero(F.sum(calculate_refund(overpayment)).over(larger_charges_window))
    ).alias("refundable")
    overcharges = lookup_join(
        duplicate_charges, orders, "order_id", how="inner"
    ).filter(overpayment >= amount)
    return overcharges.select(*orders.columns, amount, "charges", refundable).filter(
        F.col("refundable") > 0
    )


def find_duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Return reviews with the same customer, product, order, rating and full text as a review with a lower ID."""
    dedup_key = F.struct(
        "customer_id",
        "product_id",
        "order_id",
        "rating",
        F.sha2("review_text", 256).alias("text"),
    )
    keyed_reviews = reviews.dropna(subset=["customer_id", "product_id"]).select(
        "review_id", dedup_key.alias("content")
    )
    originals = keyed_reviews.groupBy("content").agg(
        *alias_columns(original_review_id=F.min("review_id"), copies=F.count("*"))
    )
    matched_reviews = lookup_join(
        keyed_reviews, originals.filter(F.col("copies") > 1), "content", how="inner"
    )
    duplicates = matched_reviews.filter(
        F.col("review_id") > F.col("original_review_id")
    )
    return duplicates.select("review_id", "original_review_id", "content.*").drop(
        "order_id", "text"
    )

"""Source data audits: freshness, volume anomalies, date parsing failures and reconciliation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import alias_columns
from tillhouse.functions.labels import first_matching_label, holds
from tillhouse.functions.numbers import to_money, null_to_zero, ratio
from tillhouse.functions.text import blank_to_null, empty_to_null
from tillhouse.functions.times import (
    day_of,
    parse_any_date,
    parse_date,
    parse_time,
    time_literal,
)
from tillhouse.models.staging import ORDER_STATUSES
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.sources.constants import create_literal_df
from tillhouse.sources.landing import ARRIVAL_COLUMNS, Landing
from tillhouse.sources.table import Table

# (warn, error) thresholds in hours for the age of each source's latest row.
FRESHNESS_LIMITS = {
    "raw_customers": (24, 48),
    "raw_orders": (24, 48),
    "raw_order_items": (24, 48),
    "raw_products": (24, 48),
    "raw_payments": (24, 48),
    "raw_sessions": (24, 48),
    "raw_reviews": (24, 48),
    "raw_marketing_events": (6, 24),
}

# Raw string columns that staging parses as dates or timestamps, mapped to their parsers.
PARSED_COLUMNS = {
    "raw_customers": {"signup_date": parse_date},
    "raw_orders": {
        "order_date": parse_any_date,
        "created_at": parse_time,
        "updated_at": parse_time,
    },
    "raw_products": {"created_at": parse_date},
    "raw_payments": {"processed_at": parse_time},
    "raw_sessions": {"session_start": parse_time, "session_end": parse_time},
    "raw_reviews": {"submitted_at": parse_date},
    "raw_marketing_events": {"occurred_at": parse_time},
}


def check_freshness(landing: Landing, now: datetime) -> DataFrame:
    """Return the age of each source's latest row and its status. Empty sources get ``error``."""

    def get_source_age(table: str, warn_hours: int, error_hours: int) -> DataFrame:
        max_loaded_at = F.max(ARRIVAL_COLUMNS[table])
        columns = alias_columns(
            source_table=F.lit(table),
            max_loaded_at=max_loaded_at,
            age_hours=(time_literal(now) - max_loaded_at)
            .cast("decimal(20,6)")
            .cast("double")
            / 3600,
            warn_after_hours=F.lit(warn_hours),
            error_after_hours=F.lit(error_hours),
        )
        return landing.read(table).agg(*columns)

    age = F.col("age_hours")
    status = first_matching_label(
        {
            "pass": age <= F.col("warn_after_hours"),
            "warn": age <= F.col("error_after_hours"),
        },
        "error",
    )
    return union_all(
        get_source_age(table, *limits) for table, limits in FRESHNESS_LIMITS.items()
    ).withColumn("status", status)


def audit_daily_volumes(landing: Landing, lookback_days: int, factor: int) -> DataFrame:
    """Compare each source's daily row count with its daily mean over the preceding ``lookback_days``.

    A day is ``low`` or ``high`` if it deviates from that baseline by more than a factor of ``factor``,
    and ``unknown`` until the source has a full lookback window of history. Days without rows are
    counted in ``silent_days_before`` on the next day with data.
    """

    def count_daily_rows(table: str) -> DataFrame:
        group_keys = alias_columns(
            source_table=F.lit(table), load_date=day_of(ARRIVAL_COLUMNS[table])
        )
        return (
            landing.read(table)
            .groupBy(*group_keys)
            .agg(F.count("*").alias("landed_rows"))
            .dropna()
        )

    day = F.unix_date("load_date")
    row_count = F.col("landed_rows")
    baseline = F.col("usual_rows")
    window = Window.partitionBy("source_table").orderBy(day)
    trailing_total = null_to_zero(
        F.sum(row_count).over(window.rangeBetween(-lookback_days, -1))
    )
    history_columns = {
        "silent_days_before": day - F.lag(day).over(window) - 1,
        "usual_rows": F.when(
            day - F.min(day).over(window) >= lookback_days,
            ratio(trailing_total, F.lit(lookback_days), 1),
        ),
    }
    volume_rules = {
        "unknown": baseline.isNull(),
        "low": row_count * factor < baseline,
        "high": row_count > baseline * factor,
    }
    daily_counts = union_all(map(count_daily_rows, FRESHNESS_LIMITS)).withColumns(
        history_columns
    )
    return daily_counts.withColumn(
        "volume", first_matching_label(volume_rules, "normal")
    )


def count_parse_failures(landing: Landing) -> DataFrame:
    """Count missing, parsed and unparseable values per column, and report the most frequent failing value."""

    def build_parse_result(table: str, column: str) -> Column:
        parsed = PARSED_COLUMNS[table][column](column)
        result = first_matching_label(
            {"parsed": parsed.isNotNull(), "missing": blank_to_null(column).isNull()},
            "failed",
        )
        return F.struct(
            *alias_columns(
                source_table=F.lit(table),
                column_name=F.lit(column),
                result=result,
                text=column,
            )
        )

    parse_results = union_all(
        landing.read(table).select(
            F.inline(
                F.array(*(build_parse_result(table, column) for column in columns))
            )
        )
        for table, columns in PARSED_COLUMNS.items()
    )
    keys = ["source_table", "column_name"]
    result = F.col("result")
    count = F.col("count")
    result_counts = parse_results.groupBy(
        *keys, result, F.when(result == "failed", F.col("text")).alias("failure")
    ).count()
    count_columns = {"total_rows": F.sum(count)} | {
        f"{name}_rows": F.sum(F.when(result == name, count))
        for name in ("missing", "parsed", "failed")
    }
    top_failure = F.min_by(
        "failure", F.when(result == "failed", F.struct(-count, "failure"))
    )
    totals = result_counts.groupBy(keys).agg(
        *alias_columns(**count_columns, commonest_failure=top_failure)
    )

    column_pairs = [
        (table, column)
        for table, columns in PARSED_COLUMNS.items()
        for column in columns
    ]
    audited_columns = create_literal_df(
        landing.spark, column_pairs, "source_table string, column_name string"
    )
    return audited_columns.join(totals, keys, "left").withColumns(
        {name: null_to_zero(name) for name in count_columns}
    )


def quarantine_orders(
    orders: DataFrame, customers: DataFrame, clean_table: Table, quarantine_table: Table
) -> None:
    """Write valid current orders to the clean table and quarantine the rest with their failure ``reasons``."""
    rules = {
        "no_customer": F.isnull("customer_id"),
        "unknown_customer": F.isnotnull("customer_id") & F.isnull("is_known"),
        "bad_status": ~holds(F.col("order_status").isin(*ORDER_STATUSES)),
        "no_date": F.isnull("order_date"),
        "no_total": F.isnull("order_total"),
        "negative_total": F.col("order_total") < 0,
    }
    reasons = F.concat_ws(
        ",", *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    known_customers = customers.select("customer_id", F.lit(True).alias("is_known"))
    checked_orders = (
        lookup_join(orders, known_customers, "customer_id")
        .withColumn("reasons", empty_to_null(reasons))
        .drop("is_known")
    )
    head = clean_table.head()
    staged_valid, staged_invalid = clean_table.stage_apart(
        checked_orders, F.isnull("reasons")
    )
    quarantine_table.replace(clean_table.scan(staged_invalid, checked_orders.schema))
    clean_table.commit(head, staged_valid, orders.schema)


def find_unreconciled_orders(ledger: DataFrame) -> DataFrame:
    """Return orders whose header totals don't match their line items, component amounts or collected payments."""
    subtotal = F.col("subtotal")
    total = F.col("order_total")
    discrepancies = alias_columns(
        lines_gap=to_money(subtotal - F.col("items_subtotal")),
        header_gap=to_money(
            total - (subtotal - F.col("discount_amount") + F.col("tax_amount"))
        ),
        payment_gap=F.when(
            F.col("payment_is_successful"), to_money(F.col("total_collected") - total)
        ),
    )
    has_discrepancy = (
        (F.col("lines_gap") != 0)
        | (F.col("header_gap") != 0)
        | (F.col("payment_gap") != 0)
    )
    return ledger.select(
        "order_id", "order_status", "order_total", *discrepancies
    ).filter(has_discrepancy)


def find_reviews_without_purchase(
    reviews: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Return verified reviews with no matching purchase, each with the first applicable ``reason``."""
    verified_reviews = reviews.filter("is_verified").select(
        "review_id", "product_id", "customer_id", "order_id"
    )
    order_lookup = orders.select(
        "order_id",
        "order_status",
        *alias_columns(buyer="customer_id", is_placed=F.lit(True)),
    )
    item_lookup = items.select(
        "order_id", "product_id", F.lit(True).alias("is_ordered")
    ).distinct()
    reasons = {
        "no_such_order": F.isnull("is_placed"),
        "other_customer": ~holds(F.col("buyer") == F.col("customer_id")),
        "product_not_ordered": F.isnull("is_ordered"),
        "order_cancelled": F.col("order_status") == "cancelled",
    }
    joined = lookup_join(
        lookup_join(verified_reviews, order_lookup, "order_id"),
        item_lookup,
        "order_id",
        "product_id",
    )
    return joined.select(
        *verified_reviews.columns, first_matching_label(reasons).alias("reason")
    ).dropna(subset=["reason"])

"""Approximate aggregations that use fixed-size sketches where an exact result would shuffle every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import alias_columns
from tillhouse.functions.numbers import to_money
from tillhouse.functions.text import empty_to_null
from tillhouse.functions.times import day_of
from tillhouse.models.customers import segment_from_quartile
from tillhouse.sources.scratch import materialize

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_BITS = 14

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

# Event types that signal purchase intent.
INTENT_EVENTS = ("add_to_cart", "wishlist_add", "purchase")


def _audience_sketches() -> list[Column]:
    return alias_columns(
        browsers=F.hll_sketch_agg(empty_to_null("anonymous_id"), HLL_BITS),
        customers=F.hll_sketch_agg("customer_id", HLL_BITS),
    )


def _estimate_distinct_count(sketch_column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_column))


def monthly_reach_sketches(events: DataFrame) -> DataFrame:
    """Return event counts and mergeable HLL sketches of browsers and customers per campaign and month."""
    campaign_events = events.dropna(subset=["campaign_id", "occurred_at"])
    grouped = campaign_events.groupBy(
        "campaign_id", day_of("event_month").alias("month")
    )
    return grouped.agg(F.count("*").alias("events"), *_audience_sketches())


def reach_by_period(sketches: DataFrame, period: Column) -> DataFrame:
    """Merge monthly sketches to estimate campaign reach per ``period``, which can be any expression over ``month``."""
    measures = alias_columns(
        events=F.sum("events"),
        browsers=_estimate_distinct_count("browsers"),
        customers=_estimate_distinct_count("customers"),
    )
    return sketches.groupBy("campaign_id", period.alias("period")).agg(*measures)


def rolling_audience(sessions: DataFrame, window_days: int) -> DataFrame:
    """Estimate distinct customers and browsers over the ``window_days`` days ending on each day with sessions."""
    day = F.col("day")
    daily_sketches = (
        sessions.groupBy(day_of("session_started_at").alias("day"))
        .agg(F.count("*").alias("sessions"), *_audience_sketches())
        .withColumn(
            "activity_date",
            F.explode(F.sequence(day, F.date_add(day, window_days - 1))),
        )
    )
    rolling_counts = daily_sketches.groupBy("activity_date").agg(
        F.sum(F.when(day == F.col("activity_date"), F.col("sessions"))).alias(
            "sessions"
        ),
        *(
            _estimate_distinct_count(audience).alias(f"{audience}_{window_days}d")
            for audience in ("customers", "browsers")
        ),
    )
    return rolling_counts.filter(F.isnotnull("sessions"))


def segment_customers_by_value(customers: DataFrame) -> DataFrame:
    """Segment buyers by approximate lifetime value quartile, keeping equal values in the same segment."""
    ltv = F.col("lifetime_value")
    buyers = materialize(
        customers.filter("has_ever_ordered").select("customer_id", ltv)
    )
    quartiles = buyers.agg(
        F.percentile_approx(ltv, [0.25, 0.5, 0.75], PERCENTILE_ACCURACY)
    ).first()[0]
    cutoffs = {
        f"cut_{pct}": to_money(F.lit(cutoff))
        for pct, cutoff in zip((25, 50, 75), quartiles or [None] * 3)
    }
    quartile = sum(
        ((cutoff < ltv).cast("int") for cutoff in cutoffs.values()), F.lit(1)
    )
    return buyers.withColumns(
        {
            **cutoffs,
            "ltv_quartile": quartile,
            "customer_segment": segment_from_quartile(quartile),
        }
    )


def session_durations(sessions: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 session duration per channel and device, excluding negative durations."""
    duration = F.col("session_duration_seconds")
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        duration, [pct / 100 for pct in percentiles], PERCENTILE_ACCURACY
    )
    columns = (
        estimates[index].alias(f"p{pct}_seconds")
        for index, pct in enumerate(percentiles)
    )
    return (
        sessions.filter(duration >= 0)
        .groupBy("channel", "device_type")
        .agg(F.count("*").alias("sessions"), *columns)
    )


def estimate_top_products(events: DataFrame, min_share: float) -> DataFrame:
    """Return every product with at least ``min_share`` of a month's intent events, and none below half that share.

    The frequent-items sketch is sized to keep the count error below a quarter of ``min_share``,
    and the filter threshold is midway between the two bounds.
    """
    top_k = F.lit(int(2 / min_share))
    max_tracked = F.lit(int(20 / min_share))
    intent_events = events.filter(F.col("event_type").isin(*INTENT_EVENTS)).dropna(
        subset=["product_id", "event_month"]
    )
    monthly = intent_events.groupBy("event_month").agg(
        *alias_columns(
            month_events=F.count("*"),
            top=F.call_function(
                "approx_top_k", F.col("product_id"), top_k, max_tracked
            ),
        )
    )
    products = monthly.select(
        "event_month",
        F.inline("top").alias("product_id", "estimated_events"),
        "month_events",
    )
    return products.filter(
        F.col("estimated_events") >= 0.75 * min_share * F.col("month_events")
    )

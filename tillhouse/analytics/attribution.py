"""Attribution of orders and conversions to marketing campaigns and channels."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import alias_columns
from tillhouse.functions.labels import first_matching_label
from tillhouse.functions.numbers import to_money
from tillhouse.functions.times import seconds_to_interval, time_literal
from tillhouse.operators.joins import as_of_join, lookup_join, union_all
from tillhouse.operators.linear import solve
from tillhouse.operators.running import SliceBoundaries, with_running_values
from tillhouse.sources.scratch import materialize


def attribute_last_touch(
    orders: DataFrame, events: DataFrame, window: timedelta
) -> DataFrame:
    """Attribute each completed order to its customer's latest campaign event in the preceding ``window``."""
    touch_columns = ("campaign_id", "event_id", "touched_at")
    touchpoints = events.filter(F.isnotnull("campaign_id")).withColumnRenamed(
        "occurred_at", "touched_at"
    )
    matched = as_of_join(
        orders.filter("is_completed_order").select(
            "order_id", "customer_id", "net_revenue", "created_at"
        ),
        touchpoints.select("customer_id", *touch_columns),
        "customer_id",
        row_time="created_at",
        fact_time="touched_at",
        tie_break=["event_id"],
    )
    is_in_window = F.col("created_at") - F.col("touched_at") <= seconds_to_interval(
        int(window.total_seconds())
    )
    return matched.select(
        "order_id",
        "customer_id",
        "net_revenue",
        *(F.when(is_in_window, F.col(name)).alias(name) for name in touch_columns),
    )


def match_purchases_to_orders(
    events: DataFrame, orders: DataFrame, window: timedelta
) -> DataFrame:
    """Match each purchase event to its customer's nearest order within ``window`` and label the ``outcome``.

    The nearest order is either the last one before the event or the first one after it, so two as-of
    joins are enough; the second negates the time axis to search forward. Ties are broken by lowest order ID.
    """
    purchases = events.filter(F.col("event_type") == "purchase").select(
        "event_id", "customer_id", "campaign_id", "occurred_at", "revenue"
    )
    event_time = F.col("occurred_at")
    order = F.struct("order_id", "created_at", "order_total", "is_voided").alias(
        "order"
    )
    orders, joined = materialize(orders.select("customer_id", order)), purchases
    for side, sign in (("before", 1), ("after", -1)):
        event_offset, order_offset = (
            sign * (ts - time_literal(datetime.min))
            for ts in (event_time, orders.order.created_at)
        )
        order_lookup = orders.withColumns(
            {"since": order_offset, "rank": F.bitwise_not("order.order_id")}
        )
        joined = as_of_join(
            joined.withColumn("at", event_offset),
            order_lookup,
            "customer_id",
            "at",
            "since",
            tie_break=["rank"],
        )
        joined = joined.withColumnRenamed("order", side).drop("at", "since", "rank")

    def build_candidate(side: str) -> Column:
        distance = F.abs(F.col(side).created_at - event_time)
        tolerance = seconds_to_interval(int(window.total_seconds()))
        return F.when(
            distance <= tolerance,
            F.struct(*alias_columns(distance=distance, order=side)),
        )

    nearest = F.least(build_candidate("before"), build_candidate("after")).order.alias(
        "order"
    )
    matched = materialize(
        joined.select(*purchases.columns, nearest)
        .select("*", "order.*")
        .drop("order", "created_at")
    )
    event_sort_key = F.struct(event_time, "event_id")
    revenue_gap = to_money(F.col("revenue") - F.col("order_total"))
    outcome_rules = {
        "unidentified": F.isnull("customer_id") | event_time.isNull(),
        "no_order": F.isnull("order_id"),
        "repeat": event_sort_key != F.col("first_sighting"),
        "voided": F.col("is_voided"),
        "agrees": revenue_gap == 0,
    }
    first_events = matched.groupBy("order_id").agg(
        F.min(event_sort_key).alias("first_sighting")
    )
    outcome_columns = alias_columns(
        revenue_gap=revenue_gap, outcome=first_matching_label(outcome_rules, "differs")
    )
    return lookup_join(matched, first_events, "order_id").select(
        *purchases.columns, "order_id", "order_total", *outcome_columns
    )


def count_channel_transitions(sessions: DataFrame) -> DataFrame:
    """Count sessions and conversions for each channel transition between a browser's consecutive sessions.

    ``origin`` is the previous session's channel. It is null at the start of a customer journey, that is,
    for a browser's first session and for the session after a conversion.
    """
    is_valid = (
        F.isnotnull("session_started_at")
        & (F.col("anonymous_id") != "")
        & (F.col("channel") != "")
    )
    boundaries = SliceBoundaries(
        sessions, ["anonymous_id"], ["session_started_at", "session_id"]
    )
    lagged = with_running_values(
        sessions.filter(is_valid),
        boundaries,
        previous={"before": F.struct("channel", "did_convert")},
    )
    origin = F.when(~F.col("before.did_convert"), F.col("before.channel")).alias(
        "origin"
    )
    return lagged.groupBy(origin, "channel").agg(
        *alias_columns(sessions=F.count("*"), conversions=F.count_if("did_convert"))
    )


def attribute_by_removal_effect(sessions: DataFrame) -> DataFrame:
    """Attribute conversions to channels in proportion to their removal effect.

    Journeys are modelled as a first-order Markov chain over channels (Anderl et al., "Mapping the
    customer journey", 2016). Removing a channel lowers the conversion probability by the probability of
    reaching it times the probability of converting from it. One linear system over the transition counts
    gives both for all channels: its solution is the probability of converting from each channel, and the
    reciprocal of its inverse's diagonal is the expected number of journeys that reach the channel.
    """
    transitions = materialize(count_channel_transitions(sessions))
    totals = alias_columns(sessions=F.sum("sessions"), conversions=F.sum("conversions"))
    channels = materialize(transitions.groupBy("channel").agg(*totals))
    # Index low-traffic channels first so the matrix stays sparse during elimination.
    boundaries = SliceBoundaries(channels, [], ["sessions", "channel"])
    channels = with_running_values(
        channels, boundaries, sums={"row": F.lit(1)}
    ).withColumn("row", F.col("row") - 1)
    channels = materialize(channels)

    edges = lookup_join(
        transitions,
        channels.select(*alias_columns(origin="channel"), "row"),
        "origin",
        how="inner",
    )
    edges = lookup_join(
        edges, channels.select("channel", *alias_columns(column="row")), "channel"
    )
    entries = (
        channels.select("row", *alias_columns(column="row", value="sessions")),
        edges.select("row", "column", *alias_columns(value=-F.col("sessions"))),
    )
    matrix = (
        union_all(entries).groupBy("row", "column").agg(F.sum("value").alias("value"))
    )
    solved = solve(
        matrix,
        channels.select("row", *alias_columns(value="conversions")),
        boundaries.guide_rows,
    )

    lost_conversions = F.col("solution") / F.col("inverse_diagonal")
    conversions = channels.agg(F.sum("conversions")).first()[0]
    total_lost = solved.agg(F.sum(lost_conversions)).first()[0]
    removal_effect = attributed = F.lit(None).cast("double")
    if conversions:
        removal_effect = F.least(lost_conversions / conversions, F.lit(1.0))
        attributed = conversions * lost_conversions / total_lost
    attribution_columns = alias_columns(
        removal_effect=removal_effect, attributed_conversions=attributed
    )
    return channels.join(solved, "row").select(
        "channel", "sessions", *attribution_columns
    )

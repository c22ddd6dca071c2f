"""Marketing analytics: event breakdowns, session funnels and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import alias_columns
from tillhouse.functions.numbers import null_to_zero, sum_money
from tillhouse.functions.text import blank_to_null, parse_json_object
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.sources.scratch import materialize

# Purchase funnel steps in order, mapping each step's timestamp column to its event type.
FUNNEL_STEPS = {
    "viewed_at": "page_view",
    "carted_at": "add_to_cart",
    "checkout_at": "checkout_started",
    "purchased_at": "purchase",
}


def events_by_device_and_country(events: DataFrame) -> DataFrame:
    """Aggregate monthly events and revenue by device and country, which are only available in the JSON properties."""
    device = blank_to_null("origin.device")
    country = blank_to_null("origin.country")
    group_keys = alias_columns(device=F.lower(device), country_code=F.upper(country))
    measures = alias_columns(
        events=F.count("*"),
        known_events=F.count("customer_id"),
        purchases=F.count_if(F.col("event_type") == "purchase"),
        revenue=sum_money("revenue"),
    )
    parsed = events.withColumn(
        "origin", parse_json_object("properties", "device string, country string")
    )
    return parsed.groupBy("event_month", *group_keys).agg(*measures)


def session_funnel(events: DataFrame) -> DataFrame:
    """Return the time each event session first reached each funnel step, requiring the steps to occur in order.

    Each step joins its events to the sessions that reached the previous step and takes the earliest
    timestamp, which avoids collecting all of a session's events in one partition.
    """
    event_time = F.col("occurred_at")
    events = materialize(
        events.select("session_id", "event_type", event_time).dropna(
            subset=["session_id", "occurred_at"]
        )
    )
    (first_step, first_event_type), *remaining_steps = FUNNEL_STEPS.items()
    sessions = events.groupBy("session_id").agg(
        F.count("*").alias("events"),
        F.min(F.when(F.col("event_type") == first_event_type, event_time)).alias(
            first_step
        ),
    )
    step_times = sessions.filter(F.isnotnull(first_step))
    previous_step = first_step
    for step, event_type in remaining_steps:
        step_events = events.filter(F.col("event_type") == event_type)
        matched = lookup_join(
            step_events,
            step_times,
            "session_id",
            how="inner",
            where=event_time >= F.col(previous_step),
        )
        step_times = matched.groupBy("session_id").agg(F.min(event_time).alias(step))
        previous_step = step
        sessions = sessions.join(step_times, "session_id", "left")
    return sessions.withColumn(
        "steps_reached", sum(F.isnotnull(step).cast("int") for step in FUNNEL_STEPS)
    )


def resolve_households(*activity_dfs: DataFrame) -> DataFrame:
    """Map each browser to its household: the connected component of browsers and customers linked by signed-in activity.

    Each browser is first assigned to the lowest customer ID seen on it. This leaves a much smaller graph
    that only connects customers who share a browser.
    """
    id_pairs = union_all(
        df.select("anonymous_id", "customer_id") for df in activity_dfs
    )
    links = materialize(id_pairs.filter(F.col("anonymous_id") != "").distinct())
    browsers = links.groupBy("anonymous_id").agg(F.min("customer_id").alias("owner"))
    links_with_owner = lookup_join(
        links.filter(F.isnotnull("customer_id")), browsers, "anonymous_id"
    )
    edges = materialize(
        links_with_owner.groupBy(*alias_columns(a="customer_id", b="owner")).count()
    )

    owned_browser_count = F.sum(F.when(F.col("a") == F.col("b"), F.col("count")))
    customers = materialize(
        edges.groupBy(F.col("a").alias("node"))
        .agg(owned_browser_count.alias("browsers"))
        .join(connected_components(edges), "node", "left")
        .select(
            "browsers",
            *alias_columns(owner="node", component=F.coalesce("component", "node")),
        )
    )
    households = customers.groupBy("component").agg(
        *alias_columns(
            household_id=F.min("owner"),
            household_customers=F.count("*"),
            household_browsers=F.sum("browsers"),
        )
    )
    return lookup_join(
        browsers, lookup_join(customers, households, "component"), "owner"
    ).select(
        "anonymous_id",
        "household_id",
        null_to_zero("household_customers").alias("household_customers"),
        F.coalesce("household_browsers", F.lit(1)).alias("household_browsers"),
    )

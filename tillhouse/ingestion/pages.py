"""Validate landed API pages and flatten them into event rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import alias_columns
from tillhouse.functions.labels import first_matching_label, holds
from tillhouse.functions.text import (
    STRICT_JSON_OPTIONS,
    empty_to_null,
    parse_json_object,
)

REQUIRED_FIELDS = ("event_id", "event_type", "occurred_at")

# Event properties promoted to top-level columns, with their data types.
PROMOTED_PROPERTIES = {
    "page_url": "string",
    "product_id": "bigint",
    "campaign_id": "string",
    "email_subject": "string",
    "revenue_cents": "bigint",
}

# Parse every value as a string first, so a type mismatch nulls that value instead of rejecting the page.
_BODY_SCHEMA = """
    data array<struct<event_id string, event_type string, customer_id string, anonymous_id string,
                      session_id string, occurred_at string, properties string>>,
    meta string"""
_META_SCHEMA = "next_cursor string, has_more boolean"
_PROPERTIES_SCHEMA = ", ".join(f"{key} string" for key in PROMOTED_PROPERTIES)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page's body, replacing it with ``events``, ``meta`` and ``problem`` columns.

    ``problem`` is the rejection reason, or null for a valid page. A rejected page yields no events, even
    if some could be parsed, because its run has to refetch the page anyway.
    """

    def is_incomplete(event: Column) -> Column:
        return F.array_contains(
            F.array(*(event[field].isNull() for field in REQUIRED_FIELDS)), True
        )

    data = F.col("payload.data")
    rejection_rules = {
        "no_body": F.isnull(empty_to_null("body")),
        # A missing "data" key means an empty page, but an explicit null is malformed because it is not an array.
        "malformed": F.isnull("payload")
        | (data.isNull() & F.array_contains(F.json_object_keys("body"), "data")),
        "incomplete_event": F.exists(data, is_incomplete),
    }
    payload_columns = {
        "events": F.when(F.isnull("problem") & data.isNotNull(), data).otherwise(
            F.array()
        ),
        "meta": F.from_json("payload.meta", _META_SCHEMA, STRICT_JSON_OPTIONS),
    }
    return (
        pages.withColumn("payload", parse_json_object("body", _BODY_SCHEMA))
        .withColumn("problem", first_matching_label(rejection_rules))
        .withColumns(payload_columns)
        .drop("body", "payload")
    )


def explode_page_events(parsed_pages: DataFrame) -> DataFrame:
    """Explode pages to one row per event, with the page columns, ``event`` and a zero-based ``event_index``."""
    # posexplode_outer stops Spark from inferring a filter on empty arrays, which would parse each body again.
    exploded = parsed_pages.select(
        "*", F.posexplode_outer("events").alias("event_index", "event")
    )
    return exploded.filter(F.isnotnull("event_index")).drop("events")


def extract_raw_events(parsed_pages: DataFrame) -> DataFrame:
    """Flatten pages into raw event rows with lineage columns, without deduplicating or cleaning strings."""
    events = explode_page_events(parsed_pages).withColumn(
        "promoted",
        F.from_json("event.properties", _PROPERTIES_SCHEMA, STRICT_JSON_OPTIONS),
    )
    return events.select(
        "page_id",
        "event_index",
        "event.event_id",
        "event.event_type",
        F.col("event.customer_id").try_cast("bigint").alias("customer_id"),
        "event.anonymous_id",
        "event.session_id",
        "event.occurred_at",
        F.coalesce("event.properties", F.lit("{}")).alias("properties"),
        *(
            F.col("promoted")[key].try_cast(data_type).alias(key)
            for key, data_type in PROMOTED_PROPERTIES.items()
        ),
        F.col("batch_id").alias("_batch_id"),
        F.coalesce(empty_to_null("request_cursor"), F.lit("0")).alias("_source_cursor"),
        F.col("fetched_at").alias("_fetched_at"),
    )


def build_page_log(parsed_pages: DataFrame) -> DataFrame:
    """Return one summary row per page, with its event counts and whether it is the final page of its run."""
    event_count = F.size("events")
    summary_columns = alias_columns(
        event_count=event_count,
        repeated_events=event_count - F.size(F.array_distinct("events.event_id")),
        is_closing=F.isnull("problem") & ((event_count == 0) | ~holds("meta.has_more")),
        cursor_after=F.when(event_count == 0, F.col("request_cursor")).otherwise(
            F.col("meta.next_cursor")
        ),
    )
    return parsed_pages.select(
        "page_id",
        "source_name",
        "batch_id",
        "run_started_at",
        "fetched_at",
        "problem",
        *summary_columns,
    )

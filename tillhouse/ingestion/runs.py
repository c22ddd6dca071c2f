"""Loader run status, fetch windows and per-feed watermarks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import alias_columns
from tillhouse.functions.labels import first_matching_label
from tillhouse.functions.times import parse_time, period_start, time_literal
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.running import SliceBoundaries, with_running_values
from tillhouse.sources.scratch import materialize

# Initial watermark for a feed with no successful runs.
FEED_START = datetime(2023, 1, 1)


def summarize_runs(page_log: DataFrame) -> DataFrame:
    """Aggregate the page log by run. A run succeeds if all its pages are valid and it reaches a final page."""
    is_closing = F.col("is_closing")
    aggregations = alias_columns(
        started_at=F.min("run_started_at"),
        finished_at=F.max("fetched_at"),
        pages=F.count("*"),
        bad_pages=F.count("problem"),
        events_loaded=F.sum("event_count"),
        repeated_events=F.sum("repeated_events"),
        succeeded=(F.count("problem") == 0) & F.bool_or(is_closing),
        final_cursor=F.max_by("cursor_after", F.when(is_closing, F.col("page_id"))),
    )
    return page_log.groupBy("source_name", "batch_id").agg(*aggregations)


def build_run_log(runs: DataFrame) -> DataFrame:
    """Return each run with its fetch window, from the start of the feed's previous successful run to its own start."""
    runs = materialize(runs)
    boundaries = SliceBoundaries(runs, ["source_name"], ["started_at", "batch_id"])
    runs_with_watermark = with_running_values(
        runs,
        boundaries,
        previous={"mark": F.when(F.col("succeeded"), F.col("started_at"))},
    )
    window_bounds = alias_columns(
        since_at=period_start(F.coalesce("mark", time_literal(FEED_START)), 1),
        until_at=period_start("started_at", 1),
    )
    return runs_with_watermark.select(
        "source_name",
        "batch_id",
        *window_bounds,
        "pages",
        "bad_pages",
        "events_loaded",
        "repeated_events",
        "succeeded",
    )


def watermarks(runs: DataFrame) -> DataFrame:
    """Compute each feed's watermark and total fetched event count from its successful runs.

    ``updated_at`` is the end time of the latest successful run, or null if the feed has had only one.
    """
    sort_key = F.struct("started_at", "batch_id")
    aggregations = alias_columns(
        last_fetched_at=F.max("started_at"),
        last_cursor=F.max_by("final_cursor", sort_key),
        records_fetched=F.sum("events_loaded"),
        updated_at=F.when(F.count("*") > 1, F.max_by("finished_at", sort_key)),
    )
    return runs.filter("succeeded").groupBy("source_name").agg(*aggregations)


def next_windows(
    feeds: DataFrame, watermarks: DataFrame | None, now: datetime
) -> DataFrame:
    """Return the fetch window of a run starting at ``now`` for each ``source_name`` in ``feeds``."""
    since = time_literal(FEED_START)
    if watermarks is not None:
        feeds = lookup_join(feeds, watermarks, "source_name")
        since = F.coalesce("last_fetched_at", since)
    window_bounds = alias_columns(
        since_at=period_start(since, 1), until_at=period_start(time_literal(now), 1)
    )
    return feeds.select("source_name", *window_bounds)


def events_outside_window(events: DataFrame, page_windows: DataFrame) -> DataFrame:
    """Return events with a timestamp outside their page's fetch window (``late``, ``ahead``) or invalid (``unreadable``).

    ``page_windows`` provides the ``source_name``, ``since_at`` and ``until_at`` for each ``page_id``.
    """
    event_time = F.col("occurred_at")
    since = F.col("since_at")
    until = F.col("until_at")
    violation_columns = alias_columns(
        reason=first_matching_label(
            {
                "unreadable": event_time.isNull(),
                "late": event_time < since,
                "ahead": event_time > until,
            }
        ),
        seconds_outside=F.greatest(since - event_time, event_time - until).cast(
            "bigint"
        ),
    )
    parsed_events = events.select(
        "page_id",
        "event_index",
        "event_id",
        parse_time("occurred_at").alias("occurred_at"),
    )
    return (
        lookup_join(parsed_events, page_windows, "page_id", how="inner")
        .select(
            "page_id",
            "event_index",
            "source_name",
            "event_id",
            "occurred_at",
            *violation_columns,
        )
        .filter(F.isnotnull("reason"))
    )

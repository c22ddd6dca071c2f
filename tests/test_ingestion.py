"""Tests for incremental event ingestion, including failed runs and interrupted loads."""

import json
from datetime import datetime

import pytest

from tests.support.faults import stopped_at_commit
from tests.support.tables import create_raw_df, values
from tillhouse.ingestion.loader import EventLoader
from tillhouse.ingestion.pages import extract_raw_events, parse_pages


def run_start_time(run_number: int) -> datetime:
    return datetime(2024, 1, run_number, 6)


def event(event_id: str, occurred_at: str = "2024-01-01 05:00:00", **overrides) -> dict:
    return {
        "event_id": event_id,
        "event_type": "search",
        "occurred_at": occurred_at,
    } | overrides


def page(
    page_id: int, run_number: int, *events: dict, has_more: bool = False, **overrides
) -> dict:
    body = json.dumps(
        {
            "data": events,
            "meta": {"has_more": has_more, "next_cursor": f"after-{page_id}"},
        }
    )
    timestamps = {
        "run_started_at": run_start_time(run_number),
        "fetched_at": run_start_time(run_number),
    }
    return (
        {
            "page_id": page_id,
            "source_name": "web",
            "batch_id": f"run-{run_number}",
            "body": body,
        }
        | timestamps
        | overrides
    )


@pytest.fixture
def loader(spark, tmp_path):
    return EventLoader(spark, str(tmp_path))


@pytest.fixture
def load(spark, loader):
    """Return a helper that appends pages, loads all pages landed so far, and returns the watermarks."""
    landed_pages = []

    def load_pages(*pages: dict):
        landed_pages.extend(pages)
        loader.load(create_raw_df(spark, "raw_event_pages", *landed_pages))
        return values(
            loader.watermarks.read(),
            "last_fetched_at",
            "last_cursor",
            "records_fetched",
            "updated_at",
        )

    return load_pages


def test_failed_run_keeps_events_without_advancing_watermark(load, loader):
    first_run_watermarks = [(run_start_time(1), "after-1", 2, None)]
    assert load(page(1, 1, event("a"), event("a"))) == first_run_watermarks
    # The malformed body is synthetic test data.
    assert (
        load(page(2, 2, event("b"), has_more=True), page(3, 2, body='{"data": ['))
        == first_run_watermarks
    )
    third_run_watermarks = [(run_start_time(3), "after-4", 4, run_start_time(3))]
    assert load(page(4, 3, event("b"), event("c"))) == third_run_watermarks
    assert load() == third_run_watermarks

    assert loader.raw_events().count() == 5
    assert values(loader.clean_events(), "event_id", "_batch_id") == [
        ("a", "run-1"),
        ("b", "run-3"),
        ("c", "run-3"),
    ]
    assert values(loader.rejected_pages(), "page_id", "problem") == [(3, "malformed")]


def test_next_window_starts_at_last_successful_run(load, loader):
    default_start = datetime(2023, 1, 1)
    now = run_start_time(3)
    assert values(loader.next_windows(["web"], now.replace(microsecond=9))) == [
        ("web", default_start, now)
    ]
    load(page(1, 1), page(2, 2, body=None))
    assert values(loader.next_windows(["app", "web"], now)) == [
        ("app", default_start, now),
        ("web", run_start_time(1), now),
    ]


def test_run_succeeds_when_terminal_page_arrives(load):
    assert load(page(2, 1, event("a"), has_more=True)) == []
    assert load(page(1, 1, has_more=True, request_cursor="100")) == [
        (run_start_time(1), "100", 1, None)
    ]


def test_out_of_order_run_is_counted(load):
    assert (
        load(page(3, 2, event("b"), event("c")), page(4, 5, source_name="app"))[0][2]
        == 2
    )
    assert load(page(1, 1, event("a"))) == [
        (run_start_time(2), "after-3", 3, run_start_time(2)),
        (run_start_time(5), None, 0, None),
    ]


def test_late_arriving_invalid_page_rolls_back_watermark(load):
    load(page(1, 1, event("a")), page(3, 2, event("b")))
    assert load(page(2, 2, body=None)) == [(run_start_time(1), "after-1", 1, None)]


def test_body_must_be_exactly_one_json_object(spark):
    # The malformed bodies are synthetic test data.
    valid_body = page(1, 1, event("a"))["body"]
    suffixes = [
        "",
        '],"x":[1',
        '],"complete":true} junk',
        ',{"_mark":""}]}',
        f'],"items":[{{}},{valid_body}',
        f",{valid_body}",
    ]
    pages_df = create_raw_df(
        spark,
        "raw_event_pages",
        *(page(n, 1, body=valid_body + suffix) for n, suffix in enumerate(suffixes)),
    )
    assert values(parse_pages(pages_df), "problem") == [(None,), *[("malformed",)] * 5]


@pytest.mark.parametrize("table", ["events", "pages", "watermarks"])
def test_interrupted_load_resumes_without_duplicates(load, loader, tmp_path, table):
    with stopped_at_commit(tmp_path / table):
        load(page(1, 1, event("a")))
    assert load(page(2, 2, event("b"))) == [
        (run_start_time(2), "after-2", 2, run_start_time(2))
    ]
    assert values(loader.raw_events(), "event_id") == [("a",), ("b",)]


def test_window_bounds_are_inclusive(load, loader):
    timestamps = [
        "2024-01-01 05:59:58.5",
        "2024-01-01 06:00:00",
        "2024-01-02 06:00:00",
        "2024-01-02 06:00:00.1",
        "n/a",
    ]
    load(page(1, 1), page(2, 2, *(event("a", timestamp) for timestamp in timestamps)))
    quarantined_events = values(
        loader.set_aside_late_events(), "event_index", "reason", "seconds_outside"
    )
    assert quarantined_events == [
        (0, "late", 1),
        (3, "ahead", 0),
        (4, "unreadable", None),
    ]


def test_properties_are_preserved_and_type_mismatch_nulls_only_that_field(spark):
    properties = {"product_id": "seven", "revenue_cents": 250, "tags": [{"é": None}]}
    events = event("a", properties=properties), event("b", properties=None)
    pages_df = create_raw_df(spark, "raw_event_pages", page(1, 1, *events))
    with_props, without_props = (
        extract_raw_events(parse_pages(pages_df)).orderBy("event_index").collect()
    )
    assert (
        json.loads(with_props.properties),
        with_props.product_id,
        with_props.revenue_cents,
    ) == (properties, None, 250)
    assert (without_props.properties, without_props._source_cursor) == ("{}", "0")

"""Test streaming jobs with multiple micro-batches, out-of-order data and failures injected at commit time."""

import os
from datetime import datetime, timedelta

import pyarrow.compute as pc
import pytest

from tests.conftest import create_isolated_session
from tests.support import plain_sql
from tests.support.catalogue import started_early
from tests.support.compare import assert_tables_equal, run_sql, run_reference_sql
from tests.support.faults import stopped_at_commit
from tests.support.messy_shop import generate_messy_rows
from tests.support.tables import write_landing_file, values
from tillhouse.catalogue import QUERIES
from tillhouse.session import BATCH_BYTES_SETTING, PARTITION_HOURS_SETTING
from tillhouse.sources.landing import Landing
from tillhouse.streaming.behaviour import AbandonedCheckouts, Visits
from tillhouse.streaming.bounded import BoundedEvents
from tillhouse.streaming.records import CurrentEvents
from tillhouse.streaming.totals import CampaignFunnel, DailyRevenue, HourlyActivity

# Maps each stream with an exact result to the first table it commits in a micro-batch.
FIRST_TABLES = {
    "stream_ingest_events": "events",
    "stream_events_latest": "current",
    "stream_orders_upsert": "current",
    "stream_customer_history": "current",
    "stream_payment_rollups": "current",
    "stream_campaign_funnel": "totals",
    "stream_revenue_daily": "totals",
    "stream_hourly_activity": "totals",
    "stream_abandoned_checkouts": "abandoned",
    "stream_visitor_sessions": "visits",
}

NOON = datetime(2024, 5, 1, 12)


def write_landing_batch(landing_dir, batch_index: int, num_batches: int) -> None:
    for table, rows in generate_messy_rows().items():
        write_landing_file(landing_dir, table, rows[batch_index::num_batches])


def minutes_after_noon(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


def event(
    event_id: str, minutes: float, event_type: str = "page_view", **overrides
) -> dict:
    base_fields = {
        "event_id": event_id,
        "event_type": event_type,
        "session_id": "s",
        "anonymous_id": "b",
    }
    return (
        base_fields
        | {
            "occurred_at": minutes_after_noon(minutes).isoformat(),
            "_fetched_at": minutes_after_noon(minutes + 1),
        }
        | overrides
    )


@pytest.fixture(scope="module")
def interrupted_results(request, spark, tmp_path_factory):
    def run_with_restarts(name: str):
        landing_dir = tmp_path_factory.mktemp("landing")
        job_dir = tmp_path_factory.mktemp("job")
        session = create_isolated_session(
            spark,
            {
                BATCH_BYTES_SETTING: "1",
                "spark.sql.session.timeZone": "America/St_Johns",
            },
        )

        def run_stream():
            return QUERIES[name](session, str(landing_dir), str(job_dir))

        write_landing_batch(landing_dir, 0, 3)
        run_stream()
        write_landing_batch(landing_dir, 1, 3)
        write_landing_batch(landing_dir, 2, 3)
        with stopped_at_commit(job_dir / FIRST_TABLES[name], after=True):
            run_stream()
        run_stream()
        # Spark replays the last batch if it was written but not yet recorded in the checkpoint's commit log.
        for commit_file in (job_dir / "checkpoint" / "commits").glob("*2*"):
            commit_file.unlink()
        return run_stream().toArrow()

    with started_early(request, run_with_restarts) as futures:
        yield futures


@pytest.mark.parametrize("name", FIRST_TABLES)
def test_result_is_independent_of_arrival_order_batching_and_restarts(
    name, interrupted_results, messy_shop
):
    assert_tables_equal(
        interrupted_results[name].result(), run_reference_sql(name, messy_shop)
    )


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that writes events and runs a fresh job instance on them, simulating a restart."""

    def run_job(job_class, *events: dict, **job_kwargs):
        write_landing_file(tmp_path, "raw_marketing_events", events)
        return job_class(
            Landing(spark, str(tmp_path)), str(tmp_path / "job"), **job_kwargs
        ).catch_up()

    return run_job


def test_late_event_merges_two_visits(feed):
    assert values(feed(Visits, event("a", 0), event("b", 60))) == [
        ("a:b", minutes_after_noon(0), minutes_after_noon(0), 1),
        ("a:b", minutes_after_noon(60), minutes_after_noon(60), 1),
    ]
    assert values(feed(Visits, event("c", 30), event("a", 0))) == [
        ("a:b", minutes_after_noon(0), minutes_after_noon(60), 3)
    ]


def test_corrected_event_moves_count_to_new_month(feed):
    feed(
        CampaignFunnel,
        event("a", 0, campaign_id=" spring"),
        event("b", 0, campaign_id="spring"),
    )
    corrected = event("a", 100_000, campaign_id="summer")
    stale = event("b", -1, campaign_id="winter")
    expected = [
        ("spring", datetime(2024, 5, 1), 1),
        ("summer", datetime(2024, 7, 1), 1),
    ]
    assert (
        values(
            feed(CampaignFunnel, corrected, stale),
            "campaign_id",
            "event_month",
            "total_events",
        )
        == expected
    )


@pytest.mark.parametrize(
    "job", [CampaignFunnel, HourlyActivity, Visits, AbandonedCheckouts]
)
def test_micro_batch_reads_only_affected_partitions(feed, tmp_path, job):
    def make_checkout(event_id: str, day: int) -> dict:
        return event(event_id, day * 1440, "checkout_started", campaign_id="c")

    feed(job, *(make_checkout(f"old {day}", day) for day in range(-400, -100, 50)))
    original_files = {
        path: path.read_bytes() for path in tmp_path.glob("job/*/data/**/*.parquet")
    }
    for path in original_files:
        path.write_bytes(b"unreadable")
    feed(job, make_checkout("new", 0))
    for path, content in original_files.items():
        path.write_bytes(content)
    assert original_files and feed(job, make_checkout("new", 0)).count() == 7


def test_table_keeps_initial_partition_granularity(spark, tmp_path):
    for partition_hours, minutes in (("1", 0), ("24", 600)):
        write_landing_file(tmp_path, "raw_marketing_events", [event("a", minutes)])
        landing = Landing(
            create_isolated_session(spark, {PARTITION_HOURS_SETTING: partition_hours}),
            str(tmp_path),
        )
        assert values(
            CurrentEvents(landing, str(tmp_path / "job")).catch_up(), "occurred_at"
        ) == [(minutes_after_noon(minutes),)]


def test_late_purchase_completes_only_checkouts_in_preceding_hour(feed):
    checkouts = (
        event(event_id, minutes, "checkout_started")
        for event_id, minutes in (("a", -0.001), ("b", 0), ("c", 61))
    )
    assert values(feed(AbandonedCheckouts, *checkouts), "event_id") == [
        ("a",),
        ("b",),
        ("c",),
    ]
    assert values(feed(AbandonedCheckouts, event("p", 60, "purchase")), "event_id") == [
        ("a",),
        ("c",),
    ]
    assert values(
        feed(AbandonedCheckouts, event("b", 0, "checkout_started")), "event_id"
    ) == [("a",), ("c",)]
    assert values(feed(AbandonedCheckouts, event("v", 0)), "event_id") == [
        ("a",),
        ("c",),
    ]


def test_refund_retracts_order_from_daily_revenue(spark, tmp_path):
    job = DailyRevenue(Landing(spark, str(tmp_path)))
    write_landing_file(tmp_path, "raw_orders", [])
    write_landing_file(
        tmp_path,
        "raw_payments",
        [{"id": 1, "order_id": 1, "status": "success", "amount_cents": 500}],
    )
    assert values(job.catch_up()) == []
    write_landing_file(
        tmp_path,
        "raw_orders",
        [{"id": 1, "order_date": "2024-05-01", "status": "delivered"}],
    )
    assert values(job.catch_up()) == [(NOON.date(), 1, None, 5)]
    write_landing_file(
        tmp_path,
        "raw_payments",
        [{"id": 2, "order_id": 1, "status": "refunded", "amount_cents": 1}],
    )
    assert values(job.catch_up()) == []


def test_watermark_deduplication_quarantines_late_and_untimed_events(feed, tmp_path):
    def process_events(*events: dict):
        return values(
            feed(BoundedEvents, *events, lateness=timedelta(hours=1)),
            "event_id",
            "disposition",
        )

    anomalous_events = [
        event("fetched late", 0, _fetched_at=minutes_after_noon(9000)),
        event("no fetch time", 9000, _fetched_at=None),
        event("wrong clock", 9000, _fetched_at=minutes_after_noon(0)),
    ]
    expected_first_batch = [
        ("a", "accepted"),
        ("b", "accepted"),
        *((row["event_id"], "accepted") for row in anomalous_events),
        ("z", "untimed"),
    ]
    assert (
        process_events(
            event("a", 0),
            event("a", 0),
            event("b", 600),
            event("z", 0, occurred_at="n/a"),
            *anomalous_events,
        )
        == expected_first_batch
    )

    with stopped_at_commit(tmp_path / "job" / "set_aside"):
        process_events(
            event("b", 600),
            event("a", 0),
            event("on the mark", 540),
            event("overtaken", 539),
            *anomalous_events[1:],
        )
    assert process_events() == sorted(
        [
            *expected_first_batch,
            ("a", "late"),
            ("on the mark", "accepted"),
            ("overtaken", "late"),
        ]
    )


def test_watermark_deduplication_drops_no_events_when_lateness_increases(feed):
    for event_id in "ab":
        feed(BoundedEvents, event(event_id, 600), lateness=timedelta(hours=1))
    result_df = feed(BoundedEvents, event("c", 0), lateness=timedelta(days=1))
    assert values(result_df, "event_id", "disposition") == [
        ("a", "accepted"),
        ("b", "accepted"),
        ("c", "late"),
    ]


def test_watermark_deduplication_accounts_for_every_row(stressed, messy_shop):
    disposition_sql = f"""
        SELECT *, if(occurred_at IS NULL, 'untimed', 'accepted') AS disposition
        FROM ({plain_sql.statement("fetched_events")})"""
    fetched = run_sql(disposition_sql, messy_shop)
    result = QUERIES["stream_events_bounded_lateness"](stressed, messy_shop).toArrow()

    is_accepted = pc.field("disposition") == "accepted"
    assert_tables_equal(result.filter(~is_accepted), fetched.filter(~is_accepted))
    accepted_rows, eligible_rows = (
        table.filter(is_accepted).to_pylist() for table in (result, fetched)
    )
    assert sorted(row["event_id"] for row in accepted_rows) == sorted(
        {row["event_id"] for row in eligible_rows}
    )
    assert 0 < len(accepted_rows) < len(eligible_rows) and all(
        row in eligible_rows for row in accepted_rows
    )


def test_watermark_deduplication_evicts_expired_state(spark, feed, tmp_path):
    for day in range(4):
        result_df = feed(
            BoundedEvents,
            *(event(f"{day}-{n}", day * 1440) for n in range(5)),
            lateness=timedelta(hours=1),
        )
    assert result_df.count() == 20
    assert (
        spark.read.format("statestore")
        .load(str(tmp_path / "job" / "checkpoint"))
        .count()
        == 10
    )


def test_running_stream_ingests_new_files_regardless_of_modification_time(
    spark, tmp_path
):
    write_landing_file(tmp_path, "raw_marketing_events", [event("a", 0)])
    write_landing_file(
        tmp_path / "archive", "raw_marketing_events", [event("b", 59), event("c", 60)]
    )
    (archived_file,) = tmp_path.glob("archive/*/*.parquet")
    os.utime(archived_file, (0, 0))

    job = HourlyActivity(Landing(spark, str(tmp_path)))
    query = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
        archived_file.rename(
            tmp_path / "raw_marketing_events.parquet" / "restored.parquet"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(job.catch_up()) == [
        (minutes_after_noon(0), "awareness", 2),
        (minutes_after_noon(60), "awareness", 1),
    ]


def test_starting_stream_leaves_session_conf_unchanged(spark, feed):
    original_conf = spark.conf.getAll
    feed(HourlyActivity, event("a", 0))
    assert spark.conf.getAll == original_conf


def test_job_fails_when_table_is_ahead_of_checkpoint(spark, tmp_path):
    write_landing_file(tmp_path, "raw_marketing_events", [event("a", 0)])
    job = HourlyActivity(Landing(spark, str(tmp_path)))
    job.table("totals").replace(spark.range(0), position=5)
    with pytest.raises(Exception, match="at batch 5"):
        job.catch_up()

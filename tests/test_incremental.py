"""Tests for incremental merges and SCD Type 2 customer snapshots."""

from datetime import date, datetime
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_tables_equal, run_reference_sql
from tests.support.faults import stopped_at_commit
from tests.support.tables import create_raw_df, values, write_landing_zone
from tillhouse.models import staging
from tillhouse.models.graph import Models
from tillhouse.plans.incremental import merge_recent
from tillhouse.plans.snapshot import HistoryTable, apply_extracts, take_snapshot
from tillhouse.sources.constants import create_literal_df
from tillhouse.sources.landing import Landing
from tillhouse.sources.metastore import register
from tillhouse.sources.table import Table

JAN, FEB, MAR, APR = (date(2024, month, 10) for month in (1, 2, 3, 4))


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), partition_by="month")


@pytest.fixture
def merge(spark, table):
    """Return a helper that merges ``(id, day)`` rows with extra literal columns and returns the table's rows."""

    def merge_rows(*rows: tuple, lookback_days: int = 0, **columns):
        extra_columns = {"month": F.trunc("day", "month")} | {
            name: F.lit(value) for name, value in columns.items()
        }
        source_df = create_literal_df(spark, rows, "id int, day date").withColumns(
            extra_columns
        )
        return values(
            merge_recent(table, lambda _: source_df, "id", "day", lookback_days).drop(
                "month"
            )
        )

    return merge_rows


def test_merges_only_rows_after_high_watermark(merge):
    merge((1, JAN), (2, FEB), (3, None), run=1)
    expected = [(1, JAN, 1), (2, FEB, 1), (3, None, 1), (7, MAR, 2)]
    assert merge((2, FEB), (4, JAN), (5, FEB), (6, None), (7, MAR), run=2) == expected
    assert merge((2, FEB), (7, MAR), run=3) == expected


def test_merge_moves_rows_across_partitions_and_rewrites_only_affected_ones(
    merge, table
):
    merge((1, JAN), (2, JAN), (3, FEB), (4, None), run=1)
    initial_folders = set(table.head().folders)
    assert merge((1, MAR), (4, MAR), run=2) == [
        (1, MAR, 2),
        (2, JAN, 1),
        (3, FEB, 1),
        (4, MAR, 2),
    ]
    assert [
        folder.split("/")[1] for folder in initial_folders & set(table.head().folders)
    ] == ["month=2024-02-01"]
    assert table.retired_folders() == sorted(
        f"{table.data_path}/{folder}"
        for folder in initial_folders - set(table.head().folders)
    )


def test_merge_upserts_and_deletes_within_lookback_window(merge):
    merge((1, FEB), (2, MAR), (3, MAR), run=1)
    assert merge((2, MAR), (4, MAR), (5, FEB), lookback_days=29, run=2) == [
        (1, FEB, 1),
        (2, MAR, 2),
        (4, MAR, 2),
    ]
    with pytest.raises(ValueError, match="negative"):
        merge(lookback_days=-1)


def test_merge_inserts_nothing_when_all_stored_dates_are_null(merge):
    merge((1, None))
    assert merge((2, JAN), lookback_days=30) == [(1, None)]


def test_merge_evolves_schema_without_restoring_dropped_values(merge):
    merge((1, JAN), coupon="old")
    assert merge((2, FEB), coupon="new", speed="fast") == [
        (1, JAN, "old", None),
        (2, FEB, "new", "fast"),
    ]
    assert merge(speed="slow") == [(1, JAN, None), (2, FEB, "fast")]
    assert merge((3, MAR), coupon="back") == [
        (1, JAN, None),
        (2, FEB, None),
        (3, MAR, "back"),
    ]


def test_registered_view_matches_table_after_schema_and_data_changes(
    spark, merge, table
):
    def register_and_verify_view() -> None:
        register(table, "shop", "orders")
        assert_tables_equal(spark.newSession().table("shop.orders"), table.read())

    merge((1, JAN), (2, None))
    register_and_verify_view()
    merge(speed="in no file yet")
    register_and_verify_view()
    merge((1, FEB), speed="in some files")
    register_and_verify_view()
    table.replace(table.read().limit(0))
    register_and_verify_view()


def test_interrupted_merge_is_atomic_and_retryable(merge, table, tmp_path):
    initial_rows = merge((1, JAN), (2, FEB))
    with stopped_at_commit(tmp_path):
        merge((1, APR))
    assert values(table.read(), "id", "day") == initial_rows
    assert merge((1, APR)) == [(1, APR), (2, FEB)]


def test_incremental_fact_uses_full_order_history_and_all_item_versions(
    spark, tmp_path
):
    order_dates = {1: JAN, 2: FEB, 3: MAR, 4: APR}
    orders = [
        {"id": order_id, "customer_id": None, "order_date": str(day)}
        for order_id, day in order_dates.items()
    ]
    # Item 2 is reassigned from an old order to a recent one, and item 3 from a recent order to an old one.
    item_versions = [(1, 1, 1), (2, 2, 1), (2, 3, 2), (3, 3, 1), (3, 1, 2), (4, 4, 1)]
    items = [
        {
            "id": item_id,
            "order_id": order_id,
            "quantity": 10**item_id,
            "_loaded_at": datetime(2024, 5, day),
        }
        for item_id, order_id, day in item_versions
    ]
    recent_df = Models.over(
        spark, write_landing_zone(tmp_path, raw_orders=orders, raw_order_items=items)
    ).fact_after(FEB)
    columns = (
        "order_id",
        "customer_order_number",
        "previous_order_date",
        "total_units",
    )
    assert values(recent_df, *columns) == [(3, 3, FEB, 100), (4, 4, MAR, 10_000)]


def test_recent_order_with_old_id_does_not_reprocess_unrelated_items(spark, tmp_path):
    orders = [
        {"id": order_id, "order_date": str(APR if order_id in (0, 99) else JAN)}
        for order_id in range(100)
    ]
    items = [{"id": order_id, "order_id": order_id} for order_id in range(100)]
    models = Models.over(
        spark, write_landing_zone(tmp_path, raw_orders=orders, raw_order_items=items)
    )
    models.share_order_outcomes()
    with patch.object(
        staging, "current_order_items", wraps=staging.current_order_items
    ) as dedup_spy:
        assert values(models.fact_after(FEB), "order_id", "item_count") == [
            (0, 1),
            (99, 1),
        ]
    assert values(dedup_spy.call_args.args[0], "id") == [(0,), (99,)]
    assert len(models.order_outcomes.columns) < 10


def test_only_tracked_column_changes_create_new_version(spark, tmp_path):
    history, (first_ts, second_ts) = HistoryTable(spark, str(tmp_path)), (
        datetime(2024, 1, 1),
        datetime(2024, 2, 1),
    )
    initial_rows = [
        {"id": 1, "city": "Vik", "last_name": "A"},
        {"id": 2},
        {"id": 3, "city": "Gone"},
    ]
    updated_rows = [
        {"id": 1, "city": " VIK ", "last_name": "B"},
        {"id": 2, "city": ""},
        {"id": 4},
    ]
    take_snapshot(
        history, create_raw_df(spark, "raw_customers", *initial_rows), first_ts
    )
    take_snapshot(
        history, create_raw_df(spark, "raw_customers", *updated_rows), second_ts
    )
    assert values(history.read(), "customer_id", "valid_from", "valid_to", "city") == [
        (1, first_ts, None, "Vik"),
        (2, first_ts, second_ts, None),
        (2, second_ts, None, ""),
        (3, first_ts, None, "Gone"),
        (4, second_ts, None, None),
    ]


def test_snapshots_are_idempotent_across_interruptions_and_reruns(
    spark, messy_shop, tmp_path
):
    history = HistoryTable(spark, str(tmp_path))
    landing = Landing(spark, messy_shop)
    for month, fail_after_commit in ((2, True), (6, False), (10, True)):
        with stopped_at_commit(tmp_path, after=fail_after_commit):
            apply_extracts(
                history,
                landing.as_of(datetime(2024, month, 1)).read("raw_customer_extracts"),
            )
    for _ in range(2):
        apply_extracts(history, landing.read("raw_customer_extracts"))
    assert_tables_equal(
        history.read(), run_reference_sql("snap_customer_status", messy_shop)
    )

"""Test the physical plan properties that queries need to scale on a large cluster."""

import re
from collections import Counter

import pytest

from tests.conftest import create_isolated_session
from tillhouse.catalogue import QUERIES
from tillhouse.clock import REPORTING_TIME
from tillhouse.models.graph import Models
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.landing import Landing


@pytest.fixture
def plan(capsys):
    def get_plan_text(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan_text


@pytest.fixture
def unbroadcast(spark):
    return create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )


def get_shuffle_keys(plan_text: str) -> list[str]:
    """Return the hash partitioning keys of each shuffle in a physical plan."""
    return sorted(
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"Arguments: hashpartitioning\((.*), \d+\)", plan_text)
    )


@pytest.mark.parametrize(
    "name",
    ["stg_customer", "stg_orders", "stg_payments", "stg_products", "stg_sessions"],
)
def test_staging_models_use_no_shuffles_or_python_udfs(spark, messy_shop, plan, name):
    assert not re.search(
        "Exchange|Python|Arrow", plan(QUERIES[name](spark, messy_shop))
    )


def test_events_are_partially_deduplicated_before_shuffle(spark, messy_shop, plan):
    plan_text = plan(Models.over(spark, messy_shop).stg_marketing_events)
    assert (
        get_shuffle_keys(plan_text) == ["event_id"]
        and "row_number(), 1, Partial" in plan_text
    )


def test_orders_are_shuffled_once_by_id_and_once_by_customer(
    unbroadcast, messy_shop, plan
):
    order_keys = ["id", "customer_id"]
    item_keys = ["id", "order_id"]
    payment_keys = ["order_id"]
    customer_keys = ["customer_id"]
    plan_text = plan(Models.over(unbroadcast, messy_shop).customer_orders)
    assert get_shuffle_keys(plan_text) == sorted(
        order_keys + item_keys + payment_keys + customer_keys
    )


def test_skewed_customers_are_split_across_tasks_in_window_and_join(
    stressed, messy_shop, plan
):
    plan_text = plan(Models.over(stressed, messy_shop).customer_orders)
    assert re.search(
        r"windowspecdefinition\(customer_id#\d+L, _slice#\d+, order_date", plan_text
    )
    assert re.search(r"Left keys \[2]: \[customer_id#\d+L, _slice#\d+]", plan_text)


@pytest.mark.parametrize(
    "name", ["int_customer_orders", "channel_funnel", "coupon_performance"]
)
def test_sliced_history_reuses_materialized_orders(stressed, messy_shop, plan, name):
    assert not re.search(
        "raw_orders|raw_payments", plan(QUERIES[name](stressed, messy_shop))
    )


def test_quality_suite_scans_each_raw_table_at_most_twice(spark, messy_shop, plan):
    scan_counts = Counter(
        re.findall(
            r"Location: .*/(raw_\w+)", plan(QUERIES["quality_suite"](spark, messy_shop))
        )
    )
    assert len(scan_counts) == 8 and max(scan_counts.values()) <= 2


@pytest.mark.parametrize(
    "name", ["int_customer_lifetime", "revenue_concentration", "campaign_last_touch"]
)
def test_rankings_and_timelines_avoid_single_partition_bottlenecks(
    stressed, messy_shop, plan, name
):
    plan_text = plan(QUERIES[name](stressed, messy_shop))
    assert "Cartesian" not in plan_text and "NestedLoop" not in plan_text
    # Only per-slice totals may be shuffled to a single partition.
    for columns in re.findall(
        r"Input \[\d+]: \[(.*)]\nArguments: SinglePartition", plan_text
    ):
        assert columns.startswith("_into") and "customer_id" not in columns


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("dq_order_total", "raw_payments|raw_order_items|raw_customers"),
        ("int_payment_rollups", "raw_order_items|gateway_ref"),
        ("product_return_rates", "address|coupon_code"),
        ("dq_ratings", "review_text"),
        ("channel_funnel", "landing_page|raw_order_items"),
    ],
)
def test_query_prunes_unused_tables_and_columns(spark, messy_shop, plan, name, unread):
    assert not re.search(unread, plan(QUERIES[name](spark, messy_shop)))


def test_fact_table_date_filters_use_partition_pruning_and_pushdown(
    spark, messy_shop, plan
):
    orders_df = Models.over(spark, messy_shop).live_orders.select(
        "order_id", "order_date", "order_month"
    )
    december_df = (
        Warehouse(spark)
        .table("fact_orders")
        .replace(orders_df)
        .filter("order_month = DATE '2024-12-01'")
    )
    plan_text = plan(december_df.filter("order_date > DATE '2024-12-20'"))
    assert re.search(
        r"PartitionFilters: .*order_month.*\nPushedFilters: .*GreaterThan\(order_date",
        plan_text,
    )
    dates = [row.order_date for row in december_df.collect()]
    assert len(set(dates)) > 5 and dates == sorted(dates)


def test_as_of_filter_is_pushed_down_to_scan(spark, messy_shop, plan):
    models = Models(Landing(spark, messy_shop).as_of(REPORTING_TIME), REPORTING_TIME)
    assert re.search(
        r"PushedFilters: .*LessThan\(_loaded_at", plan(models.orders_current)
    )

"""Tests comparing the backfill with the point-in-time customer dimension for each historical run."""

from datetime import datetime

import pyarrow.compute as pc
import pytest

from tests.support import plain_sql
from tests.support.compare import assert_tables_equal, run_sql
from tests.support.tables import values, write_landing_zone
from tillhouse.clock import recent_month_starts
from tillhouse.plans.queries import customer_state_backfill

RUN_TIMES = [
    datetime(2023, 6, 1, 12),
    datetime(2024, 3, 1),
    datetime(2024, 10, 1, 12),
    datetime(2025, 1, 1, 12),
]


def build_dimension_sql(run_time: datetime) -> str:
    tables = ("raw_customers", "raw_orders", "raw_payments")
    as_of_ctes = ", ".join(
        f"{table} AS (FROM {table} WHERE _loaded_at < TIMESTAMP '{run_time}')"
        for table in tables
    )
    clock_cte = f"run_clock AS (SELECT TIMESTAMP '{run_time}' AS run_at, run_at::DATE AS run_date)"
    return f"WITH {clock_cte}, {as_of_ctes} SELECT * FROM ({plain_sql.statement('dim_customers', given=['run_clock'])})"


@pytest.mark.parametrize("shop", ["small_shop", "messy_shop"])
def test_backfill_matches_point_in_time_dimension(request, stressed, shop):
    landing_dir = request.getfixturevalue(shop)
    states = customer_state_backfill(
        stressed, landing_dir, run_times=[*RUN_TIMES[::-1], RUN_TIMES[0]]
    ).toArrow()
    for run_time in RUN_TIMES:
        dimension = run_sql(build_dimension_sql(run_time), landing_dir)
        common_columns = [
            name for name in states.column_names if name in dimension.column_names
        ]
        assert len(common_columns) == 10
        assert_tables_equal(
            states.filter(pc.field("as_of") == run_time).select(common_columns),
            dimension.select(common_columns),
        )


def test_default_run_times_are_independent_of_time_of_day():
    expected = [datetime(2023, 12, 1, 12), datetime(2024, 1, 1, 12)]
    assert (
        recent_month_starts(datetime(2024, 1, 1, 12), 2)
        == recent_month_starts(datetime(2024, 2, 1, 11, 59), 2)
        == expected
    )


def test_backfill_tracks_signup_purchase_and_return(spark, tmp_path):
    signed_up_at = datetime(2024, 9, 1, 12)
    paid_at = datetime(2024, 10, 20)
    returned_at = datetime(2024, 12, 24)
    order = {"id": 1, "customer_id": 1, "order_date": "2024-10-20"}
    landing_dir = write_landing_zone(
        tmp_path,
        raw_customers=[{"id": 1, "_loaded_at": signed_up_at}, {"id": 2}],
        raw_orders=[
            order | {"_loaded_at": paid_at},
            order | {"status": "returned", "_loaded_at": returned_at},
        ],
        raw_payments=[
            {
                "id": 1,
                "order_id": 1,
                "status": "success",
                "amount_cents": 5000,
                "_loaded_at": paid_at,
            }
        ],
    )
    states = values(
        customer_state_backfill(spark, landing_dir),
        "as_of",
        "previous_customer_tier",
        "churn_status",
    )
    assert [(as_of.month, *rest) for as_of, *rest in states] == [
        (10, None, "never_ordered"),
        (11, "no_purchase", "highly_active"),
        (12, "bronze", "active"),
        (1, "bronze", "never_ordered"),
    ]

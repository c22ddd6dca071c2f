"""Backfill point-in-time customer states for any number of past runs in a single pass.

Each raw row is assigned to the first run in which it is visible. An order then has one state per run
that loads an update or payment for it, valid until the next such run. Only the aggregates of those
states are exploded across the intervening runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import alias_columns
from tillhouse.functions.labels import first_matching_label
from tillhouse.functions.numbers import null_to_zero, sum_money
from tillhouse.functions.times import as_utc, day_of, time_literal
from tillhouse.models import staging
from tillhouse.models.customers import segment_from_quartile, customer_status_columns
from tillhouse.models.orders import is_completed
from tillhouse.operators.joins import union_all
from tillhouse.operators.latest import get_latest_rows
from tillhouse.operators.running import (
    SliceBoundaries,
    with_running_values,
    ntile_from_position,
)
from tillhouse.sources.landing import Landing
from tillhouse.sources.scratch import materialize

STATE_COLUMNS = """
    as_of customer_id days_as_member total_orders completed_orders lifetime_value days_since_last_order ltv_quartile
    customer_segment customer_tier churn_status previous_customer_tier previous_churn_status
""".split()


def backfill_customer_states(
    landing: Landing, run_times: Iterable[datetime]
) -> DataFrame:
    """Return one row per run and visible customer, matching the customer dimension as of that run.

    A row is visible to a run if it was loaded before the run time. Each output row also includes the
    previous run's tier and churn status, which are null for a customer's first run.
    """
    sorted_times = sorted(set(map(as_utc, run_times)))
    if not sorted_times:
        raise ValueError("A backfill needs at least one run time.")
    buyers_df = materialize(
        _aggregate_buyer_totals_by_run(
            _build_order_state_intervals(landing, sorted_times)
        )
    )
    buyer_counts = dict(buyers_df.groupBy("run").count().collect())
    ranked_df = with_running_values(
        buyers_df,
        SliceBoundaries(buyers_df, ["run"], ["lifetime_value", "customer_id"]),
        sums={"place": F.lit(1)},
    )
    run_buyer_count = F.lit(
        [buyer_counts.get(run, 0) for run in range(len(sorted_times))]
    )[F.col("run")]

    customers_df = _with_first_run(
        staging.clean_customers(landing.read("raw_customers")), sorted_times
    )
    as_of_date = day_of("as_of")
    customer_window = Window.partitionBy("customer_id").orderBy("run")
    return (
        customers_df.withColumn(
            "run", F.explode(F.sequence("run", F.lit(len(sorted_times) - 1)))
        )
        .join(
            ranked_df.withColumn(
                "ltv_quartile", ntile_from_position("place", run_buyer_count, 4)
            ),
            ["customer_id", "run"],
            "left",
        )
        .withColumn("as_of", F.array(*map(time_literal, sorted_times))[F.col("run")])
        .withColumns(
            {
                name: null_to_zero(name)
                for name in ("total_orders", "completed_orders", "lifetime_value")
            }
        )
        .withColumns(
            customer_status_columns(as_of_date)
            | {"customer_segment": segment_from_quartile("ltv_quartile")}
        )
        .withColumns(
            {
                f"previous_{name}": F.lag(name).over(customer_window)
                for name in ("customer_tier", "churn_status")
            }
        )
        .select(STATE_COLUMNS)
    )


def _with_first_run(df: DataFrame, run_times: Sequence[datetime]) -> DataFrame:
    """Filter to rows visible to any run, and add the index of the first such run as ``run``."""
    visibility_by_run = {
        run: F.col("_loaded_at") < time_literal(run_time)
        for run, run_time in enumerate(run_times)
    }
    return df.filter(visibility_by_run[len(run_times) - 1]).withColumn(
        "run", first_matching_label(visibility_by_run)
    )


def _build_order_state_intervals(
    landing: Landing, run_times: Sequence[datetime]
) -> DataFrame:
    """Return each order's ``state`` and cumulative payment totals, valid from ``run`` through ``last_run``."""
    raw_orders_df = _with_first_run(landing.read("raw_orders"), run_times).withColumn(
        "order_and_run", F.struct("id", "run")
    )
    states_df = staging.clean_orders(
        get_latest_rows(raw_orders_df, "order_and_run", "_loaded_at", through="status"),
        "run",
    )
    state = F.struct("customer_id", "order_date", "order_status", "is_voided").alias(
        "state"
    )

    succeeded, refunded = (
        F.col(name).cast("int") for name in ("is_successful", "is_refunded")
    )
    payment_deltas = {
        "successes": succeeded,
        "refunds": refunded,
        "net": F.col("payment_amount") * (succeeded - refunded),
    }
    payments_df = _with_first_run(
        staging.clean_payments(landing.read("raw_payments")), run_times
    )
    changes_df = union_all(
        [
            states_df.select("order_id", "run", state),
            payments_df.select("order_id", "run", *alias_columns(**payment_deltas)),
        ]
    )
    changes_df = changes_df.groupBy("order_id", "run").agg(
        *alias_columns(
            state=F.max("state"), **{name: F.sum(name) for name in payment_deltas}
        )
    )

    order_window = Window.partitionBy("order_id").orderBy("run")
    interval_columns = {
        "state": F.last("state", ignorenulls=True).over(order_window),
        "last_run": F.lead("run", 1, len(run_times)).over(order_window) - 1,
    }
    return changes_df.withColumns(
        interval_columns
        | {
            name: null_to_zero(F.sum(name).over(order_window))
            for name in payment_deltas
        }
    )


def _aggregate_buyer_totals_by_run(intervals_df: DataFrame) -> DataFrame:
    """Aggregate non-voided orders by run and customer ID, including unknown and null IDs."""
    completed = is_completed(
        F.col("state.order_status"), F.col("successes") > 0, F.col("refunds") > 0
    )
    order_metrics = alias_columns(
        total_orders=F.lit(1),
        completed_orders=completed.cast("int"),
        lifetime_value="net",
        most_recent_order_date="state.order_date",
    )
    aggregations = alias_columns(
        total_orders=F.sum("total_orders"),
        completed_orders=F.sum("completed_orders"),
        lifetime_value=sum_money("lifetime_value"),
        most_recent_order_date=F.max("most_recent_order_date"),
    )
    non_voided_df = intervals_df.filter(~F.col("state.is_voided")).select(
        "state.customer_id", "run", "last_run", *order_metrics
    )
    per_interval_df = non_voided_df.groupBy("customer_id", "run", "last_run").agg(
        *aggregations
    )
    exploded_df = per_interval_df.withColumn(
        "run", F.explode(F.sequence("run", "last_run"))
    )
    return exploded_df.groupBy("customer_id", "run").agg(*aggregations)

"""Operational analytics: order status transitions and late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import alias_columns
from tillhouse.functions.numbers import percentage, ratio
from tillhouse.functions.times import day_of, seconds_between
from tillhouse.models.staging import ORDER_STATUSES
from tillhouse.operators.latest import sort_key

_SECONDS_PER_HOUR = 3600


def status_durations(order_versions: DataFrame) -> DataFrame:
    """Return the order count and the average and maximum duration of each status transition.

    An order enters a status at the earliest update with that status. Rows are first deduplicated by order
    and status, so the window sorts only a few rows per order, however often the order was loaded.
    Timestamp ties are broken by load time, then by position in the order lifecycle.
    """
    status_entries = (
        order_versions.dropna(subset=["order_status", "updated_at"])
        .groupBy("order_id", F.col("order_status").alias("to_status"))
        .agg(F.min(sort_key("updated_at", "_loaded_at")).alias("entry"))
    )
    lifecycle_position = F.nullif(
        F.array_position(F.lit(list(ORDER_STATUSES)), F.col("to_status")), F.lit(0)
    )
    order_window = Window.partitionBy("order_id").orderBy(
        "entry", lifecycle_position.asc_nulls_last(), "to_status"
    )
    seconds = seconds_between(
        F.lag("entry.updated_at").over(order_window), "entry.updated_at"
    )
    transitions = status_entries.withColumns(
        {"from_status": F.lag("to_status").over(order_window), "seconds": seconds}
    )
    measures = alias_columns(
        orders=F.count("*"),
        avg_hours=ratio(F.sum("seconds"), F.count("*") * _SECONDS_PER_HOUR),
        max_hours=ratio(F.max("seconds"), F.lit(_SECONDS_PER_HOUR)),
    )
    return (
        transitions.filter(F.isnotnull("from_status"))
        .groupBy("from_status", "to_status")
        .agg(*measures)
    )


def lookback_coverage(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Count orders by the delay in days between the order date and the load of their last state or payment.

    ``covered_pct`` is the share of orders that were final within that delay, roughly the share that an incremental
    fact table loads correctly with that lookback. The unpartitioned windows run over one row per delay, not per order.
    """
    payment_loads = payments.groupBy("order_id").agg(
        F.max("_loaded_at").alias("last_payment_loaded_at")
    )
    delay_days = F.datediff(
        day_of(F.greatest("_loaded_at", "last_payment_loaded_at")), "order_date"
    )
    delay_counts = (
        orders.join(payment_loads, "order_id", "left")
        .filter(delay_days.isNotNull())
        .groupBy(F.greatest(delay_days, F.lit(0)).alias("delay_days"))
        .agg(F.count("*").alias("orders"))
    )
    running_window = Window.orderBy("delay_days")
    global_window = Window.partitionBy()
    return delay_counts.withColumn(
        "covered_pct",
        percentage(
            F.sum("orders").over(running_window), F.sum("orders").over(global_window)
        ),
    )

"""Spark session defaults and library configuration."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SLICE_ROWS_SETTING = "spark.tillhouse.sliceRows"
DEFAULT_SLICE_ROWS = 50_000

BATCH_BYTES_SETTING = "spark.tillhouse.batchBytes"
DEFAULT_BATCH_BYTES = 256 << 30

PARTITION_HOURS_SETTING = "spark.tillhouse.partitionHours"
DEFAULT_PARTITION_HOURS = 28 * 24

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A build generates more than the default 100 classes; a larger cache avoids recompiling them in later jobs.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_slice_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group that one task may process before an operator splits the group."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum bytes of new input files per streaming micro-batch."""
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)))


def get_partition_hours(spark: SparkSession) -> int:
    """Return the event-time partition width, in hours, for new streaming tables."""
    return int(spark.conf.get(PARTITION_HOURS_SETTING, str(DEFAULT_PARTITION_HOURS)))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    This lets one job's straggler tasks overlap with other jobs. If an action fails, the rest
    still finish before its exception is raised.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

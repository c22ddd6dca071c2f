"""Base classes for streaming jobs: startup, checkpoint recovery and exactly-once micro-batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.latest import deduplicate_within_batches
from tillhouse.session import is_local
from tillhouse.sources.landing import Landing
from tillhouse.sources.scratch import create_scratch_folder, staged
from tillhouse.sources.table import Table
from tillhouse.streaming.tables import TimePartitionedTable, is_batch_applied

_PERIODS = "_periods"

# Keep streaming state off-heap and use changelog checkpointing, unless overridden in the session config.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class StreamJob(ABC):
    """Base class for jobs that stream from the landing zone into tables.

    The output tables and checkpoint share one ``folder``. Reusing a folder resumes from its
    checkpoint; without a folder, the job starts from the beginning in a new scratch folder.
    """

    output_mode = "append"

    def __init__(self, landing: Landing, folder: str | None = None) -> None:
        self.spark = landing.spark
        self.landing = landing
        self.folder = folder or create_scratch_folder(self.spark)

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``apply``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. After an interruption, Spark replays the last batch with identical contents.

        Spark updates state only as the batch is consumed, so even a replayed batch must be read once, in full.
        """

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. "1 minute"). Without one, stop once caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply)
            .trigger(**trigger)
        )
        # State partitions are never coalesced, so use one per core in local mode instead of Spark's default of 200.
        local_conf = {
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            )
        }
        with _temporary_conf_defaults(
            self.spark, STATE_DEFAULTS | (local_conf if is_local(self.spark) else {})
        ):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self) -> DataFrame:
        """Process all available input and return the job's output."""
        self.start().awaitTermination()
        return self.read()

    def table(self, name: str) -> Table:
        """Return the named table in the job's folder."""
        return Table(self.spark, f"{self.folder}/{name}")

    def timed_table(self, name: str, time_column: str) -> TimePartitionedTable:
        """Return the named time-partitioned table in the job's folder."""
        return TimePartitionedTable(self.spark, f"{self.folder}/{name}", time_column)


class UpsertJob(StreamJob):
    """Upserts rows by ``key`` into a table partitioned by the ``timed_by`` column.

    Arrival time is used where available, so late data and clock skew don't affect other partitions.
    An update can move a record to another partition, so ``stream`` aggregates ``periods_seen`` per
    key. The streaming state then lists every partition that could contain a changed record.
    """

    output_mode = "update"
    key: str
    timed_by: str

    @cached_property
    def current(self) -> TimePartitionedTable:
        """The target table, holding the current rows for each key."""
        return self.timed_table("current", self.timed_by)

    def periods_seen(self) -> Column:
        """Return an aggregate expression that collects the distinct periods of a key's ``timed_by`` values."""
        return F.collect_set(self.current.period_of(self.current.timed_by)).alias(
            _PERIODS
        )

    def updated(
        self, changes_df: DataFrame, previous_df: DataFrame | None
    ) -> DataFrame:
        """Return the rows that replace ``previous_df``, the changed keys' stored rows (None in the first batch)."""
        return changes_df

    def before_storing(
        self, upserts_df: DataFrame, previous_df: DataFrame | None, batch_id: int
    ) -> None:
        """Hook to update other tables before the upsert. After an interruption, it reruns with the same rows."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with staged(self.spark, batch_df) as changes_df:
            if is_batch_applied(self.current, batch_id):
                return
            periods, previous_df, unchanged_df = [], None, None
            if self.current.exists():
                keys_df = changes_df.filter(F.isnotnull(_PERIODS)).select(
                    F.col(self.key).alias("_changed"), _PERIODS
                )
                periods = (
                    keys_df.select(F.explode(_PERIODS).alias("period"))
                    .agg(F.collect_set("period"))
                    .first()[0]
                )
                target_df = self.current.read_partitions(periods)
                join_condition = F.col(self.key).eqNullSafe(keys_df[0])
                previous_df, unchanged_df = (
                    target_df.join(keys_df, join_condition, how)
                    for how in ("left_semi", "left_anti")
                )
            upserts_df = self.updated(changes_df.drop(_PERIODS), previous_df)
            self.before_storing(upserts_df, previous_df, batch_id)
            self.current.replace_partitions(
                periods,
                (
                    upserts_df
                    if unchanged_df is None
                    else upserts_df.unionByName(unchanged_df)
                ),
                batch_id,
            )

    def read(self) -> DataFrame:
        return self.current.read()


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream on all columns. There is no watermark, so late rows are kept and state is unbounded."""
    return deduplicate_within_batches(df, *df.columns).dropDuplicates()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. Queries keep the config they were started with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

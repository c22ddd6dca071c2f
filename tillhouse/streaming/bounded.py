"""Streaming event deduplication with watermark-bounded state."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import alias_columns
from tillhouse.functions.labels import first_matching_label, holds
from tillhouse.functions.times import seconds_between, time_literal
from tillhouse.models.staging import clean_events
from tillhouse.operators.latest import deduplicate_within_batches
from tillhouse.sources.landing import Landing
from tillhouse.sources.scratch import staged
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.tables import is_batch_applied


class BoundedEvents(StreamJob):
    """Accepts the first occurrence of each event, keeping its id in state only for ``lateness`` of event time.

    Rows that cannot be deduplicated against that state are quarantined in a side table rather than dropped.
    Their ``disposition`` is

    - ``late`` if the event time is more than ``lateness`` behind the high-water mark;
    - ``untimed`` if the event time is missing or unparseable.

    The high-water mark is the maximum event time of previous batches. An event timestamped after its
    fetch time, or with no fetch time, is classified normally but does not advance the mark. Otherwise,
    a single skewed clock would cause all subsequent events to be treated as late.

    Corrections are dropped as duplicates. Use ``CurrentEvents`` to apply them.
    """

    def __init__(
        self,
        landing: Landing,
        folder: str | None = None,
        lateness: timedelta = timedelta(days=1),
    ) -> None:
        super().__init__(landing, folder)
        self.lateness_seconds = int(lateness.total_seconds())
        self.accepted = self.table("accepted")
        self.set_aside = self.table("set_aside")
        self._cut_off = self.table("cut_off")

    def stream(self) -> DataFrame:
        """Return all rows with a provisional disposition, unioned with the deduplicated timestamped events."""
        events = clean_events(
            self.landing.read_stream("raw_marketing_events")
        ).withColumns(
            {
                "disposition": first_matching_label(
                    {"untimed": F.isnull("occurred_at")}, "timed"
                ),
                "second": seconds_between(
                    time_literal(datetime(1970, 1, 1)), "occurred_at"
                ),
            }
        )

        def get_timestamped_events(advances_watermark: bool) -> DataFrame:
            filtered_df = events.filter(
                F.isnotnull("second") & (_advances_watermark() == advances_watermark)
            )
            return deduplicate_within_batches(filtered_df, "event_id").withColumn(
                "event_time", F.timestamp_seconds("second")
            )

        deduplicated_df = (
            # The extra second keeps Spark's watermark behind the cutoff that ``apply`` uses to quarantine late rows.
            get_timestamped_events(advances_watermark=True)
            .withWatermark("event_time", f"{self.lateness_seconds + 1} seconds")
            .unionByName(get_timestamped_events(advances_watermark=False))
            .dropDuplicatesWithinWatermark(["event_id"])
            .withColumn("disposition", F.lit("accepted"))
        )
        return events.unionByName(deduplicated_df.drop("event_time"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        disposition = F.col("disposition")
        epoch_seconds = F.col("second")
        # High-water mark minus lateness. Like Spark's watermark, it never decreases, even if lateness is increased.
        cutoff = F.lit(
            self._cut_off.read().first()[0] if self._cut_off.exists() else None
        ).cast("bigint")
        is_timed = disposition == "timed"
        is_late = holds(epoch_seconds < cutoff)
        # Write the deduplicated row for on-time events. For events before the cutoff, write the original rows as late.
        should_write = (
            F.when(is_timed, is_late)
            .when(disposition == "accepted", ~is_late)
            .otherwise(True)
        )
        row = (
            F.struct("*")
            .dropFields("second")
            .withField(
                "disposition", first_matching_label({"late": is_timed}, disposition)
            )
        )
        output_columns = alias_columns(
            row=F.when(should_write, row),
            second=F.when(_advances_watermark(), epoch_seconds),
        )

        with staged(self.spark, batch_df.select(*output_columns)) as staged_df:
            accepted_df = staged_df.select("row.*").filter(disposition == "accepted")
            quarantined_df = (
                staged_df.select("row.*")
                .filter(disposition != "accepted")
                .hint("rebalance")
            )
            for table, df in (
                (self.accepted, accepted_df),
                (self.set_aside, quarantined_df),
            ):
                if not is_batch_applied(table, batch_id):
                    table.append(df, batch_id)
            # Advance the cutoff last so that a replayed batch is classified the same way as on its first attempt.
            if not is_batch_applied(self._cut_off, batch_id):
                new_cutoff = F.greatest(
                    F.max(epoch_seconds) - self.lateness_seconds, cutoff
                )
                self._cut_off.replace(
                    staged_df.agg(new_cutoff.alias("second")), batch_id
                )

    def read(self) -> DataFrame:
        """Return the accepted and quarantined events, distinguished by ``disposition``."""
        return self.accepted.read().unionByName(self.set_aside.read())


def _advances_watermark() -> Column:
    return holds(F.col("occurred_at") <= F.col("_fetched_at"))

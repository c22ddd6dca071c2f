"""Event-time streaming jobs for sessionization and abandoned checkout detection.

Spark's session windows and stream-stream joins need a watermark, so they drop late data. They also
process all rows for a key in one task. These jobs instead pre-aggregate events to one row per key
and time bucket, and update their stored results when late events arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import alias_columns
from tillhouse.functions.text import empty_to_null
from tillhouse.functions.times import seconds_to_interval, period_number, period_start
from tillhouse.models.staging import clean_events
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.sources.scratch import staged
from tillhouse.streaming.job import StreamJob, deduplicate_stream
from tillhouse.streaming.tables import TimePartitionedTable, is_batch_applied


class Visits(StreamJob):
    """Sessionizes each visitor's events into visits, which end after more than ``idle_seconds`` of inactivity.

    Visitors are identified by customer id ("c:7") or, if not signed in, by anonymous id ("a:anon-1").
    """

    idle_seconds = 30 * 60

    def stream(self) -> DataFrame:
        visitor = F.coalesce(
            F.concat(F.lit("c:"), "customer_id"),
            F.concat(F.lit("a:"), empty_to_null("anonymous_id")),
        )
        events = clean_events(self.landing.read_stream("raw_marketing_events"))
        return deduplicate_stream(
            events.select(visitor.alias("visitor"), "event_id", "occurred_at").dropna()
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        visits_table = self.timed_table("visits", "ended_at")
        # Events in the same time bucket of ``idle_seconds`` always belong to the same visit.
        period = period_number("occurred_at", self.idle_seconds).alias("period")
        span_aggs = alias_columns(
            started_at=F.min("occurred_at"),
            ended_at=F.max("occurred_at"),
            events=F.count("*"),
        )
        with staged(
            self.spark,
            batch_df.groupBy("visitor", period).agg(*span_aggs).drop("period"),
        ) as spans:
            if not visits_table.exists():
                visits_table.append(self._merged(spans), batch_id)
            elif not is_batch_applied(visits_table, batch_id):
                self._merge_into(visits_table, spans, batch_id)

    def read(self) -> DataFrame:
        return self.timed_table("visits", "ended_at").read()

    def _merge_into(
        self, visits_table: TimePartitionedTable, spans: DataFrame, batch_id: int
    ) -> None:
        """Merge new spans with stored visits within the session gap, pruning partitions too old to match."""
        session_gap = seconds_to_interval(self.idle_seconds)
        lower_bound = F.min("started_at") - session_gap
        upper_bound = F.max("ended_at") + session_gap
        first_period = spans.agg(
            F.when(F.count("*") > 0, visits_table.period_of(lower_bound))
        ).first()[0]
        if first_period is None:
            return
        recent_df = visits_table.read_partitions(
            period for period in visits_table.stored_periods() if period >= first_period
        )
        bounds_df = spans.groupBy("visitor").agg(
            *alias_columns(since=lower_bound, until=upper_bound)
        )
        overlaps = (F.col("ended_at") >= F.col("since")) & (
            F.col("started_at") <= F.col("until")
        )
        with staged(
            self.spark,
            lookup_join(
                recent_df, bounds_df, "visitor", how="left_semi", where=overlaps
            ),
        ) as matched_df:
            candidates_df = spans.unionByName(matched_df)
            periods = visits_table.periods_in(candidates_df)
            unchanged_df = visits_table.read_partitions(periods).join(
                matched_df, ["visitor", "started_at"], "left_anti"
            )
            visits_table.replace_partitions(
                periods, self._merged(candidates_df).unionByName(unchanged_df), batch_id
            )

    def _merged(self, spans: DataFrame) -> DataFrame:
        """Merge spans into visits. Each visitor has at most two spans per period, regardless of event count."""
        window = Window.partitionBy("visitor").orderBy("started_at")
        previous_end = F.max("ended_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            spans.withColumn(
                "after_pause",
                F.col("started_at")
                > previous_end + seconds_to_interval(self.idle_seconds),
            )
            .withColumn("visit", F.count_if("after_pause").over(window))
            .groupBy("visitor", "visit")
            .agg(
                *alias_columns(
                    started_at=F.min("started_at"),
                    ended_at=F.max("ended_at"),
                    events=F.sum("events"),
                )
            )
            .drop("visit")
        )


class AbandonedCheckouts(StreamJob):
    """Tracks checkouts that are not followed by a purchase in the same session within ``grace_seconds``.

    A checkout is inserted immediately and removed when a matching purchase arrives. The grace period spans
    at most two time buckets of the same length, so the state store only needs each session's last purchase
    in a bucket and its first in the next. This avoids joining checkouts to individual purchases.
    """

    output_mode = "update"
    grace_seconds = 60 * 60
    columns = ("event_id", "session_id", "checkout_at")

    def stream(self) -> DataFrame:
        """Return new checkouts, plus the state of each session and time bucket with a new checkout or purchase."""
        events = clean_events(self.landing.read_stream("raw_marketing_events"))
        events = events.select(
            "event_type", "event_id", "session_id", "occurred_at"
        ).dropna()
        is_checkout, is_purchase = (
            F.col("event_type") == event_type
            for event_type in ("checkout_started", "purchase")
        )

        bucket = period_start("occurred_at", self.grace_seconds)
        grace = seconds_to_interval(self.grace_seconds)
        purchased_at = F.when(is_purchase, F.col("occurred_at"))
        null_ts = F.lit(None).cast("timestamp_ntz")
        bucket_entries = F.array(
            F.struct(
                *alias_columns(
                    stretch=bucket, last_in_stretch=purchased_at, first_in_next=null_ts
                )
            ),
            F.struct(
                *alias_columns(
                    stretch=bucket - grace,
                    last_in_stretch=null_ts,
                    first_in_next=purchased_at,
                )
            ),
        )
        purchase_state = (
            events.filter(is_checkout | is_purchase)
            .select("session_id", F.inline(bucket_entries))
            .groupBy("session_id", "stretch")
            .agg(
                *alias_columns(
                    last_in_stretch=F.max("last_in_stretch"),
                    first_in_next=F.min("first_in_next"),
                )
            )
        )
        return union_all(
            [
                purchase_state,
                events.filter(is_checkout).drop("event_type").toDF(*self.columns),
            ]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        abandoned_table = self.timed_table("abandoned", "checkout_at")
        checkout_at = F.col("checkout_at")
        bucket = F.col("stretch")
        grace = seconds_to_interval(self.grace_seconds)
        is_converted = (F.col("last_in_stretch") >= checkout_at) | (
            F.col("first_in_next") <= checkout_at + grace
        )
        with staged(self.spark, batch_df) as changes_df:
            if is_batch_applied(abandoned_table, batch_id):
                return
            purchase_state = changes_df.filter(bucket.isNotNull()).drop(
                "event_id", "checkout_at"
            )
            checkouts, periods = changes_df.select(*self.columns).dropna(), []
            if abandoned_table.exists():
                bucket_bounds = F.explode(F.array(bucket, bucket + grace)).alias(
                    "checkout_at"
                )
                periods = abandoned_table.periods_in(
                    purchase_state.select(bucket_bounds)
                )
                checkouts = checkouts.unionByName(
                    abandoned_table.read_partitions(periods)
                )
            bucketed_df = checkouts.distinct().withColumn(
                "stretch", period_start(checkout_at, self.grace_seconds)
            )
            abandoned_df = lookup_join(
                bucketed_df,
                purchase_state,
                "session_id",
                "stretch",
                how="left_anti",
                where=is_converted,
            )
            abandoned_table.replace_partitions(
                periods, abandoned_df.drop("stretch"), batch_id
            )

    def read(self) -> DataFrame:
        return self.timed_table("abandoned", "checkout_at").read()

"""The incremental event loader and the tables it maintains."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.ingestion import runs
from tillhouse.ingestion.pages import extract_raw_events, build_page_log, parse_pages
from tillhouse.models.staging import current_events
from tillhouse.operators.joins import lookup_join, filter_by_key_range
from tillhouse.sources.constants import create_literal_df
from tillhouse.sources.scratch import cached, create_scratch_folder
from tillhouse.sources.table import Table

log = logging.getLogger(__name__)


class EventLoader:
    """Loads landed API pages into tables under ``folder``, which defaults to a scratch folder.

    Attributes:
        events: Append-only table of all fetched events, with lineage columns.
        pages: Page log with one row per ingested page and its rejection reason, if any.
        watermarks: One row per feed, with the high-water mark of its successful runs.
        late_events: Events whose timestamp is outside their run's fetch window.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.folder = folder or create_scratch_folder(spark)
        self.events = Table(spark, f"{self.folder}/events")
        self.pages = Table(spark, f"{self.folder}/pages")
        self.watermarks = Table(spark, f"{self.folder}/watermarks")
        self.late_events = Table(spark, f"{self.folder}/late_events")

    def adopt(self, raw_events: DataFrame) -> None:
        """Bootstrap the event table from externally loaded events. No-op if the table already exists."""
        if not self.events.exists():
            null_page_columns = {
                "page_id": F.lit(None).cast("bigint"),
                "event_index": F.lit(None).cast("int"),
            }
            self.events.append(raw_events.withColumns(null_page_columns))

    def next_windows(self, feeds: Iterable[str], now: datetime) -> DataFrame:
        """Return each feed's next fetch window, from its watermark (or ``FEED_START`` if it has none) to ``now``."""
        feeds_df = create_literal_df(
            self.events.spark, [(feed,) for feed in feeds], "source_name string"
        )
        return runs.next_windows(feeds_df, self._stored_watermarks(), now)

    def load(self, pages: DataFrame) -> None:
        """Append new pages and, once they are committed, upsert the watermarks of the affected feeds.

        Watermarks are recomputed from the page log, so they do not depend on how pages are split across loads.
        """
        stored_watermarks = self._stored_watermarks()
        last_applied_load = self.watermarks.head().position
        self.append(pages)
        latest_load = self.pages.head().number
        page_log = self.pages.read()
        if stored_watermarks is None:
            self.watermarks.replace(
                runs.watermarks(runs.summarize_runs(page_log)), latest_load
            )
        elif latest_load > last_applied_load:
            feeds = (
                page_log.filter(F.col("load_number") > last_applied_load)
                .select("source_name")
                .distinct()
            )
            updates = runs.watermarks(
                runs.summarize_runs(
                    lookup_join(page_log, feeds, "source_name", how="left_semi")
                )
            )
            self.watermarks.replace(
                stored_watermarks.join(feeds, "source_name", "left_anti").unionByName(
                    updates
                ),
                latest_load,
            )

    def append(self, pages: DataFrame) -> None:
        """Append the events from pages with a new ``page_id`` and record those pages in the page log.

        Valid pages are loaded even if their run later failed: the next run refetches their events,
        and staging deduplicates to the latest copy. Events are committed before the page log, so a load
        interrupted between the two commits is detected here and resumed without appending duplicates.
        """
        load_number = self.pages.head().number + 1
        if load_number > 1:
            logged_ids = filter_by_key_range(
                self.pages.read(), pages, "page_id"
            ).select("page_id")
            min_new_id = (
                pages.join(logged_ids, "page_id", "left_anti")
                .agg(F.min("page_id"))
                .first()[0]
            )
            if min_new_id is None:
                return
            # When IDs are increasing (the usual case), this filter alone selects the new pages without shuffling or rereading bodies.
            pages, logged_ids = (
                df.filter(F.col("page_id") >= min_new_id) for df in (pages, logged_ids)
            )
            if not logged_ids.isEmpty():
                pages = pages.join(logged_ids, "page_id", "left_anti")

        with cached(parse_pages(pages)) as parsed_pages:
            events = extract_raw_events(parsed_pages)
            if self.events.head().position == load_number:
                events = events.join(
                    self.events.read().select("page_id").distinct(),
                    "page_id",
                    "left_anti",
                )
            self.events.append(events, position=load_number)
            self.pages.append(
                build_page_log(parsed_pages).withColumn(
                    "load_number", F.lit(load_number)
                )
            )
            if rejected_count := parsed_pages.filter(F.isnotnull("problem")).count():
                log.warning(
                    "Rejected %d pages; the page log in %s has the reasons",
                    rejected_count,
                    self.folder,
                )

    def set_aside_late_events(self) -> DataFrame:
        """Store and return the events outside their run's fetch window, which no later run would request."""
        page_log = self.pages.read()
        run_windows = runs.build_run_log(runs.summarize_runs(page_log)).select(
            "source_name", "batch_id", "since_at", "until_at"
        )
        page_windows = lookup_join(
            page_log.select("page_id", "source_name", "batch_id"),
            run_windows,
            "source_name",
            "batch_id",
        )
        return self.late_events.replace(
            runs.events_outside_window(self.events.read(), page_windows)
        )

    def raw_events(self) -> DataFrame:
        """The stored events in the layout of ``raw_marketing_events``."""
        return self.events.read().drop("page_id", "event_index")

    def clean_events(self) -> DataFrame:
        """Return the stored events deduplicated to the most recently fetched copy.

        Properties are excluded: their JSON formatting varies by loader, so they must not
        act as a tiebreaker between duplicates.
        """
        return current_events(
            self.raw_events().withColumn("properties", F.lit(""))
        ).drop("properties")

    def rejected_pages(self) -> DataFrame:
        """Return the rejected pages with their rejection reasons."""
        rejected = self.pages.read().filter(F.isnotnull("problem"))
        return rejected.select(
            "page_id", "source_name", "batch_id", "fetched_at", "problem"
        )

    def _stored_watermarks(self) -> DataFrame | None:
        return self.watermarks.read() if self.watermarks.exists() else None

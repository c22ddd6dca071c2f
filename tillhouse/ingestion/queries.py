"""Ingestion jobs for the API pages in a landing folder.

Loader tables are written to ``loader_dir`` so later calls can resume, or to a scratch folder if it is not set.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillhouse.ingestion.loader import EventLoader
from tillhouse.ingestion.pages import build_page_log, parse_pages
from tillhouse.ingestion.runs import build_run_log, summarize_runs
from tillhouse.models.graph import Models, ModelSource


def _read_landed_pages(spark: SparkSession, shop: ModelSource) -> DataFrame:
    return Models.over(spark, shop).landing.read("raw_event_pages")


def _load_pages(
    spark: SparkSession, shop: ModelSource, loader_dir: str | None
) -> EventLoader:
    loader = EventLoader(spark, loader_dir)
    loader.append(_read_landed_pages(spark, shop))
    return loader


def ingest_events(
    spark: SparkSession, shop: ModelSource, loader_dir: str | None = None
) -> DataFrame:
    """Load the landed pages and return the flattened raw events with lineage, including duplicates."""
    return _load_pages(spark, shop, loader_dir).raw_events()


def ingest_rejected_pages(
    spark: SparkSession, shop: ModelSource, loader_dir: str | None = None
) -> DataFrame:
    """Load the landed pages and return the rejected pages with their rejection reasons."""
    return _load_pages(spark, shop, loader_dir).rejected_pages()


def ingest_late_events(
    spark: SparkSession, shop: ModelSource, loader_dir: str | None = None
) -> DataFrame:
    """Load the landed pages and return the side table of events outside their run's fetch window."""
    return _load_pages(spark, shop, loader_dir).set_aside_late_events()


def ingest_watermarks(
    spark: SparkSession, shop: ModelSource, loader_dir: str | None = None
) -> DataFrame:
    """Load the landed pages and return each feed's watermark, based on its successful runs."""
    loader = EventLoader(spark, loader_dir)
    loader.load(_read_landed_pages(spark, shop))
    return loader.watermarks.read()


def ingest_and_stage_events(
    spark: SparkSession, shop: ModelSource, loader_dir: str | None = None
) -> DataFrame:
    """Append the landed pages to the existing raw events and return the cleaned, deduplicated events."""
    loader = EventLoader(spark, loader_dir)
    loader.adopt(
        replace(Models.over(spark, shop).landing, loaded_events=None).read(
            "raw_marketing_events"
        )
    )
    loader.append(_read_landed_pages(spark, shop))
    return loader.clean_events()


def ingest_run_log(spark: SparkSession, shop: ModelSource) -> DataFrame:
    """Return each loader run with its fetch window, page and event counts, and success status."""
    return build_run_log(
        summarize_runs(build_page_log(parse_pages(_read_landed_pages(spark, shop))))
    )

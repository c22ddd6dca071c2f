"""Entry points that run each streaming job over all available landing data and return its output.

Tables and checkpoints are stored in ``job_dir`` so later calls can resume. It defaults to a new scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.graph import Models, ModelSource
from tillhouse.streaming.behaviour import AbandonedCheckouts, Visits
from tillhouse.streaming.bounded import BoundedEvents
from tillhouse.streaming.records import (
    CurrentEvents,
    CurrentOrders,
    CustomerHistory,
    PageIngestion,
    PaymentStates,
)
from tillhouse.streaming.totals import CampaignFunnel, DailyRevenue, HourlyActivity


def stream_ingest_events(
    spark: SparkSession, shop: ModelSource, job_dir: str | None = None
) -> DataFrame:
    """Ingest events from valid API pages, appending each page exactly once."""
    return PageIngestion(Models.over(spark, shop).landing, job_dir).catch_up()


def stream_events_latest(
    spark: SparkSession, shop: ModelSource, job_dir: str | None = None
) -> DataFrame:
    """Return the most recently fetched version of each marketing event, regardless of arrival order."""
    return CurrentEvents(Models.over(spark, shop).landing, job_dir).catch_up()


def stream_events_bounded_lateness(
    spark: SparkSession, shop: ModelSource, job_dir: str | None = None
) -> DataFrame:
    """Return deduplicated on-time events, plus late or untimestamped rows that could not be deduplicated."""
    return BoundedEvents(Models.over(spark, shop).landing, job_dir).catch_up()


def stream_orders_upsert(
    spark: SparkSession, shop: ModelSource, job_dir: str | None = None
) -> DataFrame:
    """Upsert full-row order updates and return the latest state of each order."""
    return CurrentOrders(Models.over(spark, shop).landing, job_dir).catch_up()


def stream_customer_history(
    spark: SparkSession, shop: ModelSource, job_dir: str | None = None
) -> DataFrame:
    """Return the version history of each customer's status, city and email, handling out-of-order extracts."""
    return CustomerHistory(Models.over(spark, shop).landing, job_dir).catch_up()


def stream_payment_rollups(
    spark: SparkSession, shop: ModelSource, job_dir: str | None = None
) -> DataFrame:
    """Return each order's primary payment and payment totals, updated as attempts and refunds arrive."""
    return PaymentStates(Models.over(spark, shop).landing, job_dir).catch_up()


def stream_campaign_funnel(
    spark: SparkSession, shop: ModelSource, job_dir: str | None = None
) -> DataFrame:
    """Return the monthly campaign funnel, updated as events and corrections arrive."""
    return CampaignFunnel(Models.over(spark, shop).landing, job_dir).catch_up()


def stream_revenue_daily(
    spark: SparkSession, shop: ModelSource, job_dir: str | None = None
) -> DataFrame:
    """Compute daily revenue from the order and payment streams, retracting returned and refunded orders."""
    return DailyRevenue(Models.over(spark, shop).landing, job_dir).catch_up()


def stream_hourly_activity(
    spark: SparkSession, shop: ModelSource, job_dir: str | None = None
) -> DataFrame:
    """Count distinct marketing events by event-time hour and funnel stage."""
    return HourlyActivity(Models.over(spark, shop).landing, job_dir).catch_up()


def stream_abandoned_checkouts(
    spark: SparkSession, shop: ModelSource, job_dir: str | None = None
) -> DataFrame:
    """Return checkouts that are not followed by a purchase within one hour."""
    return AbandonedCheckouts(Models.over(spark, shop).landing, job_dir).catch_up()


def stream_visitor_sessions(
    spark: SparkSession, shop: ModelSource, job_dir: str | None = None
) -> DataFrame:
    """Sessionize each visitor's events using a 30-minute inactivity timeout."""
    return Visits(Models.over(spark, shop).landing, job_dir).catch_up()

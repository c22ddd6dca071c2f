"""Registry of built-in queries and streaming jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import queries as analytics
from tillhouse.ingestion import queries as ingestion
from tillhouse.learning import queries as learning
from tillhouse.models import queries as models
from tillhouse.plans import queries as plans
from tillhouse.quality import queries as quality
from tillhouse.streaming import behaviour, bounded, records, totals
from tillhouse.streaming import queries as streaming
from tillhouse.streaming.job import StreamJob

# All public functions defined in the ``queries`` modules. Each takes a SparkSession and a landing folder.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (models, plans, ingestion, quality, analytics, streaming, learning)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}

STREAMS: dict[str, type[StreamJob]] = {
    "page_ingestion": records.PageIngestion,
    "current_orders": records.CurrentOrders,
    "current_events": records.CurrentEvents,
    "payment_states": records.PaymentStates,
    "customer_history": records.CustomerHistory,
    "bounded_events": bounded.BoundedEvents,
    "campaign_funnel": totals.CampaignFunnel,
    "daily_revenue": totals.DailyRevenue,
    "hourly_activity": totals.HourlyActivity,
    "visits": behaviour.Visits,
    "abandoned_checkouts": behaviour.AbandonedCheckouts,
}

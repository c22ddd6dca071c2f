"""ML models exposed as queries. Each call trains on data before the cutoff date ``cut``, then scores.

The cutoff defaults to one quarter before the run time, so predictions can be compared with actuals.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.clock import quarter_before
from tillhouse.learning import buyers, demand, reviews, sessions
from tillhouse.models.customers import CHURN_DAYS
from tillhouse.models.graph import Models, ModelSource


def _get_models_and_cutoff(
    spark: SparkSession, shop: ModelSource, cut: date | None
) -> tuple[Models, date]:
    models = Models.over(spark, shop)
    return models, cut or quarter_before(models.now).date()


def churn_prediction(
    spark: SparkSession, shop: ModelSource, cut: date | None = None
) -> DataFrame:
    """Predict each pre-cutoff buyer's probability of not ordering for long enough to count as churned."""
    models, cut = _get_models_and_cutoff(spark, shop, cut)
    return buyers.predict_churn(
        buyers.build_buyer_snapshots(models.live_orders, cut, CHURN_DAYS["churned"])
    )


def customer_value_prediction(
    spark: SparkSession, shop: ModelSource, cut: date | None = None, days: int = 90
) -> DataFrame:
    """Predict each pre-cutoff buyer's expected spend over ``days`` days from the cutoff."""
    models, cut = _get_models_and_cutoff(spark, shop, cut)
    return buyers.predict_spend(
        buyers.build_buyer_snapshots(models.live_orders, cut, days)
    )


def customer_clusters(
    spark: SparkSession, shop: ModelSource, clusters: int = 4
) -> DataFrame:
    """Cluster buyers by recency, frequency and monetary value (RFM), a richer segmentation than value quartiles."""
    return buyers.cluster_customers(
        Models.over(spark, shop).customer_profiles, clusters
    )


def session_conversion_prediction(
    spark: SparkSession, shop: ModelSource, cut: date | None = None
) -> DataFrame:
    """Predict conversion probability for sessions on or after the cutoff, using features known at session start."""
    models, cut = _get_models_and_cutoff(spark, shop, cut)
    return sessions.predict_conversion(models.stg_sessions, cut)


def review_sentiment_prediction(
    spark: SparkSession, shop: ModelSource, cut: date | None = None
) -> DataFrame:
    """Predict sentiment from text for reviews that are on or after the cutoff, undated or missing a valid rating."""
    models, cut = _get_models_and_cutoff(spark, shop, cut)
    return reviews.predict_sentiment(models.stg_reviews, cut)


def product_demand_forecast(
    spark: SparkSession, shop: ModelSource, cut: date | None = None, weeks: int = 13
) -> DataFrame:
    """Forecast weekly units per product from the cutoff, using shop-wide growth and seasonality."""
    models, cut = _get_models_and_cutoff(spark, shop, cut)
    return demand.forecast_units(
        models.stg_order_items, models.live_order_states, cut, weeks
    )

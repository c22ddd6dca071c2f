"""Evaluate ML models on holdout data after the cutoff date and check for data leakage."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.support import plain_sql
from tests.support.compare import assert_tables_equal, run_sql, run_reference_sql
from tests.support.messy_shop import generate_messy_rows
from tests.support.tables import values, write_landing_zone
from tillhouse.learning import queries
from tillhouse.learning.buyers import build_buyer_snapshots
from tillhouse.models.graph import Models

CUTOFF_DATE = date(2024, 10, 1)

BUYERS_SQL = f"""
    SELECT
        customer_id,
        count(*) FILTER (day < 0) AS prior_orders,
        -(max(day) FILTER (day < 0))::INT AS days_since_last_order,
        count(*) FILTER (day BETWEEN 0 AND 89) = 0 AS churned,
        sum(if(day < 0, spend, 0))::DECIMAL(18, 2) AS prior_spend,
        sum(if(day BETWEEN 0 AND 89, spend, 0))::DECIMAL(18, 2) AS actual_spend
    FROM (
        SELECT customer_id, order_date - DATE '{CUTOFF_DATE}' AS day, greatest(order_total, 0) AS spend
        FROM ({plain_sql.statement("orders_current")}) WHERE NOT is_voided AND customer_id IS NOT NULL
    )
    GROUP BY customer_id HAVING prior_orders > 0"""

PURCHASES_SQL = f"""
    SELECT customer_id, product_id, min(order_date) < DATE '{CUTOFF_DATE}' AS earlier
    FROM ({plain_sql.statement("orders_current")}) JOIN ({plain_sql.statement("stg_order_items")}) USING (order_id)
    WHERE NOT is_voided AND customer_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL"""


def assert_prediction_quality(labels: pd.Series, probabilities: pd.Series) -> None:
    """Assert that ROC AUC is at least 0.8 and the Brier score beats any constant prediction."""
    positives = labels.sum()
    negatives = (~labels).sum()
    auc = (probabilities.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )
    assert probabilities.between(0, 1).all()
    assert auc >= 0.8
    assert ((probabilities - labels) ** 2).mean() < labels.var(ddof=0)


def assert_valid_buyer_predictions(
    result, prediction_col: str, landing_dir: str
) -> None:
    observed = result.drop_columns(prediction_col)
    assert_tables_equal(
        observed, run_sql(BUYERS_SQL, landing_dir).select(observed.column_names)
    )
    assert (
        np.isfinite(result[prediction_col]).all()
        and min(result[prediction_col].to_pylist()) >= 0
    )


def test_churn_prediction_meets_quality_thresholds(spark, large_shop):
    result = queries.churn_prediction(spark, large_shop).toArrow()
    assert_valid_buyer_predictions(result, "churn_probability", large_shop)
    assert_prediction_quality(
        result["churned"].to_pandas(), result["churn_probability"].to_pandas()
    )


def test_spend_prediction_meets_rank_correlation_and_calibration_thresholds(
    spark, large_shop
):
    result = queries.customer_value_prediction(spark, large_shop).toArrow()
    assert_valid_buyer_predictions(result, "predicted_spend", large_shop)
    predicted, actual = (
        result[name].to_pandas().astype(float)
        for name in ("predicted_spend", "actual_spend")
    )
    assert predicted.rank().corr(actual.rank()) >= 0.4
    assert 0.5 <= predicted.sum() / actual.sum() <= 1.5


@pytest.mark.parametrize(
    "query", [queries.churn_prediction, queries.customer_value_prediction]
)
def test_orders_after_cutoff_do_not_leak_into_predictions(
    spark, messy_shop, tmp_path, query
):
    current_orders = run_reference_sql("orders_current", messy_shop).to_pylist()
    pre_cutoff_ids = {
        row["order_id"]
        for row in current_orders
        if (row["order_date"] or CUTOFF_DATE) < CUTOFF_DATE
    }
    orders = [
        row
        for row in generate_messy_rows()["raw_orders"]
        if row["id"] in pre_cutoff_ids
    ]
    pre_cutoff_dir = write_landing_zone(tmp_path, raw_orders=orders)
    full_result, pre_cutoff_result = (
        query(spark, path).toArrow().sort_by("customer_id")
        for path in (messy_shop, pre_cutoff_dir)
    )
    prediction_col = full_result.column_names[-1]
    assert_valid_buyer_predictions(full_result, prediction_col, messy_shop)
    assert full_result[prediction_col].to_pylist() == pytest.approx(
        pre_cutoff_result[prediction_col].to_pylist()
    )


def test_buyer_snapshots_cover_all_historical_cutoffs(spark, tmp_path):
    order = {
        "id": 1,
        "customer_id": 1,
        "order_date": str(CUTOFF_DATE - timedelta(days=901)),
    }
    orders_df = Models.over(
        spark, write_landing_zone(tmp_path, raw_orders=[order])
    ).live_orders
    snapshots = values(
        build_buyer_snapshots(orders_df, CUTOFF_DATE, 90),
        "vantage",
        "days_since_last_order",
    )
    assert snapshots == [(index, 901 - 90 * index) for index in range(11)]


def test_demand_forecast_beats_last_quarter_baseline(spark, large_shop):
    result = queries.product_demand_forecast(spark, large_shop).toArrow().to_pandas()
    assert (
        set(result.groupby("product_id").size()) == {13}
        and result.forecast_units.ge(0).all()
    )
    for group_col, max_error_ratio in (("product_id", 0.95), ("week_start", 0.8)):
        totals = result.groupby(group_col)[
            ["actual_units", "baseline_units", "forecast_units"]
        ].sum()
        errors = totals.sub(totals.actual_units, axis=0).abs().sum()
        assert errors.forecast_units <= max_error_ratio * errors.baseline_units


@pytest.mark.parametrize(
    ("first_week", "forecast"), [(-104, [4, 6, 4]), (-20, [2, 2, 2])]
)
def test_demand_forecast_scales_prior_year_seasonality_to_current_level(
    spark, tmp_path, first_week, forecast
):
    """Use weekly orders that double in size, with a five-order peak last year. Outliers must not skew the forecast."""
    sales = [
        (week, {-50: 500, 0: 99}.get(week, 1 + (week >= -30)))
        for week in [*range(-104, 1), *[-51] * 4]
    ]
    sales = dict(enumerate(order for order in sales if order[0] >= first_week))
    orders = [
        {"id": n, "order_date": str(CUTOFF_DATE + timedelta(weeks=week))}
        for n, (week, _) in sales.items()
    ]
    items = [
        {"id": n, "order_id": n, "product_id": 7, "quantity": units}
        for n, (_, units) in sales.items()
    ]
    landing_dir = write_landing_zone(tmp_path, raw_orders=orders, raw_order_items=items)
    assert values(queries.product_demand_forecast(spark, landing_dir, weeks=3)) == [
        (7, CUTOFF_DATE + timedelta(weeks=week), 99 * (week == 0), 2, expected)
        for week, expected in enumerate(forecast)
    ]


def test_conversion_prediction_meets_quality_thresholds(spark, large_shop):
    result = (
        queries.session_conversion_prediction(spark, large_shop).toArrow().to_pandas()
    )
    sessions = run_reference_sql("stg_sessions", large_shop).to_pandas()
    assert sorted(result.session_id) == sorted(
        sessions.session_id[sessions.session_started_at >= pd.Timestamp(CUTOFF_DATE)]
    )
    assert_prediction_quality(result.did_convert, result.conversion_probability)


def test_conversion_prediction_uses_only_features_known_at_session_start(
    spark, tmp_path
):
    base_session = {
        "session_start": "2024-11-01 10:00:00",
        "channel": "never seen",
        "customer_id": 1,
    }
    outcome_fields = {
        "session_end": "2024-11-01 11:00:00",
        "converted": "true",
        "order_id": 5,
        "customer_id": 2,
    }
    sessions = [
        *generate_messy_rows()["raw_sessions"],
        base_session | {"id": -2},
        base_session | outcome_fields | {"id": -1},
    ]
    result = values(
        queries.session_conversion_prediction(
            spark, write_landing_zone(tmp_path, raw_sessions=sessions)
        )
    )
    assert result[0][-1] == result[1][-1]
    assert all(0 < row[-1] < 1 for row in result)


def test_sentiment_is_predicted_for_all_three_classes(spark, large_shop):
    result = (
        queries.review_sentiment_prediction(spark, large_shop).toArrow().to_pandas()
    )
    labeled = result.dropna(subset="rated_sentiment")
    is_correct = labeled.predicted_sentiment == labeled.rated_sentiment
    assert result.predicted_sentiment.isin(["positive", "neutral", "negative"]).all()
    assert (
        is_correct.mean() >= 0.8
        and is_correct.groupby(labeled.rated_sentiment).mean().mean() >= 0.6
    )


def test_sentiment_prediction_uses_full_text_and_ignores_case(spark, tmp_path):
    # The reviews are synthetic test data.
    train_rows = [
        ("lovely", 5, "2024-01-01"),
        ("awful", 1, "2024-01-01"),
        ("passable", 3, "2024-01-01"),
    ]
    padded_text = ". " * 20_000 + "awful"
    test_rows = [
        ("LOVELY", 1, "2024-10-01"),
        (padded_text, 9, "2024-01-01"),
        ("Passable", 5, None),
        (" ", 5, None),
    ]
    reviews = [
        {
            "id": review_id,
            "review_text": text,
            "rating": rating,
            "submitted_at": submitted_at,
        }
        for review_id, (text, rating, submitted_at) in enumerate(
            [*test_rows, *train_rows]
        )
    ]
    result = queries.review_sentiment_prediction(
        spark, write_landing_zone(tmp_path, raw_reviews=reviews)
    )
    assert values(result) == [
        (0, "negative", "positive"),
        (1, None, "negative"),
        (2, "positive", "neutral"),
    ]


def test_clusters_have_low_inertia_and_points_match_nearest_centroid(spark, large_shop):
    result = queries.customer_clusters(spark, large_shop).toArrow().to_pandas()
    log_features = np.log1p(
        result[["days_since_last_order", "total_orders", "lifetime_value"]]
        .astype(float)
        .clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(result.cluster_id).mean()
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (
        distances[np.arange(len(result)), result.cluster_id].sum()
        <= 0.45 * (scaled_features**2).sum().sum()
    )
    assert (distances.argmin(axis=1) == result.cluster_id).mean() >= 0.95


def test_models_handle_single_buyer(spark, tmp_path):
    order = {"id": 1, "customer_id": 1, "order_date": "2024-01-01", "total_cents": 100}
    landing_dir = write_landing_zone(
        tmp_path, raw_orders=[order], raw_customers=[{"id": 1}]
    )
    assert (
        0 < queries.churn_prediction(spark, landing_dir).first().churn_probability < 1
    )
    assert (
        queries.customer_value_prediction(spark, landing_dir).first().predicted_spend
        >= 0
    )
    assert queries.customer_clusters(spark, landing_dir).first().cluster_id == 0

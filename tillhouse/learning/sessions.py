"""Session conversion prediction."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import day_of
from tillhouse.learning.fitting import fit_predict_probability
from tillhouse.sources.scratch import materialize

# Features available at session start, in addition to the start time and sign-in status.
SESSION_START_COLUMNS = (
    "channel",
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "landing_page",
    "device_type",
    "country_code",
)


def predict_conversion(sessions: DataFrame, cutoff: date) -> DataFrame:
    """Train on sessions that start before ``cutoff``, and score those that start on or after it.

    Features are hashed, so the model size is fixed and unseen or null values need no special handling.
    Sessions with identical features and label are pre-aggregated, so each training iteration scans far fewer rows.
    """
    started_at = F.col("session_started_at")
    derived_features = {
        "signed_in": F.isnotnull("customer_id"),
        "quarter_of_day": F.floor(F.hour(started_at) / 6).cast("string"),
        "on_weekend": F.weekday(day_of(started_at)) >= 5,
    }
    hasher = FeatureHasher(
        inputCols=[*SESSION_START_COLUMNS, *derived_features],
        outputCol="features",
        numFeatures=1 << 14,
    )
    features_df = sessions.withColumns(derived_features)
    grouped = features_df.filter(day_of(started_at) < cutoff).groupBy(
        *hasher.getInputCols(), F.col("did_convert").alias("label")
    )
    training_df = materialize(grouped.count())
    scoring_df = features_df.filter(day_of(started_at) >= cutoff)
    predictions = fit_predict_probability(
        hasher.transform(training_df),
        hasher.transform(scoring_df),
        "conversion_probability",
    )
    return predictions.select(
        "session_id", "channel", "did_convert", "conversion_probability"
    )

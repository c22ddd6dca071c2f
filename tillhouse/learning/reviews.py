"""Sentiment classification of review text."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.labels import holds, map_to_label

# A term is a word in any script with an optional preceding negation, or a symbol such as an emoji.
_TERM_PATTERN = r"(?:(?:not|no|never|hardly)\s+)?[\p{L}\p{M}\p{N}'-]+|\p{So}"


def predict_sentiment(reviews: DataFrame, cutoff: date) -> DataFrame:
    """Train naive Bayes on reviews with a valid rating before ``cutoff``, and classify all other reviews with text."""
    rated_sentiment = F.when(F.col("rating").between(1, 5), F.col("sentiment"))
    terms_df = reviews.filter(F.isnotnull("review_text")).withColumns(
        {
            "rated_sentiment": rated_sentiment,
            "terms": F.regexp_extract_all(
                F.lower("review_text"), F.lit(_TERM_PATTERN), 0
            ),
        }
    )
    features_df = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=1 << 16
    ).transform(terms_df)
    is_training_row = holds(
        F.isnotnull("rated_sentiment") & (F.col("submitted_at") < cutoff)
    )
    training_df = features_df.filter(is_training_row)
    scoring_df = features_df.filter(~is_training_row)

    sentiments = sorted(training_df.agg(F.collect_set("sentiment")).first()[0])
    if len(sentiments) < 2:
        predicted = F.lit(sentiments[0] if sentiments else "neutral")
    else:
        label = map_to_label(
            "sentiment",
            {sentiment: float(index) for index, sentiment in enumerate(sentiments)},
        )
        scoring_df = (
            NaiveBayes(smoothing=0.01)
            .fit(training_df.withColumn("label", label))
            .transform(scoring_df)
        )
        predicted = map_to_label("prediction", dict(enumerate(sentiments)))
    return scoring_df.select(
        "review_id", "rated_sentiment", predicted.alias("predicted_sentiment")
    )

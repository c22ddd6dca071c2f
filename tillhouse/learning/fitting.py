"""Model fitting with a fallback for insufficient training data."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import null_to_zero


def fit_predict_probability(
    training_df: DataFrame, scoring_df: DataFrame, output_col: str
) -> DataFrame:
    """Fit a logistic regression of the boolean ``label`` on ``features`` and score ``scoring_df``.

    Each training row is weighted by its ``count`` of examples. Regularisation corresponds to a standard
    normal prior, so it weakens as the sample grows. Unless both classes are present in the training
    data, every row gets the smoothed base rate.
    """
    weight = F.col("count")
    total, positives = training_df.agg(
        null_to_zero(F.sum(weight)), null_to_zero(F.sum(F.when(F.col("label"), weight)))
    ).first()
    if positives in (0, total):
        return scoring_df.withColumn(output_col, F.lit((positives + 1) / (total + 2)))
    regression = LogisticRegression(
        weightCol="count",
        regParam=1 / total,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    model = regression.fit(
        training_df.select("features", weight, F.col("label").cast("double"))
    )
    return model.transform(scoring_df).select(
        *scoring_df.columns, vector_to_array(F.col("probability"))[1].alias(output_col)
    )

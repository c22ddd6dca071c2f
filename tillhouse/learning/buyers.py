"""Churn prediction, spend prediction and RFM clustering for buyers.

To avoid leaking data from after the cutoff, training uses point-in-time snapshots of the order history,
spaced one horizon apart back to the first order. Features come from orders before each snapshot date,
and labels from the horizon that follows it.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import alias_columns
from tillhouse.functions.numbers import null_to_zero, sum_money
from tillhouse.learning.fitting import fit_predict_probability
from tillhouse.sources.scratch import materialize

# Pseudo-count of average orders used to shrink a buyer's mean order value towards the global mean.
_PRIOR_ORDERS = 3


def build_buyer_snapshots(
    orders: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Return one row per buyer and snapshot (``vantage``), with prior order features and outcomes over the horizon.

    Snapshot 0 is taken at the cutoff. Its outcomes are holdout data and must be used only for reporting.
    """
    valid_orders = orders.filter(~F.col("is_voided")).dropna(
        subset=["customer_id", "order_date"]
    )
    age_days = F.datediff(F.lit(cutoff), "order_date") - F.col("vantage") * horizon_days
    is_prior = age_days > 0
    in_horizon = (age_days <= 0) & (age_days > -horizon_days)
    spend = F.greatest("order_total", F.lit(0))
    aggregations = alias_columns(
        prior_orders=F.count_if(is_prior),
        prior_spend=sum_money(F.when(is_prior, spend)),
        days_since_last_order=F.min(F.when(is_prior, age_days)),
        days_since_first_order=F.max(age_days),
        fading_orders=F.sum(F.when(is_prior, F.exp(-age_days / horizon_days))),
        actual_orders=F.count_if(in_horizon),
        actual_spend=null_to_zero(sum_money(F.when(in_horizon, spend))),
    )
    # For any earlier snapshot, the order falls beyond the horizon.
    earliest_snapshot = F.greatest(
        F.ceil(F.datediff(F.lit(cutoff), "order_date") / horizon_days).cast("int"),
        F.lit(0),
    )
    exploded_orders = valid_orders.withColumn(
        "vantage", F.explode(F.sequence(F.lit(0), earliest_snapshot))
    )
    snapshots = (
        exploded_orders.groupBy("customer_id", "vantage")
        .agg(*aggregations)
        .filter(F.col("prior_orders") > 0)
    )
    return materialize(snapshots).withColumn("features", _build_feature_vector())


def predict_churn(snapshots: DataFrame) -> DataFrame:
    """Return each buyer's predicted probability of not ordering within the horizon, with the actual outcome."""
    labelled = snapshots.withColumns(
        {"label": F.col("actual_orders") == 0, "count": F.lit(1)}
    )
    predictions = fit_predict_probability(
        labelled.filter("vantage > 0"),
        labelled.filter("vantage = 0"),
        "churn_probability",
    )
    return predictions.select(
        "customer_id",
        "prior_orders",
        "days_since_last_order",
        F.col("label").alias("churned"),
        "churn_probability",
    )


def predict_spend(snapshots: DataFrame) -> DataFrame:
    """Return each buyer's predicted and actual spend within the horizon.

    Predicted spend is the expected order count times the buyer's smoothed mean order value. A Poisson regression
    models the count with the recent order rate as exposure, so it generalises across order volumes.
    """
    order_rate = F.col("fading_orders") + 0.1
    snapshots = snapshots.withColumn("offset", F.log(order_rate))
    train_df = snapshots.filter("vantage > 0")
    scoring_df = snapshots.filter("vantage = 0")
    if train_df.filter(F.col("actual_orders") > 0).isEmpty():
        predictions = scoring_df.withColumn("prediction", order_rate)
    else:
        regression = GeneralizedLinearRegression(
            family="poisson",
            labelCol="actual_orders",
            offsetCol="offset",
            regParam=0.01,
            tol=1e-2,
        )
        predictions = regression.fit(train_df).transform(scoring_df)

    global_mean = float(
        scoring_df.agg(
            null_to_zero(F.sum("prior_spend") / F.sum("prior_orders"))
        ).first()[0]
    )
    order_value = (F.col("prior_spend") + _PRIOR_ORDERS * global_mean) / (
        F.col("prior_orders") + _PRIOR_ORDERS
    )
    return predictions.select(
        "customer_id",
        "prior_spend",
        "actual_spend",
        (F.col("prediction") * order_value).alias("predicted_spend"),
    )


def cluster_customers(customers: DataFrame, num_clusters: int) -> DataFrame:
    """Cluster buyers with k-means on log-transformed, standardised recency, frequency and monetary value (RFM)."""
    rfm_columns = ("days_since_last_order", "total_orders", "lifetime_value")
    buyers = materialize(
        customers.filter(F.isnotnull("days_since_last_order")).select(
            "customer_id", *rfm_columns
        )
    )
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in rfm_columns]
    means, stddevs = buyers.agg(
        F.array(*map(F.avg, log_features)), F.array(*map(F.stddev_pop, log_features))
    ).first()
    if not any(stddevs):
        return buyers.withColumn("cluster_id", F.lit(0))
    standardised = (
        (value - mean) / (stddev or 1)
        for value, mean, stddev in zip(log_features, means, stddevs)
    )
    features_df = buyers.withColumn("features", array_to_vector(F.array(*standardised)))
    model = KMeans(
        k=num_clusters, predictionCol="cluster_id", maxIter=50, tol=0.01, seed=0
    ).fit(features_df)
    return model.transform(features_df).select(*buyers.columns, "cluster_id")


def _build_feature_vector() -> Column:
    recency = F.col("days_since_last_order")
    tenure = F.col("days_since_first_order")
    frequency = F.col("prior_orders")
    missed_orders = recency * frequency / (tenure - recency + 60)
    return array_to_vector(
        F.array(
            *map(F.log1p, (recency, tenure, frequency, "fading_orders", missed_orders))
        )
    )

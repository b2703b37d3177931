"""Behavioural user segmentation with k-means clustering."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import has_event_name
from footfall.session import run_concurrently
from footfall.sources.folders import materialize

BEHAVIOUR = ("events", "active_days", "product_views", "purchases")

NUM_RESTARTS = 3


def user_behaviour(events: DataFrame) -> DataFrame:
    """Count events, active days, product views and purchases per non-null user key."""
    return (
        events.where(F.col("user_key").isNotNull())
        .groupBy("user_key")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("date_key").alias("active_days"),
            F.count_if(has_event_name("view_item")).alias("product_views"),
            F.count_if(has_event_name("purchase")).alias("purchases"),
        )
    )


def _standardised_features(users: DataFrame) -> Column:
    """Build a feature vector of log counts, each scaled to mean 0 and variance 1 over ``users``."""
    log_counts = [F.log1p(column) for column in BEHAVIOUR]
    stats = users.agg(
        *(F.struct(F.avg(x), F.stddev_pop(x)) for x in log_counts)
    ).first()
    z_scores = (
        (x - mean) / stddev if stddev else F.lit(0.0)
        for x, (mean, stddev) in zip(log_counts, stats)
    )
    return array_to_vector(F.array(*z_scores))


def _fit_best_kmeans(train_df: DataFrame, k: int, seed: int) -> KMeansModel:
    """Fit k-means several times and return the model with the lowest training cost.

    Uses random initialisation because the default ignores weights, and so wastes centroids on a
    few outliers such as bots.
    """
    estimators = (
        KMeans(
            k=k, weightCol="count", initMode="random", maxIter=50, seed=seed + restart
        )
        for restart in range(NUM_RESTARTS)
    )
    models = run_concurrently(
        train_df.sparkSession, *(partial(e.fit, train_df) for e in estimators)
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def user_segments(events: DataFrame, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Return each user's behaviour metrics and segment ID.

    Most users have identical metrics, so k-means trains on the distinct feature vectors, weighted
    by user count. The objective is the same, and iteration cost barely grows with more users.
    """
    users = materialize(user_behaviour(events), "users")
    behaviour_counts = materialize(users.groupBy(*BEHAVIOUR).count(), "behaviours")
    if len(behaviour_counts.take(2)) < 2:
        return users.withColumn("segment", F.lit(0).cast("long"))
    features = _standardised_features(users).alias("features")
    model = _fit_best_kmeans(
        behaviour_counts.select(features, "count"), num_segments, seed
    )
    predictions = model.transform(users.select("*", features))
    return predictions.select(
        *users.columns, F.col("prediction").cast("long").alias("segment")
    )

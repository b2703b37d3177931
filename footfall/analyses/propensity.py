"""Purchase propensity: the probability that a session converts, predicted at session start."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import DayRange, bounds
from footfall.functions.rows import explode_rows
from footfall.operators.periods import get_default_period
from footfall.operators.sessions import SESSION_KEY, fact_sessions
from footfall.operators.skew import with_running_totals
from footfall.sources.folders import materialize

# Features available from a session's first event.
ENTRY_FEATURES = ("traffic_source", "traffic_medium", "device_category", "country")
HISTORY_FEATURES = ("session_number", "earlier_visits", "earlier_buys")

NUM_HASHED_FEATURES = 2**14

# Variance of the Gaussian prior on each weight. It shrinks the weights of rare values towards zero.
PRIOR_VARIANCE = 0.3

MAX_ITERATIONS = 40

# Scores are rounded to mask floating-point noise from the order in which tasks sum gradients.
SCORE_DECIMALS = 5


def _log2_bucket(count_col: str) -> Column:
    """Bucket a count by powers of two: 0, 1, 2-3, 4-7 and so on."""
    return F.when(F.col(count_col) > 0, F.floor(F.log2(count_col)) + 1).otherwise(
        F.col(count_col) * 0
    )


def visit_features(sessions: DataFrame) -> DataFrame:
    """Build point-in-time categorical features for each session with a non-null user key.

    To prevent leakage, a session counts towards its user's history only after it ends, which
    excludes overlapping sessions and the session itself.
    """
    session_boundaries = explode_rows(
        [
            {"at": F.col("session_start_ts"), "has_ended": False},
            {"at": F.col("session_end_ts"), "has_ended": True},
        ]
    )
    is_session_end = F.col("has_ended") & F.col("at").isNotNull()
    timeline_with_totals = with_running_totals(
        sessions.where(F.col("user_key").isNotNull()).select("*", session_boundaries),
        keys=["user_key"],
        order=["at", "has_ended", "session_id"],
        totals={
            "earlier_visits": is_session_end.cast("int"),
            "earlier_buys": (is_session_end & F.col("has_purchase")).cast("int"),
        },
    )
    return timeline_with_totals.where(~F.col("has_ended")).select(
        *SESSION_KEY,
        "date_key",
        "has_purchase",
        *ENTRY_FEATURES,
        *(_log2_bucket(name).alias(name) for name in HISTORY_FEATURES),
    )


def score_visits(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Fit a model on ``train_df`` and add its predicted ``score`` to ``scoring_df``.

    The model is a logistic regression over hashed features, so unseen and null values need no
    special handling. Identical examples are aggregated into one weighted row, so iteration cost
    barely grows with traffic. If either class is missing, all sessions get the smoothed base rate.
    """
    num_examples, num_positives = train_df.agg(
        F.count("*"), F.count_if("has_purchase")
    ).first()
    if not 0 < num_positives < num_examples:
        return scoring_df.withColumn(
            "score", F.lit((num_positives + 0.5) / (num_examples + 1))
        )
    feature_cols = [*ENTRY_FEATURES, *HISTORY_FEATURES]
    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES,
        inputCols=feature_cols,
        categoricalCols=feature_cols,
        outputCol="features",
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=1 / (PRIOR_VARIANCE * num_examples),
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    label = F.col("has_purchase").cast("double").alias("label")
    weighted_examples = materialize(
        train_df.groupBy(*feature_cols, label).count(), "training"
    )
    predictions = (
        Pipeline(stages=[hasher, regression])
        .fit(weighted_examples)
        .transform(scoring_df)
    )
    score = F.round(vector_to_array(F.col("probability"))[1], SCORE_DECIMALS)
    return predictions.select(*scoring_df.columns, score.alias("score"))


def purchase_propensity(events: DataFrame, period: DayRange | None = None) -> DataFrame:
    """Score sessions in ``period`` (default: the latest two weeks), training on earlier ones."""
    carry_cols = [*ENTRY_FEATURES, "session_number"]
    sessions = fact_sessions(events, carry=carry_cols).select(
        *SESSION_KEY,
        "date_key",
        "session_start_ts",
        "session_end_ts",
        "has_purchase",
        *carry_cols,
    )
    sessions = materialize(sessions, "sessions")
    start_date, end_date = bounds(period or get_default_period(sessions))
    features = materialize(visit_features(sessions), "visit-features")
    session_date = F.col("date_key")
    train_df = features.where(session_date < start_date)
    scored = score_visits(
        train_df, features.where(session_date.between(start_date, end_date))
    )
    return scored.select(*SESSION_KEY, "has_purchase", "score")

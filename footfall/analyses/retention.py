"""Retention analyses: returning users, weekly cohorts and rolling active users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.numbers import to_money, money_sum, null_as_zero, ratio
from footfall.operators.dimensions import build_date_spine
from footfall.operators.ranking import share_of_sum
from footfall.operators.star import get_date_range
from footfall.sources.folders import materialize


def returning_users(users: DataFrame) -> DataFrame:
    """Aggregate the user dimension into returning (multi-day) and single-day segments."""
    span_days = F.datediff("last_seen_date", "first_seen_date")
    return (
        users.where(span_days.isNotNull())
        .groupBy(
            F.when(span_days > 0, "returning").otherwise("single_day").alias("segment")
        )
        .agg(
            F.count("*").alias("users"),
            F.avg(span_days).alias("mean_span_days"),
            money_sum("user_ltv_revenue").alias("ltv_revenue"),
        )
        .withColumn("user_share", share_of_sum("users"))
        .select("segment", "users", "user_share", "mean_span_days", "ltv_revenue")
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention and revenue for cohorts defined by each user's first active week.

    Each user's window partition has one row per active week, regardless of their event count.
    """
    user_weeks = (
        events.where(F.col("user_key").isNotNull())
        .groupBy("user_key", F.trunc("date_key", "week").alias("week"))
        .agg(F.sum(to_money("purchase_revenue_in_usd")).alias("revenue"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_key")))
        .where(F.col("week").isNotNull())
    )
    week_number = (F.datediff("week", "cohort_week") / 7).cast("long")
    cohort_weeks = user_weeks.groupBy(
        "cohort_week", week_number.alias("week_number")
    ).agg(
        F.count("*").alias("active_users"),
        null_as_zero(F.sum("revenue")).alias("revenue"),
    )
    cumulative_window = Window.partitionBy("cohort_week").orderBy("week_number")
    cohort_users = F.first("active_users").over(cumulative_window)
    return cohort_weeks.select(
        "cohort_week",
        "week_number",
        cohort_users.alias("cohort_users"),
        "active_users",
        ratio("active_users", cohort_users).alias("retention"),
        F.col("revenue").cast("double").alias("revenue_usd"),
        ratio(F.sum("revenue").over(cumulative_window), cohort_users).alias(
            "cumulative_revenue_per_user"
        ),
    )


def rolling_active_users(
    events: DataFrame, lengths: Sequence[int] = (1, 7, 14, 28)
) -> DataFrame:
    """Compute exact distinct users per date and trailing window, and stickiness (shortest/longest).

    A user counts towards a window if their most recent active date falls within it. Each active
    date remains the most recent until the user's next one, so it is enough to count active dates by
    that gap. Only these counts, not per-user rows, are then exploded over the dates they cover.
    """
    max_length = max(lengths)
    next_active_date = F.lead("date_key").over(
        Window.partitionBy("user_key").orderBy("date_key")
    )
    gap_counts = materialize(
        events.select("user_key", "date_key")
        .distinct()
        .select(
            "date_key",
            F.least(F.datediff(next_active_date, "date_key"), F.lit(max_length)).alias(
                "gap"
            ),
        )
        .groupBy("date_key", "gap")
        .count(),
        "activity-gaps",
    )
    recency_counts = gap_counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("gap") - 1))
    ).select(F.date_add("date_key", "age").alias("date_key"), "age", "count")
    date_range = get_date_range(gap_counts)
    date_spine = (
        build_date_spine(gap_counts.sparkSession, date_range)
        if date_range
        else gap_counts.select("date_key").limit(0)
    )

    def count_active_users(length: int) -> Column:
        return null_as_zero(F.sum(F.when(F.col("age") < length, F.col("count"))))

    return (
        date_spine.join(recency_counts, "date_key", "left")
        .groupBy("date_key")
        .agg(
            *(
                count_active_users(length).alias(f"users_{length}d")
                for length in lengths
            ),
            ratio(
                count_active_users(min(lengths)), count_active_users(max_length)
            ).alias("stickiness"),
        )
    )

"""Sessionize events by exported session id or by inactivity timeout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.dates import MINUTE, SECOND, time_bucket
from footfall.functions.events import has_event_name
from footfall.functions.numbers import to_money

# Session ids are only unique per user.
SESSION_KEY = ("user_key", "session_id")

# Dimension keys that a session inherits from its first event.
ENTRANCE_KEYS = ("device_key", "geo_key", "traffic_source_key")

# Timeout and engagement thresholds for sessions that are not defined by the export.
INACTIVITY_TIMEOUT = 30 * MINUTE
ENGAGED_TIME_THRESHOLD = 10 * SECOND
MIN_ENGAGED_VIEWS = 2


def to_partial_sessions(
    events: DataFrame, carry: Sequence[str] = (), strays: bool = False
) -> DataFrame:
    """Convert each event into a mergeable partial session aggregate.

    With ``strays``, events with a null session id are kept and treated as one session per user.
    """
    entrance = F.struct(
        "event_timestamp",
        F.col("page_location").alias("entrance_page"),
        *ENTRANCE_KEYS,
        *carry,
    )
    return events.where(F.col("session_id").isNotNull() | F.lit(strays)).select(
        *SESSION_KEY,
        "date_key",
        F.col("event_timestamp").alias("session_start_ts"),
        F.col("event_timestamp").alias("session_end_ts"),
        F.lit(1).alias("event_count"),
        has_event_name("purchase").alias("has_purchase"),
        to_money("purchase_revenue_in_usd").alias("revenue"),
        (F.col("session_engaged") == "1").alias("is_engaged"),
        entrance.alias("entrance"),
    )


def merge_partial_sessions(
    parts: DataFrame, by: Sequence[Column] = (), also: Sequence[Column] = ()
) -> DataFrame:
    """Merge partial sessions by session key. Map-side aggregation avoids skew from stuck ids.

    ``by`` adds grouping columns and ``also`` adds aggregate expressions.
    """
    aggregations = {
        "date_key": F.min,
        "session_start_ts": F.min,
        "session_end_ts": F.max,
        "event_count": F.sum,
        "has_purchase": F.bool_or,
        "revenue": F.sum,
        "is_engaged": F.bool_or,
        "entrance": F.min,
    }
    return parts.groupBy(*SESSION_KEY, *by).agg(
        *(agg_func(name).alias(name) for name, agg_func in aggregations.items()), *also
    )


def finalize_sessions(merged: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert fully merged partial sessions into session fact rows."""
    return merged.selectExpr(
        *SESSION_KEY,
        "date_key",
        "session_start_ts",
        "session_end_ts",
        f"(session_end_ts - session_start_ts) DIV {SECOND} AS session_duration_seconds",
        "event_count",
        "has_purchase",
        "double(revenue) AS session_revenue_usd",
        "is_engaged",
        "entrance.*",
        *extra_columns,
    ).drop("event_timestamp")


def daily_parts(events: DataFrame) -> DataFrame:
    """Aggregate events into one partial session per session key and ``day``."""
    return merge_partial_sessions(
        to_partial_sessions(events), by=[F.col("date_key").alias("day")]
    )


def sessions_from_parts(parts: DataFrame) -> DataFrame:
    """Build session fact rows. ``parts`` must hold every partial aggregate of each session."""
    return finalize_sessions(merge_partial_sessions(parts))


def fact_sessions(events: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Build the session fact table: one row per user and exported session id, dated by its start.

    Pass the full history and filter afterwards, or sessions that cross midnight are split. The
    entrance page, dimension keys and any event columns in ``carry`` come from the first event.
    """
    return sessions_from_parts(to_partial_sessions(events, carry))


def sessionize_by_inactivity(
    events: DataFrame, timeout: int = INACTIVITY_TIMEOUT
) -> DataFrame:
    """Build numbered sessions per user, starting a new one after a gap longer than ``timeout``.

    Events in the same time bucket of that length always share a session, so only the buckets are
    sorted. A user has at most a few dozen buckets per day, regardless of event volume.
    """
    bucketed = events.dropna(subset=["user_key", "event_timestamp"]).withColumn(
        "interval", time_bucket(F.col("event_timestamp"), timeout)
    )
    user_window = Window.partitionBy("user_key").orderBy("interval")
    is_same_session = F.col("first_ts") - F.lag("last_ts").over(user_window) <= timeout
    session_numbers = (
        bucketed.groupBy("user_key", "interval")
        .agg(
            F.min("event_timestamp").alias("first_ts"),
            F.max("event_timestamp").alias("last_ts"),
        )
        .withColumn("opens", F.when(is_same_session, 0).otherwise(1))
        .select(
            "user_key",
            "interval",
            F.sum("opens").over(user_window).alias("visit_number"),
        )
    )
    bucket_metrics = bucketed.groupBy("user_key", "interval", "session_id").agg(
        F.min("event_timestamp").alias("first_ts"),
        F.max("event_timestamp").alias("last_ts"),
        F.count("*").alias("events"),
        F.count_if(has_event_name("page_view", "screen_view")).alias("views"),
        F.bool_or(has_event_name("purchase")).alias("bought"),
    )
    meets_min_duration = F.max("last_ts") - F.min("first_ts") >= ENGAGED_TIME_THRESHOLD
    return (
        bucket_metrics.join(session_numbers, ["user_key", "interval"])
        .groupBy("user_key", "visit_number")
        .agg(
            F.min("first_ts").alias("start_ts"),
            F.max("last_ts").alias("end_ts"),
            F.sum("events").alias("event_count"),
            F.count_distinct("session_id").alias("exported_sessions"),
            (
                meets_min_duration
                | F.bool_or("bought")
                | (F.sum("views") >= MIN_ENGAGED_VIEWS)
            ).alias("is_engaged"),
        )
    )

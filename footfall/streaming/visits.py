"""Streams keyed by session: the session fact table and abandoned carts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import MINUTE, time_bucket
from footfall.functions.events import has_event_name
from footfall.functions.rows import struct_array
from footfall.operators.flatten import flatten_events_without_ids
from footfall.operators.sessions import (
    SESSION_KEY,
    to_partial_sessions,
    finalize_sessions,
    merge_partial_sessions,
)
from footfall.streaming.feeds import StreamingTable, FileSource
from footfall.streaming.upserts import arrival_bucket, state_stores, upsert_changes

# A cart addition counts as abandoned unless a purchase follows within this time.
CART_ABANDONMENT_TIMEOUT = 30 * MINUTE

INTERVAL_KEY = (*SESSION_KEY, "interval")


def follow_sessions(
    inbox: FileSource, folder: str, every: str | None = None, stores: int | None = None
) -> StreamingTable:
    """Maintain the session fact table. Sessions never expire, since late events can update them."""
    partial_sessions_df = to_partial_sessions(
        flatten_events_without_ids(inbox.stream())
    ).select("*", arrival_bucket())
    merged_df = merge_partial_sessions(
        partial_sessions_df, also=[F.min("bucket").alias("bucket")]
    )
    with state_stores(inbox.spark, stores):
        return upsert_changes(
            finalize_sessions(merged_df, "bucket"), SESSION_KEY, folder, every
        )


def _aggregate_cart_intervals(events_df: DataFrame) -> DataFrame:
    """Aggregate cart additions and purchase times per session and 30-minute interval.

    Only two purchases are needed to tell whether an addition converted: the last one in the same
    interval and the first one in the next.
    """
    event_time = F.col("event_timestamp")
    interval = time_bucket(event_time, CART_ABANDONMENT_TIMEOUT)
    cart_addition = F.struct(
        event_time.alias("cart_ts"), F.col("event_value_in_usd").alias("cart_value_usd")
    )
    interval_entries = F.when(
        has_event_name("purchase"),
        struct_array(
            [
                {"interval": interval, "own": event_time, "next": None},
                {
                    "interval": interval - CART_ABANDONMENT_TIMEOUT,
                    "own": None,
                    "next": event_time,
                },
            ]
        ),
    ).otherwise(struct_array([{"interval": interval, "own": None, "next": None}]))
    return (
        events_df.where(has_event_name("add_to_cart", "purchase"))
        .dropna(subset=[*SESSION_KEY, "event_timestamp"])
        .select("*", F.inline(interval_entries), arrival_bucket())
        .groupBy(*INTERVAL_KEY)
        .agg(
            F.collect_set(F.when(has_event_name("add_to_cart"), cart_addition)).alias(
                "additions"
            ),
            F.max("own").alias("last_own"),
            F.min("next").alias("first_next"),
            F.min("bucket").alias("bucket"),
        )
    )


def _find_abandoned_cart_additions(intervals: DataFrame) -> DataFrame:
    """Return cart additions with no same-session purchase within the timeout, one per timestamp."""
    cart_time = F.col("cart_ts")
    is_converted = (F.col("last_own") >= cart_time) | (
        F.col("first_next") - cart_time <= CART_ABANDONMENT_TIMEOUT
    )
    return (
        intervals.select("*", F.inline("additions"))
        .where(~is_converted.eqNullSafe(True))
        .groupBy(*INTERVAL_KEY, "bucket", "cart_ts")
        .agg(F.max("cart_value_usd").alias("cart_value_usd"))
    )


def follow_abandoned_carts(
    inbox: FileSource, folder: str, every: str | None = None, stores: int | None = None
) -> StreamingTable:
    """Maintain the table of abandoned cart additions.

    A matching purchase deletes an addition from the table no matter how late it arrives. A
    stream-stream join cannot do this, because it never retracts an emitted row.
    """
    intervals_df = _aggregate_cart_intervals(flatten_events_without_ids(inbox.stream()))
    with state_stores(inbox.spark, stores):
        return upsert_changes(
            intervals_df,
            INTERVAL_KEY,
            folder,
            every,
            rows_of=_find_abandoned_cart_additions,
        )

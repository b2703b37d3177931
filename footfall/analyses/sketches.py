"""Approximate aggregations that use mergeable, bounded-size sketches to avoid a full shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from footfall.functions.channels import DEFAULT_SITES, SiteLists, with_channel
from footfall.functions.dates import DayRange, explode_periods
from footfall.functions.events import blank_as_null, has_event_name
from footfall.functions.rows import explode_rows, struct_array
from footfall.operators.sessions import fact_sessions
from footfall.sources.model_schema import TRAFFIC_ATTRIBUTES
from footfall.sources.schema import DATE, LONG, STRING, make_struct

# A HyperLogLog sketch with 2 ** 14 registers takes at most 16 KB, with about 0.8% relative error.
SKETCH_BITS = 14

DAILY_USERS = make_struct(
    date_key=DATE, channel=STRING, users=BinaryType(), events=LONG
)

ALL_CHANNELS = "All"

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A percentile's rank error is at most the number of values divided by this accuracy.
PERCENTILE_ACCURACY = 1_000

# Counters per task for top-k pages. Count error is below 4 / PAGE_COUNTERS of total views.
PAGE_COUNTERS = 10_000


def daily_user_sketches(
    events: DataFrame, sites: SiteLists = DEFAULT_SITES
) -> DataFrame:
    """Build an HLL sketch of users and an event count per day and channel.

    Sketches are built per traffic source and then merged, so classification runs on aggregated
    rows only. User keys are hashed first because the sketch would ignore an empty string.
    """
    return (
        events.where(F.col("user_key").isNotNull() & F.col("date_key").isNotNull())
        .groupBy("date_key", *TRAFFIC_ATTRIBUTES)
        .agg(
            F.hll_sketch_agg(F.xxhash64("user_key"), SKETCH_BITS).alias("users"),
            F.count("*").alias("events"),
        )
        .transform(with_channel, sites)
        .groupBy("date_key", "channel")
        .agg(F.hll_union_agg("users").alias("users"), F.sum("events").alias("events"))
    )


def _merge_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    channels = explode_rows([{"member": F.col("channel")}, {"member": ALL_CHANNELS}])
    return (
        sketches.select("*", channels)
        .groupBy(*keys, F.col("member").alias("channel"))
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
            F.sum("events").alias("events"),
        )
    )


def users_by_period(
    sketches: DataFrame, grains: Sequence[str] = ("day", "week", "month")
) -> DataFrame:
    """Estimate distinct users per calendar period from sketches, by channel and overall."""
    return _merge_sketches(
        sketches.select("*", explode_periods(grains)), "grain", "period_start"
    )


def users_between(sketches: DataFrame, date_range: DayRange) -> DataFrame:
    """Estimate distinct users in a date range, by channel and overall."""
    return _merge_sketches(sketches.where(date_range.covers()))


def session_percentiles(events: DataFrame, by: str = "device_category") -> DataFrame:
    """Estimate session duration and event count percentiles, grouped by first-event ``by``."""
    metrics = {
        "duration_seconds": "session_duration_seconds",
        "event_count": "event_count",
    }

    def summarize(metric: str, column: str) -> dict[str, object]:
        estimates = F.percentile_approx(
            column, list(QUANTILES.values()), PERCENTILE_ACCURACY
        )
        return {
            "metric": metric,
            "sessions": F.count("*"),
            **{name: estimates[index] for index, name in enumerate(QUANTILES)},
            "max_value": F.max(column),
        }

    return (
        fact_sessions(events, carry=[by])
        .where(F.col("session_duration_seconds").isNotNull())
        .groupBy(blank_as_null(by).alias(by))
        .agg(
            struct_array(summarize(*metric) for metric in metrics.items()).alias(
                "summaries"
            )
        )
        .select(by, F.inline("summaries"))
    )


def top_pages(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return all URLs with at least ``min_share`` of page views, and none below half that share.

    Each task keeps a fixed number of counters, so the long tail of URLs is never shuffled.
    """
    top_k = math.ceil(2 / min_share)
    num_counters = max(PAGE_COUNTERS, 25 * top_k)
    frequent_pages = F.expr(f"approx_top_k(page_location, {top_k}, {num_counters})")
    return (
        events.where(has_event_name("page_view") & F.col("page_location").isNotNull())
        .agg(frequent_pages.alias("frequent"), F.count("*").alias("total_views"))
        .select(
            F.inline("frequent").alias("page_location", "approx_views"), "total_views"
        )
        .where(F.col("approx_views") >= 0.75 * min_share * F.col("total_views"))
    )

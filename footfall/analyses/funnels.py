"""Conversion funnels from product view to purchase."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.dates import HOUR, time_bucket
from footfall.functions.events import blank_as_null, has_event_name
from footfall.functions.numbers import null_as_zero, ratio
from footfall.functions.rows import struct_array, aggregate_to_rows
from footfall.operators.sessions import SESSION_KEY, fact_sessions
from footfall.operators.skew import null_safe_join

SHOPPING_STEPS = ("view_item", "add_to_cart", "purchase")
CHECKOUT_STEPS = ("view_item", "add_to_cart", "begin_checkout", "purchase")


def event_funnel(events: DataFrame, steps: Sequence[str] = SHOPPING_STEPS) -> DataFrame:
    """Compute event counts, user counts and drop-off per funnel step, ignoring event order."""

    def count_events(name: str) -> Column:
        return null_as_zero(F.sum(F.when(has_event_name(name), F.col("count"))))

    def build_step_row(index: int, name: str) -> dict[str, object]:
        step_rate = ratio(
            count_events(name), count_events(steps[index - 1]) if index else F.lit(None)
        )
        return {
            "step": F.lit(index + 1).cast("long"),
            "event_name": name,
            "events": count_events(name),
            "users": F.count_if(has_event_name(name)),
            "step_rate": step_rate,
            "drop_off": 1 - step_rate,
            "overall_rate": ratio(count_events(name), count_events(steps[0])),
        }

    user_event_counts = (
        events.where(has_event_name(*steps)).groupBy("event_name", "user_key").count()
    )
    return aggregate_to_rows(
        user_event_counts,
        (build_step_row(index, name) for index, name in enumerate(steps)),
    )


def session_depths(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Count the funnel steps each session completes in order, with strictly increasing timestamps.

    A session id that never resets can have any number of events, so sessions are bucketed by hour
    to avoid skew. Each bucket is reduced to a transition table mapping the depth at the start of
    the hour to the depth at its end. Applying these tables in time order gives the exact depth.
    """
    event_ts = F.col("event_timestamp")
    step_events = (
        events.where(
            has_event_name(*steps)
            & event_ts.isNotNull()
            & F.col("session_id").isNotNull()
        )
        .select(*SESSION_KEY, "event_name", event_ts)
        .distinct()
        .withColumn("hour", time_bucket(event_ts, HOUR))
    )
    hour_window = Window.partitionBy(*SESSION_KEY, "hour")

    def get_step_col_name(start_depth: int, step: int) -> str:
        return f"reached_{step}_from_{start_depth}"

    for step, name in enumerate(steps):
        first_ts_cols = {}
        for start_depth in range(step + 1):
            is_after_previous = (
                F.lit(True)
                if start_depth == step
                else event_ts > F.col(get_step_col_name(start_depth, step - 1))
            )
            first_ts = F.min(F.when(has_event_name(name) & is_after_previous, event_ts))
            first_ts_cols[get_step_col_name(start_depth, step)] = first_ts.over(
                hour_window
            )
        step_events = step_events.withColumns(first_ts_cols)

    def compute_end_depth(start_depth: int) -> Column:
        reached_flags = (
            F.max(get_step_col_name(start_depth, step)).isNotNull()
            for step in range(start_depth, len(steps))
        )
        return sum((flag.cast("int") for flag in reached_flags), F.lit(start_depth))

    end_depths = F.array(
        *(compute_end_depth(start_depth) for start_depth in range(len(steps) + 1))
    )
    hourly_transitions = F.sort_array(F.collect_list(F.struct("hour", "exits")))
    depth = F.aggregate(
        hourly_transitions, F.lit(0), lambda acc, hour: hour["exits"][acc]
    )
    return (
        step_events.groupBy(*SESSION_KEY, "hour")
        .agg(end_depths.alias("exits"))
        .groupBy(*SESSION_KEY)
        .agg(depth.alias("depth"))
    )


def ordered_session_funnel(
    events: DataFrame,
    steps: Sequence[str] = CHECKOUT_STEPS,
    group_col: str = "device_category",
) -> DataFrame:
    """Count sessions that reach each step in order, by ``group_col`` of their first event."""
    sessions = fact_sessions(events, carry=[group_col]).select(
        *SESSION_KEY, blank_as_null(group_col).alias(group_col)
    )

    def count_sessions(min_depth: int) -> Column:
        return F.count_if(null_as_zero("depth") >= min_depth)

    funnel = struct_array(
        {
            "step": F.lit(depth).cast("long"),
            "event_name": name,
            "sessions": count_sessions(depth),
            "step_rate": ratio(count_sessions(depth), count_sessions(depth - 1)),
        }
        for depth, name in enumerate(steps, start=1)
    )
    return (
        null_safe_join(sessions, session_depths(events, steps), SESSION_KEY, "left")
        .groupBy(group_col)
        .agg(funnel.alias("funnel"))
        .select(group_col, F.inline("funnel"))
    )

"""Classify sources, channels or countries by traffic volume and conversion rate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.numbers import null_as_zero, ratio
from footfall.functions.rows import explode_rows
from footfall.operators.measures import Facts, compute_measures
from footfall.operators.periods import CHANGE_DECIMALS, ReportScope
from footfall.operators.ranking import (
    aggregate_over,
    scale_to_max,
    top_n,
    total_row_value,
)
from footfall.reports.comparisons import AXIS_HEADROOM
from footfall.sources.folders import materialize

# Members with fewer sessions than this are classified as "Low data".
MIN_SESSIONS = 100

# Number of members displayed on a report card.
MAX_DISPLAYED_MEMBERS = 6

# Minimum conversion rate for a market to be flagged as good.
GOOD_ECVR = 0.01

# Minimum axis lengths of the quadrant chart, for session share and conversion rate.
MIN_SHARE_AXIS = 0.01
MIN_ECVR_AXIS = 0.001

BENCHMARKS = ("sessions", "engagement_rate", "ecvr", "revenue_per_user")


def _total_aggregates() -> dict[str, Column]:
    """Return the overall aggregates that each member is compared against."""
    return {
        "all_sessions": F.sum("sessions"),
        "all_purchases": F.sum("purchases"),
        "active_members": F.count("sessions"),
    }


def _with_totals(members_df: DataFrame, within: Sequence[str]) -> DataFrame:
    return members_df.withColumns(
        {
            name: aggregate_over(total, within)
            for name, total in _total_aggregates().items()
        }
    )


def _assign_verdicts(
    members_df: DataFrame, min_sessions: int = MIN_SESSIONS
) -> DataFrame:
    """Filter to members with sessions and add their ``session_share`` and ``verdict``.

    A member is high-volume if it has at least an even share of the sessions, and high-converting
    if it reaches the overall rate. That rate includes purchases from members without sessions.
    """
    comparison_metrics = {
        "session_share": ratio("sessions", "all_sessions"),
        "even_share": ratio(F.lit(1), "active_members"),
        "ecvr": null_as_zero("ecvr"),
        "overall_ecvr": null_as_zero(ratio("all_purchases", "all_sessions")),
    }
    is_high_volume = F.col("session_share") >= F.col("even_share")
    is_high_converting = F.col("ecvr") >= F.col("overall_ecvr")
    verdict = (
        F.when(F.col("sessions") < min_sessions, "Low data")
        .when(is_high_volume & is_high_converting, "Scale")
        .when(is_high_volume, "Fix funnel")
        .when(is_high_converting, "Hidden gem")
        .otherwise("Monitor")
    )
    active_df = members_df.withColumns(comparison_metrics).where(
        F.col("sessions").isNotNull()
    )
    return active_df.withColumn("verdict", verdict)


def _top_members_by_sessions(
    classified_df: DataFrame, n: int, within: Sequence[str]
) -> DataFrame:
    return top_n(classified_df, "sessions", n, "quality_rank", within, dense=True)


def channel_quality(
    measures_df: DataFrame,
    by: str = "source",
    n: int = MAX_DISPLAYED_MEMBERS,
    min_sessions: int = MIN_SESSIONS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the current period's top members and their verdicts from ``period_measures`` output."""
    members_df = _with_totals(
        measures_df.where(F.col("is_current") & ~F.col("is_total")), within
    )
    return _top_members_by_sessions(
        _assign_verdicts(members_df, min_sessions), n, within
    ).select(
        *within,
        by,
        "quality_rank",
        "sessions",
        "session_share",
        "engagement_rate",
        "ecvr",
        null_as_zero("revenue_per_user").alias("revenue_per_user"),
        "verdict",
    )


def benchmark(measures_df: DataFrame) -> DataFrame:
    """Return the current period's overall volume and quality from ``period_measures`` output."""
    return measures_df.where(F.col("is_current") & F.col("is_total")).select(
        *BENCHMARKS
    )


def quadrant(
    measures_df: DataFrame,
    by: str = "source",
    n: int = MAX_DISPLAYED_MEMBERS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return 0-100 chart coordinates for session share and conversion, with verdict thresholds.

    The axes are scaled to all active members, so positions do not depend on the top-N limit.
    """
    benchmarks = {
        f"bench_{measure}": total_row_value(measure, within) for measure in BENCHMARKS
    }
    members_df = (
        measures_df.where("is_current")
        .withColumns(benchmarks)
        .where(~F.col("is_total"))
    )

    def axis_max(value_col: str, min_length: float) -> Column:
        return F.greatest(
            AXIS_HEADROOM * aggregate_over(F.max(value_col), within), F.lit(min_length)
        )

    def scale_to_axis(value_col: str, axis_max_col: str) -> Column:
        return 100 * F.col(value_col) / F.col(axis_max_col)

    def round_position(position: Column) -> Column:
        return F.round(F.round(position, CHANGE_DECIMALS), 1)

    axes = {
        "x_max": axis_max("session_share", MIN_SHARE_AXIS),
        "y_max": axis_max("ecvr", MIN_ECVR_AXIS),
    }
    return _top_members_by_sessions(
        _assign_verdicts(_with_totals(members_df, within)).withColumns(axes), n, within
    ).select(
        *within,
        by,
        "quality_rank",
        round_position(scale_to_axis("session_share", "x_max")).alias("x"),
        round_position(scale_to_axis("ecvr", "y_max")).alias("y"),
        F.least(scale_to_axis("even_share", "x_max"), F.lit(100.0)).alias(
            "x_threshold"
        ),
        F.least(scale_to_axis("overall_ecvr", "y_max"), F.lit(100.0)).alias(
            "y_threshold"
        ),
        *benchmarks,
    )


def classify_segments(
    facts: Facts, breakdowns: Sequence[str], min_sessions: int = MIN_SESSIONS
) -> DataFrame:
    """Assign a verdict to every member of each attribute in ``breakdowns``, with no top-N limit."""
    memberships = explode_rows(
        {"breakdown": name, "member": F.col(name)} for name in breakdowns
    )
    members_df = (
        compute_measures(facts, breakdowns, ["sessions", "purchases"])
        .select(memberships, "sessions", "purchases")
        .groupBy("breakdown", "member")
        .agg(F.sum("sessions").alias("sessions"), F.sum("purchases").alias("purchases"))
        .withColumn("ecvr", ratio("purchases", "sessions"))
    )
    # Campaign cardinality is unbounded, so join the totals to the members instead of using a window.
    members_df = materialize(members_df, "segments")
    totals_df = members_df.groupBy("breakdown").agg(
        *(v.alias(name) for name, v in _total_aggregates().items())
    )
    return _assign_verdicts(
        members_df.join(F.broadcast(totals_df), "breakdown"), min_sessions
    ).select("breakdown", "member", "sessions", "session_share", "ecvr", "verdict")


def top_by_new_users(
    scope: ReportScope, by: str = "country", n: int = MAX_DISPLAYED_MEMBERS
) -> DataFrame:
    """Return the current period's top members by new users, flagging good conversion rates."""
    facts = scope.current().arrivals_and_orders()
    members_df = compute_measures(facts, [by], ["new_users", "ecvr"]).where(
        F.col("new_users").isNotNull()
    )
    return top_n(members_df, "new_users", n).select(
        by,
        "new_users",
        scale_to_max(100 * F.col("new_users"), of="new_users").alias(
            "percent_of_leader"
        ),
        "ecvr",
        (null_as_zero("ecvr") >= GOOD_ECVR).alias("is_good"),
    )

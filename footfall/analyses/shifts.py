"""Statistically significant week-over-week changes in session counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import bounds
from footfall.functions.numbers import relative_change
from footfall.functions.rows import explode_rows
from footfall.operators.measures import Facts
from footfall.operators.star import get_date_range
from footfall.sources.folders import materialize


def weekly_shifts(
    facts: Facts, by: str = "source", min_change: float = 0.25, min_z_score: float = 3
) -> DataFrame:
    """Detect significant session changes between consecutive complete weeks, grouped by ``by``.

    The difference must be at least ``min_change`` of the previous count, and ``min_z_score``
    standard deviations of the difference of two Poisson counts, to suppress low-volume noise.
    """
    daily_sessions = materialize(facts.sessions_by("date_key", by), "daily-sessions")
    first_day, last_day = bounds(get_date_range(daily_sessions))

    def is_complete(week_start: Column) -> Column:
        return (week_start >= first_day) & (F.date_add(week_start, 6) <= last_day)

    # Also emit each count as the next week's baseline, so groups that drop to zero are retained.
    week = F.trunc("date_key", "week")
    count = F.col("sessions")
    comparison_rows = explode_rows(
        [
            {"week_start": week, "now": count, "before": 0},
            {"week_start": F.date_add(week, 7), "now": 0, "before": count},
        ]
    )
    current = F.col("sessions")
    previous = F.col("previous_sessions")
    change = current - previous
    return (
        daily_sessions.select(by, comparison_rows)
        .where(
            is_complete(F.col("week_start")) & is_complete(F.date_sub("week_start", 7))
        )
        .groupBy(by, "week_start")
        .agg(F.sum("now").alias("sessions"), F.sum("before").alias("previous_sessions"))
        .where((change != 0) & (F.abs(change) >= min_change * previous))
        .where(F.pow(change, 2) >= min_z_score**2 * (current + previous))
        .withColumn("change_pct", relative_change(current, previous))
        .withColumn("direction", F.when(change > 0, "up").otherwise("down"))
    )

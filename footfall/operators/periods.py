"""Reporting periods, equal-length comparison periods and period-over-period KPI changes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import DayRange, bounds, day_literal
from footfall.functions.numbers import null_as_zero, relative_change
from footfall.functions.selection import Selection
from footfall.operators.measures import (
    KPIS,
    SESSION_COUNTS,
    Facts,
    unpivot_kpis,
    compute_measures,
)
from footfall.operators.star import get_date_range
from footfall.sources.folders import materialize

DEFAULT_PERIOD_DAYS = 14

# Units of absolute change for KPIs that are not counts; "pp" is percentage points.
CHANGE_UNITS = {"ECVR": "pp", "Purchase revenue": "usd"}

# Round changes so that floating-point error cannot break ties or produce spurious changes.
CHANGE_DECIMALS = 9


def get_default_period(sessions: DataFrame) -> DayRange | None:
    """Return the two weeks ending on the latest session start date, or None if there is none."""
    session_range = get_date_range(sessions)
    return session_range and DayRange.ending(session_range.end, DEFAULT_PERIOD_DAYS)


@dataclass(frozen=True)
class Period:
    """A reporting period. ``days`` is None if unspecified and no session has a date."""

    days: DayRange | None
    first_data_date: date | None

    @property
    def available(self) -> bool:
        """Whether the data starts early enough to cover the entire comparison period.

        A partially loaded comparison period would make every KPI appear to have grown.
        """
        if self.days is None or self.first_data_date is None:
            return False
        return (self.days.start - self.first_data_date).days >= len(self.days)

    @property
    def comparison(self) -> DayRange | None:
        """The date range of equal length immediately preceding the reporting period."""
        return self.days and self.days.previous()

    def is_current(self) -> Column:
        """Return a predicate that is true when ``date_key`` is in the reporting period."""
        return self.days.covers() if self.days else F.lit(False)


@dataclass(frozen=True)
class ReportScope:
    """Facts filtered by a selection, together with the reporting period."""

    facts: Facts
    period: Period

    @classmethod
    def of(cls, facts: Facts, selection: Selection = Selection()) -> ReportScope:
        """Resolve the reporting period and apply the selection's filters.

        The default period is the two weeks ending on the latest session start date. That date and
        the first date with data are computed before filtering. This requires full sessionization,
        so the daily session counts are materialized for the reports to reuse.
        """
        sessions, date_range, first_date = facts.sessions, selection.days, None
        if date_range is None:
            timeline = sessions if facts.timeline is None else facts.timeline
            grain = [name for name in sessions.columns if name not in SESSION_COUNTS]
            daily_counts = materialize(
                Facts(facts.events, timeline).sessions_by(*grain), "daily-sessions"
            )
            date_key = F.col("date_key")
            has_sessions = F.col("sessions").isNotNull()
            first_date, last_date = daily_counts.agg(
                F.min(date_key), F.max(F.when(has_sessions, date_key))
            ).first()
            sessions = daily_counts.where(has_sessions)
            date_range = last_date and DayRange.ending(last_date, DEFAULT_PERIOD_DAYS)
        if selection.days or facts.timeline is None:
            history = facts.history()
            first_date = history and history.start

        filtered = Facts(facts.events, sessions)
        for condition in selection.conditions().values():
            filtered = filtered.where(condition)
        return cls(filtered, Period(date_range, first_date))

    def current(self) -> Facts:
        """Return the facts for the reporting period only."""
        return self.facts.during(self.period.days)

    def compared(self) -> Facts:
        """Return both periods' facts with an ``is_current`` flag, so that one scan covers both."""
        period = self.period
        combined = self.facts.during(
            period.days and DayRange(period.comparison.start, period.days.end)
        )
        return combined.derive(is_current=period.is_current())


def period_measures(scope: ReportScope, by: str | None = None) -> DataFrame:
    """Compute the measures for both periods, in total and per value of ``by``.

    This small table, keyed by ``is_current``, ``is_total`` and ``by``, feeds all period reports.
    """
    facts = scope.compared()
    facts = facts.with_total(by) if by else facts.derive(is_total=F.lit(True))
    keys = ["is_current", "is_total", by] if by else ["is_current", "is_total"]
    measures = compute_measures(facts.including(is_current=True, is_total=True), keys)
    return measures.withColumn("available", F.lit(scope.period.available))


def compute_kpi_changes(measures: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each KPI's current value, previous value and change: five rows per ``keys`` group.

    ``measures`` is keyed by ``keys``, ``is_current`` and ``available``. Groups present in only one
    period are kept. The previous value is null unless the comparison period is available.
    """
    period_filters = {
        "current": "is_current",
        "previous": "NOT is_current AND available",
    }
    pivoted = measures.groupBy(*keys, "available").agg(
        *(
            F.expr(f"max({measure}) FILTER (WHERE {predicate}) AS {period}_{measure}")
            for period, predicate in period_filters.items()
            for measure in KPIS.values()
        )
    )
    values = unpivot_kpis(current_value="current_", previous_value="previous_")
    units = (F.when(F.col("kpi") == kpi, unit) for kpi, unit in CHANGE_UNITS.items())
    scale = F.when(F.col("unit") == "pp", 100).otherwise(1)
    difference = (
        null_as_zero("current_value") - null_as_zero("previous_value")
    ) * scale
    changes = {
        "change_abs": F.round(difference, CHANGE_DECIMALS),
        "change_pct": relative_change("current_value", "previous_value"),
    }
    return (
        pivoted.select(*keys, "available", values)
        .withColumn("unit", F.coalesce(*units, F.lit("count")))
        .withColumns(changes)
    )


def mark_active_dates(dates: DataFrame, sessions: DataFrame) -> DataFrame:
    """Flag the dates on which a session started as ``is_active``, for use in date filters."""
    active_dates = sessions.select(
        "date_key", F.lit(True).alias("is_active")
    ).distinct()
    return dates.join(active_dates, "date_key", "left").fillna({"is_active": False})


def describe_period(scope: ReportScope) -> DataFrame:
    """Summarize the reporting period, comparison period and active day count in one row.

    The result is empty if there is no reporting period.
    """
    period = scope.period
    start, end = bounds(period.days)
    comparison_start, comparison_end = bounds(period.comparison)
    summary = scope.facts.sessions.where(period.is_current()).agg(
        start.alias("period_start"),
        end.alias("period_end"),
        (F.datediff(end, start) + 1).cast("long").alias("period_days"),
        F.count_distinct("date_key").alias("active_days"),
        comparison_start.alias("comparison_start"),
        comparison_end.alias("comparison_end"),
        day_literal(period.first_data_date).alias("first_data_date"),
        F.lit(period.available).alias("available"),
    )
    return summary.dropna(subset=["period_start"])

"""Base measures broken down by attribute and calendar grain."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import explode_periods
from footfall.functions.numbers import ratio
from footfall.operators.measures import (
    KPIS,
    Facts,
    unpivot_kpis,
    compute_measures,
    compute_measures_with_total,
)
from footfall.operators.periods import ReportScope
from footfall.operators.ranking import (
    rank_by,
    scale_to_max,
    share_of_sum,
    total_row_value,
)

# Maps each share column to its underlying measure.
SHARE_MEASURES = {
    "user_share": "total_users",
    "new_user_share": "new_users",
    "session_share": "sessions",
    "purchase_share": "purchases",
    "revenue_share": "revenue",
}


def build_slicer_cube(facts: Facts, attributes: Sequence[str]) -> DataFrame:
    """Compute exact measures for every subset of ``attributes``; ``all_<name>`` flags rolled-up ones."""
    sizes = range(len(attributes) + 1)
    grouping_sets = [
        subset for size in sizes for subset in combinations(attributes, size)
    ]
    flag_cols = [f"all_{name}" for name in attributes]
    return compute_measures(
        facts.rolled_up(*attributes).in_grouping_sets(grouping_sets),
        [*flag_cols, *attributes],
    )


def aggregate_by_calendar(
    facts: Facts, grains: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Compute measures per calendar period, aggregating each grain directly from the facts."""
    dated_facts = facts.where(F.col("date_key").isNotNull())
    period_facts = dated_facts.transform(
        lambda df: df.select("*", explode_periods(grains))
    )
    return compute_measures(period_facts, ["grain", "period_start"])


def daily_trend(scope: ReportScope) -> DataFrame:
    """Compute headline KPIs for each day with events, flagging days in the current period."""
    dated_facts = scope.facts.where(F.col("date_key").isNotNull())
    return (
        compute_measures(dated_facts, ["date_key"], list(KPIS.values()))
        .select("date_key", unpivot_kpis(value=""))
        .select(
            "kpi", "date_key", "value", scope.period.is_current().alias("in_period")
        )
    )


def compute_shares(facts: Facts, by: str = "source") -> DataFrame:
    """Compute each segment's share of five measures. Users in multiple segments count in each."""
    share_cols = (
        ratio(measure, total_row_value(measure)).alias(name)
        for name, measure in SHARE_MEASURES.items()
    )
    shares_df = compute_measures_with_total(facts, by).select(
        "is_total", by, *share_cols
    )
    return shares_df.where(~F.col("is_total")).drop("is_total")


def top_by_sessions(facts: Facts, within: str, by: str, n: int = 3) -> DataFrame:
    """Return the ``n`` values of ``by`` with the most sessions per ``within`` group, including ties."""
    ranked_df = facts.sessions_by(within, by).select(
        within,
        by,
        "sessions",
        rank_by("sessions", [within]).alias("sessions_rank"),
        rank_by("sessions", [within], dense=True).alias("sessions_dense_rank"),
        share_of_sum("sessions", [within]).alias("share"),
        scale_to_max("sessions", within=[within]).alias("ratio_to_leader"),
    )
    return ranked_df.where(F.col("sessions_rank") <= n)

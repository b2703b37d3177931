"""Batch reports for a table of saved selections, computed in one pass over the facts."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import bounds, explode_days
from footfall.functions.rows import union_by_name
from footfall.functions.selection import matches_filter
from footfall.operators.measures import KPIS, Facts, unpivot_kpis, compute_measures
from footfall.operators.periods import compute_kpi_changes
from footfall.operators.star import get_date_range

# Maps each filterable attribute to the selection column that lists its allowed values.
FILTERS = {"device_category": "device_categories", "country": "countries"}


@dataclass(frozen=True)
class SavedScopes:
    """Selections with a valid date range, and their facts for the current and previous periods."""

    selections: DataFrame
    facts: Facts

    @classmethod
    def of(
        cls, facts: Facts, selections_df: DataFrame, *attributes: str
    ) -> SavedScopes:
        """Join selections to ``facts``, which must include the ``FILTERS`` keys and ``attributes``.

        Each selection is exploded to one row per day, clipped to the data's date range. This turns
        the range join into an equi-join on date, against facts pre-aggregated by user and day.
        """
        min_date, max_date = bounds(facts.history())
        start = F.col("start_date")
        end = F.col("end_date")
        valid_df = (
            selections_df.where(start <= end)
            .withColumn(
                "comparison_start", F.date_sub(start, F.datediff(end, start) + 1)
            )
            .withColumn(
                "available", (F.col("comparison_start") >= min_date).eqNullSafe(True)
            )
        )
        days = explode_days(
            F.greatest("comparison_start", min_date), F.least(end, max_date)
        )
        selection_days_df = valid_df.where(min_date.isNotNull()).withColumn(
            "date_key", days
        )
        selected_facts = (
            facts.during(get_date_range(selection_days_df))
            .rolled_up("date_key", *FILTERS, *attributes)
            .transform(lambda df: df.join(selection_days_df, "date_key"))
            .derive(is_current=F.col("date_key") >= start)
        )
        for attribute, allowed_values_col in FILTERS.items():
            selected_facts = selected_facts.where(
                matches_filter(F.col(allowed_values_col), F.col(attribute))
            )
        return cls(valid_df, selected_facts)

    def period_measures(self, by: str | None = None) -> DataFrame:
        """Compute the equivalent of ``periods.period_measures`` for each ``selection_id``."""
        facts = (
            self.facts.with_total(by) if by else self.facts.derive(is_total=F.lit(True))
        )
        group_keys = [
            "selection_id",
            "comparison_start",
            "available",
            "is_current",
            "is_total",
        ]
        totals_df = self.selections.withColumns(
            {"is_current": F.lit(True), "is_total": F.lit(True)}
        )
        padded_facts = replace(
            facts,
            sessions=union_by_name([facts.sessions, totals_df.select(group_keys)]),
        )
        return compute_measures(padded_facts, [*group_keys, by] if by else group_keys)

    def daily_trend(self) -> DataFrame:
        """Compute daily headline KPIs for each selection's period, omitting days with no matching events."""
        group_keys = ["selection_id", "date_key"]
        return (
            compute_measures(
                self.facts.where(F.col("is_current")), group_keys, list(KPIS.values())
            )
            .where(F.col("total_users").isNotNull())
            .select(*group_keys, unpivot_kpis(value=""))
            .select("selection_id", "kpi", "date_key", "value")
        )


def kpis_by_selection(facts: Facts, selections_df: DataFrame) -> DataFrame:
    """Compute the headline KPIs and their period-over-period change for each saved selection."""
    measures_df = SavedScopes.of(facts, selections_df).period_measures()
    return compute_kpi_changes(
        measures_df, ["selection_id", "comparison_start"]
    ).select(
        "selection_id",
        "kpi",
        "comparison_start",
        "available",
        "current_value",
        "previous_value",
        "change_pct",
    )

"""Period-over-period comparison reports.

``measures_df`` is always the output of ``period_measures`` for the attribute ``by``, so one pass
over the facts can feed any number of these reports. When it holds measures for multiple reports,
the ``within`` columns identify each report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.numbers import null_as_zero, ratio, relative_change
from footfall.operators.measures import compute_measures
from footfall.operators.periods import CHANGE_DECIMALS, ReportScope, compute_kpi_changes
from footfall.operators.ranking import aggregate_over, scale_to_max, top_n

# Axis maximum as a multiple of the largest plotted value.
AXIS_HEADROOM = 1.15

# Displayed relative variance is clamped to plus or minus this percentage.
PERCENT_CAP = 100

KPI_PARTITION_KEYS = ("kpi",)


def _compute_member_changes(measures_df: DataFrame, *by: str) -> DataFrame:
    return compute_kpi_changes(measures_df.where(~F.col("is_total")), by)


def _larger_value() -> Column:
    return F.greatest("current_value", "previous_value")


def cards(measures_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return totals for the five headline KPIs, with their relative change and its direction."""
    change = F.col("change_pct")
    direction = (
        F.when(change > 0, "up").when(change < 0, "down").when(change == 0, "flat")
    )
    return compute_kpi_changes(measures_df.where("is_total"), within).select(
        *within,
        "kpi_order",
        "kpi",
        "current_value",
        "previous_value",
        "change_pct",
        direction.otherwise("n/a").alias("direction"),
    )


def compute_period_change(measures_df: DataFrame, by: str = "source") -> DataFrame:
    """Return current and previous KPI values per segment, with absolute and relative change."""
    return _compute_member_changes(measures_df, by).select(
        "kpi_order",
        "kpi",
        by,
        "current_value",
        "previous_value",
        "change_abs",
        "unit",
        "change_pct",
    )


def build_variance_table(
    measures_df: DataFrame, by: str = "source", within: Sequence[str] = ()
) -> DataFrame:
    """Compare current and previous values per segment, with bar lengths normalized per KPI."""
    variance = F.when(
        F.col("available") & F.col("current_value").isNotNull(), F.col("change_abs")
    )
    partition_keys = (*within, *KPI_PARTITION_KEYS)
    return _compute_member_changes(measures_df, *within, by).select(
        *within,
        "kpi",
        by,
        "current_value",
        "previous_value",
        variance.alias("variance"),
        F.when(variance >= 0, "up").when(variance < 0, "down").alias("direction"),
        scale_to_max("current_value", _larger_value(), partition_keys).alias(
            "current_ratio"
        ),
        scale_to_max("previous_value", _larger_value(), partition_keys).alias(
            "previous_ratio"
        ),
        scale_to_max(variance, F.abs("change_abs"), partition_keys).alias(
            "variance_ratio"
        ),
    )


def compare_to_target(
    measures_df: DataFrame, by: str = "source", headroom: float = AXIS_HEADROOM
) -> DataFrame:
    """Compare each segment's value to its target (the previous value), scaling both to a shared axis."""
    axis_max = headroom * aggregate_over(F.max(_larger_value()), KPI_PARTITION_KEYS)
    bar_position = ratio("current_value", axis_max)
    comparison_df = _compute_member_changes(measures_df, by).select(
        "kpi",
        by,
        "current_value",
        F.col("previous_value").alias("target"),
        F.col("change_pct").alias("performance"),
        (null_as_zero("change_pct") < 0).alias("below_target"),
        F.when(bar_position < 0, 0.0).otherwise(bar_position).alias("bar_position"),
        ratio("previous_value", axis_max).alias("target_position"),
    )
    return comparison_df.where(F.col("current_value").isNotNull())


def compute_relative_variance(measures_df: DataFrame, by: str = "source") -> DataFrame:
    """Compute rounded percent change per segment, capped for display; flag outliers and new segments."""
    current = F.col("current_value")
    previous = null_as_zero("previous_value")
    is_displayed = (
        F.col("available") & current.isNotNull() & ((current != 0) | (previous != 0))
    )
    percent = F.round(
        F.round(ratio(100 * (current - previous), previous), CHANGE_DECIMALS)
    ).cast("long")
    is_outlier = F.abs(null_as_zero(percent)) > PERCENT_CAP
    capped_percent = F.when(
        is_outlier, (F.signum(percent) * PERCENT_CAP).cast("long")
    ).otherwise(percent)
    return (
        _compute_member_changes(measures_df, by)
        .where(is_displayed)
        .select(
            "kpi",
            by,
            percent.alias("change_percent"),
            capped_percent.alias("capped_percent"),
            is_outlier.alias("is_outlier"),
            ((current > 0) & (previous == 0)).alias("is_new"),
        )
    )


def top_movers(measures_df: DataFrame, by: str = "source", n: int = 5) -> DataFrame:
    """Return the segments with the ``n`` largest changes by magnitude per KPI, including ties."""
    magnitude = F.abs("change_abs")
    changed_df = _compute_member_changes(measures_df, by).where(
        F.col("available") & (magnitude > 0)
    )
    return top_n(
        changed_df, magnitude, n, "mover_rank", KPI_PARTITION_KEYS, dense=True
    ).select(
        "kpi",
        by,
        "mover_rank",
        "change_abs",
        "change_pct",
        F.col("change_pct").isNull().alias("is_new"),
        scale_to_max(magnitude, within=KPI_PARTITION_KEYS).alias("size_ratio"),
    )


def compute_lift_and_drag(measures_df: DataFrame, by: str = "source") -> DataFrame:
    """Return each KPI's total change and the segments with the largest gain (lift) and drop (drag)."""
    change = F.col("change_abs")

    def get_total(col_name: str) -> Column:
        return F.max(F.when(F.col("available") & F.col("is_total"), F.col(col_name)))

    def get_top_contributor(prefix: str, sign: int) -> tuple[Column, Column]:
        is_candidate = F.col("available") & ~F.col("is_total") & (sign * change > 0)
        contributor = F.max(F.when(is_candidate, F.struct(sign * change, by, change)))
        return contributor[by].alias(f"{prefix}_{by}"), contributor["change_abs"].alias(
            f"{prefix}_change"
        )

    return (
        compute_kpi_changes(measures_df, ["is_total", by])
        .groupBy("kpi")
        .agg(
            get_total("change_abs").alias("total_change"),
            get_total("change_pct").alias("total_change_pct"),
            *get_top_contributor("lift", 1),
            *get_top_contributor("drag", -1),
        )
    )


def compute_new_user_momentum(
    scope: ReportScope, by: str = "device_category", n: int = 5
) -> DataFrame:
    """Compute new-user change for the top ``n`` segments by current new users. Null maps to ``Unknown``."""
    labels = {by: F.coalesce(by, F.lit("Unknown"))}
    facts = scope.compared().arrivals_and_orders().derive(**labels)
    new_users = F.col("new_users")
    is_previous = ~F.col("is_current") & F.lit(scope.period.available)
    segments_df = (
        compute_measures(facts, [by, "is_current"], ["new_users"])
        .groupBy(by)
        .agg(
            F.max(F.when(F.col("is_current"), new_users)).alias("new_users"),
            F.max(F.when(is_previous, new_users)).alias("previous_new_users"),
        )
        .where(new_users.isNotNull())
    )
    change = new_users - null_as_zero("previous_new_users")
    return top_n(segments_df, new_users, n).select(
        by,
        (F.col("rank") - 1).alias("position"),
        "new_users",
        "previous_new_users",
        change.alias("change_abs"),
        relative_change("new_users", "previous_new_users").alias("change_pct"),
        scale_to_max(change, F.abs(change)).alias("change_ratio"),
    )

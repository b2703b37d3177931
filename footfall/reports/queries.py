"""Report queries over the export in a data directory. Period reports cover the latest two weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.flatten import read_events
from footfall.operators.measures import (
    TRAFFIC_ATTRIBUTE_NAMES,
    Facts,
    compute_measures,
    compute_measures_with_total,
)
from footfall.operators.periods import ReportScope, describe_period, period_measures
from footfall.reports import breakdowns, comparisons, saved, verdicts
from footfall.sources import inputs


def _read_facts(spark: SparkSession, data_dir: str, *attributes: str) -> Facts:
    return Facts.from_events(read_events(spark, data_dir), attributes)


def _build_scope(spark: SparkSession, data_dir: str, *attributes: str) -> ReportScope:
    return ReportScope.of(_read_facts(spark, data_dir, *attributes))


def _period_measures_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_measures(_build_scope(spark, data_dir, "source"), "source")


def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight base measures over the full history."""
    return compute_measures(_read_facts(spark, data_dir))


def kpis_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the base measures per traffic source, with a total row."""
    return compute_measures_with_total(_read_facts(spark, data_dir, "source"), "source")


def kpis_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the base measures per marketing channel and device category."""
    facts = _read_facts(spark, data_dir, *TRAFFIC_ATTRIBUTE_NAMES, "device_category")
    channel_facts = facts.with_channel(inputs.sites(spark, data_dir), "device_category")
    return compute_measures(channel_facts, ["channel", "device_category"])


def kpis_by_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline KPIs and their period-over-period change for each saved selection."""
    facts = _read_facts(spark, data_dir, "device_category", "country")
    return saved.kpis_by_selection(
        facts, inputs.table(spark, data_dir, "report_selections")
    )


def kpi_slicer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the base measures for every device, country and source combination, with subtotals."""
    flag_cols = {
        "device_category": "all_devices",
        "country": "all_countries",
        "source": "all_sources",
    }
    cube_df = breakdowns.build_slicer_cube(
        _read_facts(spark, data_dir, *flag_cols), list(flag_cols)
    )
    return cube_df.withColumnsRenamed(
        {f"all_{name}": flag_col for name, flag_col in flag_cols.items()}
    )


def kpis_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the base measures by week and by month."""
    return breakdowns.aggregate_by_calendar(_read_facts(spark, data_dir))


def source_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's share of users, new users, sessions, purchases and revenue."""
    return breakdowns.compute_shares(_read_facts(spark, data_dir, "source"))


def top_sources_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top three sources by session count."""
    facts = _read_facts(spark, data_dir, "country", "source")
    return breakdowns.top_by_sessions(facts, within="country", by="source")


def report_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default period, its comparison period and whether the data covers the latter."""
    return describe_period(_build_scope(spark, data_dir))


def kpi_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each headline KPI per day."""
    return breakdowns.daily_trend(_build_scope(spark, data_dir))


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five headline KPIs with their change and its direction."""
    return comparisons.cards(period_measures(_build_scope(spark, data_dir)))


def period_change_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source's headline KPIs to the previous period."""
    return comparisons.compute_period_change(
        _period_measures_by_source(spark, data_dir)
    )


def kpi_variance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current and previous values per source, with variance and bar lengths."""
    return comparisons.build_variance_table(_period_measures_by_source(spark, data_dir))


def kpi_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source's KPIs to a target, defined as the previous period's value."""
    return comparisons.compare_to_target(_period_measures_by_source(spark, data_dir))


def kpi_relative_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rounded percent change per source, flagging outliers and new sources."""
    return comparisons.compute_relative_variance(
        _period_measures_by_source(spark, data_dir)
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sources with the largest changes for each KPI."""
    return comparisons.top_movers(_period_measures_by_source(spark, data_dir))


def lift_and_drag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each KPI's total change and the sources with the largest gain and drop."""
    return comparisons.compute_lift_and_drag(
        _period_measures_by_source(spark, data_dir)
    )


def device_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in new users for the top device categories."""
    return comparisons.compute_new_user_momentum(
        _build_scope(spark, data_dir, "device_category")
    )


def channel_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the top sources on traffic volume and conversion."""
    return verdicts.channel_quality(_period_measures_by_source(spark, data_dir))


def quality_quadrant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the top sources to quadrants by volume and conversion."""
    return verdicts.quadrant(_period_measures_by_source(spark, data_dir))


def quality_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the period's sessions, engagement, conversion and revenue per user over all sources."""
    return verdicts.benchmark(period_measures(_build_scope(spark, data_dir)))


def geo_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top countries by new users and how well their sessions convert."""
    return verdicts.top_by_new_users(_build_scope(spark, data_dir, "country"))


def segment_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict for every channel, campaign and country over all history."""
    facts = _read_facts(
        spark, data_dir, *TRAFFIC_ATTRIBUTE_NAMES, "country"
    ).arrivals_and_orders()
    channel_facts = facts.with_channel(inputs.sites(spark, data_dir), "country")
    return verdicts.classify_segments(channel_facts, ["channel", "campaign", "country"])

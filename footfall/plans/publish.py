"""Publish the reporting model and the report page's tables for use by a reporting tool."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions.rows import union_by_name
from footfall.functions.selection import Selection
from footfall.operators.measures import KPIS, Facts
from footfall.operators.periods import ReportScope, period_measures
from footfall.operators.star import REPORTING_COLUMNS, Model, build_reporting_model
from footfall.reports import breakdowns, comparisons, verdicts
from footfall.reports.saved import FILTERS, SavedScopes
from footfall.session import run_concurrently
from footfall.sources.clustering import is_clustered, unsorted_writes
from footfall.sources.folders import materialize
from footfall.sources.model_schema import FACT_EVENT_ITEMS_SCHEMA
from footfall.sources.tables import StoredTable
from footfall.sources.warehouse import MODEL_TABLES


def _get_published_tables(spark: SparkSession, folder: str) -> dict[str, StoredTable]:
    items_spec = (FACT_EVENT_ITEMS_SCHEMA, "date_key")
    tables = {}
    for name, (schema, partition_column) in (
        MODEL_TABLES | {"fact_event_items": items_spec}
    ).items():
        reporting_schema = StructType(
            [schema[column] for column in REPORTING_COLUMNS.get(name, schema.names)]
        )
        tables[name] = StoredTable(
            spark, f"{folder}/{name}", reporting_schema, partition_column
        )
    return tables


def _overwrite_tables(
    tables: Mapping[str, StoredTable], dataframes: Mapping[str, DataFrame]
) -> None:
    def overwrite_table(table: StoredTable, df: DataFrame) -> None:
        table.replace(
            df, clustered=bool(table.partition) and is_clustered(df, table.partition)
        )

    spark = next(iter(tables.values())).spark
    with unsorted_writes(spark):
        run_concurrently(
            spark,
            *(
                partial(overwrite_table, tables[name], dataframes[name])
                for name in tables
            ),
        )


def publish_model(model: Model, folder: str) -> None:
    """Write the ten reporting tables to a dedicated folder, overwriting the previous version."""
    _overwrite_tables(
        _get_published_tables(model["fact_events"].sparkSession, folder),
        build_reporting_model(model),
    )


def open_published(spark: SparkSession, folder: str) -> Model:
    """Read the published tables in ``folder`` as a model."""
    return {
        name: table.read()
        for name, table in _get_published_tables(spark, folder).items()
    }


def count_published_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``row_count`` of each reporting table, or 0 if it was never published."""
    return union_by_name(
        (table.read() if table.exists() else table.empty()).agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name, table in _get_published_tables(spark, folder).items()
    )


def get_page_attributes(selection: Selection) -> list[str]:
    """Return the attributes that the report page's facts require for the given selection."""
    return ["source", *selection.conditions()]


def _require_kpi(kpi: str) -> None:
    if kpi not in KPIS:
        raise ValueError(f"unknown KPI {kpi!r}; choose from {', '.join(KPIS)}")


def _build_visual_tables(
    by_source_df: DataFrame,
    trend_df: DataFrame,
    kpi: str,
    group_columns: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Build one table per visual on the user-acquisition page.

    Four of the five derive from one small materialized aggregate, which keeps them consistent and
    avoids rescanning the facts for each.
    """
    measures_df = materialize(by_source_df, "period-measures")
    kpi_filter = F.col("kpi") == kpi
    return {
        "cards": comparisons.cards(measures_df, group_columns),
        "trend": trend_df.where(kpi_filter),
        "variance": comparisons.build_variance_table(
            measures_df, within=group_columns
        ).where(kpi_filter),
        "quality": verdicts.channel_quality(measures_df, within=group_columns),
        "quadrant": verdicts.quadrant(measures_df, within=group_columns),
    }


def _write_visual_tables(
    visuals: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    tables = {
        name: StoredTable(df.sparkSession, f"{folder}/{name}", df.schema)
        for name, df in visuals.items()
    }
    _overwrite_tables(tables, visuals)
    return {name: table.read() for name, table in tables.items()}


def build_acquisition_page(
    facts: Facts, selection: Selection = Selection(), kpi: str = "Total users"
) -> dict[str, DataFrame]:
    """Build one table per visual on the user-acquisition page for the given selection."""
    _require_kpi(kpi)
    scope = ReportScope.of(facts, selection)
    trend_df = breakdowns.daily_trend(replace(scope, facts=scope.current())).drop(
        "in_period"
    )
    return _build_visual_tables(period_measures(scope, "source"), trend_df, kpi)


def write_acquisition_page(
    facts: Facts,
    folder: str,
    selection: Selection = Selection(),
    kpi: str = "Total users",
) -> dict[str, DataFrame]:
    """Write one table per visual, overwriting the previous output, and return the stored tables."""
    return _write_visual_tables(build_acquisition_page(facts, selection, kpi), folder)


def write_saved_pages(
    model: Model, selections_df: DataFrame, folder: str, kpi: str = "Total users"
) -> dict[str, DataFrame]:
    """Write one table per visual covering every saved selection, using only the model's data."""
    _require_kpi(kpi)
    scopes = SavedScopes.of(
        Facts.from_model(model, [*FILTERS, "source"]), selections_df, "source"
    )
    by_source_df = scopes.period_measures("source")
    return _write_visual_tables(
        _build_visual_tables(by_source_df, scopes.daily_trend(), kpi, ["selection_id"]),
        folder,
    )

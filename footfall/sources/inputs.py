"""Readers for one property's input tables, each stored in a data folder as ``<name>.parquet``."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from footfall.functions.dates import DayRange
from footfall.sources.schema import (
    BOOLEAN,
    DATE,
    EXPORT_SCHEMA,
    EXPORT_LINE_SCHEMA,
    LONG,
    STRING,
    TIMESTAMP,
    make_struct,
)

# Defaults for queries over a data folder: the property's time zone, the shards redelivered in
# ``export_restated``, and the redelivery time. Queries never read the system clock.
TIME_ZONE = "America/Los_Angeles"
RESTATED_DAYS = DayRange(date(2025, 1, 6), date(2025, 1, 10))
NOW = datetime(2025, 1, 12, 3, tzinfo=UTC)
TODAY = NOW.date()

# Schemas defined by this library. Other tables, such as a legacy loader's, use schema inference.
DECLARED_SCHEMAS = {
    "export_events": EXPORT_SCHEMA,
    "export_restated": EXPORT_SCHEMA,
    "export_lines": EXPORT_LINE_SCHEMA,
    "source_sites": make_struct(site=STRING, category=STRING),
    "report_selections": make_struct(
        selection_id=LONG,
        start_date=DATE,
        end_date=DATE,
        device_categories=ArrayType(STRING),
        countries=ArrayType(STRING),
    ),
    "refresh_runs": make_struct(
        run_id=LONG, started_at=TIMESTAMP, lookback_days=LONG, succeeded=BOOLEAN
    ),
}


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, inferring the schema from its files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(DECLARED_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily export."""
    return table(spark, data_dir, "export_events")


def read_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the restated (redelivered) shards."""
    return table(spark, data_dir, "export_restated")


def sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the property's site lookup table for channel grouping."""
    return table(spark, data_dir, "source_sites")

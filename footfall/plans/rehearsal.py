"""Scratch warehouses populated from a data folder, for dry runs of jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.dates import DayRange
from footfall.operators.star import Model
from footfall.plans.build import build_model
from footfall.plans.load import full_reload, load_days
from footfall.sources import inputs
from footfall.sources.export import get_shard_range
from footfall.sources.folders import scratch_path
from footfall.sources.warehouse import Warehouse


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in shared scratch space."""
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def get_export_range(export: DataFrame) -> DayRange:
    """Return the date range of all shards, or an arbitrary day if there are no rows to load."""
    return get_shard_range(export) or DayRange(inputs.TODAY, inputs.TODAY)


def create_loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse and load all shards of the export in ``data_dir``."""
    export = inputs.export(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    load_days(export, warehouse, get_export_range(export))
    return warehouse


def build_model_from_export(
    spark: SparkSession,
    data_dir: str,
    today: date = inputs.TODAY,
    warehouse: Warehouse | None = None,
    prepare_ids: bool = False,
) -> Model:
    """Build the model from the full export in ``data_dir``, by default in a scratch warehouse."""
    export = inputs.export(spark, data_dir)
    warehouse = warehouse or create_scratch_warehouse(spark)
    full_reload(export, warehouse)
    sites = inputs.sites(spark, data_dir)
    return build_model(export, warehouse, sites, today, prepare_ids=prepare_ids)

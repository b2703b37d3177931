"""Queries that run the readers end to end on a data folder, staging data in scratch space."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import DayRange
from footfall.functions.numbers import null_as_zero
from footfall.functions.params import STANDARD_PARAMS
from footfall.functions.rows import union_by_name
from footfall.sources import inputs
from footfall.sources.export import read_export, summarize_shards, write_shards
from footfall.sources.folders import scratch_path
from footfall.sources.json_lines import ingest_lines


def read_export_shards(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = DayRange(date(2024, 11, 2), date(2025, 1, 31)),
    file_format: str = "parquet",
) -> DataFrame:
    """Write the original and restated shards, read back ``days``, and summarize each shard."""
    folder = scratch_path(spark, "export")
    write_shards(inputs.export(spark, data_dir), folder, file_format)
    write_shards(
        inputs.read_raw_table(spark, data_dir, "export_restated"), folder, file_format
    )
    return summarize_shards(read_export(spark, folder, days, file_format))


def ingest_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw JSON lines, and return each line's status and its main fields as stored."""
    lines_df = inputs.table(spark, data_dir, "export_lines")
    result = ingest_lines(lines_df, scratch_path(spark, "ingest"))
    valid_df = result.events.read().select(
        "line_id",
        F.lit("ok").alias("status"),
        "event_name",
        "event_timestamp",
        "user_pseudo_id",
        "stream_id",
        "privacy_info.analytics_storage",
        "geo.country",
        "ecommerce.purchase_revenue_in_usd",
        STANDARD_PARAMS["session_id"].value().alias("session_id"),
        null_as_zero(F.array_size("items.item_list_index"))
        .cast("long")
        .alias("item_count"),
        F.get("items.item_list_index", 0).alias("first_list_index"),
    )
    return union_by_name([valid_df, result.rejected.read().select("line_id", "status")])

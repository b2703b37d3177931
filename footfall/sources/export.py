"""Read and write the raw export, stored as one folder of Parquet or JSON Lines files per day."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegralType, StructType

from footfall.functions.dates import DayRange
from footfall.functions.numbers import null_as_zero
from footfall.functions.rows import union_by_name
from footfall.sources import folders
from footfall.sources.clustering import ensure_clustered, unsorted_writes
from footfall.sources.schema import EVENT_SCHEMA, STRING, struct_fields, make_struct

FORMATS = ("parquet", "json")

# A shard folder is named either as a Spark partition or after the daily table it was exported from.
SHARD_FOLDER_PATTERN = re.compile("(?:shard=|events_)([0-9]{8})")

# Metadata key that :func:`read_export` sets on the ``shard`` column.
READ_BY_DAY = "read_by_day"


def _validate_format(file_format: str) -> str:
    if file_format not in FORMATS:
        raise ValueError(
            f"unknown format {file_format!r}; choose from {', '.join(FORMATS)}"
        )
    return file_format


def _resolve_read_type(declared: DataType, stored: DataType | None) -> DataType:
    """Return ``declared``, using the ``stored`` type for string fields stored as integers."""
    if isinstance(declared, StructType) and isinstance(stored, StructType):
        stored_fields = struct_fields(stored)
        return make_struct(
            **{
                f.name: _resolve_read_type(f.dataType, stored_fields.get(f.name))
                for f in declared
            }
        )
    if isinstance(declared, ArrayType) and isinstance(stored, ArrayType):
        return ArrayType(_resolve_read_type(declared.elementType, stored.elementType))
    return (
        stored if declared == STRING and isinstance(stored, IntegralType) else declared
    )


def _cast_to_declared_types(stored_schema: StructType) -> list[Column]:
    """Return the event columns in their declared types.

    Only columns whose type differs are cast. ``DataFrame.to`` would rebuild every element of every
    array, outside codegen.
    """
    return [
        (
            F.col(name)
            if stored_schema[name].dataType == data_type
            else F.col(name).cast(data_type).alias(name)
        )
        for name, data_type in struct_fields(EVENT_SCHEMA).items()
    ]


def _group_paths_by_schema(
    spark: SparkSession, paths: list[str]
) -> list[tuple[StructType, list[str]]]:
    """Group daily Parquet folders under their read schema, checking one file footer per folder."""
    groups = defaultdict(list)
    for path in paths:
        groups[folders.read_parquet_schema(spark, path)].append(path)
    groups.pop(None, None)
    return [
        (_resolve_read_type(EVENT_SCHEMA, spark.read.parquet(group[0]).schema), group)
        for group in groups.values()
    ]


def read_export(
    spark: SparkSession,
    path: str,
    days: DayRange | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the shards for ``days`` (all shards by default) with the declared schema.

    Folders outside the range are never listed, and a day without a folder yields no rows. A path
    with no shards raises an error, since loading from it would empty the existing daily partitions.

    Some exports store string fields such as ``stream_id`` as integers, possibly only on some days.
    Those values are cast to strings.
    """
    shard_matches = [
        match
        for match in map(SHARD_FOLDER_PATTERN.fullmatch, folders.list_dir(spark, path))
        if match
    ]
    if not shard_matches:
        raise FileNotFoundError(
            f"{path} has no folders named shard=yyyyMMdd or events_yyyyMMdd"
        )
    selected_folders = (
        match[0]
        for match in shard_matches
        if days is None or date.fromisoformat(match[1]) in days
    )
    paths = [f"{path}/{name}" for name in sorted(selected_folders)]

    def read_shards(read_schema: StructType, shard_paths: list[str]) -> DataFrame:
        reader = spark.read.format(_validate_format(file_format)).option(
            "mode", "FAILFAST"
        )
        if all(match[0].startswith("shard=") for match in shard_matches):
            partitioned_schema = make_struct(**struct_fields(read_schema), shard=STRING)
            df = reader.load(shard_paths, schema=partitioned_schema, basePath=path)
            shard = F.col("shard")
        else:
            df = reader.load(shard_paths, schema=read_schema)
            shard = F.regexp_extract(
                "_metadata.file_path", f"{SHARD_FOLDER_PATTERN.pattern}/[^/]+$", 1
            )
        return df.select(shard.alias("shard"), *_cast_to_declared_types(read_schema))

    schema_groups = (
        _group_paths_by_schema(spark, paths) if file_format == "parquet" else []
    )
    export_df = union_by_name(
        read_shards(*group) for group in schema_groups or [(EVENT_SCHEMA, paths)]
    )
    return export_df.withMetadata("shard", {READ_BY_DAY: True})


def is_read_by_day(export_df: DataFrame) -> bool:
    """Check whether the rows came from daily folders and can be written by day without a shuffle."""
    return READ_BY_DAY in export_df.schema["shard"].metadata


def write_shards(export_df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write the export partitioned by shard. A redelivered shard fully overwrites the old one."""
    file_format = _validate_format(file_format)
    with unsorted_writes(export_df.sparkSession):
        (
            ensure_clustered(export_df, "shard")
            .write.format(file_format)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("shard")
            .save(path)
        )


def with_restated(
    export_df: DataFrame, restated_df: DataFrame, days: DayRange
) -> DataFrame:
    """Return the export with the shards for ``days`` replaced by their restated versions."""
    return export_df.where(~days.covers_shard()).unionByName(
        restated_df.where(days.covers_shard())
    )


def get_shard_range(export_df: DataFrame) -> DayRange | None:
    """Return the date range from the earliest to the latest shard, or None if there are no rows."""
    first, last = export_df.agg(F.min("shard"), F.max("shard")).first()
    return (
        None
        if first is None
        else DayRange(date.fromisoformat(first), date.fromisoformat(last))
    )


def summarize_shards(export_df: DataFrame) -> DataFrame:
    """Return each shard's row count, array element counts and event timestamp range."""

    def count_elements(array_field: str) -> Column:
        return F.sum(null_as_zero(F.array_size(array_field)))

    return export_df.groupBy("shard").agg(
        F.count("*").alias("events"),
        count_elements("event_params.key").alias("param_entries"),
        count_elements("user_properties.key").alias("property_entries"),
        count_elements("items.item_id").alias("item_entries"),
        F.min("event_timestamp").alias("first_ts"),
        F.max("event_timestamp").alias("last_ts"),
    )

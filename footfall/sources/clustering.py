"""Helpers for writing daily partitions without unnecessary shuffles or sorts.

An event takes several times more space in a shuffle or sort than in Parquet. Events usually arrive
clustered by day, so the task that reads them can write them directly to their partition.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.session import setting

# File budget per partition: SPARE_FILES files of any size, plus one per ROWS_PER_FILE rows.
SPARE_FILES = 4
ROWS_PER_FILE = 50_000

# Each open file holds buffers. A task that sees more partitions than this sorts its remaining rows.
MAX_OPEN_FILES = 32
MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def is_clustered(df: DataFrame, partition_col: str) -> bool:
    """Check whether ``df`` can be written by ``partition_col`` without creating many small files.

    Runs a job that needs only that column. The outcome affects the query plan, never the results.
    """
    file_groups = df.select(
        partition_col, F.spark_partition_id().alias("task")
    ).groupBy(partition_col, "task")
    excess_files = F.count("*") - SPARE_FILES - F.sum("count") / ROWS_PER_FILE
    partitions_df = (
        file_groups.count().groupBy(partition_col).agg(excess_files.alias("surplus"))
    )
    return (partitions_df.agg(F.sum("surplus")).first()[0] or 0) <= 0


def ensure_clustered(df: DataFrame, partition_col: str) -> DataFrame:
    """Rebalance ``df`` by ``partition_col`` for writing, unless it is already clustered."""
    return (
        df if is_clustered(df, partition_col) else df.hint("rebalance", partition_col)
    )


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let each task keep one file open per partition instead of sorting its rows.

    The setting is session-wide, so wrap concurrent jobs in a single context, not one per job.
    """
    return setting(spark, MAX_OPEN_FILES_SETTING, MAX_OPEN_FILES)

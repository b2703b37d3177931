"""A Parquet table with a declared schema and support for overwriting individual partitions."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import partial
from zlib import crc32

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from footfall.session import run_concurrently
from footfall.sources import folders

PartitionValue = date | int | str | None

# Placeholder that Spark uses in folder names for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Spark stages only partition overwrites, so unpartitioned tables get this constant partition column.
WHOLE_TABLE = "whole_table"


class TablePathConflictError(ValueError):
    """Raised when writing a table to a path that already contains other data."""


@dataclass(frozen=True)
class StoredTable:
    """A folder of Parquet files, optionally partitioned by the ``partition`` column.

    Rows are only ever replaced through Spark's own writer, and only in a folder that this table
    created. All overwrites use dynamic partition overwrite, which stages new files and commits them
    once every task has succeeded, so a failed write leaves the table unchanged. The commit is not
    atomic across partitions: if the application crashes partway through, rerun the write.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str | None = None

    def exists(self) -> bool:
        """Check whether the table has been created, even if it is empty."""
        return folders.exists(self.spark, self.path)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self._claim()
        folders.make_dirs(self.spark, self.path)

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        null_array = F.lit(None).cast(ArrayType(self.schema))
        return self.spark.range(0, numPartitions=1).select(F.inline(null_array))

    def read(self) -> DataFrame:
        """Read the table's current contents. Call again after a write."""
        return self._scan([self.path])

    def read_partitions(self, values: Iterable[PartitionValue]) -> DataFrame:
        """Read the given partitions without listing files in the others."""
        return self._scan(
            [f"{self.path}/{name}" for name in self._stored_folders(values)]
        )

    def partitions(self) -> set[str]:
        """Return the partition values as they appear in folder names. A partition may be empty."""
        return {name.partition("=")[2] for name in self._stored_folders()}

    def append(self, rows: DataFrame) -> None:
        """Append rows to the table."""
        self._writer(self._clustered(rows)).mode("append").parquet(self.path)

    def append_row(self, **values: object) -> None:
        """Append a single row, such as a run log entry."""
        columns = (
            F.lit(values[f.name]).cast(f.dataType).alias(f.name) for f in self.schema
        )
        self.append(self.spark.range(1, numPartitions=1).select(*columns))

    def replace(self, rows: DataFrame, clustered: bool = False) -> None:
        """Overwrite the whole table with ``rows``, skipping the shuffle if already ``clustered``."""
        self._swap(rows if clustered else self._clustered(rows), self._stored_folders())

    def replace_partitions(
        self, rows: DataFrame, values: Iterable[PartitionValue], clustered: bool = False
    ) -> None:
        """Overwrite the partitions in ``values`` with ``rows``, truncating any that get no rows.

        Pass ``clustered`` if each task already holds only a few partitions, to avoid a shuffle.
        """
        self._swap(
            rows if clustered else self._clustered(rows), self._stored_folders(values)
        )

    @property
    def _split_by(self) -> str:
        return self.partition or WHOLE_TABLE

    def _swap(self, rows: DataFrame, stale_folders: list[str]) -> None:
        """Overwrite the partitions present in ``rows``, then truncate the other ``stale_folders``."""
        paths = [f"{self.path}/{name}" for name in stale_folders]
        old_files = self._files(paths)
        writer = (
            self._writer(rows)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(self.path)
        folders_to_truncate = {
            file.split("/")[-2] for file in old_files & self._files(paths)
        }
        run_concurrently(
            self.spark,
            *(partial(self._write_empty, name) for name in folders_to_truncate),
        )

    def _write_empty(self, folder: str) -> None:
        self.empty().drop(self._split_by).write.mode("overwrite").parquet(
            f"{self.path}/{folder}"
        )

    def _files(self, paths: list[str]) -> set[str]:
        return set(self._scan(paths).inputFiles()) if paths else set()

    def _stored_folders(
        self, values: Iterable[PartitionValue] | None = None
    ) -> list[str]:
        prefix = f"{self._split_by}="
        entries = folders.list_dir(self.spark, self.path)
        names = {name for name in entries if name.startswith(prefix)}
        if values is not None:
            names &= {
                f"{prefix}{NULL_PARTITION if value is None else value}"
                for value in values
            }
        return sorted(names)

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.empty()
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).selectExpr(*self.schema.names)

    def _clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid small files; Spark splits skewed partitions."""
        return (
            rows if self.partition is None else rows.hint("rebalance", self.partition)
        )

    def _claim(self) -> None:
        """Mark the folder as owned by this table, so a mistyped path cannot overwrite other data.

        The marker is an empty file next to the folder, named after the table and its columns.
        """
        parent, separator, name = self.path.rpartition("/")
        marker_path = f"{parent}{separator}_{name}.{crc32(' '.join(self.schema.names).encode()):08x}"
        if not folders.exists(self.spark, marker_path):
            if folders.list_dir(self.spark, self.path):
                raise TablePathConflictError(
                    f"{self.path} holds other data; choose another folder"
                )
            folders.touch(self.spark, marker_path)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        self._claim()
        constant_partition = [] if self.partition else [f"1 AS {WHOLE_TABLE}"]
        return rows.selectExpr(
            *self.schema.names, *constant_partition
        ).write.partitionBy(self._split_by)

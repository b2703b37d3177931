"""Helpers to read file streams, write streams to tables and replay stored rows as a stream."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from footfall.sources import folders
from footfall.sources.clustering import unsorted_writes
from footfall.sources.schema import EXPORT_SCHEMA
from footfall.sources.tables import StoredTable


@dataclass(frozen=True)
class FileSource:
    """A directory, or a glob of directories, where Parquet files are delivered atomically.

    Every new file is treated as new rows. Only ``follow_days`` handles files that replace others.
    """

    spark: SparkSession
    path: str
    schema: StructType = EXPORT_SCHEMA
    max_files_per_batch: int | None = None

    def stream(self) -> DataFrame:
        """Read new files as a streaming DataFrame. Files overwritten in place are not reread."""
        # Spark puts partition columns last and matches batch columns by position. Declaring shard
        # last keeps the columns aligned even if the first partition appears after the query starts.
        read_schema = StructType(
            sorted(self.schema, key=lambda field: field.name == "shard")
        )
        reader = self.spark.readStream.schema(read_schema)
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.parquet(self.path)


@dataclass(frozen=True)
class StreamingTable:
    """A running streaming query and its target table."""

    query: StreamingQuery
    table: StoredTable

    @classmethod
    def start(
        cls,
        stream_df: DataFrame,
        on_batch: Callable[[DataFrame, int], None],
        table: StoredTable,
        checkpoint: str,
        every: str | None = None,
    ) -> StreamingTable:
        """Start a streaming query that calls ``on_batch`` for each micro-batch.

        ``every`` is a trigger interval such as "5 minutes". Without it, the query processes all
        available data and stops.

        Column pruning does not propagate out of ``on_batch``, so ``stream_df`` should select only
        the required columns. For a streaming aggregation, each batch holds the updated groups.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(on_batch)
            .trigger(**trigger)
        )
        return cls(writer.option("checkpointLocation", checkpoint).start(), table)


def replay(
    df: DataFrame,
    start_stream: Callable[[FileSource, str], StreamingTable],
    schema: StructType = EXPORT_SCHEMA,
    deliveries: int = 3,
) -> DataFrame:
    """Replay stored rows through a stream in arrival order and return the resulting table.

    Rows are split into deliveries of roughly equal size by the numeric ``arrival`` column.
    ``start_stream`` receives a file source and a temporary working directory, and resumes from
    its checkpoint after each delivery.
    """
    spark = df.sparkSession
    root = folders.scratch_path(spark, "replay")
    probabilities = [delivery_id / deliveries for delivery_id in range(1, deliveries)]
    cutoff_conditions = (
        F.col("arrival") > cutoff
        for cutoff in df.approxQuantile("arrival", probabilities, 0.01)
    )
    delivery = sum(
        (
            F.when(is_after_cutoff, 1).otherwise(0)
            for is_after_cutoff in cutoff_conditions
        ),
        F.lit(1),
    )
    deliveries_df = df.withColumn("delivery", delivery).drop("arrival")
    with unsorted_writes(spark):
        deliveries_df.write.partitionBy("delivery").parquet(root)

    inbox = FileSource(spark, f"{root}/arrived-*", schema)
    for delivery_id in range(1, deliveries + 1):
        if folders.exists(spark, f"{root}/delivery={delivery_id}"):
            folders.move(
                spark, f"{root}/delivery={delivery_id}", f"{root}/arrived-{delivery_id}"
            )
        streaming_table = start_stream(inbox, f"{root}/work")
        streaming_table.query.awaitTermination()
    streaming_table.table.create()
    return streaming_table.table.read()

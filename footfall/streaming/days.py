"""Reload daily partitions of the event fact table as files arrive."""

from __future__ import annotations

from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.plans.load import load_days
from footfall.sources.clustering import ensure_clustered, unsorted_writes
from footfall.sources.tables import StoredTable
from footfall.sources.warehouse import Warehouse
from footfall.streaming.feeds import StreamingTable, FileSource


def _write_landing_batch(batch_df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch partitioned by shard, overwriting any earlier attempt at that batch."""
    with unsorted_writes(batch_df.sparkSession):
        (
            ensure_clustered(batch_df, "shard")
            .withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("shard", "batch")
            .parquet(path)
        )


def follow_days(
    inbox: FileSource, folder: str, every: str | None = None
) -> StreamingTable:
    """Reload each day affected by new files into the warehouse at ``folder``.

    A late event can renumber the events it ties with, so each day is reloaded in full, reading
    only its own files. A source with ``shard=`` directories is already partitioned; any other is
    first written to ``landed``, partitioned by shard. The stream itself is stateless and only
    discovers files.
    """
    spark = inbox.spark
    warehouse = Warehouse(inbox.spark, folder)

    def reload_affected_days(batch_df: DataFrame, batch_id: int) -> None:
        shards, files = batch_df.agg(
            F.collect_set("shard"), F.collect_set("file_path")
        ).first()
        if not shards:
            return
        files = list(map(unquote, files))
        base_path, is_partitioned, _ = files[0].rpartition("/shard=")
        if not is_partitioned:
            base_path = f"{folder}/landed"
            _write_landing_batch(
                spark.read.schema(inbox.schema).parquet(*files), base_path, batch_id
            )
        export_df = StoredTable(
            spark, base_path, inbox.schema, "shard"
        ).read_partitions(shards)
        load_days(export_df, warehouse, list(map(date.fromisoformat, shards)))

    new_files_df = inbox.stream().select("shard", "_metadata.file_path")
    return StreamingTable.start(
        new_files_df,
        reload_affected_days,
        warehouse["fact_events"],
        f"{folder}/checkpoint",
        every,
    )

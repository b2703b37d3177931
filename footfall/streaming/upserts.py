"""Upsert a streaming aggregation into a stored table, rewriting only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.merge import merge_into
from footfall.operators.skew import get_shuffle_partitions
from footfall.session import cached, setting
from footfall.sources.tables import StoredTable
from footfall.streaming.feeds import StreamingTable

# State that grows with traffic is kept on executor disks, and only its changelog is checkpointed.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_stores(
    spark: SparkSession, count: int | None, on_disk: bool = True
) -> Iterator[None]:
    """Configure the state stores for a stream started inside this context.

    The store count is fixed on the stream's first run and defaults to the number of shuffle
    partitions. Every micro-batch commits every store.
    """
    settings = {"spark.sql.shuffle.partitions": count or get_shuffle_partitions(spark)}
    with ExitStack() as stack:
        for name, value in (
            settings | ROCKSDB_STATE_SETTINGS if on_disk else settings
        ).items():
            stack.enter_context(setting(spark, name, value))
        yield


def arrival_bucket() -> Column:
    """Build a partition value from the micro-batch timestamp followed by the event's week.

    The minimum value per key never changes, since later batches have later timestamps. Each key
    therefore stays in its initial bucket regardless of its value, no bucket is larger than one
    batch, and a large first batch is still split by week. Spark logs each batch's timestamp, so
    a replayed batch produces the same buckets.
    """
    week = F.trunc("date_key", "week")
    return F.concat_ws("_", F.unix_millis(F.current_timestamp()), week).alias("bucket")


def upsert_changes(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    folder: str,
    every: str | None,
    rows_of: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingTable:
    """Upsert the updated groups of a streaming aggregation into a table partitioned by ``bucket``.

    Each group maps to one table row, unless ``rows_of`` expands it to zero or more rows. Updates
    hold complete aggregate values rather than increments, so replaying a batch is idempotent.
    """
    schema = (rows_of(aggregated_df) if rows_of else aggregated_df).schema
    table = StoredTable(aggregated_df.sparkSession, f"{folder}/table", schema, "bucket")

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if rows_of is None:
            merge_into(table, batch_df, ["bucket", *keys])
            return
        with cached(batch_df):
            merge_into(table, rows_of(batch_df), ["bucket", *keys], touched=batch_df)

    return StreamingTable.start(
        aggregated_df, upsert_batch, table, f"{folder}/checkpoint", every
    )

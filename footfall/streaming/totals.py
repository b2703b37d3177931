"""Streaming aggregations: per day and channel, per order, and per hour of the raw export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.channels import DEFAULT_SITES, SiteLists, with_channel
from footfall.functions.dates import HOUR, SECOND, time_bucket
from footfall.functions.events import FIRST_VISIT_EVENTS, has_order_id, has_event_name
from footfall.functions.numbers import to_money, money_sum
from footfall.functions.rows import struct_array
from footfall.operators.flatten import flatten_events_without_ids
from footfall.operators.merge import merge_into
from footfall.session import cached
from footfall.sources.json_lines import REJECTED_LINE_SCHEMA, parse_lines
from footfall.sources.schema import LONG, struct_fields, make_struct
from footfall.sources.tables import StoredTable
from footfall.streaming.feeds import StreamingTable, FileSource
from footfall.streaming.upserts import arrival_bucket, state_stores, upsert_changes

QUARANTINED_LINE_SCHEMA = make_struct(**struct_fields(REJECTED_LINE_SCHEMA), batch=LONG)

# One row per day and channel is only a few thousand rows a year, regardless of cluster size.
CHANNEL_STATE_STORES = 2

# Validation bounds for raw lines: epoch seconds must fall in the years 1 to 9999, and amounts
# must be far enough below the decimal limit that their sums cannot overflow.
FIRST_SECOND = -62_135_596_800
END_SECOND = 253_402_300_800
MAX_AMOUNT = 1e18

HOURS_PER_BUCKET = 10_000
HOURLY_SUMS = ("events", "users", "purchases", "revenue")


def follow_channel_totals(
    inbox: FileSource,
    folder: str,
    every: str | None = None,
    sites: SiteLists = DEFAULT_SITES,
) -> StreamingTable:
    """Maintain daily totals per channel. The state holds one row per day and channel."""
    totals_df = (
        with_channel(flatten_events_without_ids(inbox.stream()), sites)
        .groupBy("date_key", "channel")
        .agg(
            F.count("*").alias("events"),
            F.count_if(has_event_name(*FIRST_VISIT_EVENTS)).alias("first_visits"),
            F.count_if(has_event_name("purchase")).alias("purchases"),
            money_sum("purchase_revenue_in_usd").alias("revenue_usd"),
        )
        .withColumn("bucket", F.trunc("date_key", "month"))
    )
    with state_stores(inbox.spark, CHANNEL_STATE_STORES, on_disk=False):
        return upsert_changes(totals_df, ["date_key", "channel"], folder, every)


def follow_orders(
    inbox: FileSource, folder: str, every: str | None = None, stores: int | None = None
) -> StreamingTable:
    """Maintain a deduplicated orders table, keeping the earliest purchase event per transaction.

    Purchases are ordered by event time rather than arrival time, so a late-arriving purchase with
    an earlier timestamp replaces the stored one. The state holds one small row per order, on disk.
    """
    event_time = F.col("event_timestamp")
    earliest_purchase = F.max(
        F.struct(
            F.bitwise_not(event_time).alias("earliness"),
            F.col("purchase_revenue_in_usd").alias("revenue_usd"),
            "user_key",
            event_time,
        )
    )
    orders_df = (
        flatten_events_without_ids(inbox.stream())
        .where(has_event_name("purchase") & has_order_id())
        .select("*", arrival_bucket())
        .groupBy("transaction_id")
        .agg(
            earliest_purchase.alias("earliest"),
            F.count("*").alias("times_seen"),
            F.min("bucket").alias("bucket"),
        )
        .select(
            "transaction_id",
            "earliest.event_timestamp",
            "earliest.revenue_usd",
            "earliest.user_key",
            "times_seen",
            "bucket",
        )
    )
    with state_stores(inbox.spark, stores):
        return upsert_changes(orders_df, ["transaction_id"], folder, every)


def _extract_deduplicated_records(lines_df: DataFrame) -> DataFrame:
    """Parse raw lines into one record per distinct payload, (hour, user) pair and rejected line."""
    event_time = F.col("event.event_timestamp")
    amount = F.col("event.ecommerce.purchase_revenue_in_usd")
    is_out_of_range = ~event_time.between(
        FIRST_SECOND * SECOND, END_SECOND * SECOND - 1
    ) | (F.abs(amount) >= MAX_AMOUNT)
    is_valid = F.col("status") == "ok"

    def make_dedup_key(kind: str, *key_columns: str) -> dict[str, object]:
        return {
            "kind": kind,
            "digest": F.unhex(F.sha2(F.to_json(F.struct(*key_columns)), 256)),
        }

    valid_keys = struct_array(
        [
            make_dedup_key("event", "payload"),
            make_dedup_key("user", "hour", "event.user_pseudo_id"),
        ]
    )
    rejected_keys = struct_array(
        [make_dedup_key("rejected", "line_id", "received_at", "payload")]
    )
    return (
        parse_lines(lines_df)
        .withColumn(
            "status", F.when(is_out_of_range, "out_of_range").otherwise(F.col("status"))
        )
        .withColumn("hour", F.when(is_valid, time_bucket(event_time, HOUR)))
        .select(
            "*",
            F.inline(
                F.when(~is_valid, rejected_keys).when(
                    F.col("hour").isNotNull(), valid_keys
                )
            ),
        )
        .withColumn("payload", F.when(~is_valid, F.col("payload")))
        .select(
            "*", "event.event_name", to_money(F.when(is_valid, amount)).alias("revenue")
        )
        .drop("event")
        .dropDuplicates(["kind", "digest"])
    )


def _compute_hourly_increments(records_df: DataFrame, batch_id: int) -> DataFrame:
    """Aggregate a micro-batch into per-hour increments with the schema of the hourly table."""
    is_event = F.col("kind") == "event"
    hour = F.col("hour")
    revenue = F.sum(F.when(is_event, F.col("revenue")))
    return (
        records_df.where(hour.isNotNull())
        .groupBy(
            F.timestamp_micros(hour).alias("hour_start"),
            F.floor(hour / (HOURS_PER_BUCKET * HOUR)).alias("bucket"),
        )
        .agg(
            F.count_if(is_event).alias("events"),
            F.count_if(~is_event).alias("users"),
            F.count_if(is_event & has_event_name("purchase")).alias("purchases"),
            revenue.cast("double").alias("revenue_usd"),
            revenue.alias("revenue"),
            F.lit(batch_id).cast("long").alias("batch"),
        )
    )


def _apply_increments_idempotently(
    table: StoredTable, increments_df: DataFrame, batch_id: int
) -> None:
    """Add a batch's increments to the stored totals, skipping hours that it has already updated."""
    buckets = [
        bucket for (bucket,) in increments_df.select("bucket").distinct().collect()
    ]
    stored_df = table.read_partitions(buckets).select(
        "hour_start", F.struct("*").alias("stored")
    )
    sums = {
        name: F.coalesce(F.col(name) + F.col(f"stored.{name}"), name, f"stored.{name}")
        for name in HOURLY_SUMS
    }
    totals_df = (
        increments_df.join(stored_df, "hour_start", "left")
        .where(~F.col("stored.batch").eqNullSafe(batch_id))
        .withColumns(sums)
        .withColumn("revenue_usd", F.col("revenue").cast("double"))
    )
    merge_into(table, totals_df, ["bucket", "hour_start"])


def follow_hourly_totals(
    inbox: FileSource, folder: str, every: str | None = None, stores: int | None = None
) -> StreamingTable:
    """Maintain exact totals per UTC hour of event time from a source of raw JSON lines.

    Lines with the same payload are redeliveries and are deduplicated. Invalid lines, including
    those whose timestamp or amount is ``out_of_range``, go to the ``quarantine`` table and never
    fail the stream. The state holds one digest per line and one per (hour, user) pair, on disk.
    """
    spark = inbox.spark
    records_df = _extract_deduplicated_records(inbox.stream())
    hourly_table = StoredTable(
        spark,
        f"{folder}/table",
        _compute_hourly_increments(records_df, 0).schema,
        "bucket",
    )
    quarantine_table = StoredTable(
        spark, f"{folder}/quarantine", QUARANTINED_LINE_SCHEMA, "batch"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            rejected_df = batch_df.where(F.col("kind") == "rejected").withColumn(
                "batch", F.lit(batch_id)
            )
            quarantine_table.replace_partitions(rejected_df, [batch_id])
            _apply_increments_idempotently(
                hourly_table, _compute_hourly_increments(batch_df, batch_id), batch_id
            )

    with state_stores(spark, stores):
        return StreamingTable.start(
            records_df, process_batch, hourly_table, f"{folder}/checkpoint", every
        )

"""Queries that replay a data directory through each stream and return the final table.

Each stream is restarted after every delivery.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import DAY, parse_day
from footfall.functions.events import arrival_time
from footfall.plans.load import compute_daily_totals
from footfall.sources import inputs
from footfall.sources.schema import EXPORT_SCHEMA, EXPORT_LINE_SCHEMA
from footfall.streaming import days, totals, visits
from footfall.streaming.feeds import StreamingTable, FileSource, replay

COMMON_FIELDS = (
    "shard",
    "event_date",
    "event_timestamp",
    "event_name",
    "user_pseudo_id",
)


def _replay_export(
    spark: SparkSession,
    data_dir: str,
    start_stream: Callable[[FileSource, str], StreamingTable],
    fields: Sequence[str] = EXPORT_SCHEMA.names,
) -> DataFrame:
    """Replay the export in arrival order, copying only the ``fields`` that the stream reads."""
    shard_start = F.unix_date(parse_day("shard")).cast("long") * DAY
    arrival = F.coalesce(arrival_time(), shard_start).alias("arrival")
    return replay(
        inputs.export(spark, data_dir).select(*fields, arrival), start_stream
    ).drop("bucket")


def _with_state_store_per_core(
    spark: SparkSession, start_stream: Callable[..., StreamingTable]
) -> Callable[..., StreamingTable]:
    return partial(start_stream, stores=spark.sparkContext.defaultParallelism)


def stream_refresh_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily control totals for the event fact table loaded by the stream."""
    return compute_daily_totals(_replay_export(spark, data_dir, days.follow_days))


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session fact table maintained by the stream."""
    fields = [
        *COMMON_FIELDS,
        "event_params",
        "ecommerce",
        "device",
        "geo",
        "traffic_source",
    ]
    return _replay_export(
        spark,
        data_dir,
        _with_state_store_per_core(spark, visits.follow_sessions),
        fields,
    )


def stream_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart additions that were not followed by a purchase within 30 minutes."""
    fields = [*COMMON_FIELDS, "event_params", "event_value_in_usd"]
    start_stream = _with_state_store_per_core(spark, visits.follow_abandoned_carts)
    return _replay_export(spark, data_dir, start_stream, fields).drop("interval")


def stream_channel_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily totals per marketing channel maintained by the stream."""
    start_stream = partial(
        totals.follow_channel_totals, sites=inputs.sites(spark, data_dir)
    )
    return _replay_export(
        spark, data_dir, start_stream, [*COMMON_FIELDS, "ecommerce", "traffic_source"]
    )


def stream_unique_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders deduplicated by transaction ID."""
    start_stream = _with_state_store_per_core(spark, totals.follow_orders)
    return _replay_export(spark, data_dir, start_stream, [*COMMON_FIELDS, "ecommerce"])


def stream_intraday_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly events, users, purchases and revenue from the raw streaming export."""
    lines_df = inputs.table(spark, data_dir, "export_lines")
    arrivals_df = lines_df.withColumn("arrival", F.unix_micros("received_at"))
    hourly_df = replay(
        arrivals_df,
        _with_state_store_per_core(spark, totals.follow_hourly_totals),
        EXPORT_LINE_SCHEMA,
    )
    return hourly_df.select("hour_start", "events", "users", "purchases", "revenue_usd")

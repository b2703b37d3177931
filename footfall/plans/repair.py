"""Repair stale partitions the daily lookback misses: very late events, corrections, deleted days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import DayRange
from footfall.functions.events import event_date_matches_shard
from footfall.functions.keys import KEY_ATTRIBUTES
from footfall.functions.rows import union_by_name
from footfall.operators.flatten import flatten_events_without_ids
from footfall.plans.load import load_days
from footfall.sources.folders import materialize
from footfall.sources.model_schema import FACT_EVENTS_SCHEMA
from footfall.sources.warehouse import Warehouse

# The event ID and keys are derived from these columns, so comparisons can skip computing them.
CONTENT_COLUMNS = [
    name
    for name in FACT_EVENTS_SCHEMA.names
    if name not in {"event_id", *KEY_ATTRIBUTES}
]


def _compute_daily_checksums(events: DataFrame, prefix: str) -> DataFrame:
    """Compute a row count and an order-independent content checksum for each day.

    Spark's hash skips nulls, so a null indicator for each column is hashed as well.
    """
    hash_inputs = (f"{name}, {name} IS NULL" for name in CONTENT_COLUMNS)
    row_hash = F.expr(f"xxhash64({', '.join(hash_inputs)})").cast("decimal(20,0)")
    return events.groupBy("date_key").agg(
        F.count("*").alias(f"{prefix}_events"),
        F.sum(row_hash).alias(f"{prefix}_checksum"),
    )


def stale_days(export: DataFrame, warehouse: Warehouse, days: DayRange) -> DataFrame:
    """Return the days whose stored events differ from what reloading the export would produce.

    Both sides are scanned once and aggregated to one row per day; no event is shuffled or joined.
    """
    loadable = flatten_events_without_ids(
        export.where(days.covers_shard() & event_date_matches_shard())
    )
    stored = warehouse["fact_events"].read_partitions(days)
    checksums = union_by_name(
        [
            _compute_daily_checksums(stored, "stored"),
            _compute_daily_checksums(loadable, "exported"),
        ]
    )
    return (
        checksums.groupBy("date_key")
        .agg(
            *(
                F.max(name).alias(name)
                for name in checksums.columns
                if name != "date_key"
            )
        )
        .where(~F.col("stored_checksum").eqNullSafe(F.col("exported_checksum")))
        .select("date_key", "stored_events", "exported_events")
        .fillna(0)
    )


def repair_days(export: DataFrame, warehouse: Warehouse, days: DayRange) -> DataFrame:
    """Reload and return only the :func:`stale_days` in a range. Callers must rebuild the model."""
    stale = materialize(stale_days(export, warehouse, days), "stale-days")
    load_days(export, warehouse, [row.date_key for row in stale.collect()])
    return stale

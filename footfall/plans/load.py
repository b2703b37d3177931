"""Load the export into the event fact table, and into the item fact table if it is stored."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import shard_name
from footfall.functions.events import event_date_matches_shard, has_event_name
from footfall.functions.numbers import money_sum
from footfall.operators.event_ids import (
    LIST_SORT_KEYS,
    LOAD_COLUMN,
    DuplicateIdentities,
    nullify_quarantined_ids,
    with_load_scope,
)
from footfall.operators.flatten import ITEMS_SPEC, select_event_arrays, flatten_events
from footfall.operators.skew import SkewedKeys
from footfall.quality.export_checks import require_loadable
from footfall.session import run_concurrently
from footfall.sources.clustering import is_clustered, unsorted_writes
from footfall.sources.export import is_read_by_day
from footfall.sources.folders import materialize, scratch_scope
from footfall.sources.tables import StoredTable
from footfall.sources.warehouse import Warehouse

# Control totals used to check that two loads stored the same events.
LOAD_TOTALS = ("events", "distinct_ids", "max_event_id", "purchases", "revenue_usd")


def _prepare_facts(
    export: DataFrame, warehouse: Warehouse, by_window: bool
) -> tuple[DataFrame, DataFrame | None]:
    """Return the events to write and, if the item fact is stored, items staged in scratch space."""
    duplicates = DuplicateIdentities.count(
        with_load_scope(export, by_window), [LOAD_COLUMN]
    )
    if duplicates.crowded:
        warehouse["crowded_identities"].append_row(
            hashes=list(duplicates.crowded.hashes)
        )
    accepted_df = export.where(event_date_matches_shard()) if by_window else export
    events_df = flatten_events(
        with_load_scope(accepted_df, by_window), duplicates, by_day=True
    )
    if not warehouse["fact_event_items"].exists():
        return events_df, None
    arrays_df = duplicates.number(
        with_load_scope(select_event_arrays(export), by_window),
        LIST_SORT_KEYS,
        by_day=True,
    )
    return events_df, materialize(
        ITEMS_SPEC.select(nullify_quarantined_ids(arrays_df), "shard"), "item-lines"
    )


def load_days(
    export: DataFrame,
    warehouse: Warehouse,
    days: Collection[date],
    strict: bool = False,
) -> None:
    """Overwrite the event fact partitions for ``days`` (usually a ``DayRange``) from their shards.

    The load is idempotent. Days that no longer have rows end up empty, and other days are untouched.
    A row whose ``event_date`` does not match its shard is quarantined: in another day's partition,
    it would never be overwritten by a reload of its shard. With ``strict``, such rows and
    duplicate parameter keys fail the load before anything is written.

    Duplicate events are numbered within their shard, so an ID does not depend on which other shards
    are in the batch. Line items of quarantined rows are stored with a null event ID.

    Other outputs are staged in scratch space and published only after the event fact is written.
    A load that fails before that point changes no table; one that fails later must be rerun.
    """
    shards = [shard_name(day) for day in days]
    if not shards:
        return
    batch_df = export.where(F.col("shard").isin(shards))
    if strict:
        require_loadable(batch_df)
    events_table = warehouse["fact_events"]
    load_log = warehouse["loads_since_reload"]
    events_table.create()
    with scratch_scope(warehouse.spark), unsorted_writes(export.sparkSession):
        (events_df, items_df), quarantined_df = run_concurrently(
            warehouse.spark,
            lambda: _prepare_facts(batch_df, warehouse, by_window=True),
            lambda: materialize(
                batch_df.where(~event_date_matches_shard()), "set-aside"
            ),
        )
        write_jobs = [
            partial(warehouse["quarantine"].replace_partitions, quarantined_df, shards)
        ]
        if items_df is not None:
            write_items = warehouse["fact_event_items"].replace_partitions
            write_jobs.append(
                partial(write_items, items_df, shards, is_clustered(items_df, "shard"))
            )
        clustered_by_day = is_read_by_day(export) or is_clustered(events_df, "date_key")
        events_table.replace_partitions(events_df, days, clustered=clustered_by_day)
        run_concurrently(warehouse.spark, *write_jobs)
    if load_log.exists():
        load_log.append_row(shards=shards)


def full_reload(export: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the entire event fact with the full export. No rows are quarantined."""
    with scratch_scope(warehouse.spark), unsorted_writes(export.sparkSession):
        events_df, items_df = _prepare_facts(export, warehouse, by_window=False)
        warehouse["fact_events"].replace(
            events_df, clustered=is_clustered(events_df, "date_key")
        )
        if items_df is not None:
            warehouse["fact_event_items"].replace(
                items_df, clustered=is_clustered(items_df, "shard")
            )
    load_log = warehouse["loads_since_reload"]
    if load_log.exists():
        load_log.replace(load_log.empty())
    load_log.create()


def _read_distinct_log_entries(log_table: StoredTable) -> list:
    """Return the sorted distinct elements of a log table's single array column."""
    rows = log_table.read().collect() if log_table.partitions() else []
    return sorted({entry for (entries,) in rows for entry in entries})


def read_numbering_metadata(warehouse: Warehouse) -> tuple[Column, SkewedKeys]:
    """Read the metadata views need to reproduce the loaded event IDs, without scanning the export.

    Returns a predicate for shards last loaded by a windowed load, and the skewed event identities.
    """
    load_log = warehouse["loads_since_reload"]
    by_window = (
        F.col("shard").isin(_read_distinct_log_entries(load_log))
        if load_log.exists()
        else F.lit(True)
    )
    return by_window, SkewedKeys(
        tuple(_read_distinct_log_entries(warehouse["crowded_identities"]))
    )


def compute_daily_totals(
    events_df: DataFrame, metrics: Collection[str] = LOAD_TOTALS
) -> DataFrame:
    """Compute control totals per ``date_key`` for reconciling one load with another."""
    aggregations = {
        "events": F.count("*"),
        "distinct_ids": F.count_distinct("event_id"),
        "max_event_id": F.max("event_id"),
        "users": F.count_distinct("user_key"),
        "purchases": F.count_if(has_event_name("purchase")),
        "revenue_usd": money_sum("purchase_revenue_in_usd"),
    }
    return events_df.groupBy("date_key").agg(
        *(aggregations[name].alias(name) for name in metrics)
    )

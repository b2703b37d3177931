"""Scheduler entry points: the one-off backfill and the daily refresh."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame

from footfall.functions.channels import DEFAULT_SITES, SiteLists
from footfall.functions.dates import DayRange
from footfall.operators.star import Model
from footfall.plans.build import build_model, store_item_fact
from footfall.plans.incremental import DERIVED_TABLE_SPECS, reload_and_merge
from footfall.plans.load import load_days
from footfall.sources.warehouse import Warehouse

# A daily shard keeps receiving late-arriving events for about this many days.
DEFAULT_LOOKBACK_DAYS = 3


def refresh_window(
    export: DataFrame,
    warehouse: Warehouse,
    days: DayRange,
    sites: SiteLists = DEFAULT_SITES,
    today: date | None = None,
    incremental: bool = False,
) -> Model:
    """Load a date range, then rebuild the model over all loaded history.

    With ``incremental``, changes are merged into existing session and user tables instead of
    rebuilding them. The result is the same, but only the range's events are read for those tables.
    """
    tables_to_merge = [
        name for name in DERIVED_TABLE_SPECS if incremental and warehouse[name].exists()
    ]
    if tables_to_merge:
        reload_and_merge(export, warehouse, days, tables_to_merge)
    else:
        load_days(export, warehouse, days)
    return build_model(export, warehouse, sites, today, up_to_date=tables_to_merge)


def get_lookback_window(time_zone: str, lookback_days: int, now: datetime) -> DayRange:
    """Return the last complete days as of ``now``. Shards use the property's time zone, not UTC."""
    if lookback_days < 1:
        raise ValueError(f"the lookback must be at least one day, not {lookback_days}")
    if now.tzinfo is None:
        raise ValueError("the current instant needs a time zone")
    return DayRange.ending(
        now.astimezone(ZoneInfo(time_zone)).date() - timedelta(1), lookback_days
    )


def daily_refresh(
    export: DataFrame,
    warehouse: Warehouse,
    time_zone: str,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    now: datetime | None = None,
    sites: SiteLists = DEFAULT_SITES,
    incremental: bool = False,
) -> Model:
    """Reload the lookback window to pick up late-arriving events and recover from missed runs."""
    days = get_lookback_window(time_zone, lookback_days, now or datetime.now(UTC))
    today = days.end + timedelta(1)
    return refresh_window(export, warehouse, days, sites, today, incremental)


def load_in_chunks(
    export: DataFrame,
    warehouse: Warehouse,
    days: DayRange,
    chunk_days: int | None = None,
    resume: bool = False,
    max_chunks: int | None = None,
) -> list[DayRange]:
    """Load a date range in chunks of ``chunk_days`` or calendar months, and return those loaded.

    A chunk is checkpointed in ``loaded_chunks`` only after it is written. With ``resume``,
    checkpointed chunks are skipped and a partially loaded one is reloaded in full. ``max_chunks``
    ends the run early, so a backfill can be split across several maintenance windows.
    """
    chunks = days.chunks(chunk_days)
    checkpoint_table = warehouse["loaded_chunks"]
    checkpoints = checkpoint_table.read().collect() if checkpoint_table.exists() else []
    run_number = 1 + max((row.run_number for row in checkpoints), default=0)
    skipped = (
        {DayRange(row.chunk_start, row.chunk_end) for row in checkpoints}
        if resume
        else set()
    )
    pending = [chunk for chunk in chunks if chunk not in skipped][:max_chunks]
    for chunk in pending:
        load_days(export, warehouse, chunk)
        checkpoint_table.append_row(
            chunk_start=chunk.start, chunk_end=chunk.end, run_number=run_number
        )
    return pending


def backfill(
    export: DataFrame,
    warehouse: Warehouse,
    days: DayRange,
    chunk_days: int | None = None,
    resume: bool = False,
    sites: SiteLists = DEFAULT_SITES,
    today: date | None = None,
) -> Model:
    """Load history in chunks, then build the model once. Chunk size does not affect the result.

    Also materializes the item fact table, so later refreshes do not rescan old shards.
    """
    if not warehouse["fact_event_items"].partitions():
        store_item_fact(export, warehouse)
    load_in_chunks(export, warehouse, days, chunk_days, resume)
    return build_model(export, warehouse, sites, today)

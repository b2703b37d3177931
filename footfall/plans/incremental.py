"""Incrementally update the two large derived tables without a full rebuild.

Both are also stored as *partials*: mergeable daily aggregates per session or user. After a date
window is reloaded, only the partials for those days are recomputed. Keys that appear in the window
before or after the reload are re-aggregated from their partials, without reading any other events.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import DayRange
from footfall.operators import dimensions, sessions
from footfall.operators.merge import merge_into
from footfall.operators.skew import null_safe_join
from footfall.plans.load import load_days
from footfall.session import run_concurrently
from footfall.sources.folders import materialize
from footfall.sources.tables import StoredTable
from footfall.sources.warehouse import Warehouse

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class DerivedTableSpec:
    """Defines how a table is derived from events: in full with ``build``, or through partials."""

    keys: tuple[str, ...]
    build: Transform
    to_parts: Transform
    from_parts: Transform
    saved_keys: str


DERIVED_TABLE_SPECS = {
    "fact_sessions": DerivedTableSpec(
        sessions.SESSION_KEY,
        sessions.fact_sessions,
        sessions.daily_parts,
        sessions.sessions_from_parts,
        "window_sessions",
    ),
    "dim_user": DerivedTableSpec(
        ("user_key",),
        dimensions.dim_user,
        dimensions.daily_user_parts,
        dimensions.users_from_parts,
        "window_users",
    ),
}


def get_partials_table(warehouse: Warehouse, name: str) -> StoredTable:
    """Return the table of partial aggregates for ``name``, partitioned by ``day``."""
    schema = DERIVED_TABLE_SPECS[name].to_parts(warehouse["fact_events"].empty()).schema
    return StoredTable(warehouse.spark, f"{warehouse[name].path}_parts", schema, "day")


def rebuild_parts(warehouse: Warehouse, name: str) -> None:
    """Recompute a rebuilt table's partials to keep them in sync, if an earlier merge created them."""
    if warehouse[DERIVED_TABLE_SPECS[name].saved_keys].exists():
        events_df = warehouse["fact_events"].read()
        get_partials_table(warehouse, name).replace(
            DERIVED_TABLE_SPECS[name].to_parts(events_df)
        )


def _replace_partials(
    warehouse: Warehouse, name: str, days: Collection[date | str]
) -> None:
    if days:
        events_df = warehouse["fact_events"].read_partitions(days)
        get_partials_table(warehouse, name).replace_partitions(
            DERIVED_TABLE_SPECS[name].to_parts(events_df), days
        )


def save_keys(
    warehouse: Warehouse, name: str, days: Collection[date], run: int
) -> None:
    """Save the keys with partials in ``days``. A warehouse's first merge backfills all partials."""
    spec = DERIVED_TABLE_SPECS[name]
    partials_table = get_partials_table(warehouse, name)
    _replace_partials(
        warehouse,
        name,
        warehouse["fact_events"].partitions() - partials_table.partitions(),
    )
    keys_df = partials_table.read_partitions(days).select(*spec.keys).distinct()
    warehouse[spec.saved_keys].append(keys_df.withColumn("run", F.lit(run)))


def merge_touched(
    warehouse: Warehouse, name: str, days: Collection[date], runs: Collection[int]
) -> DataFrame:
    """Merge and return the affected keys: those saved by ``runs`` and those now in ``days``."""
    spec = DERIVED_TABLE_SPECS[name]
    partials_table = get_partials_table(warehouse, name)
    _replace_partials(warehouse, name, days)
    saved_keys_df = warehouse[spec.saved_keys].read_partitions(runs).select(*spec.keys)
    keys_df = saved_keys_df.union(
        partials_table.read_partitions(days).select(*spec.keys)
    )
    affected_keys_df = materialize(keys_df.distinct(), "touched-keys")
    updates_df = spec.from_parts(
        null_safe_join(partials_table.read(), affected_keys_df, spec.keys, "semi")
    )
    merge_into(warehouse[name], updates_df, spec.keys, affected_keys_df)
    return affected_keys_df


def reload_and_merge(
    export: DataFrame,
    warehouse: Warehouse,
    days: DayRange,
    tables: Sequence[str] = tuple(DERIVED_TABLE_SPECS),
) -> dict[str, DataFrame]:
    """Reload a date window, update ``tables`` incrementally, and return each one's affected keys.

    Overwriting partials loses track of which keys were in the window, so each run first logs its
    window and saves those keys in the warehouse. The next run, regardless of its own window, also
    recovers every run that was not logged as finished.
    """
    run_log = warehouse["merge_runs"]
    entries = run_log.read().collect() if run_log.exists() else []
    run = 1 + max((entry.run for entry in entries), default=0)
    last_finished = max((entry.run for entry in entries if entry.finished), default=0)
    unfinished_ranges = (
        DayRange(e.first_day, e.last_day) for e in entries if e.run > last_finished
    )
    changed_days = set(days).union(*unfinished_ranges)

    def for_each_table(step: Callable, runs: object) -> list:
        jobs = (partial(step, warehouse, name, changed_days, runs) for name in tables)
        return run_concurrently(warehouse.spark, *jobs)

    run_log.append_row(run=run, first_day=days.start, last_day=days.end, finished=False)
    for_each_table(save_keys, run)
    load_days(export, warehouse, days)
    affected_keys = for_each_table(merge_touched, range(last_finished + 1, run + 1))
    run_log.append_row(run=run, first_day=days.start, last_day=days.end, finished=True)
    return dict(zip(tables, affected_keys))

"""Build the star schema from the stored event fact and expose it as DataFrames and SQL views."""

from __future__ import annotations

from collections.abc import Collection
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame

from footfall.functions.channels import DEFAULT_SITES, SiteLists
from footfall.functions.dates import DayRange
from footfall.operators.dimensions import dim_item
from footfall.operators.flatten import ITEMS_SPEC
from footfall.operators.star import (
    Model,
    get_date_range,
    build_derived_tables,
    build_array_views,
    build_event_arrays_with_ids,
)
from footfall.plans.incremental import DERIVED_TABLE_SPECS, rebuild_parts
from footfall.plans.load import read_numbering_metadata
from footfall.session import run_concurrently
from footfall.sources.folders import materialize
from footfall.sources.warehouse import MODEL_TABLES, Warehouse


class EmptyFactError(RuntimeError):
    """Raised when the event fact has no dated rows to build the model from."""


def get_loaded_range(warehouse: Warehouse) -> DayRange:
    """Return the date range spanned by the event fact."""
    events_table = warehouse["fact_events"]
    date_range = get_date_range(events_table.read()) if events_table.exists() else None
    if date_range is None:
        raise EmptyFactError(
            f"{events_table.path} has no dated events; load some first"
        )
    return date_range


def store_item_fact(export: DataFrame, warehouse: Warehouse) -> None:
    """Backfill the item fact table for the loaded date range. Later loads keep it up to date.

    Until then the item fact is a view, and each build scans the export's history for ``dim_item``.
    """
    items_table = warehouse["fact_event_items"]
    try:
        loaded_df = export.where(get_loaded_range(warehouse).covers_shard())
    except EmptyFactError:
        items_table.create()
        return
    arrays_df = build_event_arrays_with_ids(
        loaded_df, *read_numbering_metadata(warehouse), prepare_ids=True
    )
    items_table.replace(
        materialize(ITEMS_SPEC.select(arrays_df, "shard"), "item-lines")
    )


def _register_views(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Register each table as a temporary view and return the tables."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables


def _read_stored_items(warehouse: Warehouse, history: DayRange) -> DataFrame | None:
    items_table = warehouse["fact_event_items"]
    return (
        items_table.read().where(history.covers_shard()).drop("shard")
        if items_table.exists()
        else None
    )


def bind_history_views(
    export: DataFrame,
    warehouse: Warehouse,
    history: DayRange,
    prepare_ids: bool = False,
) -> dict[str, DataFrame]:
    """Register and return the item and bridge views, restricted to the shards in ``history``.

    The export may have more shards; the views must not expose data not yet in the event fact.
    Set ``prepare_ids`` if queries will use ``event_id``: it scans the event identities up front,
    but avoids shuffling all arrays in each such query.
    """
    views = build_array_views(
        export.where(history.covers_shard()),
        *read_numbering_metadata(warehouse),
        prepare_ids,
    )
    if (items_df := _read_stored_items(warehouse, history)) is not None:
        views["fact_event_items"] = items_df
    return _register_views(views)


def build_model(
    export: DataFrame,
    warehouse: Warehouse,
    sites: SiteLists = DEFAULT_SITES,
    today: date | None = None,
    up_to_date: Collection[str] = (),
    prepare_ids: bool = False,
) -> Model:
    """Rebuild the session fact and all dimensions from the stored events, and refresh the views.

    A full rebuild cannot create duplicate keys and keeps every "latest" attribute current.
    Tables listed in ``up_to_date`` are skipped. Returns all twelve tables after the rebuild and
    registers them as temporary views. For ``prepare_ids``, see :func:`bind_history_views`.
    """
    history = get_loaded_range(warehouse)
    tables = build_derived_tables(
        warehouse["fact_events"].read(),
        export.where(history.covers_shard()),
        sites,
        today or datetime.now(UTC).date(),
    )
    if (items_df := _read_stored_items(warehouse, history)) is not None:
        tables["dim_item"] = dim_item(items_df)
    stale_tables = [name for name in tables if name not in up_to_date]
    views, *_ = run_concurrently(
        warehouse.spark,
        partial(bind_history_views, export, warehouse, history, prepare_ids),
        *(partial(warehouse[name].replace, tables[name]) for name in stale_tables),
        *(
            partial(rebuild_parts, warehouse, name)
            for name in stale_tables
            if name in DERIVED_TABLE_SPECS
        ),
    )
    return _register_views(read_stored_tables(warehouse)) | views


def read_stored_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the nine stored model tables, which are sufficient for every KPI report."""
    return {name: warehouse[name].read() for name in MODEL_TABLES}


def open_model(
    export: DataFrame, warehouse: Warehouse, prepare_ids: bool = False
) -> Model:
    """Return all twelve tables of an existing model and register them as temporary views."""
    views = bind_history_views(
        export, warehouse, get_loaded_range(warehouse), prepare_ids
    )
    return _register_views(read_stored_tables(warehouse)) | views


def query_model(export: DataFrame, warehouse: Warehouse, statement: str) -> DataFrame:
    """Run SQL against the latest state of the twelve tables, including other writers' refreshes."""
    open_model(export, warehouse)
    return warehouse.spark.sql(statement)

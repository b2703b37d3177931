"""The star schema: its tables, fact-to-dimension relationships, and the joins between them.

Facts are never joined to each other, since item rows would fan out event measures. They are related
only through shared dimensions, and filters propagate from dimension to fact, never the reverse.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.channels import SiteLists
from footfall.functions.dates import DayRange
from footfall.functions.selection import Selection
from footfall.operators import dimensions, flatten
from footfall.operators.event_ids import (
    LIST_SORT_KEYS,
    LOAD_COLUMN,
    DuplicateIdentities,
    with_windowed_event_ids,
    nullify_quarantined_ids,
    with_load_scope,
)
from footfall.operators.sessions import fact_sessions
from footfall.operators.skew import SkewedKeys, salted_join
from footfall.sources.schema import PRODUCT_ATTRIBUTES

# A model's tables, keyed by name.
Model = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Relationship:
    """A foreign key from facts to a dimension. An ``optional`` foreign key is nullable."""

    key: str
    fact_key: str
    facts: tuple[str, ...]
    optional: bool = False


_EVENTS_AND_SESSIONS = ("fact_events", "fact_sessions")

# All thirteen many-to-one relationships, keyed by dimension.
RELATIONSHIPS = {
    "dim_device": Relationship("device_key", "device_key", _EVENTS_AND_SESSIONS),
    "dim_geo": Relationship("geo_key", "geo_key", _EVENTS_AND_SESSIONS),
    "dim_traffic_source": Relationship(
        "traffic_source_key", "traffic_source_key", _EVENTS_AND_SESSIONS
    ),
    "dim_app_info": Relationship(
        "app_info_key", "app_info_key", ("fact_events",), optional=True
    ),
    "dim_item": Relationship(
        "item_key", "item_id", ("fact_event_items",), optional=True
    ),
    "dim_user": Relationship(
        "user_key", "user_key", _EVENTS_AND_SESSIONS, optional=True
    ),
    "dim_date": Relationship(
        "date_key", "date_key", (*_EVENTS_AND_SESSIONS, "fact_event_items")
    ),
}

BRIDGES = ("bridge_event_params", "bridge_user_properties")

# The columns that reporting tools need from the two wide fact tables.
REPORTING_COLUMNS = {
    "fact_events": (
        "date_key",
        "event_name",
        "user_key",
        "device_key",
        "geo_key",
        "traffic_source_key",
        "purchase_revenue_in_usd",
        "transaction_id",
        "engagement_time_msec",
        "session_number",
    ),
    "fact_event_items": (
        "item_id",
        "date_key",
        "quantity",
        "price_in_usd",
        "price",
        "item_revenue_in_usd",
        "item_revenue",
    ),
}


def get_date_range(df: DataFrame) -> DayRange | None:
    """Return the range from the minimum to the maximum ``date_key``, or None if no row has one."""
    min_date, max_date = df.agg(F.min("date_key"), F.max("date_key")).first()
    return None if min_date is None else DayRange(min_date, max_date)


def build_event_arrays_with_ids(
    export: DataFrame,
    by_window: Column | bool = False,
    skewed_keys: SkewedKeys | None = None,
    prepare_ids: bool = False,
) -> DataFrame:
    """Return each event's array columns with the same ID that it has in the event fact.

    By default this is lazy, and any query that uses the IDs shuffles all arrays. With
    ``prepare_ids``, event identities are counted eagerly so that only duplicates are shuffled.
    """
    arrays_df = with_load_scope(flatten.select_event_arrays(export), by_window)
    if prepare_ids:
        return nullify_quarantined_ids(
            DuplicateIdentities.count(arrays_df, [LOAD_COLUMN]).number(
                arrays_df, LIST_SORT_KEYS
            )
        )
    return nullify_quarantined_ids(
        with_windowed_event_ids(arrays_df, LIST_SORT_KEYS, [LOAD_COLUMN], skewed_keys)
    )


def build_array_views(
    export: DataFrame,
    by_window: Column | bool = False,
    skewed_keys: SkewedKeys | None = None,
    prepare_ids: bool = False,
) -> dict[str, DataFrame]:
    """Build the item fact and both bridge tables lazily, as they are large and rarely queried."""
    arrays_df = build_event_arrays_with_ids(export, by_window, skewed_keys, prepare_ids)
    return {
        "fact_event_items": flatten.ITEMS_SPEC.select(arrays_df),
        "bridge_event_params": flatten.PARAMS_SPEC.select(arrays_df),
        "bridge_user_properties": flatten.flatten_user_properties(export),
    }


def build_dim_item_from_export(export: DataFrame) -> DataFrame:
    """Build ``dim_item`` directly from the item arrays, which avoids assigning event IDs."""
    items_df = export.select(
        "event_timestamp", flatten.explode_items("item_id", *PRODUCT_ATTRIBUTES)
    )
    return dimensions.dim_item(items_df)


def build_derived_tables(
    events_df: DataFrame, export: DataFrame, sites: SiteLists, today: date
) -> dict[str, DataFrame]:
    """Build the session fact and the seven dimensions from the events and their source export."""
    return {
        "fact_sessions": fact_sessions(events_df),
        "dim_user": dimensions.dim_user(events_df),
        "dim_item": build_dim_item_from_export(export),
        "dim_device": dimensions.dim_device(events_df),
        "dim_geo": dimensions.dim_geo(events_df),
        "dim_traffic_source": dimensions.dim_traffic_source(events_df, sites),
        "dim_app_info": dimensions.dim_app_info(events_df),
        "dim_date": dimensions.dim_date(events_df.sparkSession, today),
    }


def star_join(model: Model, fact: str, attributes: Iterable[str]) -> DataFrame:
    """Add dimension attributes to a fact table without dropping or duplicating rows.

    Only dimensions with a requested attribute are joined, and their columns replace any of the same
    name on the fact. Spark broadcasts the dimensions that are small enough. The user dimension
    grows with traffic, so its join is salted for users with a skewed share of the events.
    """
    df, requested = model[fact], set(attributes)
    for name, rel in RELATIONSHIPS.items():
        if fact not in rel.facts or name not in model:
            continue
        dim_columns = [
            column for column in model[name].columns if column in requested - {rel.key}
        ]
        if not dim_columns:
            continue
        dim_df = model[name].select(F.col(rel.key).alias(rel.fact_key), *dim_columns)
        if name == "dim_user":
            skewed_keys = SkewedKeys.find(model["fact_events"], [rel.fact_key])
            salt_columns = ["session_id" if fact == "fact_sessions" else "date_key"]
            df = salted_join(
                df.drop(*dim_columns),
                dim_df,
                [rel.fact_key],
                salt_columns,
                crowded=skewed_keys,
            )
        else:
            df = df.drop(*dim_columns).join(dim_df, rel.fact_key, "left")
    if missing := requested.difference(df.columns):
        raise ValueError(
            f"neither {fact} nor its dimensions have {', '.join(sorted(missing))}"
        )
    return df


def filter_model(model: Model, selection: Selection) -> dict[str, DataFrame]:
    """Propagate a selection's dimension filters to every related fact table."""
    filtered = dict(model)
    for name, rel in RELATIONSHIPS.items():
        facts = [fact for fact in rel.facts if fact in model]
        if name == "dim_date" and selection.days:
            filtered |= {
                fact: filtered[fact].where(selection.days.covers()) for fact in facts
            }
        for attribute, condition in selection.conditions().items():
            if name in model and attribute in model[name].columns:
                keys_df = model[name].where(condition).select(rel.key)
                filtered |= {
                    fact: filtered[fact].join(keys_df, rel.key, "semi")
                    for fact in facts
                }
    return filtered


def build_reporting_model(model: Model) -> dict[str, DataFrame]:
    """Drop the bridge tables and project the wide facts to the columns used for reporting."""
    return {
        name: df.select(*REPORTING_COLUMNS.get(name, ["*"]))
        for name, df in model.items()
        if name not in BRIDGES
    }

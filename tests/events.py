"""Builders for small test exports. All users, accounts, sites and orders are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime, time

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.functions.dates import SECOND, DayRange, shard_name
from footfall.operators.flatten import flatten_events_without_ids
from footfall.sources.schema import EXPORT_SCHEMA

VALUE_FIELD_BY_TYPE = {str: "string_value", int: "int_value", float: "double_value"}


def jan(day: int) -> date:
    return date(2021, 1, day)


def days(first_day: int, last_day: int) -> DayRange:
    return DayRange(jan(first_day), jan(last_day))


def timestamp_micros(day: date, offset_seconds: float = 0) -> int:
    """Return epoch microseconds for ``offset_seconds`` after 10:00 UTC on ``day``."""
    return int(datetime.combine(day, time(10), UTC).timestamp()) * SECOND + round(
        offset_seconds * SECOND
    )


def make_param(key: str | None, value: str | int | float) -> dict:
    return {"key": key, "value": {VALUE_FIELD_BY_TYPE[type(value)]: value}}


def item(item_id: str | None, quantity: int = 1, price: float = 10.0, **fields) -> dict:
    sales_fields = {
        "quantity": quantity,
        "price_in_usd": price,
        "item_revenue_in_usd": quantity * price,
    }
    return {"item_id": item_id, "item_name": item_id, **sales_fields, **fields}


def event(
    name: str | None = "page_view",
    user: str | None = "U1",
    day: int = 5,
    at: float | None = 0,
    session: int | None = 1,
    source: str | None = None,
    revenue: float | None = None,
    order: str | None = None,
    params: Iterable[dict] = (),
    **fields,
) -> dict:
    """Build an export row for a day in January 2021, ``at`` seconds after 10:00 UTC."""
    session_params = [] if session is None else [make_param("ga_session_id", session)]
    return {
        "shard": shard_name(jan(day)),
        "event_date": shard_name(jan(day)),
        "event_timestamp": None if at is None else timestamp_micros(jan(day), at),
        "event_name": name,
        "event_params": [*session_params, *params],
        "event_bundle_sequence_id": 1,
        "user_pseudo_id": user,
        "traffic_source": {"source": source},
        "ecommerce": {"purchase_revenue_in_usd": revenue, "transaction_id": order},
        **fields,
    }


def arrow(rows: Iterable[dict], schema: StructType = EXPORT_SCHEMA) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_export_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(arrow(rows), EXPORT_SCHEMA)


def create_events_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return flatten_events_without_ids(create_export_df(spark, rows))


def make_purchase_session() -> list[dict]:
    """Build an engaged mobile session from organic search that buys a shirt and two mugs for $50."""
    tee = item("tee", 1, 20.0)
    mugs = item("mug", 2, 15.0)
    common_fields = {
        "session": 1609840800,
        "params": [
            make_param("session_engaged", "1"),
            make_param("page_location", "/store"),
        ],
        "device": {"category": "mobile"},
        "traffic_source": {"source": "google", "medium": "organic"},
    }
    return [
        event("session_start", at=0, **common_fields),
        event("page_view", at=1, **common_fields),
        event("view_item", at=80, items=[tee], **common_fields),
        event("add_to_cart", at=125, items=[tee], **common_fields),
        event("add_to_cart", at=210, items=[mugs], **common_fields),
        event(
            "purchase",
            at=310,
            items=[tee, mugs],
            revenue=50.0,
            order="T-1001",
            **common_fields,
        ),
    ]

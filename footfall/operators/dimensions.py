"""Build the seven dimension tables. Each has exactly one row per key to prevent join fan-out."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.channels import DEFAULT_SITES, SiteLists, with_channel
from footfall.functions.dates import DayRange, day_literal
from footfall.functions.events import latest
from footfall.functions.keys import KEY_ATTRIBUTES, hash_key_sql
from footfall.functions.params import VALUE_FIELDS
from footfall.sources.model_schema import (
    APP_ATTRIBUTES,
    CHANNEL_COLUMN,
    DEVICE_ATTRIBUTES,
    GEO_ATTRIBUTES,
    TRAFFIC_ATTRIBUTES,
)
from footfall.sources.schema import PRODUCT_ATTRIBUTES

CALENDAR_START = date(2020, 1, 1)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order_by: str = "event_timestamp",
) -> DataFrame:
    """Return ``columns`` from the latest row for each key, including null values."""
    latest_rows = df.groupBy(*keys).agg(latest(*columns, by=order_by).alias("latest"))
    return latest_rows.selectExpr(*keys, *(f"latest.{column}" for column in columns))


def _aggregate_last_seen(df: DataFrame, attributes: Iterable[str]) -> DataFrame:
    """Return each distinct combination of attributes with its latest event timestamp.

    This hash aggregate reduces the events to the size of a dimension, so key hashing and
    full-row comparisons run once per combination rather than once per event.
    """
    return df.groupBy(*attributes).agg(
        F.max("event_timestamp").alias("event_timestamp")
    )


def _build_hashed_dimension(
    events: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    hash_key = F.expr(hash_key_sql(KEY_ATTRIBUTES[key]))
    return latest_per_key(
        _aggregate_last_seen(events, attributes).withColumn(key, hash_key),
        [key],
        attributes,
    )


def dim_device(events: DataFrame) -> DataFrame:
    """Return the latest attributes per device category, brand, operating system and browser."""
    return _build_hashed_dimension(events, "device_key", list(DEVICE_ATTRIBUTES))


def dim_geo(events: DataFrame) -> DataFrame:
    """Return the latest attributes per continent, country, region and city."""
    return _build_hashed_dimension(events, "geo_key", list(GEO_ATTRIBUTES))


def dim_traffic_source(
    events: DataFrame, sites: SiteLists = DEFAULT_SITES
) -> DataFrame:
    """Return one row per first-touch medium, campaign and source, with its channel."""
    sources = _build_hashed_dimension(
        events, "traffic_source_key", list(TRAFFIC_ATTRIBUTES)
    )
    return with_channel(sources, sites, CHANNEL_COLUMN)


def dim_app_info(events: DataFrame) -> DataFrame:
    """Return the latest attributes per app and version. Empty for a web-only property."""
    app_events = events.where(F.col("app_id").isNotNull())
    return _build_hashed_dimension(app_events, "app_info_key", list(APP_ATTRIBUTES))


def dim_item(line_items: DataFrame) -> DataFrame:
    """Build the product catalogue: the latest name, brand, variant and categories per item ID."""
    keyed_items = line_items.where(F.col("item_id").isNotNull()).withColumnRenamed(
        "item_id", "item_key"
    )
    last_seen = _aggregate_last_seen(keyed_items, ["item_key", *PRODUCT_ATTRIBUTES])
    return latest_per_key(last_seen, ["item_key"], PRODUCT_ATTRIBUTES)


def _to_user_partials(events: DataFrame) -> DataFrame:
    """Convert each event into a mergeable partial aggregate for its user."""
    account = F.when(
        F.col("user_id").isNotNull(), F.struct("event_timestamp", "user_id")
    )
    return events.where(F.col("user_key").isNotNull()).select(
        "user_key",
        account.alias("account"),
        F.col("user_first_touch_timestamp").alias("first_touch"),
        F.col("date_key").alias("first_seen_date"),
        F.col("date_key").alias("last_seen_date"),
        F.struct("event_timestamp", "user_ltv_revenue", "user_ltv_currency").alias(
            "value"
        ),
    )


def _merge_user_partials(parts: DataFrame, *group_by: Column) -> DataFrame:
    min_aggs = (F.min(name).alias(name) for name in ("first_touch", "first_seen_date"))
    max_aggs = (
        F.max(name).alias(name) for name in ("account", "last_seen_date", "value")
    )
    return parts.groupBy("user_key", *group_by).agg(*min_aggs, *max_aggs)


def daily_user_parts(events: DataFrame) -> DataFrame:
    """Return one partial aggregate per user and active ``day``."""
    return _merge_user_partials(
        _to_user_partials(events), F.col("last_seen_date").alias("day")
    )


def users_from_parts(parts: DataFrame) -> DataFrame:
    """Build user dimension rows from each user's complete set of partial aggregates."""
    return _merge_user_partials(parts).select(
        "user_key",
        "account.user_id",
        F.timestamp_micros("first_touch").alias("first_touch_timestamp"),
        "first_seen_date",
        "last_seen_date",
        "value.user_ltv_revenue",
        "value.user_ltv_currency",
    )


def dim_user(events: DataFrame) -> DataFrame:
    """Build the user dimension, with one row per browser or app install.

    ``user_id`` is the latest non-null value, since signing out does not unlink the account.
    Lifetime value comes from the latest event, even if it is null.
    """
    return users_from_parts(_to_user_partials(events))


def build_date_spine(spark: SparkSession, days: DayRange) -> DataFrame:
    """Return one ``date_key`` per day in the range."""
    day = F.date_add(day_literal(days.start), F.col("id").cast("int"))
    return spark.range(len(days), numPartitions=1).select(day.alias("date_key"))


def dim_date(
    spark: SparkSession, today: date, start: date = CALENDAR_START
) -> DataFrame:
    """Build the date dimension through the end of next year so that it covers incoming data."""
    return build_date_spine(
        spark, DayRange(start, date(today.year + 1, 12, 31))
    ).select(
        "date_key",
        F.year("date_key").cast("long").alias("year"),
        F.quarter("date_key").cast("long").alias("quarter"),
        F.month("date_key").cast("long").alias("month"),
        F.date_format("date_key", "MMMM").alias("month_name"),
        F.dayofmonth("date_key").cast("long").alias("day"),
        F.date_format("date_key", "EEEE").alias("day_name"),
        (F.weekday("date_key") >= 5).alias("is_weekend"),
    )


def get_latest_user_properties(properties: DataFrame) -> DataFrame:
    """Reduce the property bridge table to the latest value per user and property.

    Values are ordered by when they were set, not by the event timestamp.
    """
    keys = ["user_key", "property_key"]
    current_columns = (
        f"current.{name}" for name in (*VALUE_FIELDS, "set_timestamp_micros")
    )
    return (
        properties.dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            latest(*VALUE_FIELDS, by="set_timestamp_micros").alias("current"),
            F.min("set_timestamp_micros").alias("first_set_micros"),
        )
        .select(*keys, *current_columns, "first_set_micros")
    )

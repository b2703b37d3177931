"""Compute model tables and intermediate results from a data directory without storing them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions import channels
from footfall.functions.keys import KEY_ATTRIBUTES
from footfall.functions.params import STANDARD_PARAMS, Param
from footfall.operators import dimensions, flatten, periods, sessions, star
from footfall.operators.event_ids import IDENTITY_COLUMNS, with_event_ids
from footfall.operators.flatten import read_events
from footfall.sources import inputs
from footfall.sources.model_schema import CHANNEL_COLUMN

# Custom parameters promoted to columns in addition to the standard ones.
CUSTOM_PARAMS = {
    "search_term": Param("search_term", "string_value"),
    "percent_scrolled": Param("percent_scrolled", "int_value"),
    "load_seconds": Param("load_seconds", "float_value"),
    "value": Param("value", "double_value"),
}


def event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's identity columns, ordinal and id.

    Tied rows are identical in this projection, so no tiebreaker is needed.
    """
    return with_event_ids(
        inputs.export(spark, data_dir).select(*IDENTITY_COLUMNS), order=()
    )


def dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per combination of the four dimension keys."""
    return (
        read_events(spark, data_dir)
        .groupBy(*KEY_ATTRIBUTES)
        .agg(F.count("*").alias("events"))
    )


def promote_event_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its standard and custom parameters as typed columns."""
    params = STANDARD_PARAMS | CUSTOM_PARAMS
    promoted = flatten.promote_params(inputs.export(spark, data_dir), params)
    return promoted.select("user_pseudo_id", "event_name", "event_timestamp", *params)


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event fact table with all 66 columns."""
    return flatten.flatten_events(inputs.export(spark, data_dir))


def flatten_event_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the item fact table: one row per line item of an event."""
    return flatten.flatten_event_items(inputs.export(spark, data_dir))


def flatten_event_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the parameter bridge table: one row per event parameter."""
    return flatten.flatten_event_params(inputs.export(spark, data_dir))


def flatten_user_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the property bridge table: one row per event and user property."""
    return flatten.flatten_user_properties(inputs.export(spark, data_dir))


def _count_normalized_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per normalized ``traffic`` value, pre-aggregating to normalize fewer rows."""
    raw_counts = read_events(spark, data_dir).groupBy(*channels.TRAFFIC_COLUMNS).count()
    grouped = raw_counts.groupBy(channels.normalize_traffic().alias("traffic"))
    normalized_counts = grouped.agg(F.sum("count").alias("events"))
    return channels.with_candidate_sites(
        normalized_counts, "traffic", inputs.sites(spark, data_dir)
    )


def traffic_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each traffic source as paid, search, social, video or shopping."""
    flags = channels.traffic_flags("traffic")
    flagged = _count_normalized_traffic(spark, data_dir).withColumns(flags)
    return flagged.select("traffic.*", *flags, "events").drop("sites")


def channel_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each traffic source into a marketing channel."""
    channel = channels.classify_channel("traffic").alias("channel")
    return (
        _count_normalized_traffic(spark, data_dir)
        .select("traffic.*", channel)
        .drop("sites")
    )


def dim_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the device dimension."""
    return dimensions.dim_device(read_events(spark, data_dir))


def dim_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geography dimension."""
    return dimensions.dim_geo(read_events(spark, data_dir))


def dim_traffic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the first-touch traffic dimension, with channels from the directory's site lists."""
    sites = inputs.sites(spark, data_dir)
    return dimensions.dim_traffic_source(read_events(spark, data_dir), sites)


def dim_app_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the app dimension."""
    return dimensions.dim_app_info(read_events(spark, data_dir))


def dim_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the item dimension."""
    return star.build_dim_item_from_export(inputs.export(spark, data_dir))


def dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension."""
    return dimensions.dim_user(read_events(spark, data_dir))


def fact_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the session fact table from exported session ids."""
    return sessions.fact_sessions(read_events(spark, data_dir))


def inactivity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize with a 30-minute inactivity timeout to handle missing or stuck session ids."""
    return sessions.sessionize_by_inactivity(read_events(spark, data_dir))


def dim_date(
    spark: SparkSession, data_dir: str, today: date = inputs.TODAY
) -> DataFrame:
    """Build the date dimension, flagging dates on which a session started as active."""
    dates = dimensions.dim_date(spark, today)
    return periods.mark_active_dates(dates, fact_sessions(spark, data_dir))


def latest_user_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each property for each user."""
    return dimensions.get_latest_user_properties(
        flatten_user_properties(spark, data_dir)
    )


def star_join_sessions(
    spark: SparkSession, data_dir: str, today: date = inputs.TODAY
) -> DataFrame:
    """Enrich each session with attributes from its five dimensions."""
    export = inputs.export(spark, data_dir)
    events = flatten.flatten_events_without_ids(export)
    model = star.build_derived_tables(
        events, export, inputs.sites(spark, data_dir), today
    )
    attributes = [
        "device_category",
        "browser_version",
        "country",
        "metro",
        "traffic_source",
        CHANNEL_COLUMN,
        "first_seen_date",
        "user_ltv_revenue",
        "is_weekend",
    ]
    enriched = star.star_join(
        model | {"fact_events": events}, "fact_sessions", attributes
    )
    return enriched.select(
        *sessions.SESSION_KEY, "date_key", "session_revenue_usd", *attributes
    )

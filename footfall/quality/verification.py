"""Summary metrics for manually sanity-checking the model after a backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.rows import union_by_name, aggregate_to_rows
from footfall.operators.star import Model
from footfall.quality import keys
from footfall.quality.rules import KEYED_DIMENSIONS

# Dimensions for which every event must have a non-null, matching foreign key.
EVENT_DIMENSIONS = ("dim_device", "dim_geo", "dim_traffic_source")

# Maximum number of duplicate IDs to list.
MAX_LISTED_IDS = 10


def profile_tables(model: Model) -> DataFrame:
    """Count the rows and distinct keys of each table, using its first column as the key.

    Only the app dimension may be empty, as it is for a web-only property.
    """
    return union_by_name(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(df.columns[0]).alias("distinct_keys"),
        )
        for name, df in model.items()
    )


def top_duplicate_ids(id_counts_df: DataFrame, n: int = MAX_LISTED_IDS) -> DataFrame:
    """Return the ``n`` most duplicated IDs, given a ``row_count`` per ``event_id``."""
    return (
        id_counts_df.where(F.col("row_count") > 1)
        .orderBy(F.desc("row_count"), "event_id")
        .limit(n)
    )


def count_orphans(model: Model) -> DataFrame:
    """Count unmatched events for each of the device, geo and traffic source dimensions."""
    orphan_counts = (
        {
            "dimension": keys.dimension_label(name),
            "events": keys.orphans("fact_events", name),
        }
        for name in EVENT_DIMENSIONS
    )
    return aggregate_to_rows(
        keys.count_rows_by_key(model, EVENT_DIMENSIONS, ["fact_events"]), orphan_counts
    )


def count_events_by_platform(events_df: DataFrame) -> DataFrame:
    """Count all events and those with app info per platform, to explain an empty app dimension."""
    return events_df.groupBy("platform").agg(
        F.count("*").alias("events"),
        F.count("app_info_key").alias("events_with_app_info"),
    )


def verify_model(model: Model) -> DataFrame:
    """Report row counts, duplicate IDs, dimension keys, orphans and platforms in long format."""
    events_df = model["fact_events"]
    id_counts_df = events_df.groupBy("event_id").agg(F.count("*").alias("row_count"))
    sections = {
        "dimension_keys": profile_tables(
            {name: model[name] for name in KEYED_DIMENSIONS}
        ),
        "row_count": profile_tables(model).drop("distinct_keys"),
        "duplicate_id": top_duplicate_ids(id_counts_df),
        "orphans": count_orphans(model),
        "platform": count_events_by_platform(events_df),
    }
    output_cols = ("subject", "row_count", "other_count")
    return union_by_name(
        df.toDF(*output_cols[: len(df.columns)]).select(
            F.lit(section).alias("section"), "*"
        )
        for section, df in sections.items()
    )

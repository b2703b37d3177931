"""Audits that identify the days, IDs, sessions and orders that caused a quality rule to fail."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.dates import explode_days, parse_day
from footfall.functions.events import has_order_id, has_event_name
from footfall.functions.numbers import to_money, money_sum, null_as_zero
from footfall.functions.rows import union_by_name
from footfall.operators.sessions import SESSION_KEY
from footfall.quality.verification import MAX_LISTED_IDS, top_duplicate_ids
from footfall.sources.folders import materialize

# Currency conversion can make an order total and its line items differ by less than a cent.
ORDER_TOLERANCE_USD = 0.01


def reconcile_daily_counts(events: DataFrame, export: DataFrame) -> DataFrame:
    """Compare stored and source row counts for each day in the stored range, flagging mismatches."""
    stored_counts = events.groupBy("date_key").agg(F.count("*").alias("stored_rows"))
    shard_counts = export.groupBy("shard").agg(F.count("*").alias("source_rows"))
    source_counts = shard_counts.select(
        parse_day("shard").alias("date_key"), "source_rows"
    )
    date_bounds = events.agg(
        F.min("date_key").alias("first"), F.max("date_key").alias("last")
    )
    difference = F.col("stored_rows") - F.col("source_rows")
    status = (
        F.when(F.col("stored_rows") == 0, "missing")
        .when(difference < 0, "short")
        .when(difference > 0, "surplus")
        .otherwise("ok")
    )
    return (
        date_bounds.select(
            explode_days(F.col("first"), F.col("last")).alias("date_key")
        )
        .join(source_counts, "date_key", "left")
        .join(stored_counts, "date_key", "left")
        .fillna(0)
        .withColumns({"difference": difference, "status": status})
    )


def find_duplicate_event_ids(
    events: DataFrame, limit: int = MAX_LISTED_IDS
) -> DataFrame:
    """Return the most duplicated IDs. One distinct row means a double load; more mean a collision."""
    duplicates = materialize(
        events.groupBy(*events.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy("event_id")
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .where(F.col("row_count") > 1),
        "repeated-ids",
    )
    position = F.row_number().over(Window.orderBy(F.desc("row_count"), "event_id"))
    return top_duplicate_ids(duplicates, limit).select(
        position.cast("long").alias("position"),
        "*",
        duplicates.agg(F.count("*")).scalar().alias("duplicated_ids"),
    )


def session_reconciliation(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the sessions whose stored rows do not match their events, with the mismatch type."""
    session_events = events.where(F.col("session_id").isNotNull())
    tagged_dfs = [
        session_events.select(*SESSION_KEY, F.lit(True).alias("is_event")),
        sessions.select(*SESSION_KEY, F.lit(False).alias("is_event"), "event_count"),
    ]
    problem = (
        F.when(F.col("session_rows") == 0, "missing")
        .when(F.col("events") == 0, "no_events")
        .when(F.col("session_rows") > 1, "split")
        .when(F.col("stored_events") != F.col("events"), "miscounted")
    )
    return (
        union_by_name(tagged_dfs)
        .groupBy(*SESSION_KEY)
        .agg(
            F.count_if("is_event").alias("events"),
            F.count_if(~F.col("is_event")).alias("session_rows"),
            null_as_zero(F.sum("event_count")).alias("stored_events"),
        )
        .withColumn("problem", problem)
        .dropna(subset=["problem"])
    )


def find_duplicate_transactions(events: DataFrame) -> DataFrame:
    """Return orders with multiple purchase events, counting revenue after the first as excess."""
    revenue = to_money(null_as_zero("purchase_revenue_in_usd"))
    event_ts = F.col("event_timestamp")
    first_purchase = F.min(
        F.struct(event_ts.isNull(), event_ts, -revenue, revenue.alias("revenue"))
    )
    return (
        events.where(has_event_name("purchase") & has_order_id())
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("purchases"),
            F.count_distinct("user_key").alias("users"),
            F.min(event_ts).alias("first_ts"),
            F.max(event_ts).alias("last_ts"),
            F.sum(revenue).cast("double").alias("revenue_usd"),
            (F.sum(revenue) - first_purchase["revenue"])
            .cast("double")
            .alias("excess_revenue_usd"),
        )
        .where(F.col("purchases") > 1)
    )


def order_item_reconciliation(
    events: DataFrame, tolerance: float = ORDER_TOLERANCE_USD
) -> DataFrame:
    """Return purchases whose total differs from the sum of their line items. Needs no shuffle."""
    line_revenues = F.col("lines")
    line_sum = F.aggregate(
        line_revenues,
        to_money(F.lit(0)),
        lambda acc, x: acc + to_money(null_as_zero(x)),
    )
    difference = F.col("ordered") - F.col("listed")
    return (
        events.where(has_event_name("purchase"))
        .withColumn("lines", F.col("items.item_revenue_in_usd"))
        .withColumn("ordered", to_money(null_as_zero("purchase_revenue_in_usd")))
        .withColumn("listed", null_as_zero(line_sum))
        .where(F.abs(difference) >= to_money(F.lit(tolerance)))
        .select(
            "user_key",
            "event_timestamp",
            "transaction_id",
            null_as_zero(F.array_size(line_revenues)).cast("long").alias("item_lines"),
            F.col("ordered").cast("double").alias("order_revenue_usd"),
            F.col("listed").cast("double").alias("item_revenue_usd"),
            difference.cast("double").alias("difference_usd"),
        )
    )


def compute_consent_coverage(events: DataFrame) -> DataFrame:
    """Summarize the events and revenue with no user or session, by platform and consent state.

    Events collected without consent have no IDs. They count as a single user and zero sessions,
    which inflates the conversion rate.
    """
    is_unattributed = F.col("user_key").isNull() | F.col("session_id").isNull()
    revenue = F.col("purchase_revenue_in_usd")
    return events.groupBy("platform", "analytics_storage").agg(
        F.count("*").alias("events"),
        F.count_if(F.col("user_key").isNull()).alias("events_without_user"),
        F.count_if(F.col("session_id").isNull()).alias("events_without_session"),
        null_as_zero(money_sum(revenue)).alias("revenue_usd"),
        null_as_zero(money_sum(F.when(is_unattributed, revenue))).alias(
            "unplaced_revenue_usd"
        ),
    )

"""Content analyses: landing pages, page engagement, page flow and custom parameter breakdowns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import has_event_name
from footfall.functions.numbers import to_money, money_sum, null_as_zero, ratio
from footfall.functions.rows import union_by_name
from footfall.operators.sessions import SESSION_KEY
from footfall.operators.skew import with_running_totals, salted_join
from footfall.sources.folders import materialize


def landing_pages(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions, engagement, bounce rate and duration by landing page URL."""
    engagement_rate = F.count_if("is_engaged") / F.count("*")
    return sessions.groupBy("entrance_page").agg(
        F.count("*").alias("sessions"),
        F.count_if("is_engaged").alias("engaged_sessions"),
        engagement_rate.alias("engagement_rate"),
        (1 - engagement_rate).alias("bounce_rate"),
        F.avg("session_duration_seconds").alias("mean_duration_seconds"),
        F.count_if("has_purchase").alias("buying_sessions"),
    )


def strip_query_string(url_col: str) -> Column:
    """Remove the query string and fragment from a URL."""
    return F.substring_index(F.substring_index(url_col, "?", 1), "#", 1)


def page_engagement(events: DataFrame) -> DataFrame:
    """Aggregate views, entrances, users and engagement time by page, with its latest title."""
    timestamped_title = F.when(
        F.col("page_title").isNotNull(), F.struct("event_timestamp", "page_title")
    )
    user_page_stats = (
        events.where(F.col("page_location").isNotNull())
        .groupBy(strip_query_string("page_location").alias("page"), "user_key")
        .agg(
            F.max(timestamped_title).alias("titled"),
            F.count_if(has_event_name("page_view")).alias("views"),
            F.count_if(F.col("is_entrance") == 1).alias("entrances"),
            F.sum("engagement_time_msec").alias("engagement_msec"),
        )
    )
    engagement_msec = null_as_zero(F.sum("engagement_msec"))
    return user_page_stats.groupBy("page").agg(
        F.max("titled")["page_title"].alias("page_title"),
        F.sum("views").alias("views"),
        F.sum("entrances").alias("entrances"),
        F.count("*").alias("users"),
        engagement_msec.alias("engagement_msec"),
        (engagement_msec / 1000 / F.count("*")).alias("engagement_seconds_per_user"),
    )


def page_flow(events: DataFrame) -> DataFrame:
    """Count page-to-page transitions within sessions. A null page marks an entrance or an exit."""
    order_cols = ["event_timestamp", "to_page"]
    views = (
        events.where(has_event_name("page_view"))
        .select(
            *SESSION_KEY,
            "event_timestamp",
            strip_query_string("page_location").alias("to_page"),
        )
        .dropna()
        .distinct()
    )
    views = materialize(views, "page-views")
    views_with_previous = with_running_totals(
        views, SESSION_KEY, order_cols, {}, previous={"from_page": F.col("to_page")}
    )
    exits = views.groupBy(*SESSION_KEY).agg(
        F.max(F.struct(*order_cols))["to_page"].alias("from_page")
    )
    transitions = (
        union_by_name([views_with_previous, exits])
        .groupBy("from_page", "to_page", *SESSION_KEY)
        .count()
        .groupBy("from_page", "to_page")
        .agg(F.sum("count").alias("moves"), F.count("*").alias("sessions"))
    )
    transitions = materialize(transitions, "page-flow")
    outgoing_totals = transitions.groupBy("from_page").agg(
        F.sum("moves").alias("leaving")
    )
    return salted_join(transitions, outgoing_totals, ["from_page"], ["to_page"]).select(
        *transitions.columns, ratio("moves", "leaving").alias("share")
    )


def events_by_param(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate events, users and revenue by event name and the string value of each given key.

    Parameters are deduplicated within each event, which avoids double counting without needing
    event ids or a join to the bridge table.
    """

    def stringify_param(param: Column) -> Column:
        value = F.coalesce(
            param.value.string_value, param.value.int_value.cast("string")
        )
        return F.struct(param.key.alias("param_key"), value.alias("param_value"))

    selected_params = F.filter("event_params", lambda param: param.key.isin(*keys))
    group_cols = ["param_key", "param_value", "event_name"]
    return (
        events.select(
            "*",
            F.inline(F.array_distinct(F.transform(selected_params, stringify_param))),
        )
        .groupBy(*group_cols, "user_key")
        .agg(
            F.count("*").alias("events"),
            F.sum(to_money("purchase_revenue_in_usd")).alias("revenue"),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("events").alias("events"),
            F.count("*").alias("users"),
            money_sum("revenue").alias("revenue_usd"),
        )
    )

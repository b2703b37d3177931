"""Attribution of purchases to the sources and mediums of the sessions that preceded them.

Attribution uses the ``source`` and ``medium`` parameters of a session's landing event rather than
the ``traffic_source`` struct, which only records how the user was first acquired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.channels import DIRECT_SOURCE
from footfall.functions.dates import DAY
from footfall.functions.events import blank_as_null, has_event_name
from footfall.functions.numbers import money_sum, null_as_zero
from footfall.functions.params import Param
from footfall.functions.rows import explode_rows
from footfall.operators.skew import with_running_totals
from footfall.sources.folders import materialize

LOOKBACK = 30 * DAY

# Marker types on a user's timeline. The values set the sort order for equal timestamps.
WINDOW_OPENS, TOUCH, PURCHASE = 0, 1, 2

MODELS = ("first_touch", "last_touch", "linear")
CREDITS = ("purchases", "revenue_usd")


def get_touch_param(param: str) -> Column:
    """Return the session-level source or medium, or null if the event has no user or timestamp."""
    is_valid = F.col("user_key").isNotNull() & F.col("event_timestamp").isNotNull()
    return F.when(is_valid, blank_as_null(Param(param, "string_value").value()))


def _number_touches(events: DataFrame, lookback: int) -> DataFrame:
    """Number each user's touches and find the range of touches in each purchase's lookback window.

    Touch rows have a ``source`` and their number in ``last``; touches outside every window are
    dropped. Purchases are aggregated by user and timestamp and cover the range ``(before, last]``.
    """
    event_ts = F.col("event_timestamp")
    is_purchase = has_event_name("purchase")
    source = F.col("touched")
    kind = F.col("kind")
    markers = explode_rows(
        [
            {
                "kind": WINDOW_OPENS,
                "at": event_ts - lookback,
                "source": None,
                "applies": is_purchase,
            },
            {
                "kind": TOUCH,
                "at": event_ts,
                "source": source,
                "applies": source.isNotNull(),
            },
            {"kind": PURCHASE, "at": event_ts, "source": None, "applies": is_purchase},
        ]
    )
    timeline = (
        events.withColumn("touched", get_touch_param("source"))
        .select("user_key", event_ts, "purchase_revenue_in_usd", markers)
        .where("applies")
        .groupBy("user_key", event_ts, "at", kind, "source")
        .agg(
            F.count("*").alias("purchases"),
            null_as_zero(money_sum("purchase_revenue_in_usd")).alias("revenue_usd"),
        )
    )
    timeline_with_totals = with_running_totals(
        materialize(timeline, "touch-timeline"),
        keys=["user_key"],
        order=["at", "kind", "source"],
        totals={
            "touches": (kind == TOUCH).cast("int"),
            "open_windows": F.when(kind == WINDOW_OPENS, 1).when(kind == PURCHASE, -1),
        },
    )
    return (
        timeline_with_totals.where((kind != TOUCH) | (F.col("open_windows") > 0))
        .groupBy("user_key", event_ts, "source")
        .agg(
            F.min("touches").alias("before"),
            F.max("touches").alias("last"),
            *(F.max(metric).alias(metric) for metric in CREDITS),
        )
    )


def _credit_by_touch(numbered_timeline: DataFrame) -> DataFrame:
    """Return the source and all ``<model>_<metric>`` credit columns per user and touch number.

    Linear credit uses a difference array: the share is added at the first touch of a range and
    subtracted after the last, so a running total applies it to the whole range. Decimal arithmetic
    makes the two cancel exactly. Purchases without touches go to touch 0, meaning direct traffic.
    """
    is_touch = F.col("source").isNotNull()
    touch_count = F.col("last") - F.col("before")
    is_direct = ~is_touch & (touch_count == 0)
    first_touch = F.when(is_direct, 0).otherwise(F.col("before") + 1)
    last_touch = F.when(is_direct, 0).otherwise(F.col("last"))
    share = 1 / F.greatest(touch_count, F.lit(1))
    source = F.when(is_direct, DIRECT_SOURCE).otherwise(F.col("source"))
    credit_entries = explode_rows(
        [
            {"number": last_touch, "name": source, "model": None, "weight": 0.0},
            {
                "number": first_touch,
                "name": None,
                "model": "first_touch",
                "weight": 1.0,
            },
            {"number": last_touch, "name": None, "model": "last_touch", "weight": 1.0},
            {"number": first_touch, "name": None, "model": "linear", "weight": share},
            {
                "number": last_touch + 1,
                "name": None,
                "model": "linear",
                "weight": -share,
            },
        ]
    )

    def sum_credit(model: str, metric: str) -> Column:
        amount = (F.col("weight") * F.col(metric)).cast("decimal(38,18)")
        return F.sum(F.when(F.col("model") == model, amount)).alias(f"{model}_{metric}")

    touch_credits = (
        numbered_timeline.select("*", credit_entries)
        .where(F.col("name").isNotNull() | (~is_touch & F.col("model").isNotNull()))
        .groupBy("user_key", "number")
        .agg(
            F.max("name").alias("source"),
            *(sum_credit(model, metric) for model in MODELS for metric in CREDITS),
        )
    )
    linear_deltas = {
        f"linear_{metric}": F.col(f"linear_{metric}") for metric in CREDITS
    }
    return with_running_totals(
        materialize(touch_credits, "touch-ledger"),
        ["user_key"],
        ["number"],
        linear_deltas,
    )


def compare_attribution(events: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """Return purchases and revenue per source under first-touch, last-touch and linear attribution.

    Joining purchases to their touches would be quadratic for highly active users. Running totals
    over each user's timeline give the same result in linear time.
    """
    model_rows = explode_rows(
        {"model": model, **{metric: F.col(f"{model}_{metric}") for metric in CREDITS}}
        for model in MODELS
    )
    return (
        _credit_by_touch(_number_touches(events, lookback))
        .select("source", model_rows)
        .where(F.col("purchases") > 0)
        .groupBy("model", "source")
        .agg(*(F.sum(metric).cast("double").alias(metric) for metric in CREDITS))
    )

"""Event predicates, placeholder handling and aggregates that select one event per group."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.numbers import null_as_zero

# The export's placeholder for a value that was never sent.
NOT_SET = "(not set)"

# The events that mark a user's first visit, on the web and in an app.
FIRST_VISIT_EVENTS = ("first_visit", "first_open")


def has_event_name(*names: str) -> Column:
    """Check whether ``event_name`` exactly matches any of ``names``; never null."""
    return F.col("event_name").isNotNull() & F.col("event_name").isin(*names)


def has_order_id() -> Column:
    """Check whether ``transaction_id`` is present and not a placeholder; never null."""
    return F.col("transaction_id").isNotNull() & (F.col("transaction_id") != NOT_SET)


def event_date_matches_shard() -> Column:
    """Check whether an export row's ``event_date`` equals its shard, using null-safe equality."""
    return F.col("event_date").eqNullSafe(F.col("shard"))


def arrival_time() -> Column:
    """Return the time an event reached the collector, in epoch microseconds."""
    return F.col("event_timestamp") + null_as_zero("event_server_timestamp_offset")


def blank_as_null(column: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(column, F.lit(""))


def latest(*columns: Column | str, by: Column | str = "event_timestamp") -> Column:
    """Aggregate to a struct of ``by`` and ``columns`` from the row with the greatest ``by``.

    Nulls sort lowest and ties resolve to the greatest values, so the result is deterministic.
    """
    return F.max(F.struct(by, *columns))

"""Lookups in the ``event_params`` array.

Lookups use ``array_position`` rather than a higher-order function. This keeps them inside
whole-stage code generation and lets the scan prune unused value fields.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

VALUE_FIELDS = ("string_value", "int_value", "float_value", "double_value")


@dataclass(frozen=True)
class Param:
    """A typed value field (``slot``) of the first parameter whose key matches exactly."""

    key: str
    slot: str

    def __post_init__(self) -> None:
        if self.slot not in VALUE_FIELDS:
            raise ValueError(
                f"unknown slot {self.slot!r}; choose from {', '.join(VALUE_FIELDS)}"
            )

    def sql(self) -> str:
        """Return SQL for the value, which is null if the array, key or value field is missing."""
        escaped_key = self.key.replace("\\", "\\\\").replace("'", "\\'")
        position = f"int(array_position(event_params.key, '{escaped_key}'))"
        return f"get(event_params.value.{self.slot}, {position} - 1)"

    def value(self) -> Column:
        """Return the value as a column expression over the nested export."""
        return F.expr(self.sql())


# Parameters present on nearly every event, keyed by their target column in the event fact table.
STANDARD_PARAMS = {
    "page_location": Param("page_location", "string_value"),
    "page_title": Param("page_title", "string_value"),
    "page_referrer": Param("page_referrer", "string_value"),
    "session_id": Param("ga_session_id", "int_value"),
    "session_number": Param("ga_session_number", "int_value"),
    "engagement_time_msec": Param("engagement_time_msec", "int_value"),
    "is_entrance": Param("entrances", "int_value"),
    "session_engaged": Param("session_engaged", "string_value"),
}


def has_duplicate_params(params: Collection[Param]) -> Column:
    """Check whether an event has any of the given keys more than once. Never null."""
    keys = F.filter(
        "event_params.key", lambda key: key.isin([param.key for param in params])
    )
    return (F.array_size(keys) > F.array_size(F.array_distinct(keys))).eqNullSafe(True)


def has_mistyped_params(params: Collection[Param]) -> Column:
    """Check whether a lookup would miss a value stored in another type's field. Never null."""

    def is_mistyped(entry: Column, index: Column) -> Column:
        null_checks = (
            entry.value[field].isNull() & entry.key.isin(keys)
            for field in VALUE_FIELDS
            if (keys := [param.key for param in params if param.slot == field])
        )
        has_value = reduce(
            or_, (entry.value[field].isNotNull() for field in VALUE_FIELDS)
        )
        is_first = F.array_position("event_params.key", entry.key) == index + 1
        return reduce(or_, null_checks, F.lit(False)) & has_value & is_first

    return (F.array_size(F.filter("event_params", is_mistyped)) > 0).eqNullSafe(True)

"""Report filter state."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.dates import DayRange
from footfall.functions.events import blank_as_null


def matches_filter(allowed: Column, value: Column) -> Column:
    """Check a value against a list. A null or empty list allows all; a null element allows null."""
    is_unfiltered = allowed.isNull() | (F.array_size(allowed) == 0)
    has_null = F.array_size(F.array_compact(allowed)) < F.array_size(allowed)
    is_listed = F.when(value.isNull(), has_null).otherwise(
        F.array_contains(allowed, value)
    )
    return is_unfiltered | is_listed.eqNullSafe(True)


@dataclass(frozen=True)
class Selection:
    """Date range, device category and country filters. An empty filter allows all values.

    Without ``days``, a report shows its default period.
    """

    days: DayRange | None = None
    device_categories: Sequence[str | None] = ()
    countries: Sequence[str | None] = ()

    def conditions(self) -> dict[str, Column]:
        """Return one predicate per filtered attribute."""
        filters = {"device_category": self.device_categories, "country": self.countries}
        return {
            attribute: matches_filter(
                F.lit(list(allowed)).cast("array<string>"), blank_as_null(attribute)
            )
            for attribute, allowed in filters.items()
            if allowed
        }

"""Exact monetary arithmetic and shared null handling for ratios and relative changes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def to_money(amount: Column | str) -> Column:
    """Cast an amount to decimal so that sums do not depend on row order or partitioning."""
    return _to_column(amount).cast("decimal(38,6)")


def money_sum(amount: Column | str) -> Column:
    """Sum amounts exactly as decimals and cast to double; null if every amount is null."""
    return F.sum(to_money(amount)).cast("double")


def null_as_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if either operand is null or ``denominator`` is 0."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def relative_change(current: Column | str, previous: Column | str) -> Column:
    """Return the change as a fraction of ``previous``.

    The result is null if ``previous`` is null or 0, and otherwise -1 if ``current`` is null or 0.
    """
    return ratio(null_as_zero(current) - _to_column(previous), previous)

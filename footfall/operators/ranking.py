"""Window functions for ranks, shares and scaling over report rows.

These windows run on aggregated facts, with one row per dimension member such as a source, country
or product. Their size depends on the dimension's cardinality rather than on event volume. They
are not intended for user-, session- or event-level data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.numbers import ratio


def aggregate_over(aggregate: Column, within: Sequence[str] = ()) -> Column:
    """Apply an aggregate over a window partitioned by ``within``."""
    return aggregate.over(Window.partitionBy(*within))


def _rank(value: Column | str, within: Sequence[str], dense: bool) -> Column:
    ranking = F.dense_rank() if dense else F.rank()
    return ranking.over(Window.partitionBy(*within).orderBy(F.desc(value)))


def rank_by(
    value: Column | str, within: Sequence[str] = (), dense: bool = False
) -> Column:
    """Return the rank or dense rank by ``value`` in descending order, with nulls last."""
    return _rank(value, within, dense).cast("long")


def top_n(
    df: DataFrame,
    value: Column | str,
    n: int,
    rank_column: str = "rank",
    within: Sequence[str] = (),
    dense: bool = False,
) -> DataFrame:
    """Return the rows ranked in the top ``n`` with their rank, including ties at the cutoff.

    Filtering on the rank before casting lets Spark drop other rows per task, before the shuffle.
    """
    top_rows = df.withColumn(rank_column, _rank(value, within, dense)).where(
        F.col(rank_column) <= n
    )
    return top_rows.withColumn(rank_column, F.col(rank_column).cast("long"))


def scale_to_max(
    value: Column | str, of: Column | str | None = None, within: Sequence[str] = ()
) -> Column:
    """Divide ``value`` by the window maximum of ``of``, which defaults to ``value``."""
    return ratio(value, aggregate_over(F.max(value if of is None else of), within))


def share_of_sum(value: Column | str, within: Sequence[str] = ()) -> Column:
    """Return each row's share of the window total for an additive measure."""
    return ratio(value, aggregate_over(F.sum(value), within))


def total_row_value(measure: str, within: Sequence[str] = ()) -> Column:
    """Return the measure from the ``is_total`` row; distinct counts and ratios are non-additive."""
    return aggregate_over(F.max(F.when(F.col("is_total"), F.col(measure))), within)

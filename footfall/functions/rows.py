"""Helpers for stacking rows by exploding struct arrays or unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def struct_array(rows: Iterable[Mapping[str, object]]) -> Column:
    """Build an array of structs from columns or literals. All rows must have the same keys."""
    return F.array(
        *(
            F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
            for row in rows
        )
    )


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator expression that expands each input row into the given rows."""
    return F.inline(struct_array(rows))


def aggregate_to_rows(df: DataFrame, rows: Iterable[Mapping[str, object]]) -> DataFrame:
    """Compute several rows of aggregates in one pass. They are returned even for empty input."""
    return df.agg(struct_array(rows).alias("rows")).select(F.inline("rows"))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

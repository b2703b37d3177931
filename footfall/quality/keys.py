"""Dimension key uniqueness and referential integrity checks.

Most checks use per-key row counts for each table. These need a single aggregation and no join,
so even a skewed key on a third of the fact rows adds no extra cost.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.numbers import null_as_zero
from footfall.functions.rows import explode_rows, union_by_name, aggregate_to_rows
from footfall.operators.skew import SkewedKeys, salted_join
from footfall.operators.star import RELATIONSHIPS, Relationship, Model

# Short label for each fact table, used in test names and audit results.
FACT_LABELS = {
    "fact_events": "events",
    "fact_sessions": "sessions",
    "fact_event_items": "items",
}


def dimension_label(dimension: str) -> str:
    """Return the short label used for a dimension in audit results."""
    return dimension.removeprefix("dim_")


def _unpivot_foreign_keys(
    model: Model, fact: str, dimensions: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Unpivot to one (``fact``, ``dimension``, ``key``) row per fact row and related dimension."""
    foreign_keys = explode_rows(
        {
            "dimension": dimension_label(name),
            "key": F.col(RELATIONSHIPS[name].fact_key).cast("string"),
        }
        for name in dimensions
        if fact in RELATIONSHIPS[name].facts
    )
    return model[fact].select(
        F.lit(FACT_LABELS[fact]).alias("fact"), foreign_keys, *extra_cols
    )


def _union_dimension_rows(model: Model, dimensions: Sequence[str]) -> DataFrame:
    """Union all dimension rows as ``dimension``, ``key`` and JSON-serialized ``content``."""
    return union_by_name(
        model[name].select(
            F.lit(dimension_label(name)).alias("dimension"),
            F.col(RELATIONSHIPS[name].key).cast("string").alias("key"),
            F.to_json(F.struct("*")).alias("content"),
        )
        for name in dimensions
    )


def count_rows_by_key(
    model: Model, dimensions: Sequence[str], facts: Sequence[str] = ()
) -> DataFrame:
    """Count ``dimension_rows`` and the rows in each of ``facts``, by ``dimension`` and ``key``."""
    dimension_keys_df = _union_dimension_rows(model, dimensions).withColumn(
        "fact", F.lit(None).cast("string")
    )
    foreign_key_dfs = (_unpivot_foreign_keys(model, fact, dimensions) for fact in facts)
    return (
        union_by_name([dimension_keys_df.drop("content"), *foreign_key_dfs])
        .groupBy("dimension", "key")
        .agg(
            F.count_if(F.col("fact").isNull()).alias("dimension_rows"),
            *(
                F.count_if(F.col("fact") == FACT_LABELS[fact]).alias(fact)
                for fact in facts
            ),
        )
    )


def _sum_for_dimension(dimension: str, sql_expr: str) -> Column:
    dimension_filter = f"dimension = '{dimension_label(dimension)}'"
    return null_as_zero(
        F.expr(f"sum(bigint({sql_expr})) FILTER (WHERE {dimension_filter})")
    )


def row_count(dimension: str) -> Column:
    """Count a dimension's rows, as an aggregate over :func:`count_rows_by_key` output."""
    return _sum_for_dimension(dimension, "dimension_rows")


def distinct_keys(dimension: str) -> Column:
    """Count distinct non-null dimension keys, as an aggregate over :func:`count_rows_by_key` output."""
    return _sum_for_dimension(dimension, "key IS NOT NULL AND dimension_rows > 0")


def orphans(fact: str, dimension: str) -> Column:
    """Count fact rows with no dimension match, as an aggregate over :func:`count_rows_by_key` output.

    A null key never matches, so it counts as an orphan unless the relationship is optional.
    """
    is_orphan = (
        f"IF(key IS NULL, {not RELATIONSHIPS[dimension].optional}, dimension_rows = 0)"
    )
    return _sum_for_dimension(dimension, f"IF({is_orphan}, {fact}, 0)")


def orphan_rows(
    model: Model,
    fact: str,
    *dimensions: str,
    links: Mapping[str, Relationship] = RELATIONSHIPS,
) -> DataFrame:
    """Return the fact rows counted by :func:`orphans` so they can be repaired.

    Each row appears once, with a ``no_<dimension>`` flag for each of ``dimensions``. Pass custom
    ``links`` to check other tables or join keys. Optional relationships allow null keys.
    """
    df = model[fact]
    flag_cols = {name: f"no_{dimension_label(name)}" for name in dimensions}
    for name, flag_col in flag_cols.items():
        relationship = links[name]
        join_keys = [relationship.fact_key]
        lookup_df = (
            model[name]
            .select(relationship.key, F.lit(False))
            .toDF(*join_keys, flag_col)
            .dropna()
            .distinct()
        )
        skewed_keys = SkewedKeys.find(model[fact], join_keys)
        df = salted_join(
            df, lookup_df, join_keys, spread_by=model[fact].columns, crowded=skewed_keys
        )
        is_allowed_null = F.col(relationship.fact_key).isNull() & relationship.optional
        df = df.withColumn(flag_col, F.coalesce(flag_col, ~is_allowed_null))
    return df.where(" OR ".join(flag_cols.values()))


def find_orphan_keys(
    model: Model, facts: Sequence[str], dimensions: Sequence[str]
) -> DataFrame:
    """Return foreign keys with no dimension row, with the affected row count, users and date range."""
    impact_metrics = {
        "orphan_rows": F.count("*"),
        "users": F.count_distinct("user_key"),
        "first_date": F.min("date_key"),
        "last_date": F.max("date_key"),
    }
    return (
        union_by_name(
            _unpivot_foreign_keys(model, fact, dimensions, "user_key", "date_key")
            for fact in facts
        )
        .groupBy("fact", "dimension", "key")
        .agg(*(metric.alias(name) for name, metric in impact_metrics.items()))
        .join(_union_dimension_rows(model, dimensions), ["dimension", "key"], "anti")
        .select("fact", "dimension", F.col("key").alias("missing_key"), *impact_metrics)
    )


def find_key_conflicts(model: Model, dimensions: Sequence[str]) -> DataFrame:
    """Count duplicate and conflicting keys per dimension, and the event rows added by join fan-out."""
    versions_df = (
        _union_dimension_rows(model, dimensions)
        .groupBy("dimension", "key")
        .agg(F.count_distinct("content").alias("versions"))
    )
    key_counts_df = count_rows_by_key(model, dimensions, ["fact_events"])
    is_duplicate = "key IS NOT NULL AND dimension_rows > 1"
    extra_rows = f"IF({is_duplicate}, (dimension_rows - 1) * fact_events, 0)"
    profiles = (
        {
            "dimension": dimension_label(name),
            "row_count": row_count(name),
            "distinct_keys": distinct_keys(name),
            "null_key_rows": _sum_for_dimension(
                name, "IF(key IS NULL, dimension_rows, 0)"
            ),
            "repeated_keys": _sum_for_dimension(name, is_duplicate),
            "conflicting_keys": _sum_for_dimension(name, "versions > 1"),
            "extra_event_rows": _sum_for_dimension(name, extra_rows),
        }
        for name in dimensions
    )
    return aggregate_to_rows(
        key_counts_df.join(versions_df, ["dimension", "key"], "left"), profiles
    )

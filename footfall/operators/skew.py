"""Skew-aware windows and joins that stay parallel when one key holds a large share of the rows.

Aggregations need no skew handling, because Spark partially aggregates before the shuffle. Windows
and joins send all rows of a key to one task. These operators detect skewed keys from a sample or
precomputed counts and redistribute only those keys. Detection affects the plan, never the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.numbers import null_as_zero
from footfall.sources.folders import materialize

# The row count at which a key is considered skewed, and the config key that overrides it.
DEFAULT_SKEW_THRESHOLD = 100_000
SKEW_THRESHOLD_SETTING = "spark.footfall.crowdedKeyRows"

# Expected number of sampled rows for a key at the threshold. Determines the sample fraction.
SAMPLE_HITS = 50

# Only the largest keys are redistributed. Any other has under 1/10,000 of the rows and fits a task.
MAX_SKEWED_KEYS = 10_000


def _get_skew_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(SKEW_THRESHOLD_SETTING, str(DEFAULT_SKEW_THRESHOLD)))


@dataclass(frozen=True)
class SkewedKeys:
    """The 64-bit hashes of keys that have too many rows for one task."""

    hashes: tuple[int, ...]

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> SkewedKeys:
        """Detect skewed keys by sampling. Triggers a Spark job that reads only the key columns."""
        threshold = _get_skew_threshold(df.sparkSession)
        min_hits = min(SAMPLE_HITS, threshold)
        sample_df = df.select(*keys).sample(min_hits / threshold, seed=0)
        return cls.among(
            sample_df.groupBy(F.xxhash64(*keys).alias("key_hash")).count(), min_hits
        )

    @classmethod
    def among(cls, counts_df: DataFrame, min_count: int | None = None) -> SkewedKeys:
        """Detect skewed keys from precomputed ``key_hash`` and ``count`` columns."""
        skewed_df = counts_df.where(
            F.col("count") >= (min_count or _get_skew_threshold(counts_df.sparkSession))
        )
        top_keys = skewed_df.orderBy(F.desc("count")).take(MAX_SKEWED_KEYS)
        return cls(tuple(row.key_hash for row in top_keys))

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def include(self, keys: Sequence[str]) -> Column:
        """Return a predicate matching rows whose ``keys`` are skewed."""
        return F.xxhash64(*keys).isin(*self.hashes)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner or left-sided equi-join, keeping the key columns of ``left``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    crowded: SkewedKeys | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key and may be too large to broadcast.

    Rows with a skewed key are salted by a hash of the ``spread_by`` columns, and only the lookup
    rows for those keys are replicated across salt values. The join is null-safe.
    """
    crowded = SkewedKeys.find(df, keys) if crowded is None else crowded
    if not crowded:
        return null_safe_join(df, lookup_df, keys, how)
    num_salts = F.when(
        crowded.include(keys), get_shuffle_partitions(df.sparkSession)
    ).otherwise(1)
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*spread_by), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return null_safe_join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def slice_skewed_keys(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    crowded: SkewedKeys | None = None,
) -> DataFrame:
    """Add a ``slice`` column that splits each skewed key into contiguous ranges of ``order``.

    All other keys go to slice 0. A window partitioned by keys and slice then fits in one task and
    needs only an aggregate of the key's earlier slices. Slices are ranges of one global sort, so
    at most one key carries over into each and those aggregates are small enough to broadcast. With
    no skewed keys, the slice is the literal 0 and the optimizer prunes the aggregation entirely.
    """
    crowded = SkewedKeys.find(df, keys) if crowded is None else crowded
    unsliced_df = df.withColumn("slice", F.lit(0))
    if not crowded:
        return unsliced_df
    # The input partition ID acts as a tiebreaker, so even exact duplicates can be split.
    sliced_df = (
        df.where(crowded.include(keys))
        .withColumn("slice", F.spark_partition_id())
        .repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *keys, *order, "slice"
        )
        .withColumn("slice", F.spark_partition_id() + 1)
    )
    # Range boundaries are sampled. Materialize the result so every consumer sees the same slices.
    return unsliced_df.where(~crowded.include(keys)).unionByName(
        materialize(sliced_df, "slices")
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, Column],
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running totals and lagged values per key. ``order`` must be unique within each key.

    ``totals`` are summed through the current row, and ``previous`` values are lagged by one row.
    ``df`` is read more than once, so materialize it if it is expensive to compute.
    """
    previous = previous or {}
    sliced_df = slice_skewed_keys(df, keys, order)

    key_window = Window.partitionBy(*keys).orderBy("slice")
    preceding_slices = key_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover = F.struct(
        *(F.sum(name).over(preceding_slices).alias(name) for name in totals),
        *(F.lag(name).over(key_window).alias(name) for name in previous),
    )
    carryover_df = (
        sliced_df.where(F.col("slice") > 0)
        .groupBy(*keys, "slice")
        .agg(
            *(F.sum(value).alias(name) for name, value in totals.items()),
            *(
                F.max_by(value, F.struct(*order)).alias(name)
                for name, value in previous.items()
            ),
        )
        .select(
            *keys,
            "slice",
            F.when(F.row_number().over(key_window) > 1, carryover).alias("_carried"),
        )
        .where(F.col("_carried").isNotNull())
    )

    slice_window = Window.partitionBy(*keys, "slice").orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    new_columns = {
        name: null_as_zero(F.sum(value).over(running_window))
        + null_as_zero(f"_carried.{name}")
        for name, value in totals.items()
    }
    for name, value in previous.items():
        when_first_row = F.when(
            F.row_number().over(slice_window) == 1, F.col(f"_carried.{name}")
        )
        new_columns[name] = when_first_row.otherwise(F.lag(value).over(slice_window))
    joined_df = null_safe_join(
        sliced_df, F.broadcast(carryover_df), [*keys, "slice"], "left"
    )
    return joined_df.withColumns(new_columns).drop("slice", "_carried")

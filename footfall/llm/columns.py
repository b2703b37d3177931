"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.skew import null_safe_join, salted_join
from footfall.sources.folders import materialize

# Word separators besides the space: tab, line feed, vertical tab, form feed, carriage return.
CONTROL_WHITESPACE = "\t\n\v\f\r"

# Row limit for broadcasting a lookup of keys and counts: under 100 MB as a hash table.
BROADCAST_ROWS = 500_000

# By default an Arrow batch holds up to 10,000 rows or 64 MB, and several copies are kept in memory.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def select_doc_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` for a Python operator, and cap the Arrow batch size."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than per element inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def null_as_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text on ASCII whitespace. Null gives an empty array."""
    normalized = null_as_empty(text)
    for char in CONTROL_WHITESPACE:
        normalized = F.replace(normalized, F.lit(char), F.lit(" "))
    return F.array_remove(F.split(normalized, " "), "")


def hash_range_bucket(value: Column, n_buckets: int) -> Column:
    """Map a 64-bit hash to one of ``n_buckets`` equal-width, ascending ranges (at most 2^31)."""
    return F.shiftright((F.shiftright(value, 32) + 2**31) * n_buckets, 32)


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to a narrow lookup ``table`` using null-safe equality.

    The table is materialized and counted. If small, it is broadcast to avoid shuffling ``rows``.
    Otherwise both sides are shuffled, and skewed keys are salted by ``spread_by``.
    """
    lookup = materialize(table, "keys")
    if lookup.count() <= BROADCAST_ROWS:
        return null_safe_join(rows, F.broadcast(lookup), keys, how)
    return salted_join(rows, lookup, keys, [spread_by], how)

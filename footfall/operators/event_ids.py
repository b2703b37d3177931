"""Generate deterministic event IDs.

The export has no primary key. An event's ID is a hash of the four ``IDENTITY_COLUMNS`` and its
ordinal among the rows that share those values. Ordinals are assigned by row content, so IDs are
stable across row order, file layout and reruns, and even exact duplicates get distinct IDs.

The row numbering is written in SQL because the SQL table functions run the same statement.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import event_date_matches_shard
from footfall.functions.keys import hash_key_sql
from footfall.operators.skew import SkewedKeys, slice_skewed_keys
from footfall.sources.folders import materialize
from footfall.sources.schema import EVENT_SCHEMA

IDENTITY_COLUMNS = (
    "user_pseudo_id",
    "event_name",
    "event_timestamp",
    "event_bundle_sequence_id",
)
LOAD_COLUMN = "load"
EVENT_ID_SQL = hash_key_sql([*IDENTITY_COLUMNS, "ordinal"], required="event_timestamp")


def _to_json_sql(expression: str) -> str:
    return f"to_json({expression}, map('ignoreNullFields', 'false'))"


_SEPARATELY_SORTED_FIELDS = {
    *IDENTITY_COLUMNS,
    "event_params",
    "items",
    "event_date",
    "user_properties",
}
_OTHER_FIELDS = ", ".join(
    name for name in EVENT_SCHEMA.names if name not in _SEPARATELY_SORTED_FIELDS
)

# Each sort order extends the previous one. A table uses the shortest one that covers its columns:
# any rows still tied are identical in that table, so the remaining fields can be pruned.
LIST_SORT_KEYS = (
    _to_json_sql("coalesce(event_params, array())"),
    _to_json_sql("coalesce(items, array())"),
    "event_date",
)
FACT_SORT_KEYS = (*LIST_SORT_KEYS, _to_json_sql(f"struct({_OTHER_FIELDS})"))
FULL_SORT_KEYS = (*FACT_SORT_KEYS, _to_json_sql("user_properties"), "shard")


def slice_skewed_identities(
    export: DataFrame,
    order: Sequence[str],
    scope: Sequence[str] = (),
    skewed_keys: SkewedKeys | None = None,
) -> DataFrame:
    """Prepare rows for :func:`build_event_id_sql` by splitting skewed identities into slices."""
    return slice_skewed_keys(
        export, [*scope, *IDENTITY_COLUMNS], [F.expr(key) for key in order], skewed_keys
    )


def build_event_id_sql(
    relation: str, order: Sequence[str], scope: Sequence[str] = ()
) -> str:
    """Build SQL that adds ``ordinal`` and ``event_id`` to ``relation`` and drops its ``slice``.

    Rows are numbered separately for each value of the ``scope`` columns. Nearly every identity is
    unique, so the JSON sort keys are computed after the shuffle and only for ties.
    """
    keys = [*scope, *IDENTITY_COLUMNS]
    group_keys = ", ".join(keys)
    sort_keys = ", ".join(f"IF(is_tied, {key}, NULL)" for key in order) or "slice"
    join_condition = " AND ".join(
        f"placed.{key} <=> continued.{key}" for key in [*keys, "slice"]
    )
    return f"""
        WITH marked AS (
            SELECT *, count(*) OVER (PARTITION BY {group_keys}, slice) > 1 AS is_tied FROM {relation}
        ), placed AS (
            SELECT *, row_number() OVER (PARTITION BY {group_keys}, slice ORDER BY {sort_keys}) AS place
            FROM marked
        ), slices AS (
            SELECT {group_keys}, slice,
                sum(count(*)) OVER (PARTITION BY {group_keys} ORDER BY slice) - count(*) AS rows_before
            FROM {relation} WHERE slice > 0 GROUP BY {group_keys}, slice
        ), numbered AS (
            SELECT /*+ BROADCAST(continued) */ placed.*, place + coalesce(rows_before, 0) AS ordinal
            FROM placed
            LEFT JOIN (SELECT * FROM slices WHERE rows_before > 0) continued ON {join_condition}
        )
        SELECT * EXCEPT (slice, is_tied, place), {EVENT_ID_SQL} AS event_id FROM numbered
    """


def with_load_scope(export: DataFrame, is_incremental: Column | bool) -> DataFrame:
    """Add ``LOAD_COLUMN``, which identifies the rows numbered together in an event fact load.

    A full load numbers all rows together. Where ``is_incremental`` is true, rows whose event date
    matches their shard were numbered per shard, and the rest were quarantined.
    """
    shard_scope = F.concat_ws(" ", "shard", event_date_matches_shard())
    return export.withColumn(LOAD_COLUMN, F.when(F.lit(is_incremental), shard_scope))


def nullify_quarantined_ids(events: DataFrame) -> DataFrame:
    """Set ``event_id`` to null for quarantined rows so that they match no stored event."""
    is_stored = F.col(LOAD_COLUMN).isNull() | event_date_matches_shard()
    return events.withColumn("event_id", F.when(is_stored, F.col("event_id")))


def with_windowed_event_ids(
    export: DataFrame,
    order: Sequence[str],
    scope: Sequence[str] = (),
    skewed_keys: SkewedKeys | None = None,
) -> DataFrame:
    """Add ``ordinal`` and ``event_id`` by applying the window functions to every row.

    This suits views: the optimizer prunes the computation from queries that do not use the ID.
    """
    sliced = slice_skewed_identities(export, order, scope, skewed_keys)
    return export.sparkSession.sql(
        build_event_id_sql("{sliced}", order, scope), sliced=sliced
    )


@dataclass(frozen=True)
class DuplicateIdentities:
    """Hashes of the identities shared by multiple export rows within ``scope``."""

    scope: Sequence[str]
    hashes: DataFrame
    crowded: SkewedKeys

    @classmethod
    def count(cls, export: DataFrame, scope: Sequence[str] = ()) -> DuplicateIdentities:
        """Count rows per identity once, reading only key columns and shuffling a hash per row."""
        counts = export.groupBy(
            F.xxhash64(*scope, *IDENTITY_COLUMNS).alias("key_hash")
        ).count()
        duplicates = materialize(
            counts.where(F.col("count") > 1), "repeated-identities"
        )
        return cls(scope, duplicates.select("key_hash"), SkewedKeys.among(duplicates))

    def number(
        self, export: DataFrame, order: Sequence[str], by_day: bool = False
    ) -> DataFrame:
        """Add ``ordinal`` and ``event_id`` to the counted export, or to a projection of it.

        Nearly every event has a unique identity and gets ordinal 1 without a sort. The hashes are
        materialized, so Spark picks the join strategy from their actual size: if it can broadcast
        them, unique events also avoid a shuffle. Numbering shuffles the remaining rows across
        tasks; ``by_day`` rebalances them by ``event_date`` for date-partitioned writes.
        """
        join_condition = F.xxhash64(*self.scope, *IDENTITY_COLUMNS) == F.col("key_hash")
        duplicate_rows, unique_rows = (
            export.join(self.hashes, join_condition, how) for how in ("semi", "anti")
        )
        unique_with_ids = unique_rows.withColumn("ordinal", F.lit(1)).withColumn(
            "event_id", F.expr(EVENT_ID_SQL)
        )
        duplicates_with_ids = with_windowed_event_ids(
            duplicate_rows, order, self.scope, self.crowded
        )
        return unique_with_ids.unionByName(
            duplicates_with_ids.hint("rebalance", "event_date")
            if by_day
            else duplicates_with_ids
        )


def with_event_ids(
    export: DataFrame, order: Sequence[str] = FULL_SORT_KEYS
) -> DataFrame:
    """Add ``ordinal`` and ``event_id`` to every export row. A null timestamp yields a null ID."""
    return DuplicateIdentities.count(export).number(export, order)

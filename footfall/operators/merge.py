"""Upsert and delete rows by key in a partitioned stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from footfall.operators.skew import null_safe_join
from footfall.session import cached
from footfall.sources.tables import StoredTable


def merge_into(
    table: StoredTable,
    source: DataFrame,
    keys: Sequence[str],
    touched: DataFrame | None = None,
) -> None:
    """Upsert ``source`` into ``table``, matching on ``keys`` with null-safe equality.

    If given, ``touched`` must contain all changed keys; those missing from ``source`` are deleted.
    Only affected partitions are rewritten. If the partition column is one of the keys, no other
    partitions are read. Otherwise a row may have moved between partitions, so the key columns of
    the whole table are scanned to locate it.

    The merge is idempotent but not atomic: a crash during the partition swap can leave a
    partition missing, in which case the table must be rebuilt.
    """
    table.create()
    with cached(source.select(*table.schema.names)) as upserts:
        touched = (upserts if touched is None else touched).select(*keys)
        if table.partition in keys:
            affected = touched.select(table.partition)
        else:
            matched = null_safe_join(table.read(), touched, keys, "semi")
            affected = upserts.select(table.partition).union(
                matched.select(table.partition)
            )
        partitions = [value for (value,) in affected.distinct().collect()]
        unchanged = null_safe_join(
            table.read_partitions(partitions), touched, keys, "anti"
        )
        table.replace_partitions(unchanged.unionByName(upserts), partitions)

"""The flattenings as SQL table functions of a start and an end date."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.operators import flatten
from footfall.operators.event_ids import (
    FULL_SORT_KEYS,
    build_event_id_sql,
    slice_skewed_identities,
)

EXPORT_VIEW = "footfall_export"


def register_table_functions(export: DataFrame) -> list[str]:
    """Make the export's flattenings callable in this session, and return their names.

    For example: ``SELECT * FROM flatten_events(DATE '2024-11-01', DATE '2024-11-30')``.
    """
    slice_skewed_identities(export, FULL_SORT_KEYS).createOrReplaceTempView(EXPORT_VIEW)
    shards = f"""(
        SELECT * FROM {EXPORT_VIEW}
        WHERE shard >= date_format(start_date, 'yyyyMMdd')
            AND shard <= date_format(end_date, 'yyyyMMdd')
    )"""
    bodies = {
        "events_with_id": build_event_id_sql(shards, FULL_SORT_KEYS),
        "flatten_events": flatten.EVENTS_SPEC.sql(shards),
        "flatten_event_items": flatten.ITEMS_SPEC.sql(shards),
        "flatten_event_params": flatten.PARAMS_SPEC.sql(shards),
        "flatten_user_properties": flatten.PROPERTIES_SPEC.sql(shards),
    }
    for name, body in bodies.items():
        export.sparkSession.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(start_date DATE, end_date DATE) "
            f"RETURNS TABLE RETURN {body}"
        )
    return list(bodies)

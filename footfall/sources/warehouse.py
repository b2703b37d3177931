"""Schemas and storage locations of the warehouse tables for one analytics property."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import ArrayType

from footfall.sources import model_schema
from footfall.sources.schema import (
    BOOLEAN,
    DATE,
    EXPORT_SCHEMA,
    LONG,
    STRING,
    struct_fields,
    make_struct,
)
from footfall.sources.tables import StoredTable

TEST_RESULT_SCHEMA = make_struct(
    run=LONG, test=STRING, status=STRING, failing_rows=LONG, waived=BOOLEAN
)

# Schema and partition column of each table. Tables that grow with traffic are partitioned by day.
MODEL_TABLES = {
    "fact_events": (model_schema.FACT_EVENTS_SCHEMA, "date_key"),
    "fact_sessions": (model_schema.FACT_SESSIONS_SCHEMA, "date_key"),
    "dim_device": (model_schema.DIM_DEVICE_SCHEMA, None),
    "dim_geo": (model_schema.DIM_GEO_SCHEMA, None),
    "dim_traffic_source": (model_schema.DIM_TRAFFIC_SOURCE_SCHEMA, None),
    "dim_app_info": (model_schema.DIM_APP_INFO_SCHEMA, None),
    "dim_item": (model_schema.DIM_ITEM_SCHEMA, None),
    "dim_user": (model_schema.DIM_USER_SCHEMA, "last_seen_date"),
    "dim_date": (model_schema.DIM_DATE_SCHEMA, None),
}
OTHER_TABLES = {
    # Optional. Partitioned by export day, since loads replace line items one shard at a time.
    "fact_event_items": (
        make_struct(
            **struct_fields(model_schema.FACT_EVENT_ITEMS_SCHEMA), shard=STRING
        ),
        "shard",
    ),
    "quarantine": (EXPORT_SCHEMA, "shard"),
    "loaded_chunks": (
        make_struct(chunk_start=DATE, chunk_end=DATE, run_number=LONG),
        None,
    ),
    "loads_since_reload": (make_struct(shards=ArrayType(STRING)), None),
    "crowded_identities": (make_struct(hashes=ArrayType(LONG)), None),
    "test_results": (TEST_RESULT_SCHEMA, "run"),
    "merge_runs": (
        make_struct(run=LONG, first_day=DATE, last_day=DATE, finished=BOOLEAN),
        None,
    ),
    "window_sessions": (make_struct(user_key=STRING, session_id=LONG, run=LONG), "run"),
    "window_users": (make_struct(user_key=STRING, run=LONG), "run"),
}


@dataclass(frozen=True)
class Warehouse:
    """A root directory with one subdirectory per table. Other paths under it are not modified."""

    spark: SparkSession
    root: str

    def __getitem__(self, name: str) -> StoredTable:
        schema, partition_column = (MODEL_TABLES | OTHER_TABLES)[name]
        return StoredTable(
            self.spark, f"{self.root.rstrip('/')}/{name}", schema, partition_column
        )

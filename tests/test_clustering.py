"""Test that date-clustered rows are written without a shuffle or sort and others are compacted."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from footfall.functions.dates import DayRange, shard_name
from footfall.operators.flatten import (
    flatten_event_items,
    flatten_events,
    flatten_events_without_ids,
)
from footfall.operators.sessions import fact_sessions
from footfall.operators.star import build_reporting_model
from footfall.plans.build import bind_history_views, store_item_fact
from footfall.plans.load import full_reload, load_days
from footfall.plans.publish import open_published, publish_model
from footfall.plans.refresh import refresh_window
from footfall.session import setting
from footfall.sources.clustering import MAX_OPEN_FILES, MAX_OPEN_FILES_SETTING
from footfall.sources.export import read_export, write_shards
from footfall.sources.schema import EXPORT_SCHEMA
from footfall.streaming.days import follow_days
from footfall.streaming.feeds import FileSource, replay
from footfall.streaming.visits import follow_sessions
from tests.compare import assert_rows_equal
from tests.events import arrow, days, event, create_export_df, item, jan
from tests.test_physical_plans import get_query_plan

# The first user's event appears three times a day: two identical rows and one with another item.
ROWS = [
    event(user=f"U{user}", day=day, items=[item(product)])
    for day in (4, 5)
    for user, product in [
        (0, "mug"),
        (0, "tee"),
        *((user, "tee") for user in range(40)),
    ]
]


@dataclass(frozen=True)
class CapturedWrite:
    path: str
    plan: str
    sorts: bool

    def is_direct(self, column: str) -> bool:
        return not self.sorts and f"hashpartitioning({column}#" not in self.plan


@pytest.fixture
def writes(spark, monkeypatch) -> dict[str, CapturedWrite]:
    """Capture the latest write to each directory, keyed by directory name."""
    captured = {}

    def with_capture(write):
        def wrapper(writer, path):
            requires_sort = spark.conf.get(MAX_OPEN_FILES_SETTING) == "0"
            captured[Path(path).name] = CapturedWrite(
                path, get_query_plan(writer._df), requires_sort
            )
            write(writer, path)

        return wrapper

    for name in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_capture(getattr(DataFrameWriter, name))
        )
    return captured


@pytest.fixture
def export(spark, tmp_path):
    pq.write_table(arrow(ROWS), tmp_path / "export.parquet")
    return spark.read.schema(EXPORT_SCHEMA).parquet(str(tmp_path / "export.parquet"))


def test_stream_lands_and_loads_daily_partitions_without_repartitioning(
    spark, export, tmp_path, writes
):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        stream = follow_days(
            FileSource(spark, f"{tmp_path}/*.parquet"), f"{tmp_path}/work"
        )
        stream.query.awaitTermination()
    assert writes["landed"].is_direct("shard") and writes["fact_events"].is_direct(
        "date_key"
    )
    assert spark.conf.get(MAX_OPEN_FILES_SETTING) == "0"
    assert len(stream.table.read().inputFiles()) == 4
    assert_rows_equal(stream.table.read(), flatten_events(export))


def test_unclustered_events_are_compacted_to_one_file_per_day(
    spark, warehouse, tmp_path
):
    for i in range(8):
        pq.write_table(arrow(ROWS[i::8]), tmp_path / f"{i}.parquet")
    load_days(
        spark.read.schema(EXPORT_SCHEMA).parquet(f"{tmp_path}/*.parquet"),
        warehouse,
        days(4, 5),
    )
    stored = warehouse["fact_events"].read()
    assert (len(stored.inputFiles()), stored.count()) == (2, len(ROWS))


def test_no_rows_are_lost_when_task_writes_more_partitions_than_max_open_files(
    spark, warehouse
):
    date_range = DayRange.ending(jan(31), MAX_OPEN_FILES + 3)
    rows = [
        event(user=user, shard=shard_name(day), event_date=shard_name(day))
        for user in "AB"
        for day in date_range
    ]
    load_days(create_export_df(spark, rows).coalesce(1), warehouse, date_range)
    stored = warehouse["fact_events"].read().select("date_key", "user_key")
    assert_rows_equal(stored, [(day, user) for day in date_range for user in "AB"])


def test_shards_are_written_directly_and_only_numeric_fields_are_cast(
    spark, export, tmp_path, writes
):
    def with_stream_id_and_list_index(value):
        items = F.transform(
            "items",
            lambda line_item: line_item.withField("item_list_index", F.lit(value)),
        )
        return export.withColumns({"stream_id": F.lit(value), "items": items})

    write_shards(with_stream_id_and_list_index(7), f"{tmp_path}/shards")
    assert writes["shards"].is_direct("shard")
    actual = read_export(spark, f"{tmp_path}/shards")
    assert "lambdafunction" not in get_query_plan(actual)
    assert actual.dtypes == export.dtypes
    assert sorted(actual.toJSON().collect()) == sorted(
        with_stream_id_and_list_index("7").toJSON().collect()
    )


def test_replay_writes_batches_without_sorting(export, writes):
    with_arrival = export.withColumn("arrival", F.hash("user_pseudo_id", "shard"))
    sessions = replay(with_arrival, partial(follow_sessions, stores=1), deliveries=2)
    (replay_write,) = (
        write for name, write in writes.items() if name.startswith("replay")
    )
    assert replay_write.is_direct("delivery")
    assert_rows_equal(
        sessions.drop("bucket"), fact_sessions(flatten_events_without_ids(export))
    )


def test_date_partitioned_tables_are_published_without_repartitioning(
    spark, export, warehouse, tmp_path, writes
):
    model = refresh_window(export, warehouse, days(4, 5))
    output_dir = f"{tmp_path}/published"
    publish_model(model, output_dir)
    published = open_published(spark, output_dir)
    reporting_model = build_reporting_model(model)
    fact_partition_columns = dict.fromkeys(
        ["fact_events", "fact_sessions", "fact_event_items"], "date_key"
    )
    for name, partition_column in (
        fact_partition_columns | {"dim_user": "last_seen_date"}
    ).items():
        assert writes[name].path.startswith(output_dir) and writes[name].is_direct(
            partition_column
        )
        assert_rows_equal(published[name], reporting_model[name])


def test_full_reload_and_prepared_views_shuffle_only_duplicate_events(
    export, warehouse, writes
):
    full_reload(export, warehouse)
    assert writes["fact_events"].is_direct("date_key")
    lazy_views = bind_history_views(export, warehouse, days(4, 5))
    prepared_views = bind_history_views(export, warehouse, days(4, 5), prepare_ids=True)
    for name in ("fact_event_items", "bridge_event_params"):
        below_last_shuffle = get_query_plan(prepared_views[name]).rpartition(
            "Exchange hashpartitioning"
        )[2]
        assert "LeftSemi" in below_last_shuffle and "LeftAnti" not in below_last_shuffle
        assert_rows_equal(prepared_views[name], lazy_views[name])


def test_load_writes_line_items_without_repartitioning(export, warehouse, writes):
    store_item_fact(export, warehouse)
    load_days(export, warehouse, days(4, 5))
    assert writes["fact_event_items"].is_direct("shard")
    assert_rows_equal(
        warehouse["fact_event_items"].read().drop("shard"), flatten_event_items(export)
    )

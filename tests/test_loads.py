"""Test that load, rebuild and refresh jobs are idempotent and lose no data on failure."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from footfall.functions.dates import DayRange
from footfall.operators.flatten import flatten_events
from footfall.operators.measures import Facts, compute_measures
from footfall.plans import build, incremental, publish, refresh, release
from footfall.plans.load import full_reload, load_days
from footfall.plans.repair import repair_days
from footfall.quality.export_checks import BadExportError
from footfall.sources import folders
from footfall.sources.model_schema import FACT_EVENTS_SCHEMA
from footfall.sources.tables import TablePathConflictError, StoredTable
from tests.compare import assert_rows_equal
from tests.events import (
    days,
    event,
    create_export_df,
    item,
    jan,
    make_param,
    make_purchase_session,
)

MIDNIGHT = 14 * 3600

INITIAL_BATCH = [
    event(user="night", day=4, at=MIDNIGHT - 1),
    event(user="night", day=5, at=-35_000),
    event(user=None, day=4),
    event(user=None, day=6),
    event(user="erased", day=5),
    event(user="quiet", day=3),
]
RESTATED_BATCH = [
    event(user=None, day=6, at=9),
    event("purchase", "fresh", day=6, revenue=3.0),
]


def crash(*_):
    raise OSError("cluster lost")


def stored(warehouse):
    return warehouse["fact_events"].read().select(F.day("date_key"), "user_key")


def assert_derived_tables_are_current(warehouse):
    for name, spec in incremental.DERIVED_TABLE_SPECS.items():
        assert_rows_equal(
            warehouse[name].read(), spec.build(warehouse["fact_events"].read())
        )


def test_day_range_rejects_start_after_end():
    with pytest.raises(ValueError, match="after its end"):
        days(6, 5)


def test_chunks_cover_range_without_overlap():
    date_range = DayRange(date(2020, 12, 30), jan(3))
    assert date_range.chunks() == [
        DayRange(date(2020, 12, 30), date(2020, 12, 31)),
        days(1, 3),
    ]
    assert [len(chunk) for chunk in date_range.chunks(2)] == [2, 2, 1]
    with pytest.raises(ValueError, match="at least one day"):
        date_range.chunks(0)


def test_lookback_window_uses_property_time_zone():
    now = datetime(2021, 1, 6, 3, tzinfo=UTC)
    assert refresh.get_lookback_window("America/Los_Angeles", 3, now) == days(2, 4)
    assert refresh.get_lookback_window("Europe/Berlin", 1, now) == days(5, 5)
    with pytest.raises(ValueError, match="at least one day"):
        refresh.get_lookback_window("UTC", 0, now)
    with pytest.raises(ValueError, match="time zone"):
        refresh.get_lookback_window("UTC", 3, now.replace(tzinfo=None))


def test_load_overwrites_exactly_the_partitions_in_window(spark, warehouse):
    bad_date_rows = [
        event(user="misfiled", day=5, event_date="20210103"),
        event(day=4, event_date=None),
    ]
    load_days(
        create_export_df(spark, INITIAL_BATCH + bad_date_rows), warehouse, days(3, 6)
    )
    assert warehouse["quarantine"].read().count() == 2
    for _ in range(2):
        load_days(
            create_export_df(spark, [*RESTATED_BATCH, event(day=7)]),
            warehouse,
            days(5, 6),
        )
        expected = [(3, "quiet"), (4, "night"), (4, None), (6, None), (6, "fresh")]
        assert_rows_equal(stored(warehouse), expected)
    assert_rows_equal(warehouse["quarantine"].read().select("shard"), [("20210104",)])
    assert spark.read.parquet(warehouse["fact_events"].path).count() == 5


def test_failed_partition_overwrite_leaves_table_unchanged(spark, warehouse):
    full_reload(create_export_df(spark, INITIAL_BATCH), warehouse)
    table = warehouse["fact_events"]
    before = [tuple(row) for row in stored(warehouse).collect()]
    fail_on_last_day = F.when(
        F.col("date_key") == jan(6), F.raise_error("disk full")
    ).otherwise("new")
    failing_df = (
        table.read()
        .where("date_key != '2021-01-05'")
        .withColumn("user_key", fail_on_last_day)
    )
    with pytest.raises(SparkRuntimeException, match="disk full"):
        table.replace_partitions(failing_df, days(3, 6), clustered=True)
    assert_rows_equal(stored(warehouse), before)


def test_failed_rebuild_leaves_unpartitioned_table_unchanged(spark, tmp_path):
    numbers_df = spark.range(5, numPartitions=5)
    table = StoredTable(spark, str(tmp_path / "dimension"), numbers_df.schema)
    table.replace(numbers_df)
    with pytest.raises(SparkRuntimeException, match="disk full"):
        table.replace(
            numbers_df.selectExpr("IF(id = 4, raise_error('disk full'), -id) AS id")
        )
    assert_rows_equal(table.read(), numbers_df)
    table.replace(numbers_df.limit(0))
    assert table.read().isEmpty()


def test_failed_load_leaves_events_items_and_quarantine_unchanged(spark, warehouse):
    def create_batch(product):
        return create_export_df(
            spark,
            [event(items=[item(product)], event_date=d) for d in ("20210105", "")],
        )

    def snapshot_tables():
        return [warehouse[name].read().collect() for name in table_names]

    table_names = ("fact_events", "fact_event_items", "quarantine")
    build.store_item_fact(create_batch("old"), warehouse)
    load_days(create_batch("old"), warehouse, days(5, 5))
    before = snapshot_tables()
    failing_col = F.when(
        F.col("event_date") != "", F.raise_error("unreadable")
    ).otherwise("WEB")
    with pytest.raises(SparkRuntimeException, match="unreadable"):
        failing_df = (
            create_batch("new").repartition(2).withColumn("platform", failing_col)
        )
        load_days(failing_df, warehouse, days(5, 5))
    assert snapshot_tables() == before and list(map(len, before)) == [1, 2, 1]


def test_retry_clears_stale_partitions_left_by_crash_after_swap(
    spark, warehouse, monkeypatch
):
    load_days(create_export_df(spark, INITIAL_BATCH), warehouse, days(5, 6))
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(StoredTable, "_write_empty", crash)
        load_days(create_export_df(spark, RESTATED_BATCH), warehouse, days(5, 6))
    load_days(create_export_df(spark, RESTATED_BATCH), warehouse, days(5, 6))
    assert_rows_equal(stored(warehouse), [(6, None), (6, "fresh")])


def test_strict_load_rejects_invalid_export_before_writing(spark, warehouse):
    with pytest.raises(BadExportError, match="1 misfiled"):
        load_days(
            create_export_df(spark, [event(event_date="20210101")]),
            warehouse,
            days(5, 5),
            True,
        )
    assert not folders.exists(spark, warehouse.root)


def test_full_reload_replaces_all_existing_data(spark, warehouse):
    full_reload(
        create_export_df(spark, [event(day=1), event(event_date=None)]), warehouse
    )
    full_reload(create_export_df(spark, [event(user="new", day=2)]), warehouse)
    assert_rows_equal(stored(warehouse), [(2, "new")])


def test_table_does_not_overwrite_data_it_does_not_own(spark, warehouse, tmp_path):
    unrelated_file = tmp_path / "warehouse" / "dim_geo" / "notes.txt"
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("someone's work")
    with pytest.raises(TablePathConflictError):
        warehouse["dim_geo"].replace(warehouse["dim_geo"].empty())
    assert unrelated_file.exists()

    full_reload(create_export_df(spark, [event()]), warehouse)
    conflicting_table = replace(warehouse["fact_events"], schema=FACT_EVENTS_SCHEMA[:2])
    with pytest.raises(TablePathConflictError):
        conflicting_table.replace(conflicting_table.empty())
    assert_rows_equal(stored(warehouse), [(5, "U1")])


def test_repair_reloads_only_changed_partitions(spark, warehouse):
    unchanged = event(day=3)
    original = event(day=4, stream_id="a")
    load_days(
        create_export_df(spark, [unchanged, original, event(day=5)]),
        warehouse,
        days(3, 6),
    )
    corrected = original | {"stream_id": None, "platform": "a"}
    export_df = create_export_df(
        spark, [unchanged, corrected, event(day=6), event(day=6)]
    )
    repaired_df = repair_days(export_df, warehouse, days(3, 6))
    assert_rows_equal(repaired_df, [(jan(4), 1, 1), (jan(5), 1, 0), (jan(6), 0, 2)])
    assert_rows_equal(warehouse["fact_events"].read(), flatten_events(export_df))
    assert repair_days(export_df, warehouse, days(3, 6)).isEmpty()


def test_build_fails_on_missing_or_empty_fact_table(spark, warehouse):
    export_df = create_export_df(spark, make_purchase_session())
    with pytest.raises(build.EmptyFactError):
        build.build_model(export_df, warehouse)
    warehouse["fact_events"].create()
    assert len(warehouse["fact_events"].read().columns) == 66
    with pytest.raises(build.EmptyFactError):
        build.build_model(export_df, warehouse)


def test_backfill_resumes_from_failed_chunk(spark, warehouse):
    export_df = create_export_df(spark, INITIAL_BATCH)
    failing_col = F.when(F.col("shard") == "20210106", F.raise_error("unreadable"))
    failing_df = export_df.repartition(2).withColumn(
        "platform", failing_col.otherwise(F.col("platform"))
    )
    with pytest.raises(SparkRuntimeException, match="unreadable"):
        refresh.load_in_chunks(failing_df, warehouse, days(3, 6), 2)
    assert refresh.load_in_chunks(export_df, warehouse, days(3, 6), 2, resume=True) == [
        days(5, 6)
    ]
    assert (
        refresh.load_in_chunks(export_df, warehouse, days(3, 6), 2, resume=True) == []
    )
    assert_rows_equal(warehouse["fact_events"].read(), flatten_events(export_df))


@pytest.mark.parametrize(
    "next_run", [days(5, 6), days(7, 8)], ids=["repeated", "moved on"]
)
def test_incremental_refresh_matches_full_rebuild_after_crash(
    spark, warehouse, monkeypatch, next_run
):
    refresh.refresh_window(
        create_export_df(spark, INITIAL_BATCH), warehouse, days(3, 6)
    )
    restated_df = create_export_df(spark, RESTATED_BATCH)

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(incremental, "merge_touched", crash)
        refresh.refresh_window(restated_df, warehouse, days(5, 6), incremental=True)
    model = refresh.refresh_window(restated_df, warehouse, next_run, incremental=True)
    assert_derived_tables_are_current(warehouse)
    assert_rows_equal(
        model["dim_user"].select("user_key", F.day("last_seen_date")),
        [("night", 4), ("quiet", 3), ("fresh", 6)],
    )
    incremental.reload_and_merge(restated_df, warehouse, days(5, 6))
    assert_derived_tables_are_current(warehouse)


def test_merge_reads_only_events_in_window_despite_long_running_session(
    spark, warehouse
):
    history = [
        event(user="stuck", day=day, revenue=0.1, user_id=str(day))
        for day in range(1, 7)
    ]
    refresh.refresh_window(create_export_df(spark, history), warehouse, days(1, 5))
    incremental.reload_and_merge(
        create_export_df(spark, history), warehouse, days(6, 6)
    )
    for file in Path(warehouse["fact_events"].path).glob(
        "date_key=2021-01-0[1-4]/*.parquet"
    ):
        file.write_text("deliberately corrupted for the test, so that reading it fails")

    incremental.reload_and_merge(
        create_export_df(spark, RESTATED_BATCH), warehouse, days(5, 6)
    )
    events_df = flatten_events(create_export_df(spark, history[:4] + RESTATED_BATCH))
    for name, spec in incremental.DERIVED_TABLE_SPECS.items():
        assert_rows_equal(warehouse[name].read(), spec.build(events_df))


def test_merges_and_rebuilds_can_be_interleaved(spark, warehouse):
    initial_df = create_export_df(spark, INITIAL_BATCH)
    refresh.refresh_window(initial_df, warehouse, days(3, 5))
    incremental.reload_and_merge(initial_df, warehouse, days(6, 6))
    refresh.refresh_window(
        create_export_df(spark, RESTATED_BATCH), warehouse, days(5, 6)
    )
    incremental.reload_and_merge(initial_df, warehouse, days(4, 4))
    assert_derived_tables_are_current(warehouse)


def test_events_join_to_own_items_and_params_not_quarantined_rows(spark, warehouse):
    def make_same_key_event(name, **fields):
        return event(
            params=[make_param("twin", name)],
            items=[item(name)],
            platform=name,
            **fields,
        )

    def assert_joined_rows(expected):
        views = build.bind_history_views(export_df, warehouse, days(5, 6))
        joined_df = warehouse["fact_events"].read().select("event_id", "platform")
        params_df = views["bridge_event_params"].where("param_key = 'twin'")
        for child_df in (views["fact_event_items"], params_df):
            assert child_df.count() == 3
            joined_df = joined_df.join(child_df, "event_id")
        assert_rows_equal(
            joined_df.select("platform", "item_id", "string_value"),
            [(n, n, n) for n in expected],
        )

    export_df = create_export_df(
        spark,
        [
            make_same_key_event("a", event_date=""),
            make_same_key_event("b", shard="20210106"),
            make_same_key_event("c"),
        ],
    )
    full_reload(export_df, warehouse)
    assert_joined_rows("abc")
    full_reload(create_export_df(spark, [event(day=6)]), warehouse)
    load_days(export_df, warehouse, days(5, 6))
    assert_joined_rows("c")
    build.store_item_fact(export_df, warehouse)
    assert_rows_equal(
        warehouse["fact_event_items"].read().select(F.count("event_id")), [(1,)]
    )
    load_days(export_df, warehouse, days(6, 6))
    assert_joined_rows("c")


def test_build_with_materialized_items_does_not_read_export(spark, warehouse):
    export_df = create_export_df(spark, make_purchase_session()).repartition(2)
    refresh.backfill(export_df, warehouse, days(5, 5))
    failing_df = export_df.where(F.raise_error(F.col("shard")).isNull())
    assert build.build_model(failing_df, warehouse)["dim_item"].count() == 2


def test_views_split_skewed_keys_detected_during_load(spark, warehouse, crowded):
    skewed_df = create_export_df(spark, [event(items=[item("x")])] * 50).repartition(5)
    model = refresh.backfill(skewed_df, warehouse, days(5, 5))
    assert any("/slices-" in file for file in model["bridge_event_params"].inputFiles())
    for name in ("fact_event_items", "bridge_event_params"):
        assert_rows_equal(
            model[name].select("event_id"), model["fact_events"].select("event_id")
        )


def test_refresh_updates_materialized_items_from_window_only_export(spark, warehouse):
    names_by_day = {3: "oldest", 4: "old", 5: "withdrawn"}
    history = [
        event(day=day, items=[item("x", item_name=name)])
        for day, name in names_by_day.items()
    ]
    refresh.backfill(create_export_df(spark, history), warehouse, days(3, 5))
    assert_rows_equal(spark.sql("SELECT item_name FROM dim_item"), [("withdrawn",)])
    refresh.refresh_window(
        create_export_df(spark, [event(day=6, items=[item("y")])]),
        warehouse,
        days(5, 6),
    )
    line_items_sql = """
        SELECT day(events.date_key), dim_item.item_name
        FROM fact_events events JOIN fact_event_items USING (event_id)
        JOIN dim_item ON item_id = item_key
    """
    assert_rows_equal(spark.sql(line_items_sql), [(3, "old"), (4, "old"), (6, "y")])


def test_failed_quality_check_blocks_publishing_unless_waived(
    spark, warehouse, tmp_path
):
    def run_release(window, *waived):
        blocking_tests = release.release(
            export_df, warehouse, publish_dir, window, jan(20), waived
        )
        return (
            blocking_tests,
            dict(publish.count_published_rows(spark, publish_dir).collect())[
                "fact_events"
            ],
        )

    export_df = create_export_df(
        spark, [event(), event(day=6), event(day=6, event_date=None)]
    )
    publish_dir = str(tmp_path / "published")
    row_count_test = "fact_events_matches_source_row_count"
    assert run_release(days(5, 5)) == ([], 1)
    assert run_release(days(6, 6)) == ([row_count_test], 1)
    assert run_release(None, row_count_test) == ([], 2)
    results_df = warehouse["test_results"].read()
    assert (
        results_df.count() == 3 * 24
        and results_df.where("status = 'WARN'").count() == 3
    )
    assert_rows_equal(
        results_df.where("status = 'FAIL'").select("run", "waived"),
        [(2, False), (3, True)],
    )


def test_views_cover_only_loaded_range_and_published_model_supports_measures(
    spark, warehouse, tmp_path
):
    out_of_range_rows = [
        row | {"shard": "20210109", "event_date": "20210109"}
        for row in make_purchase_session()
    ]
    model = refresh.backfill(
        create_export_df(spark, make_purchase_session() + out_of_range_rows),
        warehouse,
        days(1, 6),
    )
    assert spark.table("fact_event_items").count() == 5
    publish.publish_model(model, str(tmp_path / "published"))
    published = publish.open_published(spark, str(tmp_path / "published"))
    assert len(published) == 10
    assert [
        len(published[name].columns) for name in ("fact_events", "fact_event_items")
    ] == [10, 7]
    facts = Facts.from_model(published, ["channel"])
    assert_rows_equal(
        compute_measures(facts, ["channel"], ["ecvr", "revenue"]),
        [("Organic Search", 1.0, 50.0)],
    )

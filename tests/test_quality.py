"""A valid model passes every quality rule, and each injected fault fails only the expected rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from footfall.plans.build import query_model
from footfall.plans.refresh import refresh_window
from footfall.quality import export_checks, keys, rules, verification
from footfall.sources.warehouse import Warehouse
from tests.compare import assert_rows_equal
from tests.events import (
    days,
    event,
    create_export_df,
    jan,
    make_param,
    make_purchase_session,
)

EVENTS = [*make_purchase_session(), event(day=6, session=2), event(day=7, user=None)]


@pytest.fixture(scope="module")
def export(spark):
    return create_export_df(spark, EVENTS)


@pytest.fixture(scope="module")
def root(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("sound"))


@pytest.fixture(scope="module")
def model(spark, export, root):
    return refresh_window(export, Warehouse(spark, root), days(5, 7), today=jan(8))


def get_failed_checks(model, export, today=jan(10)) -> list[tuple]:
    report = rules.quality_report(model, export, today).collect()
    assert len(report) == 24
    return [
        (row.test, row.status, row.failing_rows)
        for row in report
        if row.status != "PASS"
    ]


def test_valid_model_passes_all_checks(model, export):
    assert get_failed_checks(model, export) == []


def test_empty_fact_table_fails(model, export):
    empty_facts = {
        name: model[name].limit(0) for name in ("fact_events", "fact_sessions")
    }
    assert get_failed_checks(model | empty_facts, export) == [
        ("fact_events_not_empty", "FAIL", 1)
    ]


def test_reports_missing_day_duplicate_purchase_and_stale_data_by_severity(
    model, export
):
    events_df = model["fact_events"].where(F.col("date_key") != jan(6))
    purchase_df = events_df.where("event_name = 'purchase'")
    invalid_df = events_df.union(purchase_df).union(
        purchase_df.withColumn("event_id", F.lit(None))
    )
    assert get_failed_checks(
        model | {"fact_events": invalid_df}, export, today=jan(11)
    ) == [
        ("event_id_and_date_key_not_null", "FAIL", 1),
        ("event_id_unique", "FAIL", 1),
        ("fact_events_matches_source_row_count", "FAIL", 1),
        ("sessions_account_for_all_events", "FAIL", 1),
        ("data_is_fresh", "WARN", 1),
        ("duplicate_purchase_transaction_ids", "WARN", 1),
        ("no_missing_days", "WARN", 1),
    ]


def test_duplicate_dimension_keys_fail(model, export):
    duplicated = {
        name: model[name].union(model[name]) for name in rules.KEYED_DIMENSIONS
    }
    expected = [
        (f"{name}_one_row_per_key", "FAIL", model[name].count()) for name in duplicated
    ]
    assert get_failed_checks(model | duplicated, export) == sorted(expected)


def test_empty_dimensions_orphan_all_rows_except_null_user_keys(model, export):
    invalid_model = model | {
        name: model[name].limit(0) for name in model if name.startswith("dim_")
    }
    expected = {"orphans_items_to_dim_item": 5}
    for fact, row_count in {"events": 8, "sessions": 3}.items():
        for dimension in ("device", "geo", "traffic_source", "date", "user"):
            expected[f"orphans_{fact}_to_dim_{dimension}"] = row_count - (
                dimension == "user"
            )
    assert {
        check: count for check, _, count in get_failed_checks(invalid_model, export)
    } == expected
    assert keys.orphan_rows(invalid_model, "fact_events", "dim_user").count() == 7
    assert keys.orphan_rows(model, "fact_event_items", "dim_item").isEmpty()


EXPECTED_ROW_COUNTS = {
    **{"fact_events": 8, "fact_sessions": 3, "fact_event_items": 5},
    **{"bridge_event_params": 20, "bridge_user_properties": 0},
    **{"dim_device": 2, "dim_geo": 1, "dim_traffic_source": 2, "dim_app_info": 0},
    **{"dim_item": 2, "dim_user": 1, "dim_date": 1_096},
}


def test_verify_model_returns_expected_counts(model):
    events_df = model["fact_events"]
    orphan_keys = {"geo_key": F.lit("lost"), "app_info_key": F.lit("app")}
    duplicate_df = events_df.where("event_name = 'purchase'").withColumns(
        orphan_keys | {"platform": F.lit("IOS")}
    )
    invalid_tables = {
        "fact_events": events_df.union(duplicate_df),
        "dim_user": model["dim_user"].union(model["dim_user"]),
    }
    row_counts = EXPECTED_ROW_COUNTS | {"fact_events": 9, "dim_user": 2}
    assert_rows_equal(
        verification.verify_model(model | invalid_tables),
        [
            *(("row_count", name, count, None) for name, count in row_counts.items()),
            *(
                ("dimension_keys", name, row_counts[name], EXPECTED_ROW_COUNTS[name])
                for name in rules.KEYED_DIMENSIONS
            ),
            ("duplicate_id", duplicate_df.first().event_id, 2, None),
            *(
                ("orphans", name, int(name == "geo"), None)
                for name in ("device", "geo", "traffic_source")
            ),
            ("platform", None, 8, 0),
            ("platform", "IOS", 1, 1),
        ],
    )


def test_post_backfill_checks_run_as_sql_in_new_session(spark, model, root):
    session = spark.newSession()
    counts_sql = " UNION ALL ".join(
        f"SELECT '{name}', count(*) FROM {name}" for name in model
    )
    assert_rows_equal(
        query_model(
            create_export_df(session, EVENTS), Warehouse(session, root), counts_sql
        ),
        EXPECTED_ROW_COUNTS.items(),
    )
    assert all(session.table(name).dtypes == df.dtypes for name, df in model.items())
    checks = {
        "SELECT event_id FROM fact_events GROUP BY event_id HAVING count(*) > 1": [],
        "SELECT count(*), count(DISTINCT device_key) FROM dim_device": [(2, 2)],
        "SELECT count(*) FROM fact_events ANTI JOIN dim_geo USING (geo_key)": [(0,)],
        "SELECT count(*), count(app_info_key) FROM fact_events GROUP BY platform": [
            (8, 0)
        ],
    }
    for statement, expected in checks.items():
        assert_rows_equal(session.sql(statement), expected)


def test_strict_validation_raises_on_blocking_problems_and_saves_offending_rows(
    spark, tmp_path
):
    lossy_df = create_export_df(
        spark, [event(at=None, params=[make_param("session_engaged", 1)]), event()]
    )
    problems_df = export_checks.validate_export(
        lossy_df, str(tmp_path), strict=True
    ).drop("shard")
    assert_rows_equal(
        problems_df, [("no_timestamp", 1, 2, False), ("wrong_slot", 1, 2, False)]
    )

    repeated_param_event = event(
        params=[make_param("ga_session_id", "only the first entry's slot matters")]
    )
    with pytest.raises(export_checks.BadExportError, match="1 repeated_param"):
        export_checks.validate_export(
            create_export_df(spark, [repeated_param_event]), str(tmp_path), strict=True
        )
    assert spark.read.parquet(f"{tmp_path}/offending_rows").first().problems == [
        "repeated_param"
    ]

"""Tests for audits of an export and a legacy loader's model, with hand-computed results."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest

from footfall.functions.dates import DAY
from footfall.operators.star import Relationship
from footfall.quality import audits, export_checks, keys
from footfall.sources.inputs import DECLARED_SCHEMAS
from tests.compare import assert_rows_equal
from tests.events import (
    days,
    event,
    create_events_df,
    create_export_df,
    item,
    jan,
    timestamp_micros,
    make_param,
)

DIMENSIONS = ("dim_device", "dim_geo")


@pytest.fixture(scope="module")
def model(spark):
    base_schema = "user_key string, session_id long, date_key date, device_key string, geo_key string"
    events = [
        *[("a", 1, jan(1), "twice", "g", "copy")] * 2,
        ("a", 2, jan(1), "twice", "lost", "clash"),
        ("b", 3, jan(3), None, "lost", "clash"),
        (None, 4, jan(4), "same", "g", None),
        (None, None, None, "same", "lost", None),
        ("c", 6, jan(4), "same", "g", "clash"),
    ]
    sessions = [
        ("a", 1, jan(1), "twice", "g", 2),
        *[("b", 3, jan(3), "lost", "g", 1)] * 2,
        (None, 4, jan(4), "same", "g", 9),
        ("z", 5, jan(4), "same", "g", 1),
        ("c", 6, jan(4), "same", "g", 1),
    ]
    devices = [("twice", None), ("twice", ""), *[("same", "x")] * 3, (None, "x")]
    return {
        "fact_events": spark.createDataFrame(events, f"{base_schema}, event_id string"),
        "fact_sessions": spark.createDataFrame(
            sessions, f"{base_schema}, event_count long"
        ),
        "dim_device": spark.createDataFrame(
            devices, "device_key string, browser string"
        ),
        "dim_geo": spark.createDataFrame([("g", "x")], "geo_key string, city string"),
    }


def test_null_foreign_key_is_orphan_even_if_dimension_has_null_key(model):
    assert_rows_equal(
        keys.find_orphan_keys(model, ("fact_events", "fact_sessions"), DIMENSIONS),
        [
            ("events", "device", None, 1, 1, jan(3), jan(3)),
            ("events", "geo", "lost", 3, 2, jan(1), jan(3)),
            ("sessions", "device", "lost", 2, 1, jan(3), jan(3)),
        ],
    )


def test_orphan_rows_are_reported_once_and_optional_keys_allow_nulls(model):
    orphans = keys.orphan_rows(model, "fact_events", *DIMENSIONS)
    expected = [(2, False, True), (3, True, True), (None, False, True)]
    assert_rows_equal(orphans.select("session_id", "no_device", "no_geo"), expected)
    optional_relationships = {
        "dim_device": Relationship("device_key", "device_key", (), optional=True)
    }
    assert keys.orphan_rows(
        model, "fact_events", "dim_device", links=optional_relationships
    ).isEmpty()


def test_duplicate_keys_conflict_only_when_rows_differ(model):
    assert_rows_equal(
        keys.find_key_conflicts(model, DIMENSIONS),
        [("device", 6, 2, 1, 2, 1, 3 * 1 + 3 * 2), ("geo", 1, 1, 0, 0, 0, 0)],
    )


def test_duplicate_id_audit_ranks_nulls_first_on_ties_and_separates_copies_from_collisions(
    model,
):
    assert_rows_equal(
        audits.find_duplicate_event_ids(model["fact_events"]),
        [(1, "clash", 3, 3, 3), (2, None, 2, 2, 3), (3, "copy", 2, 1, 3)],
    )


def test_session_reconciliation_reports_first_failed_check(model):
    assert_rows_equal(
        audits.session_reconciliation(model["fact_events"], model["fact_sessions"]),
        [
            ("a", 2, 1, 0, 0, "missing"),
            ("b", 3, 1, 2, 2, "split"),
            (None, 4, 1, 1, 9, "miscounted"),
            ("z", 5, 0, 1, 1, "no_events"),
        ],
    )


def test_daily_counts_cover_loaded_date_range_including_gaps(spark, model):
    export = create_export_df(spark, [event(day=day) for day in (1, 3, 3, 4, 4, 9)])
    assert_rows_equal(
        audits.reconcile_daily_counts(model["fact_events"], export),
        [
            (jan(1), 1, 3, 2, "surplus"),
            (jan(2), 0, 0, 0, "missing"),
            (jan(3), 2, 1, -1, "short"),
            (jan(4), 2, 2, 0, "ok"),
        ],
    )
    assert audits.reconcile_daily_counts(
        model["fact_events"].limit(0), export
    ).isEmpty()


def test_duplicate_transaction_excess_revenue_excludes_earliest_purchase(spark):
    purchases = [("a", None, 100.0), ("a", 1, 2.0), (None, 1, 5.0), ("b", 9, None)]
    rows = [
        event("purchase", user, at=offset, revenue=revenue, order="T")
        for user, offset, revenue in purchases
    ]
    rows += [
        event("purchase", order=order)
        for order in ("(not set)", "(not set)", None, None, "t")
    ]
    assert_rows_equal(
        audits.find_duplicate_transactions(create_events_df(spark, rows)),
        [
            (
                "T",
                4,
                2,
                timestamp_micros(jan(5), 1),
                timestamp_micros(jan(5), 9),
                107.0,
                102.0,
            )
        ],
    )


def test_order_reconciliation_flags_differences_of_at_least_one_cent(spark):
    line_items = [item("a", price=0.1), item("b", price=0.2)]
    orders = {
        "exact": (0.3, line_items),
        "near": (0.309, line_items),
        "off": (0.29, line_items),
        "bare": (4.0, None),
    }
    rows = [
        event("purchase", order=o, revenue=revenue, items=items)
        for o, (revenue, items) in orders.items()
    ]
    assert_rows_equal(
        audits.order_item_reconciliation(create_events_df(spark, rows)).drop(
            "user_key", "event_timestamp"
        ),
        [("off", 2, 0.29, 0.3, -0.01), ("bare", 0, 4.0, 0.0, 4.0)],
    )


def test_revenue_without_user_or_session_is_unattributed(spark):
    no_consent = {"privacy_info": {"analytics_storage": "No"}}
    rows = [
        event(user=None, revenue=1.0, **no_consent),
        event(session=None, revenue=2.0, **no_consent),
    ]
    assert_rows_equal(
        audits.compute_consent_coverage(
            create_events_df(spark, [*rows, event(revenue=4.0, **no_consent), event()])
        ),
        [(None, "No", 3, 1, 1, 7.0, 3.0), (None, None, 1, 0, 0, 0.0, 0.0)],
    )


def test_parameter_profile_counts_event_once_for_duplicate_keys(spark):
    param_lists = [
        [make_param("k", ""), make_param("k", 1)],
        [{"key": "k"}, make_param(None, 0.5)],
        [],
        None,
    ]
    assert_rows_equal(
        export_checks.profile_parameters(
            create_export_df(
                spark, [event(event_params=params) for params in param_lists]
            )
        ),
        [
            ("page_view", "k", 3, 2, 0.5, 1, 1, 0, 0, 1),
            ("page_view", None, 1, 1, 0.25, 0, 0, 0, 1, 0),
        ],
    )


def test_restatement_diff_matches_by_event_key_then_content(spark):
    original = [
        event(user="copy"),
        event(user="copy"),
        event(revenue=5.0),
        event(day=6),
        event(day=7),
    ]
    restated = [event(user="copy"), event(revenue=3.0), event(user="late", revenue=0.5)]
    assert_rows_equal(
        export_checks.diff_restated_shards(
            create_export_df(spark, original),
            create_export_df(spark, restated),
            days(5, 6),
        ),
        [("20210105", 1, 1, 1, 1, -1.5), ("20210106", 0, 0, 0, 1, 0.0)],
    )


def test_lookback_coverage_uses_only_successful_runs_and_local_dates(spark):
    run_time = datetime(2021, 1, 7, 3, tzinfo=UTC)
    run_log = [(1, run_time, 1, True), (2, run_time, 5, False), (3, run_time, 0, True)]
    runs = spark.createDataFrame(run_log, DECLARED_SCHEMAS["refresh_runs"])
    max_covered_delay = int(run_time.timestamp()) * 1_000_000 - timestamp_micros(jan(5))
    delays = (None, max_covered_delay, max_covered_delay + 1, 3 * DAY)
    rows = [
        *(event(event_server_timestamp_offset=d) for d in delays),
        event(day=4),
        event(at=None),
    ]
    assert_rows_equal(
        export_checks.lookback_coverage(
            create_export_df(spark, rows), runs, "America/Los_Angeles"
        ),
        [(jan(4), 1, 0, None, 1, 1), (jan(5), 4, 1, run_time, 2, 4)],
    )

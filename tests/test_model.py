"""Test dimension tables, sessionization and star schema relationships."""

from __future__ import annotations

from datetime import date

import pytest

from footfall.functions.channels import DEFAULT_SITES
from footfall.functions.selection import Selection
from footfall.operators import dimensions, sessions, star
from footfall.operators.flatten import flatten_events
from footfall.sources.warehouse import MODEL_TABLES
from tests.compare import assert_rows_equal
from tests.events import (
    days,
    event,
    create_events_df,
    create_export_df,
    item,
    jan,
    make_param,
    make_purchase_session,
)

MIDNIGHT = 14 * 3600


def build_model(spark, rows) -> dict:
    export_df = create_export_df(spark, rows)
    events_df = flatten_events(export_df)
    derived_tables = star.build_derived_tables(
        events_df, export_df, DEFAULT_SITES, today=jan(31)
    )
    return (
        {"fact_events": events_df} | derived_tables | star.build_array_views(export_df)
    )


def test_single_session_end_to_end(spark):
    model = build_model(spark, make_purchase_session())
    for name, (schema, _) in MODEL_TABLES.items():
        assert model[name].schema.simpleString() == schema.simpleString()
    assert model["fact_event_items"].count() == 5
    assert model["dim_app_info"].isEmpty()
    dim_columns = ["first_user_default_channel_group", "device_category", "day_name"]
    fact_columns = [
        "event_count",
        "session_duration_seconds",
        "session_revenue_usd",
        "entrance_page",
    ]
    session_df = star.star_join(model, "fact_sessions", dim_columns).select(
        *fact_columns, *dim_columns
    )
    assert_rows_equal(
        session_df, [(6, 310, 50.0, "/store", "Organic Search", "mobile", "Tuesday")]
    )


def test_dim_user_keeps_last_non_null_user_id_but_latest_ltv_even_if_null(spark):
    rows = [event(at=0, user_id="A", user_ltv={"revenue": 5.0}), event(at=1, day=6)]
    user = dimensions.dim_user(create_events_df(spark, rows)).first()
    assert (user.user_id, user.user_ltv_revenue, user.last_seen_date) == (
        "A",
        None,
        jan(6),
    )


def test_null_and_empty_string_share_one_dimension_row(spark):
    rows = [
        event(at=offset, traffic_source={"name": name})
        for offset, name in enumerate(["", None])
    ]
    sources_df = dimensions.dim_traffic_source(create_events_df(spark, rows))
    assert_rows_equal(sources_df.select("traffic_campaign"), [(None,)])


def test_timestamp_ties_resolve_to_max_attribute_values(spark):
    rows = [event(device={"language": language}) for language in ["de", "fr", None]]
    rows.append(event(at=None, device={"language": "zu"}))
    assert_rows_equal(
        dimensions.dim_device(create_events_df(spark, rows)).select("language"),
        [("fr",)],
    )


def test_dim_date_extends_to_end_of_next_year(spark):
    date_range = star.get_date_range(dimensions.dim_date(spark, today=jan(5)))
    assert (date_range.start, date_range.end) == (date(2020, 1, 1), date(2022, 12, 31))


def test_sessions_span_midnight_and_are_grouped_by_user(spark):
    rows = [
        event(user="a", at=MIDNIGHT - 60),
        event(user="a", at=MIDNIGHT + 60, event_date="20210106"),
        event(user=None, at=0.9),
        event(user=None, at=2.1, params=[make_param("session_engaged", "0")]),
        event(user="a", session=None),
    ]
    sessions_df = sessions.fact_sessions(create_events_df(spark, rows))
    assert_rows_equal(
        sessions_df.select(
            "user_key", "date_key", "session_duration_seconds", "is_engaged"
        ),
        [("a", jan(5), 120, None), (None, jan(5), 1, False)],
    )


def test_sessionization_splits_on_inactivity_over_thirty_minutes(spark):
    rows = [
        event(at=offset, session=session_id)
        for session_id, offset in enumerate([0, 1800, 3600.000001])
    ]
    sessions_df = sessions.sessionize_by_inactivity(create_events_df(spark, rows))
    assert_rows_equal(
        sessions_df.select("visit_number", "exported_sessions", "is_engaged"),
        [(1, 2, True), (2, 1, False)],
    )


def test_dimension_filters_propagate_only_to_related_facts(spark):
    rows = [
        event(user="kept", device={"category": "mobile"}, geo={"country": ""}),
        event(user="desktop", device={"category": "desktop"}, items=[item("x")]),
        event(
            user="abroad", device={"category": "mobile"}, geo={"country": "Elsewhere"}
        ),
        event(user="later", device={"category": "mobile"}, items=[item("y")], day=9),
    ]
    filtered = star.filter_model(
        build_model(spark, rows), Selection(days(5, 6), ["mobile"], [None])
    )
    assert_rows_equal(filtered["fact_events"].select("user_key"), [("kept",)])
    assert_rows_equal(filtered["fact_sessions"].select("user_key"), [("kept",)])
    assert_rows_equal(filtered["fact_event_items"].select("item_id"), [("x",)])
    assert filtered["dim_user"].count() == 4


def test_star_join_uses_latest_item_name(spark):
    old_item = item("x", item_name="old")
    new_item = item("x", item_name="new")
    model = build_model(spark, [event(items=[old_item]), event(at=1, items=[new_item])])
    joined_df = star.star_join(model, "fact_event_items", ["item_name", "year"])
    assert_rows_equal(joined_df.select("item_name", "year"), [("new", 2021)] * 2)
    with pytest.raises(ValueError, match="country"):
        star.star_join(model, "fact_event_items", ["country"])


def test_star_schema_has_thirteen_relationships():
    assert (
        sum(len(relationship.facts) for relationship in star.RELATIONSHIPS.values())
        == 13
    )

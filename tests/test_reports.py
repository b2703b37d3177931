"""Tests for measures, reporting periods and the edge cases of each report."""

from __future__ import annotations

from datetime import date

import pytest

from footfall.functions.selection import Selection
from footfall.operators.measures import (
    Facts,
    compute_measures,
    compute_measures_with_total,
)
from footfall.operators.periods import (
    Period,
    ReportScope,
    describe_period,
    period_measures,
)
from footfall.plans.publish import (
    build_acquisition_page,
    get_page_attributes,
    write_saved_pages,
)
from footfall.reports import breakdowns, comparisons, saved, verdicts
from footfall.sources.folders import materialize
from footfall.sources.inputs import DECLARED_SCHEMAS
from tests.compare import assert_rows_equal
from tests.events import days, event, create_events_df, jan, make_purchase_session
from tests.test_model import build_model

TOTAL_USERS_FILTER = "kpi = 'Total users'"


def build_facts(spark, rows) -> Facts:
    return Facts.from_events(create_events_df(spark, rows), ["source"])


def make_visitor_events(source, count, day=2, buyers=0) -> list[dict]:
    return [
        event(
            "purchase" if n < buyers else "page_view",
            f"{source}{day}-{n}",
            day,
            source=source,
        )
        for n in range(count)
    ]


def compare_second_day_to_first(spark, rows):
    scope = ReportScope.of(build_facts(spark, rows), Selection(days(2, 2)))
    return materialize(period_measures(scope, "source"), "test")


@pytest.fixture(scope="module")
def movers(spark):
    user_counts = {
        "gone": (2, 0),
        "new": (0, 3),
        "grown": (1, 4),
        "flat": (2, 2),
        "eighth": (8, 7),
    }
    rows = [
        row
        for source, daily_counts in user_counts.items()
        for day, count in enumerate(daily_counts, start=1)
        for row in make_visitor_events(source, count, day)
    ]
    return compare_second_day_to_first(spark, rows)


def test_measures_for_single_session(spark):
    totals_df = compute_measures(build_facts(spark, make_purchase_session()))
    assert_rows_equal(totals_df, [(1, None, 1, 1, 50.0, 1.0, 1.0, 50.0)])


def test_null_users_count_as_one_user(spark):
    facts = build_facts(
        spark, [event(user="a"), event(user=None), event(user=None, at=1)]
    )
    assert_rows_equal(compute_measures(facts, names=["total_users"]), [(2,)])


def test_sources_can_share_users_and_have_purchases_without_sessions(spark):
    facts = build_facts(spark, [event(source="a"), event("purchase", at=1, source="b")])
    assert_rows_equal(
        compute_measures(facts, ["source"], ["sessions", "purchases", "ecvr"]),
        [("a", 1, None, None), ("b", None, 1, None)],
    )
    assert_rows_equal(
        breakdowns.compute_shares(facts).select("user_share"), [(1.0,), (1.0,)]
    )


def test_revenue_is_exact_regardless_of_partitioning(spark):
    events_df = create_events_df(
        spark, [event(revenue=amount) for amount in [0.1] * 30 + [1e12, -1e12]]
    )
    for num_partitions in (1, 16):
        facts = Facts.from_events(events_df.repartition(num_partitions))
        assert compute_measures(facts, names=["revenue"]).first().revenue == 3.0


def test_comparison_requires_data_from_start_of_previous_period():
    assert Period(days(15, 28), first_data_date=jan(1)).available
    assert not Period(days(15, 28), first_data_date=jan(2)).available


def test_placeholder_year_is_treated_as_valid_date(spark):
    facts = build_facts(spark, [event(event_date="00010101"), event(user="U2")])
    period_df = describe_period(ReportScope.of(facts))
    assert_rows_equal(
        period_df.select("first_data_date", "available"), [(date.min, True)]
    )


def test_period_change_for_lost_and_new_sources(movers):
    changes_df = (
        comparisons.compute_period_change(movers)
        .where(TOTAL_USERS_FILTER)
        .where("source IN ('gone', 'new')")
    )
    assert_rows_equal(
        changes_df.select("source", "change_pct"), [("gone", -1.0), ("new", None)]
    )


def test_variance_is_scaled_by_largest_change_and_zero_counts_as_up(movers):
    variance_df = (
        comparisons.build_variance_table(movers)
        .where(TOTAL_USERS_FILTER)
        .where("source < 'h'")
    )
    assert_rows_equal(
        variance_df.select("source", "direction", "variance_ratio"),
        [
            ("eighth", "down", -1 / 3),
            ("flat", "up", 0.0),
            ("gone", None, None),
            ("grown", "up", 1.0),
        ],
    )


def test_relative_variance_is_capped_and_rounds_half_away_from_zero(movers):
    assert_rows_equal(
        comparisons.compute_relative_variance(movers)
        .where(TOTAL_USERS_FILTER)
        .drop("kpi"),
        [
            ("new", None, None, False, True),
            ("grown", 300, 100, True, False),
            ("flat", 0, 0, False, False),
            ("eighth", -13, -13, False, False),
        ],
    )


def test_top_movers_keeps_ties_and_lift_breaks_ties_by_name_descending(movers):
    top_df = comparisons.top_movers(movers, n=1).where(TOTAL_USERS_FILTER)
    assert_rows_equal(
        top_df.select("source", "is_new"), [("grown", False), ("new", True)]
    )
    lift_and_drag_df = (
        comparisons.compute_lift_and_drag(movers)
        .where(TOTAL_USERS_FILTER)
        .drop("kpi", "total_change_pct")
    )
    assert_rows_equal(lift_and_drag_df, [(3.0, "new", 3.0, "gone", -2.0)])


def test_reports_handle_unavailable_comparison_period(spark):
    measures_df = compare_second_day_to_first(spark, make_visitor_events("a", 2))
    assert_rows_equal(
        comparisons.cards(measures_df).select("direction"), [("n/a",)] * 5
    )
    assert_rows_equal(
        comparisons.compute_lift_and_drag(measures_df).drop("kpi"), [(None,) * 6] * 5
    )
    assert comparisons.top_movers(measures_df).isEmpty()
    assert comparisons.compute_relative_variance(measures_df).isEmpty()


def test_reports_handle_empty_input(spark):
    facts = build_facts(spark, [])
    scope = ReportScope.of(facts)
    assert describe_period(scope).isEmpty()
    assert_rows_equal(
        comparisons.cards(period_measures(scope)).select("current_value"), [(None,)] * 5
    )
    assert_rows_equal(
        compute_measures_with_total(facts, "source"), [(True,) + (None,) * 9]
    )


def test_verdicts_at_threshold_boundaries(spark):
    sources = {
        "even": (200, 20, "Scale"),
        "leaky": (401, 10, "Fix funnel"),
        "gem": (100, 70, "Hidden gem"),
        "few": (99, 10, "Low data"),
        "dull": (199, 0, "Monitor"),
        "average": (201, 10, "Fix funnel"),
    }
    rows = [
        row
        for name, (n, buyers, _) in sources.items()
        for row in make_visitor_events(name, n, 2, buyers)
    ]
    verdicts_df = verdicts.channel_quality(compare_second_day_to_first(spark, rows))
    assert_rows_equal(
        verdicts_df.select("source", "verdict"), [(k, v[2]) for k, v in sources.items()]
    )


def test_filters_apply_to_page_but_not_to_comparison_availability(spark):
    mobile = {"device": {"category": "mobile"}}
    rows = [
        event(day=1),
        event("purchase", "m", day=2, revenue=7.0, **mobile),
        event(day=2),
    ]
    selection = Selection(days(2, 2), device_categories=["mobile"])
    facts = Facts.from_events(
        create_events_df(spark, rows), get_page_attributes(selection)
    )
    page = build_acquisition_page(facts, selection, kpi="Purchase revenue")
    assert_rows_equal(page["trend"], [("Purchase revenue", jan(2), 7.0)])
    assert_rows_equal(page["variance"].select("variance"), [(7.0,)])
    assert page["cards"].where(TOTAL_USERS_FILTER).first().current_value == 1
    with pytest.raises(ValueError, match="unknown KPI"):
        build_acquisition_page(facts, selection, kpi="Sessions")


def test_first_data_date_includes_sessionless_events_and_period_ends_at_last_session(
    spark,
):
    rows = [
        event(day=1, session=None),
        event(day=28),
        event(day=29),
        event(day=31, session=None),
    ]
    for facts in (build_facts(spark, rows), Facts.from_model(build_model(spark, rows))):
        scope = ReportScope.of(facts)
        assert scope.period == Period(days(15, 28), first_data_date=jan(1))
        assert_rows_equal(
            scope.facts.sessions.select("date_key", "sessions"), [(jan(28), 1)]
        )


def test_shared_target_axis_covers_current_and_previous_values(movers):
    axis_max = 1.15 * 8
    assert_rows_equal(
        comparisons.compare_to_target(movers).where(TOTAL_USERS_FILTER).drop("kpi"),
        [
            ("new", 3.0, None, None, False, 3 / axis_max, None),
            ("grown", 4.0, 1.0, 3.0, False, 4 / axis_max, 1 / axis_max),
            ("flat", 2.0, 2.0, 0.0, False, 2 / axis_max, 2 / axis_max),
            ("eighth", 7.0, 8.0, -0.125, True, 7 / axis_max, 8 / axis_max),
        ],
    )


def test_quadrant_axes_and_benchmark_include_sources_outside_top_n(spark):
    rows = (
        make_visitor_events("a", 4, buyers=1)
        + make_visitor_events(None, 4)
        + make_visitor_events("small", 2, buyers=2)
    )
    measures_df = compare_second_day_to_first(spark, rows)
    benchmark = (10, None, 0.3, None)
    shared_values = (100 / 3 / (1.15 * 0.4), 100 * 0.3 / 1.15, *benchmark)
    assert_rows_equal(verdicts.benchmark(measures_df), [benchmark])
    assert_rows_equal(
        verdicts.quadrant(measures_df, n=1),
        [("a", 1, 87.0, 21.7, *shared_values), (None, 1, 87.0, 0.0, *shared_values)],
    )


def build_new_user_scope(
    spark, attribute: str, counts: dict, *extra_events: dict
) -> ReportScope:
    """Build a scope from first visits on days 1 and 2, using each key as device category and country."""
    rows = [
        event("first_visit", f"{member} {day} {n}", day)
        | {"device": {"category": member}, "geo": {"country": member}}
        for member, daily_counts in counts.items()
        for day, count in enumerate(daily_counts, start=1)
        for n in range(count)
    ]
    facts = Facts.from_events(
        create_events_df(spark, [*rows, *extra_events]), [attribute]
    )
    return ReportScope.of(facts, Selection(days(2, 2)))


def test_momentum_merges_unknown_devices_and_scales_within_top_n(spark):
    counts = {None: (0, 1), "": (0, 1), "mobile": (6, 2), "tv": (9, 1), "gone": (5, 0)}
    assert_rows_equal(
        comparisons.compute_new_user_momentum(
            build_new_user_scope(spark, "device_category", counts), n=1
        ),
        [("Unknown", 0, 2, None, 2, None, 0.5), ("mobile", 0, 2, 6, -4, -4 / 6, -1.0)],
    )


def test_top_countries_keep_ties_and_flag_conversion_of_at_least_one_percent(spark):
    counts = {"A": (0, 100), "": (0, 25), "B": (0, 25), "C": (50, 24)}
    scope = build_new_user_scope(
        spark, "country", counts, event("purchase", "A 2 0", 2, geo={"country": "A"})
    )
    assert_rows_equal(
        verdicts.top_by_new_users(scope, n=2),
        [
            ("A", 100, 100.0, 0.01, True),
            (None, 25, 25.0, None, False),
            ("B", 25, 25.0, None, False),
        ],
    )


def test_sessionless_purchases_increase_benchmark_for_all_segments(spark):
    sessionless_purchases = [event("purchase", session=None, source="no visits")] * 2
    facts = build_facts(
        spark,
        make_visitor_events("a", 6, buyers=2)
        + make_visitor_events("", 2, buyers=2)
        + sessionless_purchases,
    )
    assert_rows_equal(
        verdicts.classify_segments(facts, ["source"], min_sessions=2),
        [
            ("source", "a", 6, 0.75, 1 / 3, "Fix funnel"),
            ("source", None, 2, 0.25, 1.0, "Hidden gem"),
        ],
    )


def test_group_shares_are_computed_before_top_n_filter(spark):
    counts = {"a": 3, "b": 3, "c": 2, None: 2, "cut": 1}
    facts = build_facts(
        spark,
        [row for source, n in counts.items() for row in make_visitor_events(source, n)],
    )
    assert_rows_equal(
        breakdowns.top_by_sessions(facts, "date_key", "source").drop("date_key"),
        [(s, 3, 1, 1, 3 / 11, 1.0) for s in "ab"]
        + [(s, 2, 3, 2, 2 / 11, 2 / 3) for s in ("c", None)],
    )


def test_cube_subtotals_count_distinct_users_and_differ_from_null_group(spark):
    facts = build_facts(
        spark, [event(source="a"), event(source="", at=1), event(user="U2")]
    )
    assert_rows_equal(
        breakdowns.build_slicer_cube(facts, ["source"]).select(
            "all_source", "source", "total_users", "sessions"
        ),
        [(True, None, 2, 2), (False, None, 2, 1), (False, "a", 1, 1)],
    )


def test_weeks_span_year_boundary_and_sessions_count_on_start_date(spark):
    facts = build_facts(
        spark, [event(day=3), event(day=4), event(user="U2", event_date=None)]
    )
    assert_rows_equal(
        breakdowns.aggregate_by_calendar(facts).select(
            "grain", "period_start", "total_users", "sessions"
        ),
        [
            ("week", date(2020, 12, 28), 1, 1),
            ("week", jan(4), 1, None),
            ("month", jan(1), 1, 1),
        ],
    )


SELECTIONS = [
    (1, jan(2), jan(2), None, []),
    (2, jan(2), jan(2), ["mobile", "mobile"], [None]),
    (3, jan(2), jan(3), None, None),
    (4, jan(2), jan(2), ["unknown"], None),
    (5, jan(3), jan(2), None, None),
]
SELECTED_EVENTS = [
    event(user="a", day=1),
    event(
        user="b", day=2, device={"category": "mobile"}, geo={"country": ""}, source="s"
    ),
    event(
        user="c", day=2, device={"category": "mobile"}, geo={"country": "X"}, source="t"
    ),
]


def test_saved_selections_handle_filters_missing_history_no_matches_and_reversed_dates(
    spark,
):
    facts = Facts.from_events(
        create_events_df(spark, SELECTED_EVENTS), list(saved.FILTERS)
    )
    selections_df = spark.createDataFrame(
        SELECTIONS, DECLARED_SCHEMAS["report_selections"]
    )
    assert_rows_equal(
        saved.kpis_by_selection(facts, selections_df)
        .where(TOTAL_USERS_FILTER)
        .drop("kpi"),
        [
            (1, jan(1), True, 2.0, 1.0, 1.0),
            (2, jan(1), True, 1.0, None, None),
            (3, date(2020, 12, 31), False, 2.0, None, None),
            (4, jan(1), True, None, None, None),
        ],
    )


def test_saved_pages_do_not_affect_each_other(spark, tmp_path):
    selections_df = spark.createDataFrame(
        SELECTIONS, DECLARED_SCHEMAS["report_selections"]
    )
    pages = write_saved_pages(
        build_model(spark, SELECTED_EVENTS), selections_df, str(tmp_path)
    )
    assert_rows_equal(
        pages["cards"].groupBy("selection_id").count(), [(n, 5) for n in (1, 2, 3, 4)]
    )
    assert_rows_equal(
        pages["trend"].select("selection_id", "value"), [(1, 2.0), (2, 1.0), (3, 2.0)]
    )
    shares_df = (
        pages["quality"].where("source = 's'").select("selection_id", "session_share")
    )
    assert_rows_equal(shares_df, [(1, 0.5), (2, 1.0), (3, 0.5)])

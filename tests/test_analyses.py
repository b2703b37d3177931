"""Boundary tests for each analysis, with hand-computed expected results."""

from __future__ import annotations

import pyarrow.parquet as pq

from footfall.analyses import (
    attribution,
    content,
    funnels,
    identity,
    retention,
    sales,
    shifts,
)
from footfall.catalog import named_queries
from footfall.operators.dimensions import dim_user, get_latest_user_properties
from footfall.operators.flatten import flatten_user_properties
from footfall.operators.measures import Facts
from footfall.operators.sessions import fact_sessions
from footfall.operators.star import build_dim_item_from_export
from tests.compare import assert_rows_equal
from tests.events import (
    arrow,
    event,
    create_events_df,
    create_export_df,
    item,
    jan,
    make_param,
    make_purchase_session,
)

HOUR = 3_600


def test_funnel_steps_can_span_hours_but_require_strict_order(spark):
    view, cart, checkout, purchase = funnels.CHECKOUT_STEPS
    sessions = {
        "slow": [(view, 0), (cart, HOUR), (checkout, HOUR + 1), (purchase, 5 * HOUR)],
        "second try": [
            (cart, 0),
            (view, 1),
            (checkout, HOUR),
            (cart, HOUR + 1),
            (purchase, HOUR + 2),
        ],
        "same instant": [(view, 0), (cart, 0)],
        "no view": [(cart, 0), (checkout, 1), (purchase, 2)],
    }
    rows = [
        event(name, user, at=offset)
        for user, steps in sessions.items()
        for name, offset in steps
    ]
    depths = funnels.session_depths(
        create_events_df(spark, rows), funnels.CHECKOUT_STEPS
    )
    expected = [("slow", 4), ("second try", 2), ("same instant", 1), ("no view", 0)]
    assert_rows_equal(depths.select("user_key", "depth"), expected)


def test_attribution_uses_inclusive_thirty_day_lookback(spark):
    def make_touchpoint(source, day, offset):
        return event(day=day, at=offset, params=[make_param("source", source)])

    rows = [
        make_touchpoint("too old", 1, -0.000001),
        make_touchpoint("oldest", 1, 0),
        make_touchpoint("newest", 31, 0),
        make_touchpoint("newest", 31, 0),
        make_touchpoint("afterwards", 31, 0.000001),
        event("purchase", day=31, revenue=10.0),
        event("purchase", user=None, day=31, revenue=4.0),
    ]
    assert_rows_equal(
        attribution.compare_attribution(create_events_df(spark, rows)),
        [
            ("first_touch", "oldest", 1.0, 10.0),
            ("last_touch", "newest", 1.0, 10.0),
            ("linear", "oldest", 0.5, 5.0),
            ("linear", "newest", 0.5, 5.0),
            *((model, "(direct)", 1.0, 4.0) for model in attribution.MODELS),
        ],
    )


def test_product_sales_counts_only_purchase_line_items(spark):
    events = create_events_df(spark, make_purchase_session())
    product_sales = sales.product_sales(events, build_dim_item_from_export(events))
    assert_rows_equal(
        product_sales.select("item_name", "units", "revenue_usd", "revenue_rank"),
        [("mug", 2, 30.0, 1), ("tee", 1, 20.0, 2)],
    )


def test_refund_is_attributed_to_earliest_order_date(spark):
    def make_refund(transaction_id):
        return event(
            "refund",
            day=9,
            ecommerce={"transaction_id": transaction_id, "refund_value_in_usd": 3},
        )

    purchases = [event("purchase", day=day, order="T", revenue=10.0) for day in (5, 6)]
    net_revenue = sales.net_revenue_by_day(
        create_events_df(spark, [*purchases, make_refund("T"), make_refund("other")])
    )
    assert_rows_equal(
        net_revenue.select(
            "date_key", "refunds", "unmatched_refunds", "net_revenue_usd"
        ),
        [(jan(5), 1, 0, 7.0), (jan(6), 0, 0, 10.0), (jan(9), 1, 1, -3.0)],
    )


def test_rolling_active_users_counts_distinct_users_within_window(spark):
    rows = [event(day=1), event(day=2), event(user=None, day=5)]
    active_users = retention.rolling_active_users(
        create_events_df(spark, rows), lengths=(1, 3)
    )
    expected = [(1, 1), (1, 1), (0, 1), (0, 1), (1, 1)]
    assert_rows_equal(
        active_users.drop("stickiness"),
        [(jan(day), *users) for day, users in enumerate(expected, 1)],
    )


def test_identity_stitching_links_devices_by_account_but_not_by_blank_or_colliding_ids(
    spark,
):
    sign_ins = [
        ("b", "x"),
        ("c", "x"),
        ("c", "y"),
        ("a", "y"),
        ("x", ""),
        ("d", ""),
        ("d", "a"),
    ]
    rows = [event(user=device, user_id=account) for device, account in sign_ins]
    rows += [event(user=None, user_id=account) for account in ("a", "x")]
    assert_rows_equal(
        identity.stitch_identities(create_events_df(spark, rows)),
        [
            ("a", "a", 3, 2),
            ("b", "a", 3, 2),
            ("c", "a", 3, 2),
            ("d", "d", 1, 1),
            ("x", "x", 1, 0),
        ],
    )


def test_event_funnel_allows_increasing_counts_and_always_returns_three_steps(spark):
    rows = [
        event("view_item"),
        event("add_to_cart"),
        event("add_to_cart", None),
        event("Purchase"),
    ]
    assert_rows_equal(
        funnels.event_funnel(create_events_df(spark, rows)),
        [
            (1, "view_item", 1, 1, None, None, 1.0),
            (2, "add_to_cart", 2, 2, 2.0, -1.0, 2.0),
            (3, "purchase", 0, 0, 0.0, 1.0, 0.0),
        ],
    )
    empty_funnel = funnels.event_funnel(create_events_df(spark, [])).select(
        "events", "overall_rate"
    )
    assert_rows_equal(empty_funnel, [(0, None)] * 3)


SALES = [
    event("purchase", at=None, items=[item("x", 2, item_brand="old", coupon="")]),
    event("purchase", items=[item(None, 1, 5.0, item_brand="old")]),
    event("view_item", at=1, items=[item("x", item_brand="new")]),
]


def test_sales_breakdown_uses_current_brand_and_line_item_coupon(spark):
    events = create_events_df(spark, SALES)
    known_item_metrics = (1, 1, 2, 20.0, 0.8)
    null_item_metrics = (1, 0, 1, 5.0, 0.2)
    assert_rows_equal(
        sales.sales_breakdown(events, build_dim_item_from_export(events)),
        [
            ("brand", "new", *known_item_metrics),
            ("brand", None, *null_item_metrics),
            ("coupon", "", *known_item_metrics),
            ("coupon", None, *null_item_metrics),
            ("category", None, 2, 1, 3, 25.0, 1.0),
        ],
    )


def test_sales_queries_include_purchases_with_null_timestamp(spark, tmp_path):
    pq.write_table(arrow(SALES), tmp_path / "export_events.parquet")
    for name in ("product_sales", "sql_item_sales"):
        assert_rows_equal(
            named_queries()[name](spark, str(tmp_path)).agg({"units": "sum"}), [(3,)]
        )


def test_cart_conversion_requires_same_product_and_session(spark):
    steps = [
        ("purchase", 1, "x"),
        *[("add_to_cart", 1, "xy")] * 2,
        ("add_to_cart", 2, "x"),
    ]
    rows = [
        event(
            name,
            None,
            at=offset,
            session=session,
            items=[*map(item, products), item(None)],
        )
        for offset, (name, session, products) in enumerate(
            [*steps, ("purchase", 3, "y")]
        )
    ]
    assert_rows_equal(
        sales.carted_not_bought(create_events_df(spark, rows)),
        [("x", 2, 1, 0.5), ("y", 1, 1, 1.0)],
    )


def test_sale_is_attributed_to_last_list_and_promotion_impressions(spark):
    def make_list_view(list_id, offset, product="x", **fields):
        return event(
            "view_item_list",
            at=offset,
            items=[item(product, item_list_id=list_id)],
            **fields,
        )

    rows = [
        *(
            make_list_view("early", 0),
            make_list_view("a", 5),
            make_list_view("b", 5),
            make_list_view("b", 5),
            make_list_view("late", 6),
        ),
        make_list_view("b", 0, "y", session=2),
        event("view_promotion", items=[item("x")]),
        event("purchase", at=5, items=[item("x"), item("x", price=1.0), item("y")]),
    ]
    assert_rows_equal(
        sales.placement_sales(create_events_df(spark, rows)),
        [
            *(("list", list_id, 1, 1, 0, 0, 0.0) for list_id in ("early", "a", "late")),
            ("list", "b", 3, 2, 2, 1, 11.0),
            ("promotion", None, 1, 1, 2, 1, 11.0),
        ],
    )


def make_page_event(page: str, *params: dict, **fields) -> dict:
    return event(params=[make_param("page_location", page), *params], **fields)


def test_page_flow_includes_entrances_self_transitions_and_exits(spark):
    views = [("/b", 0), ("/a?x", 0), ("/a#y", 0), ("/b", 1)]
    rows = [
        *(make_page_event(page, at=offset) for page, offset in views),
        make_page_event("/b", session=2),
        event(at=2),
    ]
    assert_rows_equal(
        content.page_flow(create_events_df(spark, rows)),
        [
            (None, "/a", 1, 1, 0.5),
            (None, "/b", 1, 1, 0.5),
            ("/a", "/b", 1, 1, 1.0),
            ("/b", "/b", 1, 1, 1 / 3),
            ("/b", None, 2, 2, 2 / 3),
        ],
    )


def test_session_with_unknown_engagement_counts_as_bounce(spark):
    rows = [
        make_page_event("/a", make_param("session_engaged", "1")),
        event("purchase", at=10.9),
        make_page_event("/a", session=2, at=None),
        make_page_event("/a?x", session=3, at=None),
    ]
    assert_rows_equal(
        content.landing_pages(fact_sessions(create_events_df(spark, rows))),
        [("/a", 2, 1, 0.5, 0.5, 10.0, 1), ("/a?x", 1, 0, 0.0, 1.0, None, 0)],
    )


def test_page_engagement_uses_latest_non_null_title_and_sums_time_over_all_events(
    spark,
):
    rows = [
        make_page_event(
            "/a?x#y", make_param("page_title", "old"), make_param("entrances", 1)
        ),
        make_page_event("/a#y", make_param("page_title", "new"), at=1),
        make_page_event(
            "/a",
            make_param("engagement_time_msec", 3_000),
            name="scroll",
            user=None,
            at=2,
        ),
        make_page_event("/a/"),
    ]
    assert_rows_equal(
        content.page_engagement(create_events_df(spark, rows)),
        [("/a", "new", 2, 1, 2, 3_000, 1.5), ("/a/", None, 1, 0, 1, 0, 0.0)],
    )


def test_event_is_counted_once_per_param_value(spark):
    repeated_param_event = event(
        revenue=2.0,
        params=[make_param("k", "7"), make_param("k", 7), make_param("k", 0.5)],
    )
    rows = [
        repeated_param_event,
        event(user=None, params=[make_param("k", 7)]),
        event(params=[make_param("K", 7)]),
    ]
    assert_rows_equal(
        content.events_by_param(create_events_df(spark, rows), ["k"]),
        [("k", "7", "page_view", 2, 2, 2.0), ("k", None, "page_view", 1, 1, 2.0)],
    )


def test_same_day_sessions_do_not_count_as_returning_user(spark):
    rows = [
        event(),
        event(session=2),
        event(user="undated", event_date=None),
        event(user=None),
    ]
    rows += [
        event(user="back", day=day, user_ltv={"revenue": float(day)}) for day in (5, 8)
    ]
    assert_rows_equal(
        retention.returning_users(dim_user(create_events_df(spark, rows))),
        [("single_day", 1, 0.5, 0.0, None), ("returning", 1, 0.5, 3.0, 8.0)],
    )


def test_cohort_retention_skips_inactive_weeks_and_accumulates_revenue(spark):
    rows = [
        event(day=4, revenue=4.0),
        event(user="U2", day=10),
        event(day=18, revenue=2.0),
    ]
    assert_rows_equal(
        retention.cohort_retention(
            create_events_df(spark, [*rows, event(user="U3", day=11)])
        ),
        [
            (jan(4), 0, 2, 2, 1.0, 4.0, 2.0),
            (jan(4), 2, 2, 1, 0.5, 2.0, 3.0),
            (jan(11), 0, 1, 1, 1.0, 0.0, 0.0),
        ],
    )


def test_weekly_shift_requires_three_standard_errors_and_two_complete_weeks(spark):
    traffic = [("gone", 4, 9), ("small", 4, 8), (None, 17, 9), ("partial week", 18, 30)]
    rows = [
        event(user=f"{s}{n}", day=day, source=s)
        for s, day, count in traffic
        for n in range(count)
    ]
    assert_rows_equal(
        shifts.weekly_shifts(
            Facts.from_events(create_events_df(spark, rows), ["source"])
        ),
        [("gone", jan(11), 0, 9, -1.0, "down"), (None, jan(11), 9, 0, None, "up")],
    )


def test_latest_user_property_uses_set_timestamp_and_breaks_ties_by_max_value(spark):
    values = [("tie a", 2), ("tie b", 2), ("z older", 1), ("z undated", None)]
    properties = (
        {"string_value": value, "set_timestamp_micros": set_at}
        for value, set_at in values
    )
    rows = [
        event(at=n, user_properties=[{"key": "k", "value": prop}])
        for n, prop in enumerate(properties)
    ]
    assert_rows_equal(
        get_latest_user_properties(
            flatten_user_properties(create_export_df(spark, rows))
        ),
        [("U1", "k", "tie b", None, None, None, 2, 1)],
    )

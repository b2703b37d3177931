"""Test event ID generation, dimension keys, date parsing and parameter promotion."""

from __future__ import annotations

from hashlib import md5
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException

from footfall.functions.params import Param
from footfall.operators import flatten
from footfall.operators.event_ids import with_event_ids
from footfall.operators.star import build_array_views
from footfall.plans.sql_functions import register_table_functions
from footfall.sources.model_schema import FACT_EVENTS_SCHEMA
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
from tests.odd_rows import generate_edge_case_events


def digest(text: str) -> str:
    return md5(text.encode()).hexdigest()


def test_fact_events_matches_declared_schema(spark):
    events_df = flatten.flatten_events(create_export_df(spark, make_purchase_session()))
    assert events_df.schema.simpleString() == FACT_EVENTS_SCHEMA.simpleString()
    assert len(events_df.columns) == 66
    purchase = events_df.where("event_name = 'purchase'").first()
    assert purchase.event_id == digest("U1|purchase|1609841110000000|1|1")


def test_event_id_treats_null_fields_as_empty_except_timestamp(spark):
    rows = [event(None, None, event_bundle_sequence_id=None), event(at=None)]
    ids_df = with_event_ids(create_export_df(spark, rows)).select("event_id")
    assert_rows_equal(ids_df, [(digest("||1609840800000000||1"),), (None,)])


def test_events_with_same_key_are_ordered_by_params_then_items(spark):
    rows = [
        event(params=[make_param("k", "b")], platform="third"),
        event(params=[make_param("k", "a")], items=[item("x")], platform="second"),
        event(params=[make_param("k", "a")], items=None, platform="first"),
    ]
    ordinals_df = with_event_ids(create_export_df(spark, rows)).select(
        "platform", "ordinal"
    )
    assert_rows_equal(ordinals_df, [("first", 1), ("second", 2), ("third", 3)])


def test_event_ids_are_independent_of_row_order_and_partitioning(spark):
    rows = generate_edge_case_events(seed=2, count=300, shards=[jan(5)])
    shuffled_df = create_export_df(
        spark, Random(0).sample(rows, len(rows))
    ).repartition(7)
    assert_rows_equal(
        flatten.flatten_events(shuffled_df),
        flatten.flatten_events(create_export_df(spark, rows)),
    )


def test_skewed_duplicates_get_consecutive_ordinals(spark, crowded):
    export_df = create_export_df(spark, [event()] * 500 + [event(at=1)]).repartition(5)
    ordinals = [
        row.ordinal for row in with_event_ids(export_df).select("ordinal").collect()
    ]
    assert sorted(ordinals) == [1, *range(1, 501)]


def test_sql_table_functions_match_dataframe_api(spark):
    export_df = create_export_df(
        spark, generate_edge_case_events(seed=3, count=300, shards=list(days(4, 7)))
    )
    in_range_df = export_df.where(days(5, 6).covers_shard())
    register_table_functions(export_df)
    expected = {
        "flatten_events": flatten.flatten_events(in_range_df),
        "flatten_event_items": flatten.flatten_event_items(in_range_df),
        "flatten_event_params": build_array_views(in_range_df)["bridge_event_params"],
        "flatten_user_properties": flatten.flatten_user_properties(in_range_df),
        "events_with_id": with_event_ids(in_range_df).select(
            "shard", "user_id", "event_id"
        ),
    }
    for name, expected_df in expected.items():
        actual_df = spark.sql(
            f"SELECT * FROM {name}(DATE '2021-01-05', DATE '2021-01-06')"
        )
        assert_rows_equal(actual_df.select(expected_df.columns), expected_df)


def test_surrogate_key_preserves_field_positions(spark):
    locations = [("ab", "c"), ("a", "bc"), (None, "a"), ("a", None), ("a", "")]
    rows = [
        event(geo={"continent": continent, "country": country})
        for continent, country in locations
    ]
    expected = ["ab|c||", "a|bc||", "|a||", "a|||", "a|||"]
    assert_rows_equal(
        create_events_df(spark, rows).select("geo_key"),
        [(digest(text),) for text in expected],
    )


def test_parses_only_valid_yyyymmdd_dates(spark):
    raw_dates = [
        "20210105",
        "20210230",
        "2021015",
        "202101055",
        " 2021015",
        "20210105\n",
        "00000101",
    ]
    parsed_df = create_events_df(
        spark, [event(event_date=text) for text in raw_dates]
    ).select("date_key")
    assert_rows_equal(parsed_df, [(jan(5),)] + [(None,)] * 6)


def test_promotion_reads_only_declared_value_field_of_first_match(spark):
    key = "it's a \\ key"
    rows = [
        event(at=0, params=[make_param(key, "first"), make_param(key, "second")]),
        event(at=1, params=[make_param(key, 7), make_param(key, "second")]),
        event(at=2, event_params=None),
    ]
    param_specs = {"chosen": Param(key, "string_value")}
    promoted_df = flatten.promote_params(create_export_df(spark, rows), param_specs)
    assert_rows_equal(promoted_df.select("chosen"), [("first",), (None,), (None,)])


def test_strict_promotion_fails_on_duplicate_promoted_key(spark):
    valid_event = event(params=[make_param("other", "a"), make_param("other", "b")])
    assert (
        flatten.promote_params(
            create_export_df(spark, [valid_event]), strict=True
        ).count()
        == 1
    )
    duplicate_key_df = create_export_df(
        spark, [event(params=[make_param("ga_session_id", 2)])]
    )
    with pytest.raises(SparkRuntimeException, match="repeated parameter key"):
        flatten.promote_params(duplicate_key_df, strict=True).count()


def test_param_rejects_unknown_value_field():
    with pytest.raises(ValueError, match="unknown slot"):
        Param("page_title", "text_value")

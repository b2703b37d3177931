"""Test the Spark physical plan properties that the library relies on to scale."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame

from footfall.catalog import named_queries
from footfall.functions.selection import Selection
from footfall.operators.flatten import flatten_events
from footfall.operators.measures import Facts
from footfall.operators.periods import ReportScope, period_measures
from footfall.operators.star import build_array_views
from footfall.plans.refresh import refresh_window
from footfall.quality.export_checks import offending_rows
from footfall.reports.saved import FILTERS, SavedScopes
from footfall.session import setting
from footfall.sources import inputs
from tests.events import days, event, create_export_df, jan

QUERIES = named_queries()

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_METHOD_BYTES = 8_000


@pytest.fixture
def data_dir(spark, data_root):
    with (
        setting(spark, "spark.sql.adaptive.enabled", False),
        setting(spark, "spark.sql.maxMetadataStringLength", 9_999),
    ):
        yield str(data_root / "sf0.001")


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("promote_event_params", 0),
        ("flatten_user_properties", 0),
        ("order_item_reconciliation", 0),
        ("fact_sessions", 1),
        ("dim_user", 1),
        ("approx_top_pages", 1),
        ("session_reconciliation", 1),
        ("kpis_by_source", 3),
    ],
)
def test_number_of_shuffles(spark, data_dir, name, shuffles):
    plan = get_query_plan(QUERIES[name](spark, data_dir))
    assert plan.count("Exchange ") == shuffles
    assert "Join" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "kpis_by_selection",
        "lookback_coverage",
        "rolling_active_users",
        "attribution_comparison",
    ],
)
def test_range_joins_avoid_nested_loops_and_python_udfs(spark, data_dir, name):
    plan = get_query_plan(QUERIES[name](spark, data_dir))
    assert not re.search("NestedLoop|Cartesian|Python|Pandas", plan)


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        (
            "fact_sessions",
            ["double_value", "items", "browser_version", "transaction_id"],
        ),
        ("kpi_totals", ["device", "geo", "traffic_source"]),
        ("product_sales", ["event_params", "coupon", "price_in_usd"]),
        ("dim_device", ["event_params", "geo"]),
    ],
)
def test_scans_prune_unused_nested_fields(spark, data_dir, name, unread):
    schemas = " ".join(
        re.findall("ReadSchema: .*", get_query_plan(QUERIES[name](spark, data_dir)))
    )
    assert schemas and not [field for field in unread if f"{field}:" in schemas]


def test_event_ids_use_two_scans_without_forcing_broadcast(spark, data_dir):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        assert "Broadcast" not in get_query_plan(
            flatten_events(inputs.export(spark, data_dir))
        )
    plan = get_query_plan(flatten_events(inputs.export(spark, data_dir)))
    assert len(re.findall("FileScan.*export_events", plan)) == 2
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("name", ["kpi_cards", "channel_quality", "geo_acquisition"])
def test_period_report_pushes_down_date_filter_to_export_scan(spark, data_dir, name):
    (scan,) = re.findall(
        "FileScan.*export_events.*", get_query_plan(QUERIES[name](spark, data_dir))
    )
    assert re.search(r"PushedFilters:.*GreaterThanOrEqual\(event_date,\d{8}\)", scan)


def test_view_avoids_shuffle_when_event_id_is_not_selected(spark, data_dir):
    items_df = build_array_views(inputs.export(spark, data_dir))["fact_event_items"]
    assert "Exchange" not in get_query_plan(items_df.drop("event_id"))


@pytest.mark.parametrize("step", [flatten_events, offending_rows])
def test_codegen_for_wide_schemas_stays_under_jit_method_size_limit(
    spark, data_dir, step
):
    code = get_query_plan(step(inputs.export(spark, data_dir)), "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        < MAX_COMPILED_METHOD_BYTES
    )


def test_report_on_stored_model_prunes_date_partitions(spark, data_dir, warehouse):
    model = refresh_window(
        create_export_df(spark, [event(day=1), event()]), warehouse, days(1, 5)
    )
    facts = Facts.from_model(model, ["source", *FILTERS])
    selections = [(1, jan(5), jan(6), None, None)]
    selections_df = spark.createDataFrame(
        selections, inputs.DECLARED_SCHEMAS["report_selections"]
    )
    reports = (
        period_measures(ReportScope.of(facts, Selection(days(5, 6))), "source"),
        SavedScopes.of(facts, selections_df, "source").period_measures("source"),
    )
    for report_df in reports:
        scans = re.findall("FileScan.*/fact_.*", get_query_plan(report_df))
        assert len(scans) == 2
        assert all(
            re.search(r"PartitionFilters: \[[^]]*>= 2021-01-03", scan) for scan in scans
        )

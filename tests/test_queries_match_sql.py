"""Check that each query matches its SQL definition on real tables with edge-case rows added."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from footfall import plain_sql
from footfall.catalog import named_queries
from tests.compare import assert_matches_sql
from tests.odd_rows import write_edge_case_dataset

QUERIES = named_queries()
STATEMENTS = plain_sql.load_statements()


@pytest.fixture(scope="module")
def data_dir(data_root, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_dataset(data_root / "sf0.01", output_dir)
    return str(output_dir)


@pytest.fixture(scope="module")
def comparisons(spark, data_dir, request):
    """Run the selected comparisons in a thread pool, since each one leaves most cores idle."""

    def run_comparison(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark.newSession(), data_dir), STATEMENTS[name], data_dir
        )

    selected_tests = (
        test for test in request.session.items if test.function is test_query
    )
    with ThreadPoolExecutor(4) as pool:
        query_names = (test.callspec.params["name"] for test in selected_tests)
        return {name: pool.submit(run_comparison, name) for name in query_names}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "flatten_events",
        "flatten_event_params",
        "sql_item_sales",
        "star_join_sessions",
        "attribution_comparison",
        "identity_stitching",
        "page_flow",
        "list_and_promotion_sales",
        "orphan_rows",
    ],
)
def test_query_with_skewed_keys(spark, crowded, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), STATEMENTS[name], data_dir)


def test_quality_report(spark, data_dir):
    report_df = QUERIES["quality_report"](spark, data_dir).drop("what_it_checks")
    assert_matches_sql(report_df, plain_sql.statement("model_rules"), data_dir)


def test_only_approximate_model_and_free_text_queries_lack_sql_definitions():
    assert set(QUERIES) - set(STATEMENTS) == {
        "approx_session_percentiles",
        "approx_top_pages",
        "approx_users_rollup",
        "item_recommendations",
        "markov_attribution",
        "purchase_propensity",
        "quality_report",
        "user_segments",
    }

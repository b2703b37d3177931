"""Test sketches against exact results, Markov attribution against brute force, and ML models."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from footfall import plain_sql
from footfall.analyses import (
    markov,
    propensity,
    queries,
    recommendations,
    segments,
    sketches,
)
from tests.compare import assert_rows_equal, connect_duckdb
from tests.events import (
    days,
    event,
    create_events_df,
    item,
    jan,
    make_param,
    make_purchase_session,
)
from tests.odd_rows import generate_edge_case_events, write_edge_case_dataset


@pytest.fixture(scope="module")
def data_dir(data_root, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("large")
    write_edge_case_dataset(data_root / "sf0.1", output_dir, count=300)
    return str(output_dir)


def exact(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(plain_sql.expand_includes(sql)).fetchall()


def test_user_sketches_approximate_exact_counts(spark, data_dir):
    exact_counts = exact(
        data_dir,
        """
        SELECT grain, date_trunc(grain, date_key)::DATE AS period, coalesce(channel, 'All'),
            count(DISTINCT user_key), count(*)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM ({{classified_activity}}))
        WHERE user_key IS NOT NULL AND date_key IS NOT NULL
        GROUP BY grain, period, ROLLUP (channel)
        """,
    )
    estimates = {
        row[:3]: row[3:]
        for row in queries.approx_users_rollup(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_counts)
    for *key, user_count, event_count in exact_counts:
        assert estimates[tuple(key)] == (
            pytest.approx(user_count, rel=0.05, abs=2),
            event_count,
        )


def test_users_between_counts_each_user_once(spark):
    rows = [
        event(user="", day=4),
        event(user="", source="bing"),
        event(user="b", day=9),
    ]
    daily_sketches_df = sketches.daily_user_sketches(
        create_events_df(spark, [*rows, event(user=None)])
    )
    assert_rows_equal(
        sketches.users_between(daily_sketches_df, days(4, 5)),
        [("Unassigned", 1, 1), ("Organic Search", 1, 1), ("All", 1, 2)],
    )


def test_percentile_rank_error_is_within_one_percent(spark, data_dir):
    groups = exact(
        data_dir,
        """
        SELECT device_category, list(session_duration_seconds), list(event_count)
        FROM ({{visits}}) WHERE session_duration_seconds IS NOT NULL GROUP BY ALL
        """,
    )
    actual = {
        row[:2]: row
        for row in queries.approx_session_percentiles(spark, data_dir).collect()
    }
    assert len(actual) == 2 * len(groups)
    for device, *metric_values in groups:
        for metric, values in zip(
            ("duration_seconds", "event_count"), map(sorted, metric_values)
        ):
            row, n = actual[device, metric], len(values)
            assert (row.sessions, row.max_value) == (n, values[-1])
            for name, q in sketches.QUANTILES.items():
                min_rank = max(math.floor((q - 0.01) * n), 1)
                max_rank = min(math.ceil((q + 0.01) * n), n)
                assert values[min_rank - 1] <= row[name] <= values[max_rank - 1]


def test_top_pages_includes_frequent_and_excludes_rare_pages(spark, data_dir):
    view_counts = dict(
        exact(
            data_dir,
            """
            SELECT page_location, count(*) FROM ({{flat_events}})
            WHERE event_name = 'page_view' AND page_location IS NOT NULL GROUP BY ALL
            """,
        )
    )
    total = sum(view_counts.values())
    actual = queries.approx_top_pages(spark, data_dir).collect()
    assert {page for page in view_counts if view_counts[page] >= 0.005 * total} <= {
        row[0] for row in actual
    }
    for page, estimate, total_views in actual:
        assert view_counts[page] >= 0.0025 * total and total_views == total
        assert abs(estimate - view_counts[page]) <= math.ceil(0.001 * total)


def test_top_pages_when_url_cardinality_exceeds_sketch_capacity(spark):
    page_expr = "CASE WHEN id % 200 = 0 THEN 'top' WHEN id % 402 = 1 THEN 'rare' ELSE string(id) END"
    views_df = spark.range(1_000_000).selectExpr(
        "'page_view' event_name", f"{page_expr} page_location"
    )
    ((top_page, estimate, total),) = sketches.top_pages(views_df).collect()
    assert (top_page, estimate, total) == (
        "top",
        pytest.approx(5_000, abs=1_000),
        1_000_000,
    )


def build_journeys(rows: list[dict]) -> list[list]:
    steps_by_user = defaultdict(set)
    for row in rows:
        if row["user_pseudo_id"] is None or row["event_timestamp"] is None:
            continue
        values = [
            entry["value"]
            for entry in row["event_params"] or []
            if entry["key"] == "medium"
        ]
        if values and values[0] and values[0].get("string_value"):
            steps_by_user[row["user_pseudo_id"]].add(
                (row["event_timestamp"], 0, values[0]["string_value"])
            )
        if row["event_name"] == "purchase":
            steps_by_user[row["user_pseudo_id"]].add((row["event_timestamp"], 1, "Buy"))
    paths = (
        ["Start", *(state for *_, state in sorted(steps)), "Loss"]
        for steps in steps_by_user.values()
    )
    journeys = (
        path[: path.index("Buy") + 1] if "Buy" in path else path for path in paths
    )
    return [journey for journey in journeys if len(journey) > 2]


def compute_conversion_probability(
    journeys: list[list], removed_medium: str | None = None
) -> float:
    transitions = Counter(
        transition for journey in journeys for transition in pairwise(journey)
    )
    state_counts = Counter(state for journey in journeys for state in journey)
    probs = Counter(Buy=1.0)
    for _ in range(2_000):
        next_probs = Counter(Buy=1.0)
        for (origin, target), count in transitions.items():
            next_probs[origin] += (
                count
                / state_counts[origin]
                * probs[target]
                * (target != removed_medium)
            )
        probs = next_probs
    return probs["Start"]


@pytest.mark.parametrize(("sliced", "block_mediums"), [(False, 500), (True, 2)])
def test_markov_attribution_matches_iterative_solution(
    spark, request, sliced, block_mediums
):
    if sliced:
        request.getfixturevalue("crowded")
    rows = generate_edge_case_events(seed=6, count=2_000, shards=list(days(1, 9)))
    rows += [row | {"user_pseudo_id": f"user {n % 150}"} for n, row in enumerate(rows)]
    rows += [
        event(user="fan", at=n, params=[make_param("medium", "abb"[n % 3])])
        for n in range(60)
    ]
    journeys = build_journeys(rows)
    base_prob = compute_conversion_probability(journeys)
    touches = Counter(medium for journey in journeys for medium in journey[1:-1])
    removal_probs = {
        medium: compute_conversion_probability(journeys, medium) for medium in touches
    }
    expected = [
        (m, touches[m], base_prob, removal_probs[m], 1 - removal_probs[m] / base_prob)
        for m in touches
    ]
    assert 0 < base_prob < 1
    assert_rows_equal(
        markov.markov_attribution(create_events_df(spark, rows), block_mediums),
        expected,
    )


def test_markov_removal_probabilities_match_iterative_solution_for_many_mediums(spark):
    rng, num_mediums = np.random.default_rng(0), 2_500
    paths = [
        [n % num_mediums, *(rng.zipf(1.3, rng.integers(3)) % num_mediums)]
        for n in range(6_000)
    ]
    rows = [
        event(user=str(user), at=offset, params=[make_param("medium", f"m{medium}")])
        for user, path in enumerate(paths)
        for offset, medium in enumerate(rng.permutation(path))
    ]
    rows += [event("purchase", str(user), at=9) for user in range(0, len(paths), 7)]
    actual = {
        row.medium: row
        for row in markov.markov_attribution(create_events_df(spark, rows)).collect()
    }
    assert len(actual) == num_mediums

    state_index = {name: n for n, name in enumerate(["Start", "Buy", "Loss", *actual])}
    transitions = [
        pair
        for journey in build_journeys(rows)
        for pair in pairwise(map(state_index.get, journey))
    ]
    origins, targets = np.array(transitions).T
    outgoing_counts = np.maximum(np.bincount(origins, minlength=len(state_index)), 1)
    for medium in (f"m{n}" for n in [*range(20), *range(20, num_mediums, 40)]):
        probs = np.zeros(len(state_index))
        for _ in range(200):
            probs[[state_index["Buy"], state_index[medium]]] = 1, 0
            probs = (
                np.bincount(origins, probs[targets], len(state_index)) / outgoing_counts
            )
        assert actual[medium].chance_without == pytest.approx(probs[0], abs=1e-9)


def test_markov_attribution_without_purchases_or_touches(spark):
    no_purchases_df = create_events_df(
        spark, [event(params=[make_param("medium", "cpc")])]
    )
    assert_rows_equal(
        markov.markov_attribution(no_purchases_df), [("cpc", 1, 0.0, 0.0, None)]
    )
    assert markov.markov_attribution(
        create_events_df(spark, [event("purchase")])
    ).isEmpty()


def test_propensity_auc_calibration_and_determinism_on_holdout_sessions(
    spark, data_dir
):
    scored_df = queries.purchase_propensity(spark, data_dir)
    expected_sql = """
        SELECT user_key, session_id, has_purchase FROM ({{visits}})
        WHERE user_key IS NOT NULL AND date_key >= (SELECT period_start FROM ({{report_period}}))
    """
    assert_rows_equal(scored_df.drop("score"), exact(data_dir, expected_sql))
    scored_pdf = scored_df.toPandas()
    positives = scored_pdf.has_purchase.sum()
    negatives = (~scored_pdf.has_purchase).sum()
    auc = (
        scored_pdf.score.rank()[scored_pdf.has_purchase].mean() - (positives + 1) / 2
    ) / negatives
    assert min(positives, negatives) >= 300 and auc >= 0.65
    assert scored_pdf.score.mean() == pytest.approx(
        scored_pdf.has_purchase.mean(), rel=0.25
    )
    assert scored_pdf.score.between(0, 1).all()
    assert_rows_equal(queries.purchase_propensity(spark, data_dir), scored_df)


def test_propensity_defaults_to_half_without_training_data(spark):
    scored_df = propensity.purchase_propensity(
        create_events_df(spark, make_purchase_session())
    )
    assert_rows_equal(scored_df.select("has_purchase", "score"), [(True, 0.5)])
    assert propensity.purchase_propensity(
        create_events_df(spark, [event(event_date=None)])
    ).isEmpty()


def test_segment_clusters_are_compact_and_converged(spark, data_dir):
    segments_df = queries.user_segments(spark, data_dir)
    counts_sql = """
        SELECT user_key, count(*), count(DISTINCT date_key),
            count(*) FILTER (event_name = 'view_item'), count(*) FILTER (event_name = 'purchase')
        FROM ({{flat_events}}) WHERE user_key IS NOT NULL GROUP BY ALL
    """
    assert_rows_equal(segments_df.drop("segment"), exact(data_dir, counts_sql))
    users_pdf = segments_df.toPandas()
    log_counts = np.log1p(users_pdf[list(segments.BEHAVIOUR)])
    scaled_features = (log_counts - log_counts.mean()) / log_counts.std(ddof=0)
    centroids = scaled_features.groupby(users_pdf.segment).mean()
    squared_distances = ((scaled_features.values[:, None] - centroids.values) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == users_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[users_pdf.index, users_pdf.segment].sum()
        <= 0.4 * (scaled_features.values**2).sum()
    )


def test_identical_users_form_one_segment(spark):
    segments_df = segments.user_segments(
        create_events_df(spark, [event(user="a"), event(user="b")])
    )
    assert_rows_equal(segments_df.select("segment"), [(0,), (0,)])
    assert segments.user_segments(create_events_df(spark, [event(user=None)])).isEmpty()


def test_recommendations_beat_popularity_baseline_on_holdout_days(spark, data_dir):
    train_items = defaultdict(set)
    test_items = defaultdict(set)
    interactions_sql = """
        SELECT user_key, item_id, date_key < period_start
        FROM ({{item_lines}}) JOIN ({{report_period}}) ON date_key <= period_end
        WHERE event_name IN ('view_item', 'add_to_cart', 'purchase')
            AND user_key IS NOT NULL AND item_id <> '(not set)'
    """
    for user, product, is_training in exact(data_dir, interactions_sql):
        (train_items if is_training else test_items)[user].add(product)
    popularity = Counter(
        product for products in train_items.values() for product in products
    )
    popular_items = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )

    rankings = defaultdict(dict)
    for user, position, product in queries.item_recommendations(
        spark, data_dir
    ).collect():
        rankings[user][product] = position
    assert rankings.keys() == train_items.keys()
    hits = baseline_hits = 0
    for user, seen_items in train_items.items():
        assert sorted(rankings[user].values()) == list(range(1, 11))
        assert rankings[user].keys() <= popularity.keys() and seen_items.isdisjoint(
            rankings[user]
        )
        baseline = [
            product
            for product in popular_items[: 10 + len(seen_items)]
            if product not in seen_items
        ]
        hits += not test_items[user].isdisjoint(rankings[user])
        baseline_hits += not test_items[user].isdisjoint(baseline[:10])
    assert hits >= 1.1 * baseline_hits > 0


def test_recommendations_use_category_affinity_and_return_only_available_candidates(
    spark,
):
    views_by_user = {"a": ["mug"], "b": ["cup", "tee"], "c": ["tee"], None: ["hat"]}
    categories = {"mug": "kitchen", "cup": "kitchen", "tee": None, "hat": None}
    rows = [
        event(
            "view_item",
            user,
            items=[item(name, item_category=categories[name]) for name in names],
        )
        for user, names in views_by_user.items()
    ]
    interactions_df = recommendations.interactions(
        create_events_df(spark, rows), before=jan(6)
    )
    recommendations_df = recommendations.recommend(interactions_df).where(
        "user_key = 'a'"
    )
    assert_rows_equal(recommendations_df, [("a", 1, "cup"), ("a", 2, "tee")])


def test_recommends_top_unseen_items_for_user_with_large_history(spark):
    def create_interactions(user: str, start: int, end: int):
        return spark.range(start, end).selectExpr(
            f"'{user}' AS user_key",
            "lpad(id, 5, '0') AS item_id",
            "'all' AS item_category",
        )

    interactions_df = (
        create_interactions("bot", 0, 20_000)
        .union(create_interactions("a", 19_990, 20_020))
        .union(create_interactions("b", 20_018, 20_020))
    )
    expected = [20_018, 20_019, *range(20_000, 20_008)]
    recommendations_df = recommendations.recommend(interactions_df).where(
        "user_key = 'bot'"
    )
    assert_rows_equal(
        recommendations_df,
        [("bot", n, str(product)) for n, product in enumerate(expected, 1)],
    )

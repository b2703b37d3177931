"""Test Jaccard clusters and link counts against brute force, and LSH prefix selection."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest

from footfall.llm import columns, verification
from footfall.llm.jaccard_join import drop_near_duplicates, similarity_classes
from footfall.llm.lsh_forest import LABEL_DTYPE, LSHForest
from footfall.llm.shingles import splitmix64
from footfall.llm.verification import intersection_sizes, verify_candidates
from footfall.session import setting
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    replace_random_words,
    generate_text,
    get_ngrams,
    with_conflicting_columns,
    words_of,
)


def shingles_of(text: str | None) -> set:
    words = words_of(text and text.lower())
    return set(get_ngrams(words, min(5, len(words))))


def cluster_brute_force(docs: list[tuple]) -> list[tuple]:
    shingle_sets = [shingles_of(text) for _, text in docs]
    clusters = [{i} for i in range(len(docs))]
    link_counts = [0] * len(docs)
    for a, b in combinations(range(len(docs)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 5 * overlap >= 4 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    cluster_ids = (
        min({docs[i][0] for i in cluster} - {None}, default=None)
        for cluster in clusters
    )
    return list(zip((doc_id for doc_id, _ in docs), cluster_ids, link_counts))


def make_near_duplicate_docs() -> list[tuple]:
    """Build clusters of varying similarity, a transitive chain, shared-passage docs and exact duplicates."""
    texts = [
        replace_random_words(generate_text(n, 200), variant, n % 7)
        for n in range(14)
        for variant in range(6)
    ]
    texts += [
        replace_random_words(generate_text(100, 300), variant, variant % 6)
        for variant in range(150)
    ]
    chain_words = generate_text(101, 400).split()
    texts += [" ".join(chain_words[start : start + 94]) for start in range(0, 300, 10)]
    texts += [
        f"{generate_text(102, 100)} {generate_text(200 + n, 10 + n)}" for n in range(60)
    ]
    texts += [texts[90]] * 30 + [texts[0].upper().replace(" ", "\n")]
    texts += [
        replace_random_words(generate_text(103, 30_000), variant, 100)
        for variant in range(2)
    ]
    return list(zip(Random(0).sample(range(-999, 999), len(texts)), texts))


def test_clusters_and_link_counts_match_brute_force(spark):
    docs = make_near_duplicate_docs()
    assert_rows_equal(
        similarity_classes(create_docs_df(spark, docs)), cluster_brute_force(docs)
    )


def test_small_tiles_and_shuffle_joins_match_brute_force(spark, crowded, monkeypatch):
    monkeypatch.setattr(columns, "BROADCAST_ROWS", 0)
    docs = make_near_duplicate_docs()
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 500):
        actual_df = similarity_classes(
            create_docs_df(spark, docs), side_shingles=15_000
        )
        assert_rows_equal(actual_df, cluster_brute_force(docs))


EDGE_CASE_DOCS = [
    *enumerate(EDGE_CASE_TEXTS * 2),
    *[
        (None, generate_text(1, 80)),
        (20, replace_random_words(generate_text(1, 80), 0, 1)),
        (None, generate_text(2, 80)),
    ],
    *[
        (21, generate_text(3, 80)),
        (21, generate_text(3, 80)),
        (21, generate_text(4, 80)),
        (22, generate_text(4, 80)),
    ],
]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        create_docs_df(spark, EDGE_CASE_DOCS), "text_hash", "text_id", "class_id"
    )
    assert_rows_equal(similarity_classes(docs_df), cluster_brute_force(EDGE_CASE_DOCS))


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    blank_rows = [
        (doc_id, text) for doc_id, text in EDGE_CASE_DOCS[8:16] if not words_of(text)
    ]
    expected_rows = [
        *EDGE_CASE_DOCS[:8],
        *blank_rows,
        *EDGE_CASE_DOCS[17:20],
        EDGE_CASE_DOCS[21],
    ]
    docs_df, expected_df = (
        with_conflicting_columns(create_docs_df(spark, rows), "text_hash")
        for rows in (EDGE_CASE_DOCS, expected_rows)
    )
    assert_rows_equal(drop_near_duplicates(docs_df), expected_df)


def test_handles_empty_input(spark):
    assert similarity_classes(create_docs_df(spark, [])).isEmpty()


def test_intersection_sizes_across_multiple_matrices():
    shingle_sets = [
        np.arange(start, start + 3_000, dtype=np.uint64)
        for start in (0, 1, 2_500, 9_000)
    ]
    assert intersection_sizes(shingle_sets, [0, 3], [1, 2]).tolist() == [
        [2_999, 500],
        [0, 0],
    ]
    assert intersection_sizes([shingle_sets[0][:0]] * 2, [0], [1]).tolist() == [[0]]


def test_dense_cluster_is_linked_without_pairwise_comparisons(spark, monkeypatch):
    monkeypatch.setattr(verification, "_compare", None)
    shingle_sets = ([*range(n % 5, 100), 1_000 + n] for n in range(5_000))
    rows = [
        (text_id, 2, len(shingles), np.array(shingles, np.uint64).tobytes(), 7, [7])
        for text_id, shingles in enumerate(shingle_sets)
    ]
    schema = "text_id long, copies long, size long, shingles binary, home long, meets array<long>"
    verified_df = verify_candidates(spark.createDataFrame(rows, schema), threshold=0.8)
    assert_rows_equal(
        verified_df, [(text_id, 2 * 4_999, 0) for text_id in range(5_000)]
    )


def test_prefix_collision_rate_matches_recall_model():
    forest, num_pairs = LSHForest(), 2_000
    hashes = splitmix64(np.arange(num_pairs * 100, dtype=np.uint64)).reshape(
        num_pairs, 100
    )
    left, right = (
        np.frombuffer(
            b"".join(forest.signatures(list(shingle_sets))), LABEL_DTYPE
        ).reshape(num_pairs, 32, 8)
        for shingle_sets in (hashes[:, :90], hashes[:, 10:])
    )
    for prefix_length in (1, 5, 8):
        collisions = (left == right)[:, :, :prefix_length].all(axis=2)
        assert collisions.mean() == pytest.approx(0.8**prefix_length, abs=0.01)
        assert collisions.any(axis=1).mean() == pytest.approx(
            forest.chance(0.8, prefix_length), abs=0.004
        )


def test_prefix_length_adapts_to_similarity_distribution():
    forest = LSHForest()
    similar_pair_counts = {250: 1_000_000}
    assert (
        forest.prefix_for(similar_pair_counts)
        == forest.prefix_for(similar_pair_counts | {120: 1_000_000})
        == 8
    )
    assert forest.prefix_for(similar_pair_counts | {205: 20_000}) == 6
    assert (
        forest.prefix_for({205: 1_000})
        == forest.prefix_for({})
        == forest.safe_prefix
        == 5
    )
    with pytest.raises(ValueError, match="too few trees"):
        LSHForest(trees=2)

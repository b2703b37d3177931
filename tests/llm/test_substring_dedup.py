"""Test substring deduplication against a brute-force n-gram scan across sketch configurations."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import parcels
from footfall.llm.shingles import WordSpans
from footfall.llm.substring_dedup import (
    DedupPasses,
    estimate_repeats,
    remove_repeated_passages,
)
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


def deduplicate_brute_force(docs: list[tuple], window_size: int) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(docs):
        words, removed_indices = words_of(text), set()
        for start, ngram in enumerate(get_ngrams(words, window_size)):
            if ngram in seen:
                removed_indices.update(range(start, start + window_size))
            seen.add(ngram)
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        result.append((doc_id, remaining_words, len(words), len(removed_indices)))
    return result


def run_substring_dedup(docs_df, **options) -> list[tuple]:
    rows = remove_repeated_passages(docs_df, **options).collect()
    return [
        (row.doc_id, words_of(row.text), row.n_words, row.n_removed) for row in rows
    ]


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"block_bytes": 20_000},
        {"block_bytes": 20_000, "regions": 4, "depth": 3},
        {"block_bytes": 50_000, "counters_per_byte": 0.001, "depth": 3},
    ],
    ids=["one block", "many blocks", "several crews", "overfull sketch"],
)
def test_matches_brute_force_with_duplicates_and_frequent_passage(spark, options):
    passage = generate_text(1_000, 60)
    original = generate_text(1_001, 300)
    texts = [
        f"{generate_text(n, 40)}\n{passage}\t{generate_text(-n - 500, n)}"
        for n in range(60)
    ]
    texts += [generate_text(n, 90) for n in range(100, 160)] + [
        replace_random_words(original, n, n) for n in range(9)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "la " * 99,
        generate_text(7, 19),
        generate_text(7, 20),
        generate_text(2_000, 30_000) * 2,
    ]
    docs = list(zip(Random(0).sample(range(-500, 500), len(texts)), texts))
    assert_rows_equal(
        run_substring_dedup(create_docs_df(spark, docs), **options),
        deduplicate_brute_force(docs, 20),
    )


def test_matches_brute_force_with_self_overlapping_ngrams(spark):
    rng = Random(1)
    fragments = ["a", "b", "A", "é", " ", " ", " ", "\n", "\r\n"]
    docs = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(60))))
        for doc_id in range(300)
    ]
    assert_rows_equal(
        run_substring_dedup(create_docs_df(spark, docs), window=3, block_bytes=2_000),
        deduplicate_brute_force(docs, 3),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1)).map(sorted)))
def test_delta_varint_encoding_and_bit_packing_round_trip(sorted_runs):
    values = np.array(sum(sorted_runs, []), np.int64)
    sizes = np.array(list(map(len, sorted_runs)), np.int64)
    encoded = pa.chunked_array(
        [pa.array([b"skipped"]), parcels.encode_delta_varints(values, sizes)]
    )
    decoded = parcels.decode_delta_varints(
        pa.chunked_array([encoded.combine_chunks()[1:]])
    )
    assert [array.tolist() for array in decoded] == [values.tolist(), sizes.tolist()]
    is_odd = values % 2 == 1
    assert (
        parcels.unpack_bits(pa.chunked_array([parcels.pack_bits(is_odd, sizes)]), sizes)
        == is_odd
    ).all()


def test_merged_sketches_flag_all_repeats_with_few_false_positives():
    texts = [f"{generate_text(n, 3_000)} {generate_text(99, 100)}" for n in range(2)]
    blocks = [
        pa.table({"block": [block_id], "text": [text]})
        for block_id, text in enumerate(texts)
    ]
    width = sum(map(len, texts))
    passes = DedupPasses(
        window=20, depth=2, width=width, slice_width=2 * width, buckets=1
    )
    estimates = passes.merge(pa.concat_tables(map(passes.sketch, blocks)))
    block_estimates = estimates.filter(pc.field("block") == 0)
    candidates = set(
        passes.suspects(WordSpans.of(pa.array(texts[:1])), block_estimates)
    )
    counts = Counter(ngram for text in texts for ngram in get_ngrams(text.split(), 20))
    repeats = {
        start
        for start, ngram in enumerate(get_ngrams(texts[0].split(), 20))
        if counts[ngram] > 1
    }
    assert (
        len(repeats) == 81
        and repeats <= candidates
        and len(candidates - repeats) < 0.04 * 3_000
    )


def test_block_groups_give_same_estimates_with_fewer_messages(spark):
    texts = [
        f"{generate_text(n, 300)} {generate_text(100 + n % 4, 30)}" for n in range(9)
    ]
    blocks = [
        pa.table({"block": [block_id], "text": [text]})
        for block_id, text in enumerate(texts)
    ]

    def run_estimation(region_slices: int) -> tuple[int, list]:
        passes = DedupPasses(
            20, 2, 10_000, slice_width=100, buckets=1, region_slices=region_slices
        )
        sketches_df = spark.createDataFrame(
            pa.concat_tables(map(passes.sketch, blocks))
        )
        estimates = estimate_repeats(sketches_df, passes, crew_blocks=4).toArrow()
        block_estimates = (
            estimates.filter(pc.field("block") == block_id)
            for block_id in range(len(texts))
        )
        word_spans = (WordSpans.of(pa.array([text])) for text in texts)
        return len(estimates), [
            starts.tolist()
            for starts in map(passes.suspects, word_spans, block_estimates)
        ]

    (baseline_count, expected), (grouped_count, actual) = run_estimation(
        1
    ), run_estimation(50)
    assert all(expected) and actual == expected
    assert grouped_count == 4 * len(texts) < baseline_count / 40


def test_handles_whitespace_nulls_and_duplicate_rows(spark):
    rows = [
        (None, "x y\tnull"),
        (1, "x y z"),
        (1, "x y z"),
        (2, " a\n\nx  y\nb x y"),
        (3, None),
    ]
    docs_df = with_conflicting_columns(
        create_docs_df(spark, rows), "block", "tie", "n_words"
    )
    assert_rows_equal(
        remove_repeated_passages(docs_df, window=2, block_bytes=40),
        [
            (None, "null", 3, 2),
            (1, "x y z", 3, 0),
            (1, "", 3, 3),
            (2, " a\n\nb ", 6, 4),
            (3, None, 0, 0),
        ],
    )
    assert remove_repeated_passages(create_docs_df(spark, [])).isEmpty()


def test_text_is_shuffled_once(spark, data_root):
    result_df = remove_repeated_passages(
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    )
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert (final_plan.count("FileScan"), final_plan.count("ReusedExchange")) == (1, 2)

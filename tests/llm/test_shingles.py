"""Test word splitting and shingle hashing in arrays and Spark columns against a regex reference."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import columns
from footfall.llm.shingles import WordSpans, split_batches
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, create_docs_df, get_ngrams, words_of

WORDS = st.sampled_from(
    ["a", "b", "\x00", "a\x00", "é", "12345678", "123456789", "x" * 17, " ", "\n"]
)
TEXTS = st.lists(
    st.none() | st.lists(WORDS, max_size=30).map("".join), min_size=1, max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 4))
def test_window_hashes_are_equal_iff_ngrams_are_equal(texts, window_size):
    hashes = (
        WordSpans.of(pa.array(["skipped", *texts], pa.string())[1:])
        .window_hashes(window_size)
        .tolist()
    )
    ngrams = [
        ngram for text in texts for ngram in get_ngrams(words_of(text), window_size)
    ]
    assert len(hashes) == len(ngrams)
    assert len(set(hashes)) == len(set(ngrams)) == len(set(zip(hashes, ngrams)))


def test_split_batches_preserves_rows_and_order():
    batch = pa.record_batch({"text": [None, "a" * 5_000, *["b" * 100] * 40]})
    sub_batches = list(split_batches(iter([batch[:0], batch]), size=1_000))
    assert pa.Table.from_batches(sub_batches) == pa.table(batch)
    assert max(map(len, sub_batches)) <= 7


def test_split_words_matches_reference(spark):
    actual_df = create_docs_df(spark, enumerate(EDGE_CASE_TEXTS)).select(
        "doc_id", columns.split_words("text")
    )
    assert_rows_equal(actual_df, list(enumerate(map(words_of, EDGE_CASE_TEXTS))))


def test_join_lookup_gives_same_result_above_broadcast_threshold(
    spark, crowded, monkeypatch
):
    input_df = spark.range(90).selectExpr("id", "IF(id % 3 = 0, NULL, id % 7) AS key")
    lookup_df = input_df.where("id < 5").groupBy("key").count()
    broadcast_result_df = columns.join_lookup(input_df, lookup_df, ["key"], "id")
    monkeypatch.setattr(columns, "BROADCAST_ROWS", 1)
    assert_rows_equal(
        columns.join_lookup(input_df, lookup_df, ["key"], "id"), broadcast_result_df
    )
    assert broadcast_result_df.where("key IS NULL AND count = 2").count() == 30

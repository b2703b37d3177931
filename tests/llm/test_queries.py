"""Test each corpus query on full sample tables against the other tests' reference implementations."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from footfall.llm import queries
from tests.compare import assert_rows_equal, to_tuples
from tests.llm import test_decontamination, test_jaccard_join, test_substring_dedup
from tests.llm.test_packing import (
    count_best_fit_decreasing_bins,
    validate_and_count_sequences,
    encode_with_reference_tokenizer,
)
from tests.llm.test_pii import find_expected_spans
from tests.llm.test_quality_rules import compute_expected_metrics
from tests.llm.test_sharding import assert_balanced
from tests.llm.test_warc import compute_payload_digest
from tests.test_physical_plans import get_query_plan


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return to_tuples(
        pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    )


@pytest.fixture(scope="module")
def docs(data_dir) -> list[tuple]:
    return read_table_rows(data_dir, "documents", "doc_id", "text")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_ring_shards(spark, data_dir, docs):
    sharded_df = queries.ring_shards(spark, data_dir)
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows")
        for doc_id, text in docs
    ]
    assert_rows_equal(
        sharded_df.select("doc_id", "size", "text_crc32", "law"), expected
    )
    assert_balanced(sharded_df.collect(), 40)
    assert not any(
        operator in get_query_plan(sharded_df)
        for operator in ("Python", "Arrow", "RDD", "NestedLoop")
    )


def test_personal_data(spark, data_dir, docs):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, data_dir).collect()
    }
    assert len(rows_by_id) == len(docs)
    for doc_id, text in docs:
        spans = find_expected_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert rows_by_id[doc_id][1:6] == (*counts, sha256(",".join(serialized_spans)))
        extra_spans = set(rows_by_id[doc_id].spans.split(",")) - {"", *serialized_spans}
        assert all(span in rows_by_id[doc_id].spans for span in serialized_spans)
        assert all(span.startswith("secret:") for span in extra_spans)


def test_benchmark_leaks(spark, data_dir, docs):
    items = read_table_rows(data_dir, "benchmark", "item_id", "text")
    expected = test_decontamination.find_contamination_brute_force(docs, items)
    assert expected
    assert_rows_equal(queries.benchmark_leaks(spark, data_dir), expected)


def test_archived_pages(spark, data_dir):
    pages = [
        (page_id, html.encode())
        for page_id, html in read_table_rows(data_dir, "pages", "page_id", "html")
    ]
    expected = [
        (page_id, len(html), compute_payload_digest(html), "response", None, None)
        for page_id, html in pages
    ]
    assert_rows_equal(queries.archived_pages(spark, data_dir), expected)


def test_quality_verdicts_match_reference_metrics_and_labels(spark, data_dir, docs):
    verdicts_df = queries.quality_verdicts(spark, data_dir)
    assert not any(
        operator in get_query_plan(verdicts_df)
        for operator in ("Python", "Arrow", "Exchange")
    )
    rows = verdicts_df.collect()
    expected_metrics = [
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in docs
    ]
    assert_rows_equal(
        [row[:7] for row in rows],
        [(*m, m[1] < 50 or 2 * m[5] > m[1]) for m in expected_metrics],
    )
    assert not any(row.kept and row.base_failed for row in rows)
    labels = dict(read_table_rows(data_dir, "labels", "doc_id", "quality"))
    eval_rows = [row for row in rows if row.doc_id in labels and not row.base_failed]
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) >= 0.99


def test_repeated_passages(spark, data_dir, docs):
    reference_rows = test_substring_dedup.deduplicate_brute_force(docs, 20)
    expected = [
        (doc_id, n_words, n_removed, sha256(" ".join(words)))
        for doc_id, words, n_words, n_removed in reference_rows
    ]
    assert_rows_equal(queries.repeated_passages(spark, data_dir), expected)


def test_similar_documents(spark, data_dir, docs):
    assert_rows_equal(
        queries.similar_documents(spark, data_dir),
        test_jaccard_join.cluster_brute_force(docs),
    )


def test_packed_documents(spark, data_dir, docs):
    rows = queries.packed_documents(spark, data_dir).collect()
    chunks_by_doc = defaultdict(list)
    for row in sorted(rows):
        chunks_by_doc[row.doc_id].append(row[1:5])
    for (doc_id, _), ids in zip(
        docs, encode_with_reference_tokenizer([text for _, text in docs])
    ):
        starts = [0, *range(len(ids) % 2048 + 1, len(ids) + 1, 2048)]
        chunks = np.split(np.array([*ids, 0], "<u4"), starts[1:])
        expected = [
            (i, starts[i], len(chunk), zlib.crc32(chunk))
            for i, chunk in enumerate(chunks)
        ]
        assert chunks_by_doc[doc_id] == expected
    baseline_bin_count = count_best_fit_decreasing_bins(
        [row.length for row in rows], 2048
    )
    assert validate_and_count_sequences(rows, 2048) <= 1.005 * baseline_bin_count

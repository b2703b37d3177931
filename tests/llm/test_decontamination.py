"""Test the containment search against a brute-force comparison of all item-document pairs."""

from __future__ import annotations

import re
import string

import pyarrow as pa
import pytest
from pyspark.sql import Row

from footfall.llm.decontamination import (
    ItemIndex,
    SearchConfig,
    drop_contaminated,
    find_leaks,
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

BENCHMARK_ITEMS = list(
    enumerate(generate_text(1_000 + n, n) for n in (5, 6, 9, 14, 24, 40, 59, 130, 600))
)


def shingles_of(text: str | None) -> set:
    normalized = re.sub(f"[{re.escape(string.punctuation)}]", " ", (text or "").lower())
    return set(get_ngrams(words_of(normalized), 5))


def find_contamination_brute_force(
    docs: list[tuple], items: list[tuple]
) -> list[tuple]:
    item_shingles = [
        (item_id, shingles)
        for item_id, text in set(items)
        if (shingles := shingles_of(text))
    ]
    doc_shingles = [(doc_id, shingles_of(text)) for doc_id, text in docs]
    pairs = (
        (doc_id, item_id, len(item), len(item & doc) / len(item))
        for doc_id, doc in doc_shingles
        for item_id, item in item_shingles
    )
    return [pair for pair in pairs if pair[-1] >= 0.8]


def make_contaminated_corpus() -> list[tuple]:
    texts = []
    for seed, (_, item) in enumerate(BENCHMARK_ITEMS):
        words, filler = item.split(), generate_text(seed, 300)
        midpoint = len(words) // 2
        texts += [
            item,
            f"{generate_text(50 + seed, 20_000)} {item}",
            f"{filler}\n{item.title().replace(' ', ', ')} {filler}",
            " ".join([*words[: midpoint + 2], filler, *words[midpoint - 2 :]]),
            *(
                f"{filler} {' '.join(words[:-num_dropped])}"
                for num_dropped in (1, 2, 3, 4, 5, 8, 12)
            ),
            *(
                f"{replace_random_words(item, seed, num_edits)} {filler}"
                for num_edits in (1, 2, 4)
            ),
            filler,
        ]
    return list(enumerate([*texts, " ".join(text for _, text in BENCHMARK_ITEMS)]))


@pytest.mark.parametrize(
    "block_bytes", [1 << 28, 20_000], ids=["one block", "several blocks"]
)
def test_find_leaks_matches_brute_force(spark, block_bytes):
    docs = make_contaminated_corpus()
    benchmark_df = create_docs_df(spark, BENCHMARK_ITEMS, "item_id")
    expected = find_contamination_brute_force(docs, BENCHMARK_ITEMS)
    assert {0.8, 1.0} < {pair[-1] for pair in expected}
    assert_rows_equal(
        find_leaks(create_docs_df(spark, docs), benchmark_df, block_bytes=block_bytes),
        expected,
    )


def test_single_shared_shingle_rarely_produces_a_candidate():
    config = SearchConfig()
    item = generate_text(1, 59)
    index = ItemIndex([Row(item_id=1, text=item)], config)
    texts = [
        f"{generate_text(n, 200)} {' '.join(item.split()[n : n + 5])}"
        for n in range(2, 52)
    ]
    assert len(list(index.candidates(*config.shingles_of(pa.array(texts))))) < 5


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    leaked_text = BENCHMARK_ITEMS[4][1]
    clean_docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_text(0, 99)),
        (20, generate_text(0, 99)),
    ]
    docs = [*clean_docs, (None, leaked_text), (30, leaked_text), (30, leaked_text)]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, leaked_text),
        (9, leaked_text),
        (9, leaked_text),
        (10, "a b c"),
    ]
    docs_df = with_conflicting_columns(
        create_docs_df(spark, docs), "item_id", "text_hash"
    )
    benchmark_df = with_conflicting_columns(
        create_docs_df(spark, items, "item_id"), "doc_id"
    )
    assert_rows_equal(
        find_leaks(docs_df, benchmark_df), find_contamination_brute_force(docs, items)
    )
    expected_df = with_conflicting_columns(
        create_docs_df(spark, clean_docs), "item_id", "text_hash"
    )
    assert_rows_equal(drop_contaminated(docs_df, benchmark_df), expected_df)


@pytest.mark.parametrize(
    "block_bytes", [1 << 28, 20_000], ids=["one block", "several blocks"]
)
def test_keeps_clean_rows_that_share_an_id_with_contaminated_rows(spark, block_bytes):
    corpus = [*make_contaminated_corpus(), *enumerate(EDGE_CASE_TEXTS, 1_000)]
    contaminated_ids = {
        doc_id for doc_id, *_ in find_contamination_brute_force(corpus, BENCHMARK_ITEMS)
    }
    rows_by_id = {
        original_id: (original_id % 2 or None, text) for original_id, text in corpus
    }
    clean_rows = [
        row
        for original_id, row in rows_by_id.items()
        if original_id not in contaminated_ids
    ]
    docs_df, expected_df = (
        with_conflicting_columns(create_docs_df(spark, rows), "digest")
        for rows in (rows_by_id.values(), clean_rows)
    )
    actual_df = drop_contaminated(
        docs_df,
        create_docs_df(spark, BENCHMARK_ITEMS, "item_id"),
        block_bytes=block_bytes,
    )
    assert_rows_equal(actual_df, expected_df)


def test_drop_contaminated_uses_one_scan_and_no_shuffle(spark, tmp_path, capsys):
    create_docs_df(spark, BENCHMARK_ITEMS).write.parquet(path := str(tmp_path / "docs"))
    drop_contaminated(
        spark.read.parquet(path), create_docs_df(spark, BENCHMARK_ITEMS, "item_id")
    ).explain()
    plan = capsys.readouterr().out
    assert [
        plan.count(node) for node in ("FileScan", "ArrowEvalPython", "Exchange")
    ] == [1, 1, 0]


def test_handles_empty_tables(spark):
    docs_df = create_docs_df(spark, BENCHMARK_ITEMS)
    benchmark_df = create_docs_df(spark, BENCHMARK_ITEMS, "item_id")
    assert find_leaks(create_docs_df(spark, []), benchmark_df).isEmpty()
    assert_rows_equal(
        drop_contaminated(docs_df, create_docs_df(spark, [], "item_id")),
        BENCHMARK_ITEMS,
    )


def test_rejects_config_with_too_few_hashes():
    with pytest.raises(ValueError, match="too few hashes"):
        SearchConfig(containment=0.1, hashes=16)

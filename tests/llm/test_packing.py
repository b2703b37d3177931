"""Test token chunks against the tokenizers library, and packing against best-fit decreasing."""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from pathlib import Path
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from footfall.llm.packing import pack_chunks, sequences, sweep, tokenize_and_chunk
from footfall.llm.tokens import DEFAULT_VOCABULARY, Encoder
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)


def vocabulary(name: str = DEFAULT_VOCABULARY) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def encode_with_reference_tokenizer(
    texts: list[str | None], name: str = DEFAULT_VOCABULARY
) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(vocabulary(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def count_best_fit_decreasing_bins(lengths: list[int], capacity: int) -> int:
    gaps = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(gaps, length)
        insort(gaps, (gaps.pop(index) if index < len(gaps) else capacity) - length)
    return len(gaps)


def validate_and_count_sequences(rows: list, capacity: int) -> int:
    sequence_lengths = {}
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths.get(row.sequence_id, 0)
        sequence_lengths[row.sequence_id] = row.offset + row.length
    assert all(length <= capacity for length in sequence_lengths.values())
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = Random(0)
    fragments = [*"ab1 \n\t.'é漢😀 \x85\x1c᠎", "'s", "  ", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(2_000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "".join(rng.choices(fragments[:-1], k=99_000)),
        "a" * 99_000,
        " " * 99_000,
    ]
    texts += [
        "".join(
            f"a{chr(codepoint)}1{chr(codepoint)} " for codepoint in range(0, 0xD800, 3)
        )
    ]
    encoder = Encoder(vocabulary(name))
    assert [
        encoder.encode(text).tolist() for text in texts
    ] == encode_with_reference_tokenizer(texts, name)


def test_literal_mode_encodes_special_tokens_as_text():
    assert 50256 not in Encoder(vocabulary(), literal=True).encode("a <|endoftext|>")


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * n for n in (62, 63, 64, 127, 128)),
        generate_text(0, 5_000),
    ]
    docs_df = with_conflicting_columns(
        create_docs_df(spark, enumerate(texts)), "length", "ids"
    )
    packed_df = pack_chunks(tokenize_and_chunk(docs_df, capacity=64), capacity=64)
    ids_by_sequence = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in sequences(packed_df).collect()
    }
    restored_ids = [[] for _ in texts]
    for row in packed_df.orderBy("piece").collect():
        assert row.start == len(restored_ids[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        restored_ids[row.doc_id] += ids_by_sequence[row.sequence_id][row.offset :][
            : row.length
        ].tolist()
    assert restored_ids == [[*ids, 0] for ids in encode_with_reference_tokenizer(texts)]
    assert sum(map(len, ids_by_sequence.values())) == sum(map(len, restored_ids))


def test_sweep_assigns_chunks_to_gaps_by_best_fit_decreasing(spark):
    rng = Random(1)
    chunk_sizes, gap_sizes = (
        [rng.randint(20, max_size) for _ in range(150)] for max_size in (60, 50)
    )
    chunk_sizes[0] = 60
    rows = [(False, i, size, i % 3) for i, size in enumerate(chunk_sizes)]
    rows += [(True, i, size, i % 3) for i, size in enumerate(gap_sizes)]
    input_df = spark.createDataFrame(
        rows, "is_gap boolean, id long, size long, lane long"
    )
    result_df = sweep(
        input_df, input_df.groupBy("is_gap", "size", "lane").count().toPandas()
    )
    matches = result_df.dropna(subset="partner").select("size", "partner").collect()

    free_gaps, expected = sorted(gap_sizes), []
    for size in sorted(chunk_sizes, reverse=True):
        if (index := bisect_left(free_gaps, size)) < len(free_gaps):
            expected.append((size, free_gaps.pop(index)))
    assert len({gap_id for _, gap_id in matches}) == len(matches)
    assert_rows_equal([(size, gap_sizes[gap_id]) for size, gap_id in matches], expected)


def test_sweep_limits_gap_splitting_for_tiny_chunks(spark):
    input_df = spark.range(400).selectExpr(
        "id < 100 is_gap", "id", "IF(id < 100, 2000, 1) size", "0 lane"
    )
    result_df = sweep(
        input_df, input_df.groupBy("is_gap", "size", "lane").count().toPandas()
    )
    assert (
        result_df.where("is_gap").count(),
        result_df.dropna(subset="partner").count(),
    ) == (300, 300)


LENGTH_DISTRIBUTIONS = {
    "like prose": lambda rng: int(rng.lognormvariate(6.5, 1)) % 2048 + 1,
    "a hot length and crumbs": lambda rng: rng.choice(
        [1_100, *[rng.randint(1, 12)] * 9]
    ),
    "all equal": lambda rng: 300,
}


@pytest.mark.parametrize("kind", LENGTH_DISTRIBUTIONS)
def test_packing_is_within_one_percent_of_best_fit_decreasing(spark, kind):
    rng = Random(2)
    lengths = [LENGTH_DISTRIBUTIONS[kind](rng) for _ in range(4_000)]
    chunks_df = spark.createDataFrame(list(enumerate(lengths)), "n long, length long")
    packed_rows = pack_chunks(chunks_df, lane_rows=1_000).collect()
    assert_rows_equal([row[:2] for row in packed_rows], list(enumerate(lengths)))
    assert validate_and_count_sequences(
        packed_rows, 2048
    ) <= 1.01 * count_best_fit_decreasing_bins(lengths, 2048)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs_df = create_docs_df(
        spark, [(None, None), (None, ""), (1, " a a"), (1, " a a")]
    )
    chunks_df = with_conflicting_columns(
        tokenize_and_chunk(docs_df, 4), "id", "size", "offset", "partner"
    )
    packed_df = pack_chunks(chunks_df, 4)
    assert validate_and_count_sequences(packed_df.collect(), 4) == 2
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), chunks_df.drop("offset"))
    assert pack_chunks(tokenize_and_chunk(create_docs_df(spark, []))).isEmpty()


def test_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(ValueError, match="3 lengths"):
        pack_chunks(
            spark.createDataFrame([(None,), (0,), (5,), (4,)], "length long"), 4
        )

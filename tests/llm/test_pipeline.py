"""Test that each pipeline stage is applied and passes its full output to the next stage."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from footfall.sources.folders import materialize
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import (
    validate_and_count_sequences,
    encode_with_reference_tokenizer,
)

ITEM = generate_text(100, 30)
ORIGINAL = generate_text(101, 200)

# Synthetic test data, including the email address.
DOCS = {
    0: ORIGINAL.upper(),
    1: ORIGINAL,
    2: ORIGINAL,
    3: replace_random_words(ORIGINAL, 0, 2),
    4: f"{generate_text(4, 100)} {ITEM}",
    5: f"{generate_text(5, 100)} kim@example.org",
    6: generate_text(6, 100),
    7: None,
}


def documents(spark, rows):
    return create_docs_df(spark, rows).withColumns(
        {
            "lang": F.lit(None).cast("string"),
            "source": F.lit("web"),
            "n_chars": F.lit(-1).cast("long"),
        }
    )


@pytest.fixture
def folder(spark, tmp_path) -> str:
    create_docs_df(spark, [(1, ITEM)], "item_id").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_pipeline_filters_deduplicates_decontaminates_redacts_and_packs(spark, folder):
    documents(spark, DOCS.items()).write.parquet(f"{folder}/documents.parquet")
    expected_docs = {1: ORIGINAL, 5: f"{generate_text(5, 100)} [EMAIL]", 6: DOCS[6]}
    checksums = (
        zlib.crc32(np.array([*ids, 0], "<u4"))
        for ids in encode_with_reference_tokenizer(list(expected_docs.values()))
    )
    packed_df = corpus_pipeline.run(spark, folder)
    assert_rows_equal(
        packed_df.select("doc_id", "ids_crc32"), list(zip(expected_docs, checksums))
    )
    assert validate_and_count_sequences(packed_df.collect(), 2048) == 1


def test_failed_run_resumes_after_last_completed_stage(spark, folder):
    def inject_failure(spark, docs_df, sf_dir):
        return docs_df.where(
            F.assert_true(F.col("doc_id") != 6, "planted failure").isNull()
        )

    documents(spark, [(6, DOCS[6]), (7, None)]).write.parquet(
        f"{folder}/documents.parquet"
    )
    output_dir, (first_stage, *_, last_stage) = (
        f"{folder}/stages",
        corpus_pipeline.SEQUENCE_STAGES,
    )
    with pytest.raises(Exception, match="planted failure"):
        corpus_pipeline.run(
            spark, folder, output_dir, [first_stage, (last_stage[0], inject_failure)]
        )
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, folder, output_dir, [first_stage, last_stage])

    ids = [*encode_with_reference_tokenizer([DOCS[6]])[0], 0]
    expected = [(np.array(ids, "<u4").tobytes(), len(ids))]
    for second_stage in (last_stage, (last_stage[0], inject_failure)):
        stages = [(first_stage[0], inject_failure), second_stage]
        sequences_df = corpus_pipeline.run(
            spark, folder, output_dir, stages, resume=True
        )
        assert_rows_equal(sequences_df.select("ids", F.explode("lengths")), expected)


EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, generate_text(1, 20_000)),
    (9, ORIGINAL),
    (9, ORIGINAL),
]


@pytest.mark.parametrize(("number", "kept"), [(0, 3), (1, 10), (2, 11), (3, 11)])
def test_stage_preserves_schema_for_edge_case_rows(spark, folder, number, kept):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "text_hash", "spans", "n_words"
    )
    result_df = materialize(
        corpus_pipeline.STAGES[number][1](spark, docs_df, folder), "stage"
    )
    assert (result_df.dtypes, result_df.count()) == (docs_df.dtypes, kept)


def test_pack_stage_includes_all_edge_case_rows(spark, folder):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "length", "offset"
    )
    assert corpus_pipeline.pack(spark, docs_df, folder).where(
        "piece = 0"
    ).count() == len(EDGE_CASE_ROWS)


def test_handles_empty_input(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()

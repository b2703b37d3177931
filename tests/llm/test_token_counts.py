"""Test the blockwise EOS token scan against an in-memory split of each whole file."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm.storage import list_files, new_file
from footfall.llm.token_counts import summarize_files, scan_documents
from tests.compare import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns

EOS_TOKEN_ID = 0x0101
FILES = {
    "empty": [],
    "only separators": [EOS_TOKEN_ID] * 5,
    "no separator": [7] * 23,
    "separator across two ids": [0x0100, 0x0001, EOS_TOKEN_ID],
    "long 100% and cut off": [
        *[3] * 999,
        EOS_TOKEN_ID,
        EOS_TOKEN_ID,
        4,
        EOS_TOKEN_ID,
        5,
        6,
    ],
    "random": np.random.default_rng(0).choice([1, 2, 3, EOS_TOKEN_ID], 500).tolist(),
}


def compute_expected_splits(filename: str, ids: list[int]) -> list[tuple]:
    eos_positions = [i for i, token in enumerate(ids) if token == EOS_TOKEN_ID]
    spans = zip([0, *(end + 1 for end in eos_positions)], [*eos_positions, len(ids)])
    return [
        (filename, i, start, end - start, end < len(ids))
        for i, (start, end) in enumerate(spans)
        if start < len(ids)
    ]


def with_path_basename(df):
    return df.withColumn("path", F.substring_index("path", "/", -1))


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u4", 7), (">u2", 1 << 22)]
)
def test_scan_matches_reference_split_across_block_sizes(
    spark, tmp_path, dtype, block_tokens
):
    for filename, ids in FILES.items():
        np.array(ids, dtype).tofile(tmp_path / filename)
    actual_df = scan_documents(
        list_files(spark, str(tmp_path)), EOS_TOKEN_ID, dtype, block_tokens
    )
    assert_rows_equal(
        with_path_basename(actual_df),
        [row for file in FILES.items() for row in compute_expected_splits(*file)],
    )


def test_handles_edge_case_file_listings_and_trailing_byte(spark, tmp_path):
    path = tmp_path / "tokens"
    path.write_bytes(np.array([1, 2, EOS_TOKEN_ID, 3], "<u2").tobytes() + b"\x01")
    rows = [(str(path), 9), (str(path), 9), (None, 4), ("unknown length", None)]
    files_df = with_conflicting_columns(
        spark.createDataFrame(rows, "path string, length long"), "tokens", "first"
    )
    assert_rows_equal(
        with_path_basename(summarize_files(scan_documents(files_df, EOS_TOKEN_ID))),
        [("tokens", 2, 3, 2, False)],
    )
    assert scan_documents(files_df.limit(0), EOS_TOKEN_ID).isEmpty()
    with pytest.raises(ValueError, match="cannot be"):
        scan_documents(files_df, 70_000)


def test_partial_file_from_failed_write_is_not_listed(spark, tmp_path):
    with pytest.raises(OSError), new_file(str(tmp_path), "tokens") as file:
        file.write(b"half")
        raise OSError("executor lost")
    assert list_files(spark, str(tmp_path)).isEmpty()
    with new_file(tmp_path.as_uri(), "tokens") as file:
        file.write(b"whole!")
    assert_rows_equal(
        with_path_basename(list_files(spark, str(tmp_path))), [("tokens", 6)]
    )

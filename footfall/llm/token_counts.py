"""Document and token counts for flat, unindexed token files.

Each file is a single array of token ids with a separator after each document. Files are split into
blocks that are scanned for separators independently, so even one large file can use the whole
cluster. A block alone cannot determine the start offset or index of its first document. Both come
from a prefix scan over each block's separator count and last separator offset.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.storage import explode_block_starts, open_file
from footfall.sources.folders import materialize

BLOCKS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "tokens": pa.int64(),
        "first": pa.int64(),
        "ends": pa.list_(pa.int64()),
    }
)


def _find_document_ends(
    separator: int,
    dtype: np.dtype,
    block_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each block's document end offsets. A document ends at a separator or at end of file."""
    for block in (row for batch in batches for row in batch.to_pylist()):
        path = block["path"]
        file_tokens = block["tokens"]
        block_start = block["first"]
        count = min(block_tokens, file_tokens - block_start)
        with open_file(path) as file:
            data = file.read_at(count * dtype.itemsize, block_start * dtype.itemsize)
        if len(data) < count * dtype.itemsize:
            raise OSError(f"{path} is shorter than it was listed")
        token_ids = np.frombuffer(data, dtype)
        ends = np.flatnonzero(token_ids == separator) + block_start
        if block_start + count == file_tokens and token_ids[-1] != separator:
            ends = np.append(ends, file_tokens)
        yield pa.RecordBatch.from_pylist([block | {"ends": ends}], BLOCKS_SCHEMA)


def scan_documents(
    files_df: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = 1 << 22
) -> DataFrame:
    """Return one row per document for the token files in ``files_df`` (``path``, byte ``length``).

    The output has ``path``, ``document`` (0-based per file), ``start`` (in tokens), ``n_tokens``
    (excluding the separator) and ``terminated``. A document may span any number of blocks. Two
    consecutive separators delimit an empty document, and tokens after the last separator form a
    document that is not ``terminated``. Trailing bytes that do not form a whole id are ignored.

    Duplicate paths are read once. Empty files and rows with a null path or length are skipped, and
    other columns are ignored.
    """
    token_dtype = np.dtype(dtype)
    if not np.iinfo(token_dtype).min <= separator <= np.iinfo(token_dtype).max:
        raise ValueError(f"ids of type {dtype} cannot be {separator}")
    file_sizes_df = (
        files_df.dropna(subset="path")
        .groupBy("path")
        .agg(F.floor(F.max("length") / token_dtype.itemsize).alias("tokens"))
        .where(F.col("tokens") > 0)
    )
    file_sizes_df = materialize(file_sizes_df, "token-files")
    num_partitions = math.ceil(
        (file_sizes_df.agg(F.sum("tokens")).first()[0] or 1)
        / max(block_tokens, 1 << 24)
    )
    blocks_df = (
        file_sizes_df.withColumn(
            "first", explode_block_starts(F.col("tokens"), block_tokens)
        )
        .repartition(num_partitions, "path", "first")
        .mapInArrow(
            partial(_find_document_ends, separator, token_dtype, block_tokens),
            from_arrow_schema(BLOCKS_SCHEMA),
        )
    )
    blocks_df = blocks_df.withColumns(
        {"count": F.size("ends"), "last": F.array_max("ends")}
    )
    blocks_df = materialize(blocks_df, "separators")

    preceding_window = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_df = blocks_df.select(
        "path",
        "first",
        F.coalesce(F.sum("count").over(preceding_window), F.lit(0)).alias(
            "documents_before"
        ),
        F.coalesce(F.max("last").over(preceding_window), F.lit(-1)).alias("end_before"),
    )
    doc_start = F.coalesce(F.get("ends", F.col("place") - 1), "end_before") + 1
    return (
        blocks_df.join(prefix_df.hint("shuffle_hash"), ["path", "first"])
        .select("*", F.posexplode("ends").alias("place", "end"))
        .select(
            "path",
            (F.col("documents_before") + F.col("place")).alias("document"),
            doc_start.alias("start"),
            (F.col("end") - doc_start).alias("n_tokens"),
            (F.col("end") < F.col("tokens")).alias("terminated"),
        )
    )


def summarize_files(docs_df: DataFrame) -> DataFrame:
    """Aggregate document count, token count, maximum document length and completeness per file."""
    return docs_df.groupBy("path").agg(
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
        F.max("n_tokens").alias("longest"),
        F.bool_and("terminated").alias("complete"),
    )

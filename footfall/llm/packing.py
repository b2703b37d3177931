"""Best-fit bin packing of documents into fixed-length sequences, in bulk-synchronous rounds.

Each round sorts the unassigned chunks and the gaps (free space in open sequences) together by
descending size, then solves a parenthesis-matching problem in which a gap opens and a chunk closes.
This pairs each chunk with the smallest available gap that fits it. Chunks competing for a gap are
resolved by rank, and the rest take the next smallest. Matching pairs share a nesting level, so the
sweep needs only a prefix sum and one shuffle by level. Gaps are then updated for the next round.

The sort order is divided into ranges, one per size and salt bucket (the ``lane`` column). Tasks
rank the rows within each range, and only the range counts are collected to compute the starting
offsets. Every round processes the whole corpus, and about 10 to 20 rounds are needed at any scale.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.columns import select_doc_text
from footfall.llm.shingles import split_batches
from footfall.llm.tokens import Encoder, broadcast_vocabulary
from footfall.operators.skew import get_shuffle_partitions
from footfall.sources.folders import materialize

CHUNKS_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "piece", "start", "length"), pa.int64())
    | {"piece": pa.int32(), "ids": pa.binary()}
)

# Rows of equal length are salted before ranking, so a common length does not become a hot key. Use
# one bucket per ROWS_PER_PARTITION rows, and at least one per eight shuffle partitions.
# MAX_PARTITIONS only bounds the size of the histogram collected to the driver.
ROWS_PER_PARTITION = 1_000_000
MAX_PARTITIONS = 512

# Open new sequences for lengths whose chunks-per-sequence count is within this factor of the
# longest chunk's. Values closer to 1 approximate sequential best-fit better but need more rounds.
OPENING_BAND = 1.4


def _tokenize_batches(
    vocabulary: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for docs in split_batches(batches):
        encoder, rows = encoder or Encoder(vocabulary.value), []
        for doc_id, text in zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()):
            ids = np.append(encoder.encode(text), np.uint32(end_id)).astype(
                "<u4", copy=False
            )
            ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
            for chunk_index, (start, end) in enumerate(pairwise([0, *ends])):
                rows.append(
                    (doc_id, chunk_index, start, end - start, ids[start:end].tobytes())
                )
        yield pa.record_batch(
            [list(column) for column in zip(*rows)], schema=CHUNKS_SCHEMA
        )


def tokenize_and_chunk(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 0,
    vocabulary: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start``, ``length`` and ``ids``
    (little-endian uint32). The first chunk holds the remainder and all others are full. Null or
    empty text produces one chunk containing only ``end_id``. Rows are chunked independently, even
    if they share an ID, and other columns are ignored.
    """
    tokenize = partial(
        _tokenize_batches,
        broadcast_vocabulary(docs.sparkSession, vocabulary),
        capacity,
        end_id,
    )
    return select_doc_text(docs).mapInArrow(tokenize, from_arrow_schema(CHUNKS_SCHEMA))


def min_new_sequences(
    chunk_counts: pd.Series, gap_counts: pd.Series, capacity: int
) -> int:
    """Return a lower bound on the number of new sequences needed for the longest chunks.

    ``chunk_counts`` and ``gap_counts`` are both indexed by size.
    """
    chunk_counts = chunk_counts.sort_index(ascending=False)
    lower_bound = 0
    gap_sizes = gap_counts.index.to_numpy()
    counts = gap_counts.to_numpy()
    for length, cumulative_count in chunk_counts.cumsum().items():
        if capacity // length > OPENING_BAND * (capacity // chunk_counts.index[0]):
            break
        overflow = cumulative_count - (gap_sizes // length) @ counts
        lower_bound = max(lower_bound, math.ceil(overflow / (capacity // length)))
    return lower_bound


def _choose_slots_per_gap(histogram: pd.DataFrame, max_length: int) -> int:
    """Return the fewest slots per gap that cover all chunks, capped at the most any gap fits."""
    gaps = histogram[histogram["is_gap"]]
    chunks = histogram[~histogram["is_gap"]]
    slots = gaps["size"] // max_length
    return bisect_left(
        range(slots.max()),
        chunks["count"].sum(),
        key=lambda n: slots.clip(upper=n) @ gaps["count"],
    )


def _compute_nesting_levels(
    histogram: pd.DataFrame, max_length: int, max_slots: int
) -> pd.DataFrame:
    """Return each range's sort ``position`` and starting nesting level (``before``)."""
    slots = np.where(
        histogram["is_gap"], np.clip(histogram["size"] // max_length, 1, max_slots), 1
    )
    deltas = histogram["count"] * np.where(histogram["is_gap"], slots, -1)
    range_deltas = deltas.groupby(
        [histogram["size"] // slots, histogram["is_gap"], histogram["lane"]]
    ).sum()
    range_deltas = range_deltas.sort_index(ascending=False)
    start_levels = (range_deltas.cumsum() - range_deltas).reset_index(name="before")
    return start_levels.reset_index(names="position")


def sweep(chunks_and_gaps: DataFrame, histogram: pd.DataFrame) -> DataFrame:
    """Match chunks to gaps, setting ``partner`` to the assigned sequence ID or null if unmatched.

    ``chunks_and_gaps`` has ``is_gap``, ``id``, ``size`` and ``lane``, and ``histogram`` holds its
    row counts. A gap that fits several of the longest chunks is split into equal slots, so short
    chunks can fill it in one round. Each slot keeps the full gap size in ``room``.
    """
    max_length = int(histogram.loc[~histogram["is_gap"], "size"].max())
    max_slots = max(_choose_slots_per_gap(histogram, max_length), 1)
    capped_slots = F.least(F.floor(F.col("size") / max_length), F.lit(max_slots))
    slots = F.when(F.col("is_gap") & (capped_slots > 1), capped_slots)
    exploded = chunks_and_gaps.withColumn(
        "slots", slots.otherwise(1).cast("int")
    ).select(
        "is_gap",
        "id",
        "lane",
        F.col("size").alias("room"),
        F.explode(
            F.array_repeat(F.floor(F.col("size") / F.col("slots")), "slots")
        ).alias("size"),
    )
    range_keys = ["size", "is_gap", "lane"]
    levels = chunks_and_gaps.sparkSession.createDataFrame(
        pa.Table.from_pandas(_compute_nesting_levels(histogram, max_length, max_slots))
    )
    rank = F.row_number().over(Window.partitionBy(*range_keys).orderBy("id"))
    level = F.col("before") + F.when(F.col("is_gap"), rank).otherwise(1 - rank)
    # Gaps and chunks alternate within a level, with at most one of each per size.
    previous_id = F.lag("id").over(Window.partitionBy("level").orderBy("position"))
    return (
        exploded.join(F.broadcast(levels), range_keys)
        .withColumn("level", level)
        .select(
            "is_gap",
            "id",
            "size",
            "room",
            F.when(~F.col("is_gap"), previous_id).alias("partner"),
        )
    )


def _remaining_chunks_and_gaps(matches: DataFrame, min_length: int) -> DataFrame:
    """Return the unassigned chunks and the gaps that still have at least ``min_length`` free."""
    is_gap = F.col("is_gap")
    is_unassigned = F.col("partner").isNull() & ~F.col("is_gap")
    free_space = F.max(F.when(is_gap, F.col("room"))) - F.sum(
        F.when(is_gap, 0).otherwise(F.col("size"))
    )
    sequence_id = F.coalesce("partner", "id").alias("id")
    gaps = (
        matches.where(~is_unassigned).groupBy(sequence_id).agg(free_space.alias("size"))
    )
    usable_gaps = gaps.where(F.col("size") >= min_length).withColumn(
        "is_gap", F.lit(True)
    )
    return (
        matches.where(is_unassigned)
        .select("is_gap", "id", "size")
        .unionByName(usable_gaps)
    )


def _run_packing_rounds(
    chunks_and_gaps: DataFrame, capacity: int, num_buckets: int
) -> Iterator[DataFrame]:
    """Run rounds until every chunk is assigned, yielding the assignments from each round."""
    spark = chunks_and_gaps.sparkSession
    num_sequences = 0
    salt = F.pmod("id", F.lit(num_buckets)).alias("lane")
    while True:
        histogram = (
            chunks_and_gaps.groupBy("is_gap", "size", salt)
            .count()
            .toArrow()
            .to_pandas()
        )
        is_gap = histogram["is_gap"]
        chunk_counts, gap_counts = (
            histogram[mask].groupby("size")["count"].sum() for mask in (~is_gap, is_gap)
        )
        if chunk_counts.empty:
            return
        new_ids = range(
            num_sequences,
            num_sequences + min_new_sequences(chunk_counts, gap_counts, capacity),
        )
        new_gaps = spark.range(
            new_ids.start, new_ids.stop, numPartitions=num_buckets
        ).select(F.lit(True).alias("is_gap"), "id", F.lit(capacity).alias("size"))
        new_counts = [
            (True, capacity, n % num_buckets, len(range(n, new_ids.stop, num_buckets)))
            for n in new_ids[:num_buckets]
        ]
        if new_counts:
            new_rows = pd.DataFrame(new_counts, columns=histogram.columns)
            histogram = pd.concat([histogram, new_rows], ignore_index=True)
        matches = materialize(
            sweep(chunks_and_gaps.unionByName(new_gaps).select("*", salt), histogram),
            "sweep",
        )
        yield matches.where(F.col("partner").isNotNull()).select(
            "id", "size", "partner"
        )
        chunks_and_gaps = _remaining_chunks_and_gaps(
            matches, int(chunk_counts.index.min())
        )
        num_sequences = new_ids.stop


def pack_chunks(
    chunks: DataFrame, capacity: int = 2048, lane_rows: int = ROWS_PER_PARTITION
) -> DataFrame:
    """Bin-pack rows by ``length``, adding a ``sequence_id`` and an ``offset`` within the sequence.

    Each sequence has a total length of at most ``capacity``, with rows laid out contiguously from
    offset 0, longest first. Every row is assigned exactly once, including duplicates; rows of equal
    length are interchangeable. Existing ``sequence_id`` and ``offset`` columns are overwritten and
    all others are preserved. Empty input produces empty output. Raises ``ValueError`` if any length
    is null or outside 1 to ``capacity``.
    """
    size = F.col("length").cast("long").alias("size")
    with_size = chunks.select(F.struct("*").alias("row"), size)
    with_id = materialize(
        with_size.withColumn("id", F.monotonically_increasing_id()), "pieces"
    )
    num_rows, num_valid = with_id.agg(
        F.count("*"), F.count_if(F.col("size").between(1, capacity))
    ).first()
    if num_valid < num_rows:
        raise ValueError(f"{num_rows - num_valid} lengths are not from 1 to {capacity}")

    unassigned = with_id.select(F.lit(False).alias("is_gap"), "id", "size")
    num_buckets = min(
        max(
            num_rows // lane_rows + 1, get_shuffle_partitions(chunks.sparkSession) // 8
        ),
        MAX_PARTITIONS,
    )
    empty_df = with_id.limit(0).select("id", "size", F.col("id").alias("partner"))
    assignments = reduce(
        DataFrame.unionByName,
        _run_packing_rounds(unassigned, capacity, num_buckets),
        empty_df,
    )
    end_offset = F.sum("size").over(
        Window.partitionBy("partner").orderBy(F.desc("size"), "id")
    )
    offsets = assignments.select(
        "id", "partner", (end_offset - F.col("size")).alias("offset")
    )
    row = F.col("row").withField("sequence_id", F.col("partner"))
    row = row.withField("offset", F.col("offset"))
    return with_id.join(offsets, "id").select(row.alias("row")).select("row.*")


def sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated token ``ids`` and chunk ``lengths``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("parts")
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("parts.length").alias("lengths"),
        )
    )

"""Substring deduplication, using a count-min sketch to prune most windows before exact matching.

Documents are hash-partitioned into blocks of a few megabytes. The text is shuffled once, and the
shuffle output is read in three passes:

1. Each block counts its word windows in a count-min sketch. The sketches are summed, so a window's
   minimum counter may overestimate its frequency but never underestimates it.
2. Windows estimated to occur at least twice are grouped by a 128-bit digest of their words, and
   every occurrence after the first is flagged. The sketch produces no false negatives.
3. Words covered by flagged windows are removed.

The sketch scales with the corpus, so it never saturates. It also stays distributed: it is merged
in slices of counters, and each block receives only the counters it updated. A block emits each
counter or window once regardless of its local frequency, which bounds the cost of hot passages.

With millions of slices, a block would emit a whole row for a single counter in each slice. To avoid
this, blocks emit to a bounded number of *regions* of slices. When a region has multiple slices,
groups of blocks (the ``crew`` column) pre-aggregate their counters for it, and these partial sums
are then merged by slice in the same way.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm import parcels
from footfall.llm.columns import hash_range_bucket, select_doc_text
from footfall.llm.shingles import WordSpans, counts_to_offsets, splitmix64

NUMBER, BYTES = pa.int64(), pa.binary()
SKETCHES_SCHEMA = pa.schema({"slice": NUMBER, "block": NUMBER, "counters": BYTES})
ESTIMATES_SCHEMA = pa.schema({"block": NUMBER, "slice": NUMBER, "repeated": BYTES})
CANDIDATES_SCHEMA = pa.schema(
    {"bucket": NUMBER, "block": NUMBER}
    | {"digests": BYTES, "doc_ids": BYTES, "starts": BYTES, "known_repeats": BYTES}
)
REPEATS_SCHEMA = pa.schema({"block": NUMBER, "starts": BYTES})
RESULT_SCHEMA = pa.schema(
    {"doc_id": NUMBER, "text": pa.string(), "n_words": NUMBER, "n_removed": NUMBER}
)

# Per-row overhead added to the text length when sizing blocks.
ROW_BYTES = 32

# Each sketch slice is sized for the counters, and each bucket for the windows, of this many blocks.
BLOCKS_PER_GROUP = 2


def _slice_sketch(
    cells: np.ndarray, counts: np.ndarray, width: int, source_id: pa.Scalar
) -> pa.Table:
    """Split a sparse sketch into slices of ``width``. Counts cap at two, enough to detect repeats."""
    slices, offsets = np.divmod(cells, width)
    slices, sizes = np.unique(slices, return_counts=True)
    counters = parcels.encode_delta_varints(offsets * 2 + (counts > 1), sizes)
    return pa.table(
        [slices, pa.repeat(source_id, len(slices)), counters], schema=SKETCHES_SCHEMA
    )


def _lookup_repeated_flags(
    cells: np.ndarray, width: int, estimates: pa.Table
) -> np.ndarray:
    """Look up each cell's ``repeated`` flag in ``estimates``, for a sketch in slices of ``width``."""
    cells, inverse = np.unique(cells, return_inverse=True)
    _, sizes = np.unique(cells // width, return_counts=True)
    return parcels.unpack_bits(estimates.sort_by("slice")["repeated"], sizes)[inverse]


def _build_estimates_table(
    sketches: pa.Table, is_repeated: np.ndarray, sizes: np.ndarray
) -> pa.Table:
    bits = parcels.pack_bits(is_repeated, sizes)
    return pa.table(
        [sketches["block"], sketches["slice"], bits], schema=ESTIMATES_SCHEMA
    )


def _sort_and_tokenize(docs: pa.Table) -> tuple[pa.Table, WordSpans]:
    """Sort a block's documents deterministically by id and split them into words."""
    sorted_docs = docs.sort_by([("doc_id", "ascending"), ("tie", "ascending")])
    return sorted_docs, WordSpans.of(sorted_docs["text"].combine_chunks())


def _flag_duplicate_digests(digests: np.ndarray) -> np.ndarray:
    """Flag rows that duplicate an earlier row. Each row holds the two 64-bit halves of a digest."""
    order = np.lexsort(digests.T)
    is_duplicate = np.zeros(len(digests), bool)
    is_duplicate[order[1:]] = (digests[order[1:]] == digests[order[:-1]]).all(axis=1)
    return is_duplicate


@dataclass(frozen=True)
class DedupPasses:
    """Executor-side deduplication steps for a sketch with ``depth`` rows of ``width`` counters."""

    window: int
    depth: int
    width: int
    slice_width: int
    buckets: int
    region_slices: int = 1

    @property
    def region_width(self) -> int:
        return self.region_slices * self.slice_width

    def _cells(self, words: WordSpans) -> np.ndarray:
        """Return the flattened index of each window's counter in each sketch row."""
        hashes = words.window_hashes(self.window)
        rows = np.arange(self.depth, dtype=np.uint64)[:, None]
        width = np.uint64(self.width)
        return (
            (splitmix64(hashes ^ splitmix64(rows)) % width + rows * width)
            .astype(np.int64)
            .ravel()
        )

    def sketch(self, docs: pa.Table) -> pa.Table:
        """Build a block's sketch, split by region."""
        words = WordSpans.of(docs["text"].combine_chunks())
        cells, counts = np.unique(self._cells(words), return_counts=True)
        return _slice_sketch(cells, counts, self.region_width, docs["block"][0])

    def add_up(self, sketches: pa.Table) -> pa.Table:
        """Pre-aggregate one region of a block group's sketches, keyed by slice and group id."""
        counters, _ = parcels.decode_delta_varints(sketches["counters"])
        cells, inverse = np.unique(counters >> 1, return_inverse=True)
        cells += sketches["slice"][0].as_py() * self.region_width
        counts = np.bincount(inverse, 1 + (counters & 1))
        return _slice_sketch(cells, counts, self.slice_width, sketches["crew"][0])

    def merge(self, sketches: pa.Table) -> pa.Table:
        """Sum one slice across all sketches and flag each block's counters that reach two."""
        counters, sizes = parcels.decode_delta_varints(sketches["counters"])
        totals = np.zeros(self.slice_width, np.uint32)
        np.add.at(totals, counters >> 1, (1 + (counters & 1)).astype(np.uint32))
        return _build_estimates_table(sketches, totals[counters >> 1] > 1, sizes)

    def hand_down(self, sketches: pa.Table, estimates: pa.Table) -> pa.Table:
        """Propagate a block group's estimates for one region back to its individual blocks."""
        counters, sizes = parcels.decode_delta_varints(sketches["counters"])
        return _build_estimates_table(
            sketches,
            _lookup_repeated_flags(counters >> 1, self.slice_width, estimates),
            sizes,
        )

    def suspects(self, words: WordSpans, estimates: pa.Table) -> np.ndarray:
        """Return the start word indices of candidate windows, whose merged counters all reach two."""
        is_repeated = _lookup_repeated_flags(
            self._cells(words), self.region_width, estimates
        )
        is_candidate = is_repeated.reshape(self.depth, -1).all(axis=0)
        return words.window_starts(self.window)[is_candidate]

    def _digests(self, words: WordSpans, starts: np.ndarray) -> np.ndarray:
        """Compute 128-bit digests of the given windows, normalizing whitespace to single spaces."""
        normalized = words.data.copy()
        keep_mask = (normalized != 32) & ((normalized < 9) | (normalized > 13))
        normalized[words.ends], keep_mask[words.ends] = 32, True
        text = normalized[keep_mask].tobytes()
        offsets = counts_to_offsets(words.ends - words.starts + 1)
        digests = bytearray()
        for start, end in zip(
            memoryview(offsets[starts]), memoryview(offsets[starts + self.window])
        ):
            digests += xxhash.xxh3_128_digest(text[start:end])
        return np.frombuffer(digests, "<i8").reshape(-1, 2)

    def claim(self, docs: pa.Table, estimates: pa.Table) -> pa.Table:
        """Emit the block's first occurrence of each candidate window, bucketed by digest.

        Later occurrences are duplicates regardless of other blocks and pass through unchecked.
        """
        docs, words = _sort_and_tokenize(docs)
        starts = self.suspects(words, estimates)
        digests = self._digests(words, starts)
        is_duplicate = _flag_duplicate_digests(digests)
        first_indices = np.flatnonzero(~is_duplicate)
        first_indices = first_indices[
            np.argsort(digests[first_indices, 0] % self.buckets, kind="stable")
        ]

        doc_ids = docs["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        doc_ids = doc_ids[
            np.searchsorted(words.bounds, starts[first_indices], "right") - 1
        ]
        buckets, sizes = np.unique(
            digests[first_indices, 0] % self.buckets, return_counts=True
        )
        is_passthrough_bucket = np.arange(len(buckets)) == docs["block"][
            0
        ].as_py() % max(len(buckets), 1)
        payloads = (
            parcels.of(digests[first_indices], 2 * sizes),
            parcels.encode_delta_varints(doc_ids, sizes),
            parcels.encode_delta_varints(starts[first_indices], sizes),
            parcels.encode_delta_varints(
                starts[is_duplicate], is_passthrough_bucket * is_duplicate.sum()
            ),
        )
        return pa.table(
            [buckets, pa.repeat(docs["block"][0], len(buckets)), *payloads],
            schema=CANDIDATES_SCHEMA,
        )

    def settle(self, candidates: pa.Table) -> pa.Table:
        """Return one bucket's duplicate windows, treating the earliest document's as the original."""
        candidates = candidates.sort_by("block")
        digests, _ = parcels.unpack_arrays(candidates["digests"], np.dtype("<i8"))
        doc_ids, sizes = parcels.decode_delta_varints(candidates["doc_ids"])
        starts, _ = parcels.decode_delta_varints(candidates["starts"])
        id_order = np.argsort(doc_ids, kind="stable")
        is_duplicate = np.empty(len(doc_ids), bool)
        is_duplicate[id_order] = _flag_duplicate_digests(
            digests.reshape(-1, 2)[id_order]
        )
        new_repeats = parcels.encode_delta_varints(
            starts[is_duplicate], parcels.segment_sums(is_duplicate, sizes)
        )
        repeats = (
            [candidates["block"], payload]
            for payload in (new_repeats, candidates["known_repeats"])
        )
        return pa.concat_tables(
            pa.table(columns, schema=REPEATS_SCHEMA) for columns in repeats
        )

    def cut(self, docs: pa.Table, repeats: pa.Table) -> pa.Table:
        """Remove each word covered by a duplicate window, along with its trailing whitespace."""
        docs, words = _sort_and_tokenize(docs)
        coverage_deltas = np.zeros(len(words.starts) + 1, np.int32)
        starts, _ = parcels.decode_delta_varints(repeats["starts"])
        coverage_deltas[starts] += 1
        coverage_deltas[starts + self.window] -= 1
        removed_words = np.flatnonzero(coverage_deltas.cumsum() > 0)

        text_ends = words.offsets[1:] - 1
        doc_indices = np.searchsorted(words.bounds, removed_words, "right") - 1
        byte_starts = words.starts[removed_words]
        byte_ends = np.minimum(
            np.append(words.starts, len(words.data))[removed_words + 1],
            text_ends[doc_indices],
        )
        removal_deltas = np.zeros(len(words.data), np.int8)
        removal_deltas[byte_starts] += 1
        removal_deltas[byte_ends] -= 1
        keep_mask = removal_deltas.cumsum(dtype=np.int8) == 0
        texts = [
            words.data[start:end][keep_mask[start:end]].tobytes()
            for start, end in zip(words.offsets, text_ends)
        ]
        texts = pa.array(texts, BYTES, mask=docs["text"].is_null().to_numpy()).view(
            pa.string()
        )
        counts = np.diff(words.bounds), np.bincount(doc_indices, minlength=len(docs))
        return pa.table([docs["doc_id"], texts, *counts], schema=RESULT_SCHEMA)


def _apply_grouped(groups: GroupedData, func: Callable, schema: pa.Schema) -> DataFrame:
    return groups.applyInArrow(lambda group: func(group), from_arrow_schema(schema))


def _apply_cogrouped(
    left_groups: GroupedData,
    right_groups: GroupedData,
    func: Callable,
    schema: pa.Schema,
) -> DataFrame:
    cogrouped = left_groups.cogroup(right_groups)
    return cogrouped.applyInArrow(
        lambda left, right: func(left, right), from_arrow_schema(schema)
    )


def estimate_repeats(
    sketches_df: DataFrame, passes: DedupPasses, crew_blocks: int
) -> DataFrame:
    """For each block and region, flag the counters that reach two when all sketches are summed."""
    if passes.region_slices == 1:
        return _apply_grouped(
            sketches_df.groupBy("slice"), passes.merge, ESTIMATES_SCHEMA
        )
    keyed_df = sketches_df.withColumn("crew", F.floor(F.col("block") / crew_blocks))
    block_groups = keyed_df.groupBy("crew", "slice")
    merged_df = _apply_grouped(
        _apply_grouped(block_groups, passes.add_up, SKETCHES_SCHEMA).groupBy("slice"),
        passes.merge,
        ESTIMATES_SCHEMA,
    )
    estimates_df = merged_df.withColumn(
        "region", F.floor(F.col("slice") / passes.region_slices)
    )
    return _apply_cogrouped(
        block_groups,
        estimates_df.groupBy("block", "region"),
        passes.hand_down,
        ESTIMATES_SCHEMA,
    )


def remove_repeated_passages(
    docs_df: DataFrame,
    window: int = 20,
    depth: int = 2,
    counters_per_byte: float = 1.0,
    block_bytes: int = 4 << 20,
    regions: int = 16_384,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts earlier in the corpus.

    Returns ``doc_id``, the deduplicated ``text``, the input word count ``n_words`` and ``n_removed``.
    Earlier means a smaller id, or an earlier start in the same text. Words must match exactly;
    whitespace between them is ignored. With the default sketch, 1-2% of unique windows in prose
    reach exact matching as false positives. The sketch's size and layout never affect the result.

    Every input row is returned. Null texts and texts shorter than a window are unchanged. Texts are
    never split, regardless of length. Null ids sort last. Rows with the same id are treated as
    separate documents ordered by a hash of their text, so only one of a set of duplicate rows keeps
    its words. Other columns are ignored. Empty input gives empty output.
    """
    if min(window, depth, block_bytes, regions) < 1 or counters_per_byte <= 0:
        raise ValueError(
            "the window, the sketch and the blocks must have a size above 0"
        )
    texts_df = select_doc_text(docs_df)
    size_expr = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES)
    total_bytes = texts_df.agg(size_expr).first()[0] or 1
    num_blocks = math.ceil(total_bytes / block_bytes)
    passes = DedupPasses(
        window,
        depth,
        width=math.ceil(total_bytes * counters_per_byte),
        slice_width=math.ceil(BLOCKS_PER_GROUP * block_bytes * counters_per_byte),
        buckets=math.ceil(num_blocks / BLOCKS_PER_GROUP),
        region_slices=math.ceil(depth * num_blocks / BLOCKS_PER_GROUP / regions),
    )

    # Blocks are ranges of the tie-breaker hash, so block order matches tie-break order for equal ids.
    hashed_df = texts_df.withColumn("tie", F.xxhash64("doc_id", "text"))
    by_block = hashed_df.withColumn(
        "block", hash_range_bucket(F.col("tie"), num_blocks)
    ).groupBy("block")

    estimates_df = estimate_repeats(
        _apply_grouped(by_block, passes.sketch, SKETCHES_SCHEMA), passes, regions
    )
    candidates_df = _apply_cogrouped(
        by_block, estimates_df.groupBy("block"), passes.claim, CANDIDATES_SCHEMA
    )
    repeats_df = _apply_grouped(
        candidates_df.groupBy("bucket"), passes.settle, REPEATS_SCHEMA
    )
    return _apply_cogrouped(
        by_block, repeats_df.groupBy("block"), passes.cut, RESULT_SCHEMA
    )

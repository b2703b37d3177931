"""Benchmark contamination detection using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is near zero between a short item and a long document
that fully contains it. Items are therefore partitioned by size, as in Zhu et al., "LSH Ensemble"
(VLDB 2016), and each partition splits documents into segments four times its minimum item size.
Containment then implies a known probability that an item's MinHash matches a segment's, regardless
of the document's length or the position of the item's shingles. Pairs with enough matching
MinHashes are verified by counting the item's shingles in the whole document.

The search never shuffles documents. The benchmark is broadcast in blocks of bounded size, and the
corpus is scanned once per block.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm import shingles
from footfall.llm.columns import join_lookup, limit_arrow_batch_size, select_doc_text

LEAKS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "item_shingles": pa.int64(),
        "containment": pa.float64(),
    }
)

# Segment length in shingles, as a multiple of the partition's minimum item size.
SEGMENT_RATIO = 4

# Index bytes per item and MinHash: the value, the item index and the presence table.
BYTES_PER_HASH = 40

# Size limits for one block's index (about 40,000 short items) and for the texts in a search batch.
BLOCK_BYTES = 256 << 20
SEARCH_BYTES = 4 * shingles.SUB_BATCH_BYTES


@dataclass(frozen=True)
class SearchConfig:
    """Containment search settings.

    An item has leaked if a document contains at least the fraction ``containment`` of its distinct
    shingles. The search misses such a pair with probability at most ``miss_rate``.
    """

    shingle_words: int = 5
    containment: float = 0.8
    hashes: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.containment <= 1:
            raise ValueError(
                "shingles need a word, and containment must be above 0 and at most 1"
            )
        if self.agreements_needed() < 1:
            raise ValueError("too few hashes for this containment and miss rate")

    def agreements_needed(self) -> int:
        """Return the highest MinHash match threshold whose binomial tail is within ``miss_rate``."""
        match_prob = self.containment / (1 + SEGMENT_RATIO)
        pmf = (
            math.comb(self.hashes, k)
            * match_prob**k
            * (1 - match_prob) ** (self.hashes - k)
            for k in range(self.hashes + 1)
        )
        return next(
            k for k, tail in enumerate(accumulate(pmf)) if tail > self.miss_rate
        )

    def shingles_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes and per-text offsets, ignoring case and ASCII punctuation."""
        words = shingles.WordSpans.of(pc.utf8_lower(texts), string.punctuation.encode())
        counts = words.window_counts(self.shingle_words)
        return words.window_hashes(self.shingle_words), shingles.counts_to_offsets(
            counts
        )


class SizePartition:
    """MinHash index of the items whose shingle count is in ``[least, 2 * least)``."""

    def __init__(self, least: int, items: np.ndarray, minhashes: np.ndarray) -> None:
        self.segment = SEGMENT_RATIO * least
        order = np.argsort(minhashes, axis=1)
        self.items = items.astype(np.int32)[order]
        self.minima = np.take_along_axis(minhashes, order, axis=1)
        # Prefilter with a presence table, so nearly all segments skip the binary search.
        self.mask = np.uint32((1 << max(14, len(items).bit_length() + 4)) - 1)
        self.present = np.zeros((len(minhashes), self.mask + 1), bool)
        np.put_along_axis(self.present, (minhashes >> 1) & self.mask, True, axis=1)

    def agreeing(
        self, hash_idx: int, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired positions in ``values`` and items that match on MinHash ``hash_idx``."""
        positions = np.flatnonzero(
            self.present[hash_idx].take((values >> 1) & self.mask)
        )
        starts = np.searchsorted(self.minima[hash_idx], values[positions], "left")
        counts = (
            np.searchsorted(self.minima[hash_idx], values[positions], "right") - starts
        )
        return (
            np.repeat(positions, counts),
            self.items[hash_idx][shingles.concat_ranges(starts, counts)],
        )


class ItemIndex:
    """Index of one benchmark block: each item's shingles, and MinHashes by size partition."""

    def __init__(self, items: Sequence[Row], search: SearchConfig) -> None:
        hashes, bounds = search.shingles_of(
            pa.array([item.text for item in items], pa.string())
        )
        nonempty = [
            (item, slice(*span))
            for item, span in zip(items, pairwise(bounds))
            if span[1] > span[0]
        ]
        self.search = search
        self.ids = [item.item_id for item, _ in nonempty]
        self.sets = [shingles.distinct(hashes[span]) for _, span in nonempty]
        keys = shingles.to_odd_keys(hashes)
        starts = bounds[:-1][np.diff(bounds) > 0]
        multipliers = shingles.minhash_multipliers(search.hashes)
        minhashes = np.stack(
            [np.minimum.reduceat(keys * m, starts) for m in multipliers]
        )
        min_sizes = np.array(
            [1 << (len(shingle_set).bit_length() - 1) for shingle_set in self.sets]
        )
        self.partitions = [
            SizePartition(
                int(size),
                np.flatnonzero(min_sizes == size),
                minhashes[:, min_sizes == size],
            )
            for size in np.unique(min_sizes)
        ]

    def candidates(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return (document, item) index pairs with enough matching MinHashes, ordered by document.

        Segments are cut from the batch's concatenated shingles. A match counts for every document
        in the segment that contains the segment's minimum-hash shingle.
        """
        min_segment = self.partitions[0].segment
        max_segment = self.partitions[-1].segment
        keys = np.pad(
            shingles.to_odd_keys(hashes), (0, -len(hashes) % max_segment), "edge"
        )
        keys_by_offset = np.ascontiguousarray(keys.reshape(-1, min_segment).T)
        matches = []
        for hash_idx, multiplier in enumerate(
            shingles.minhash_multipliers(self.search.hashes)
        ):
            minhashes = (keys_by_offset * multiplier).min(axis=0)
            for partition in self.partitions:
                while len(minhashes) * partition.segment > len(keys):
                    minhashes = np.minimum(minhashes[::2], minhashes[1::2])
                segments, items = partition.agreeing(hash_idx, minhashes)
                values = keys.reshape(-1, partition.segment)[segments] * multiplier
                hits, offsets = np.nonzero(values == minhashes[segments, None])
                positions = segments[hits] * partition.segment + offsets
                docs = (
                    np.searchsorted(
                        bounds, np.minimum(positions, len(hashes) - 1), "right"
                    )
                    - 1
                )
                matches.append(shingles.distinct(docs * len(self.ids) + items[hits]))
        pairs, n_matches = np.unique(np.concatenate(matches), return_counts=True)
        return zip(
            *np.divmod(
                pairs[n_matches >= self.search.agreements_needed()], len(self.ids)
            )
        )

    def leaks(self, docs: pa.RecordBatch) -> Iterator[tuple]:
        """Yield the candidates that pass the exact containment check, as ``LEAKS_SCHEMA`` rows."""
        hashes, bounds = self.search.shingles_of(docs["text"])
        if not self.ids or not len(hashes):
            return
        current_doc, doc_hashes = None, None
        for doc, item in self.candidates(hashes, bounds):
            if doc != current_doc:
                current_doc = doc
                doc_hashes = np.sort(hashes[bounds[doc] : bounds[doc + 1]])
            item_hashes = self.sets[item]
            containment = (
                doc_hashes.take(np.searchsorted(doc_hashes, item_hashes), mode="clip")
                == item_hashes
            ).mean()
            if containment >= self.search.containment:
                yield docs["doc_id"][doc].as_py(), self.ids[item], len(
                    item_hashes
                ), containment


def _iter_item_blocks(
    benchmark: DataFrame, search: SearchConfig, block_bytes: int
) -> Iterator[list[Row]]:
    """Yield blocks of distinct items whose index fits in ``block_bytes`` or holds a single item."""
    block, total_bytes = [], 0
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    for item in items.toLocalIterator():
        # A shingle takes eight bytes, and a text has at most one per two characters.
        item_bytes = 4 * len(item.text) + BYTES_PER_HASH * search.hashes
        if block and total_bytes + item_bytes > block_bytes:
            yield block
            block, total_bytes = [], 0
        block.append(item)
        total_bytes += item_bytes
    yield block


def _broadcast_indexes(
    benchmark: DataFrame, search: SearchConfig, block_bytes: int
) -> list[Broadcast]:
    """Build and broadcast one index per benchmark block. An empty benchmark still gets one."""
    sc = benchmark.sparkSession.sparkContext
    blocks = _iter_item_blocks(benchmark, search, block_bytes)
    return [
        sc.broadcast(cloudpickle.dumps(ItemIndex(block, search))) for block in blocks
    ]


def _search_batches(
    index: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    item_index = cloudpickle.loads(index.value)
    for docs in shingles.split_batches(batches, SEARCH_BYTES):
        rows = [dict(zip(LEAKS_SCHEMA.names, leak)) for leak in item_index.leaks(docs)]
        yield pa.RecordBatch.from_pylist(rows, LEAKS_SCHEMA)


def _contains_benchmark_item(index: Broadcast) -> Column:
    """Check whether ``text`` contains any item in the given block index. Never null."""

    def flag_contaminated(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        item_index = cloudpickle.loads(index.value)
        for texts in batches:
            is_contaminated = np.zeros(len(texts), bool)
            batch = pa.record_batch({"doc_id": np.arange(len(texts)), "text": texts})
            for docs in shingles.split_batches([batch], SEARCH_BYTES):
                is_contaminated[[row_idx for row_idx, *_ in item_index.leaks(docs)]] = (
                    True
                )
            yield pa.array(is_contaminated)

    return F.arrow_udf(flag_contaminated, "boolean")("text")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    search: SearchConfig = SearchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the ``benchmark`` items (``item_id``, ``text``) in each document, one row per pair.

    Returns ``doc_id``, ``item_id``, ``item_shingles`` and the exact ``containment``. Texts are
    never truncated. A text or item that is null or shorter than one shingle matches nothing. Each
    row of ``docs`` is reported separately, even with a null or duplicate id, while benchmark rows
    are deduplicated. Other columns are ignored, and empty input gives empty output.
    """
    texts = select_doc_text(docs)
    schema = from_arrow_schema(LEAKS_SCHEMA)
    indexes = _broadcast_indexes(benchmark, search, block_bytes)
    block_leaks = (
        texts.mapInArrow(partial(_search_batches, index), schema) for index in indexes
    )
    return reduce(DataFrame.unionByName, block_leaks)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: SearchConfig = SearchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows of ``docs`` that contain a benchmark item, preserving all columns.

    Rows are filtered on text alone, so a clean row is kept even if it shares its id (or a null id)
    with a dropped row. Null and empty texts are kept, and empty input gives empty output.

    With a single-block benchmark this is a plain filter. A task holds one block at a time, so any
    additional blocks are searched first, and their matches are removed by an anti join on digest.
    """
    limit_arrow_batch_size(docs.sparkSession)
    first_index, *other_indexes = _broadcast_indexes(benchmark, search, block_bytes)
    if other_indexes:
        digest = F.unhex(F.sha2("text", 256)).alias("digest")
        matches = (
            docs.where(_contains_benchmark_item(index)).select(digest)
            for index in other_indexes
        )
        leaked_digests = reduce(DataFrame.unionByName, matches).distinct()
        keyed_docs = docs.select(F.struct("*").alias("row"), "doc_id", digest)
        docs = join_lookup(
            keyed_docs, leaked_digests, ["digest"], "doc_id", "left_anti"
        ).select("row.*")
    return docs.where(~_contains_benchmark_item(first_index))

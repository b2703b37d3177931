"""A MinHash LSH forest that generates candidate texts for exact comparison.

Each tree is a trie over a few MinHashes per text, stored as a sorted list of paths, so the texts
under a node are adjacent. Similar texts share a long prefix in some tree. The matched prefix
starts at the full path and is shortened until the expected recall on this corpus reaches the
target. See Bawa, Condie and Ganesan, "LSH Forest" (WWW 2005).
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm import shingles
from footfall.sources.folders import materialize

# A path is the tree index followed by one label per MinHash, all of this dtype.
LABEL_DTYPE = np.dtype(">u2")


@dataclass(frozen=True)
class LSHForest:
    """Finds pairs with Jaccard similarity of at least ``threshold``, at the target ``recall``."""

    threshold: float = 0.8
    recall: float = 0.99999
    trees: int = 32
    depth: int = 8

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or self.depth < 1
            or not 0 < self.trees <= 1 << 16
        ):
            raise ValueError(
                "a forest needs trees, a depth, and a threshold above 0 and up to 1"
            )
        if self.chance(self.threshold, 1) < self.recall:
            raise ValueError("too few trees to reach this recall at this threshold")

    def chance(
        self, similarity: float | np.ndarray, prefix_len: int
    ) -> float | np.ndarray:
        """Return the probability that two texts share a prefix of this length in any tree."""
        return 1 - (1 - similarity**prefix_len) ** self.trees

    @property
    def safe_prefix(self) -> int:
        """The longest prefix that meets the recall target even if all pairs are at the threshold."""
        prefix_lens = range(self.depth, 0, -1)
        return next(
            k for k in prefix_lens if self.chance(self.threshold, k) >= self.recall
        )

    def prefix_for(self, match_histogram: Mapping[int, int]) -> int:
        """Return the longest prefix length whose expected recall on the corpus meets the target.

        ``match_histogram`` counts adjacent text pairs by their total number of matching labels,
        sampled from one tree's worth of nodes at the safe prefix. Each pair is weighted by its
        inverse sampling probability, and its similarity estimate is lowered by two standard errors.
        One extra pair is assumed at the threshold, so a small sample never justifies a long prefix.
        """
        n_labels = self.trees * self.depth
        observed = np.array([self.threshold * n_labels, *match_histogram]) / n_labels
        margin = 2 * np.sqrt(observed * (1 - observed) / n_labels)
        similarity = np.maximum(observed - margin, self.threshold)
        weights = (
            np.array([1, *match_histogram.values()]) / similarity**self.safe_prefix
        )
        weights[observed + margin < self.threshold] = 0
        for prefix_len in range(self.depth, self.safe_prefix, -1):
            if (
                np.average(self.chance(similarity, prefix_len), weights=weights)
                >= self.recall
            ):
                return prefix_len
        return self.safe_prefix

    def signatures(self, shingle_sets: Sequence[np.ndarray]) -> list[bytes]:
        """Return each shingle set's signature (its labels for all trees). Sets must be non-empty."""
        if not shingle_sets:
            return []
        keys = shingles.to_odd_keys(np.concatenate(shingle_sets))
        starts = shingles.counts_to_offsets([len(s) for s in shingle_sets])[:-1]
        multipliers = shingles.minhash_multipliers(self.trees * self.depth)
        minhashes = np.stack(
            [np.minimum.reduceat(keys * m, starts) for m in multipliers], axis=1
        )
        return [
            row.tobytes()
            for row in shingles.splitmix64(minhashes.astype(np.uint64)).astype(
                LABEL_DTYPE
            )
        ]


def _decode_labels(values: pa.Array, n_labels: int) -> np.ndarray:
    """Decode binary values into a matrix with one row of ``n_labels`` labels per value."""
    fixed = values.cast(pa.binary(n_labels * LABEL_DTYPE.itemsize))
    labels = np.frombuffer(
        fixed.buffers()[1], LABEL_DTYPE, (fixed.offset + len(fixed)) * n_labels
    )
    return labels.reshape(-1, n_labels)[fixed.offset :]


def _prune_isolated_paths(
    forest: LSHForest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Scan sorted paths and drop those that share the safe prefix with neither neighbour.

    The first and last paths of a batch are kept, since their other neighbour is outside the batch.
    Where adjacent rows have signatures, ``agreement`` counts their matching labels.
    """
    for batch in filter(len, batches):
        prefixes = _decode_labels(batch["path"], 1 + forest.depth)[
            :, : 1 + forest.safe_prefix
        ]
        same_prefix = (prefixes[1:] == prefixes[:-1]).all(axis=1)
        sampled = (
            np.flatnonzero(same_prefix & np.asarray(batch["signature"].is_valid())[1:])
            + 1
        )
        n_matches = np.zeros(len(batch), np.int64)
        if len(sampled):
            current, previous = (
                _decode_labels(
                    batch["signature"].take(indices), forest.trees * forest.depth
                )
                for indices in (sampled, sampled - 1)
            )
            n_matches[sampled] = (current == previous).sum(axis=1)
        leaves = batch.select(["text_id", "path"]).append_column(
            "agreement", pa.array(n_matches)
        )
        yield leaves.filter(np.append(True, same_prefix) | np.append(same_prefix, True))


def find_candidate_nodes(texts: DataFrame, forest: LSHForest) -> DataFrame:
    """Return each ``text_id`` with its ``node`` in every tree where it may collide with another.

    ``texts`` has a unique ``text_id`` and a ``signature``. Texts sharing a node are candidates.
    The id is part of the range partitioning key, so a skewed node can span multiple tasks.
    """
    tree_bytes = forest.depth * LABEL_DTYPE.itemsize
    tree = F.col("tree")
    encoded_tree = F.unhex(F.lpad(F.hex(tree), 2 * LABEL_DTYPE.itemsize, "0"))
    labels = F.substring("signature", tree * tree_bytes + 1, tree_bytes)
    trees = F.explode(F.sequence(F.lit(0), F.lit(forest.trees - 1)))

    def hash_prefix(prefix_len: int) -> Column:
        return F.xxhash64(
            F.substring("path", 1, (1 + prefix_len) * LABEL_DTYPE.itemsize)
        )

    # Keep signatures for a sample of nodes (one tree's worth) to estimate neighbour similarity.
    is_sampled = F.pmod(hash_prefix(forest.safe_prefix), F.lit(forest.trees)) == 0
    paths = (
        texts.withColumn("tree", trees)
        .withColumn("path", F.concat(encoded_tree, labels))
        .select(
            "text_id", "path", F.when(is_sampled, F.col("signature")).alias("signature")
        )
    )
    sorted_paths = paths.repartitionByRange("path", "text_id").sortWithinPartitions(
        "path", "text_id"
    )
    leaves = sorted_paths.mapInArrow(
        partial(_prune_isolated_paths, forest),
        "text_id long, path binary, agreement long",
    )
    leaves = materialize(leaves, "leaves")

    match_histogram = leaves.where(F.col("agreement") > 0).groupBy("agreement").count()
    prefix_len = forest.prefix_for(dict(match_histogram.collect()))
    return leaves.select("text_id", hash_prefix(prefix_len).alias("node"))

"""Exact Jaccard verification between groups of texts of any size, without a row per text pair.

A *group pair* (the ``meeting`` column) compares the texts of one ``home`` group with those of
another, or with each other. A small group pair is a single *tile*, whose intersection sizes are a
matrix product. A large one consists of near-duplicates or texts that share a common passage, and
is reduced first:

- Each shingle set is replaced by its symmetric difference with a consensus set. This preserves
  pairwise distances while shrinking several hundred shingles to a few.
- Texts close enough to the consensus that any two must match by the triangle inequality form the
  *core*. Matches within the core are counted without comparison. The other texts form the *rim*.
- The remaining work is split into blocks of bounded size (``side``), with one tile per block pair.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.columns import join_lookup
from footfall.llm.shingles import iter_equal_runs
from footfall.operators.skew import salted_join
from footfall.sources.folders import materialize

# Target number of shingles in each block of a tile, with TEXT_WEIGHT added per text as overhead.
# This works out to 8 MB of hashes, or 2,000 texts.
SHINGLES_PER_BLOCK = 1_000_000
TEXT_WEIGHT = 500

# Approximate number of texts sampled for a consensus. The consensus affects speed, not results.
CONSENSUS_SAMPLE_SIZE = 15

# Intersection sizes are computed as products of 0/1 matrices, this many shingles at a time.
MATRIX_COLUMNS = 1024


def intersection_sizes(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes of the sets indexed by ``left`` and ``right``."""
    members = np.concatenate(sets)
    order = np.argsort(members)
    set_ids = np.repeat(
        np.arange(len(sets), dtype=np.int32), [len(shingles) for shingles in sets]
    )[order]
    equals_previous = np.diff(members[order], prepend=~members[order[:1]]) == 0
    is_shared = equals_previous | np.roll(equals_previous, -1)
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~equals_previous[is_shared]) - 1
    counts = np.zeros((len(left), len(right)), np.int32)
    for _, chunk in iter_equal_runs(columns // MATRIX_COLUMNS):
        chunk_columns = columns[chunk] % MATRIX_COLUMNS
        incidence = np.zeros((len(sets), chunk_columns[-1] + 1), np.float32)
        incidence[set_ids[chunk], chunk_columns] = 1
        counts += (incidence[left] @ incidence[right].T).astype(np.int32)
    return counts


def _find_component_roots(
    is_match: np.ndarray, left: np.ndarray, right: np.ndarray, num_texts: int
) -> np.ndarray:
    """For each text in a tile, return the smallest text index in its connected component."""
    roots = np.arange(num_texts, dtype=np.int32)
    previous_roots = None
    while not np.array_equal(roots, previous_roots):
        previous_roots = roots.copy()
        for src, dst, adjacency in ((left, right, is_match), (right, left, is_match.T)):
            np.minimum.at(
                roots,
                roots[src],
                np.where(adjacency, roots[dst], num_texts).min(axis=1),
            )
        roots = roots[roots]
    return roots


def _compare(rows: list[dict], threshold: float) -> Iterator[dict]:
    """Compare a tile's two blocks, or its only block with itself, and yield the matched texts."""
    rows.sort(key=lambda row: row["text_id"])
    left, right = (
        np.flatnonzero([r["side"] == r[key] for r in rows]) for key in ("low", "high")
    )
    if len(rows) < 2 or not len(left) or not len(right):
        return
    sets = [np.frombuffer(row["shingles"], np.uint64) for row in rows]
    encoded_sizes = np.array([len(shingles) for shingles in sets], np.int32)
    original_sizes = np.array([row["size"] for row in rows], np.int32)
    diff_sizes = (
        encoded_sizes[left, None]
        + encoded_sizes[right]
        - 2 * intersection_sizes(sets, left, right)
    )
    size_sums = original_sizes[left, None] + original_sizes[right]
    is_match = (size_sums - diff_sizes) / (size_sums + diff_sizes) >= threshold
    is_match &= left[:, None] != right

    copies = np.array([row["copies"] for row in rows])
    match_counts = np.zeros(len(rows), np.int64)
    match_counts[left] = np.einsum("ij,j->i", is_match, copies[right])
    match_counts[right] = np.einsum("ij,i->j", is_match, copies[left])
    for row, count, root in zip(
        rows, match_counts, _find_component_roots(is_match, left, right, len(rows))
    ):
        if count:
            yield {
                "text_id": row["text_id"],
                "links": count,
                "anchor": rows[root]["text_id"],
            }


def _compare_tiles(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    results = []
    for _, tile in groupby(rows, key=lambda row: (row["low"], row["high"])):
        results += _compare(list(tile), threshold)
        if len(results) > 10_000:
            yield pa.RecordBatch.from_pylist(results)
            results = []
    if results:
        yield pa.RecordBatch.from_pylist(results)


def _compute_consensus(voters: pa.Table) -> pa.Table:
    hashes = np.frombuffer(b"".join(voters["shingles"].to_pylist()), np.uint64)
    shingles, counts = np.unique(hashes, return_counts=True)
    majority = shingles[2 * counts > len(voters)].tobytes()
    return pa.table({"meeting": voters["meeting"][:1], "consensus": [majority]})


def _symmetric_differences(sets: pa.Array, consensus: pa.Array) -> pa.Array:
    pairs = zip(sets.to_pylist(), consensus.to_pylist())
    arrays = ([np.frombuffer(buffer, np.uint64) for buffer in pair] for pair in pairs)
    return pa.array(
        (np.setxor1d(*pair, assume_unique=True).tobytes() for pair in arrays), "binary"
    )


def _diff_against_consensus(large_df: DataFrame, threshold: float) -> DataFrame:
    """Replace shingles with their symmetric difference from the consensus and flag core texts."""
    is_sampled = (
        F.pmod(F.xxhash64("text_id"), F.ceil(F.col("present") / CONSENSUS_SAMPLE_SIZE))
        == 0
    )
    consensus_df = (
        large_df.where(is_sampled | (F.col("text_id") == F.col("eldest")))
        .groupBy("meeting")
        .applyInArrow(_compute_consensus, "meeting long, consensus binary")
    )
    diff_size = F.octet_length("shingles") / 8
    return (
        salted_join(
            large_df, materialize(consensus_df, "consensus"), ["meeting"], ["text_id"]
        )
        .withColumn(
            "shingles",
            F.arrow_udf(_symmetric_differences, "binary")("shingles", "consensus"),
        )
        .withColumn("weight", diff_size + TEXT_WEIGHT)
        .withColumn(
            "is_core", diff_size * (1 + threshold) < F.col("size") * (1 - threshold)
        )
        .drop("consensus")
    )


def _with_group_stats(texts_df: DataFrame, side_shingles: int) -> DataFrame:
    """Add block counts and core statistics for each text's ``own`` and ``opposite`` groups."""
    is_core = F.col("is_core")

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("weight")).otherwise(0)) / side_shingles
        )

    stats = F.struct(
        count_blocks(~is_core).alias("rim_sides"),
        count_blocks(is_core).alias("core_sides"),
        F.sum(F.when(is_core, F.col("copies"))).alias("core_copies"),
        F.min(F.when(is_core, F.col("text_id"))).alias("core_anchor"),
    )
    stats_df = texts_df.groupBy("home", "other").agg(stats)
    for col_names in (("home", "other", "own"), ("other", "home", "opposite")):
        texts_df = join_lookup(
            texts_df, stats_df.toDF(*col_names), ["home", "other"], "text_id"
        )
    return texts_df


def _explode_tiles(
    texts_df: DataFrame, block: Column, num_opposite_blocks: Column
) -> DataFrame:
    """Emit one row per tile, pairing a text's ``block`` with the first ``num_opposite_blocks``."""
    block_key = F.xxhash64("home", "other", block.cast("int"))
    block_keys = block_key, F.xxhash64("other", "home", "facing")
    opposite_block = F.explode(
        F.sequence(F.lit(0), num_opposite_blocks.cast("int") - 1)
    )
    tile_key = F.least(*block_keys).alias("low"), F.greatest(*block_keys).alias("high")
    return (
        texts_df.where(num_opposite_blocks > 0)
        .withColumn("facing", opposite_block)
        .select(
            "text_id", "copies", "size", "shingles", block_key.alias("side"), *tile_key
        )
    )


def verify_candidates(
    texts_df: DataFrame, threshold: float, side_shingles: int = SHINGLES_PER_BLOCK
) -> DataFrame:
    """Return rows of ``text_id``, a partial match count (``links``) and a connected ``anchor``.

    ``texts_df`` must be materialized and contain each text's ``copies``, its ``shingles`` and their
    ``size``, its group (``home``) and the groups to compare it with (``meets``). A match counts
    once per copy of the other text.
    """
    home = F.col("home")
    other = F.col("other")
    is_core = F.col("is_core")
    members_df = texts_df.withColumn("other", F.explode("meets")).withColumn(
        "meeting", F.xxhash64(F.least(home, other), F.greatest(home, other))
    )
    pair_stats_df = members_df.groupBy("meeting").agg(
        F.sum(F.col("size") + TEXT_WEIGHT).alias("total"),
        F.count("*").alias("present"),
        F.min("text_id").alias("eldest"),
    )
    oversized_df = pair_stats_df.where(F.col("total") > side_shingles)
    members_df = join_lookup(members_df, oversized_df, ["meeting"], "text_id")
    small_df = members_df.where(F.col("total").isNull())
    large_df = members_df.dropna(subset="total")

    def verify_tiles(tile_rows_df: DataFrame) -> DataFrame:
        partitioned_df = tile_rows_df.repartition("low", "high").sortWithinPartitions(
            "low", "high"
        )
        result_schema = "text_id long, links long, anchor long"
        return partitioned_df.mapInArrow(
            partial(_compare_tiles, threshold), result_schema
        )

    tile_rows_df = _explode_tiles(small_df, F.lit(0), F.lit(1))
    if large_df.isEmpty():
        return verify_tiles(tile_rows_df)

    diffs_df = materialize(
        _diff_against_consensus(materialize(large_df, "families"), threshold),
        "differences",
    )
    diffs_df = _with_group_stats(diffs_df, side_shingles)
    own = F.col("own")
    opposite = F.col("opposite")
    # Number each group's rim blocks first so that core texts can be paired with only those.
    text_hash = F.xxhash64("text_id")
    block = F.when(is_core, own.rim_sides + F.pmod(text_hash, own.core_sides))
    num_opposite_blocks = opposite.rim_sides + F.when(is_core, 0).otherwise(
        opposite.core_sides
    )
    tile_rows_df = tile_rows_df.union(
        _explode_tiles(
            diffs_df,
            block.otherwise(F.pmod(text_hash, own.rim_sides)),
            num_opposite_blocks,
        )
    )
    core_match_count = opposite.core_copies - F.when(
        home == other, F.col("copies")
    ).otherwise(0)
    core_matches_df = diffs_df.where(is_core & (core_match_count > 0))
    return verify_tiles(tile_rows_df).union(
        core_matches_df.select("text_id", core_match_count, opposite.core_anchor)
    )

"""A self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with equal shingle sets collapse into one *text*, so exact duplicates add no work.
2. An LSH forest groups similar texts under common nodes.
3. Each text is assigned a *bucket* (the ``home`` column): the largest node containing it or any
   text it shares a node with, so a group of similar texts shares a bucket. Where two buckets share
   a node, their texts are compared exactly, in tiles of bounded size. Every candidate pair is
   compared once, however many trees produce it.
4. For each text, a tile emits only its link count and one text it is connected to. Pairs are never
   materialized as rows, and connected components turn this output into similarity classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm import shingles
from footfall.llm.columns import join_lookup, limit_arrow_batch_size
from footfall.llm.lsh_forest import LSHForest, find_candidate_nodes
from footfall.llm.verification import SHINGLES_PER_BLOCK, verify_candidates
from footfall.operators.components import connected_components
from footfall.operators.skew import SkewedKeys, salted_join
from footfall.sources.folders import materialize

# Composite key that identifies distinct input rows, even when ids are null or duplicated.
ROW_KEY = ["doc_id", "text_hash"]


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` lowercased words, as 64-bit hashes.

    A shorter text gets a single shingle of all its words, and a text without words gets none.
    """
    words = shingles.WordSpans.of(pc.utf8_lower(texts))
    hashes = words.window_hashes(width)
    bounds = shingles.counts_to_offsets(words.window_counts(width))
    sets = [shingles.distinct(hashes[start:end]) for start, end in pairwise(bounds)]
    for i in np.flatnonzero((np.diff(bounds) == 0) & (np.diff(words.bounds) > 0)):
        text_bytes = words.data[words.offsets[i] : words.offsets[i + 1]].tobytes()
        sets[i] = np.array(
            [xxhash.xxh3_64_intdigest(b" ".join(text_bytes.split()))], np.uint64
        )
    return sets


def _compute_signatures(
    forest: LSHForest, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in shingles.split_batches(batches):
        sets = shingle_sets(docs["text"], width)
        signatures = iter(forest.signatures([s for s in sets if len(s)]))
        new_columns = {
            "size": pa.array(map(len, sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, sets), "binary"),
            "signature": pa.array(
                [next(signatures) if len(s) else None for s in sets], "binary"
            ),
        }
        yield pa.record_batch({name: docs[name] for name in ROW_KEY} | new_columns)


def _compute_shingles(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in shingles.split_batches(batches):
        sets = [s.tobytes() for s in shingle_sets(docs["text"], width)]
        yield docs.drop_columns("text").append_column(
            "shingles", pa.array(sets, "binary")
        )


def _assign_buckets(nodes: DataFrame) -> DataFrame:
    """Return each candidate's bucket (``home``) and the buckets it shares a node with (``meets``).

    ``meets`` includes the text's own bucket. A bucket is at least as large as any node it appears
    under, so large nodes contain few distinct buckets.
    """
    skewed_keys = SkewedKeys.find(nodes, ["node"])

    def join_on_node(df: DataFrame, lookup: DataFrame) -> DataFrame:
        return salted_join(df, lookup, ["node"], ["text_id"], "inner", skewed_keys)

    def assign_largest_bucket(df: DataFrame, buckets: DataFrame) -> DataFrame:
        """Set ``home`` on each of a text's rows to the largest bucket across its nodes."""
        largest = F.max("home").over(Window.partitionBy("text_id"))
        return materialize(
            join_on_node(df.drop("home"), buckets).withColumn("home", largest), "homes"
        )

    node_sizes = nodes.groupBy("node").count().where(F.col("count") > 1)
    assigned = assign_largest_bucket(
        nodes, node_sizes.select("node", F.struct("count", "node").alias("home"))
    )
    assigned = assign_largest_bucket(
        assigned, assigned.groupBy("node").agg(F.max("home").alias("home"))
    )
    assigned = assigned.withColumn("home", F.col("home.node"))
    node_buckets = assigned.groupBy("node").agg(F.collect_set("home").alias("homes"))
    adjacent_buckets = F.array_distinct(F.flatten(F.collect_list("homes")))
    return (
        join_on_node(assigned, node_buckets)
        .groupBy("text_id", "home")
        .agg(adjacent_buckets.alias("meets"))
    )


def _select_with_row_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), *columns
    )


def _row_sort_key() -> Column:
    """Return a sort key that orders rows by id (nulls last), breaking ties by text hash."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), *ROW_KEY)


def _build_signature_rows(docs: DataFrame, forest: LSHForest, width: int) -> DataFrame:
    """Return each row's signature and ``text_id``, plus that text's ``copies`` and ``first`` row.

    The row whose ``row_id`` equals its ``text_id`` is the text's representative.
    """
    schema = "doc_id long, text_hash long, size long, digest binary, signature binary"
    signatures = _select_with_row_key(docs, "text").mapInArrow(
        partial(_compute_signatures, forest, width), schema
    )
    signatures = materialize(
        signatures.withColumn("row_id", F.monotonically_increasing_id()), "signatures"
    )
    duplicate_groups = (
        signatures.where(F.col("size") > 0)
        .groupBy("digest")
        .agg(
            F.min("row_id").alias("text_id"),
            F.count("*").alias("copies"),
            F.min(_row_sort_key()).alias("first"),
        )
        .where(F.col("copies") > 1)
    )
    defaults = {
        "text_id": F.col("row_id"),
        "copies": F.lit(1),
        "first": _row_sort_key(),
    }
    return join_lookup(signatures, duplicate_groups, ["digest"], "row_id").withColumns(
        {name: F.coalesce(name, value) for name, value in defaults.items()}
    )


def _find_candidates(
    docs: DataFrame, texts: DataFrame, forest: LSHForest, width: int
) -> DataFrame:
    """Return the texts that share an LSH node with another, with their buckets and shingle sets."""
    metadata = texts.select("text_id", *ROW_KEY, "size", "copies", "first")
    bucketed = _assign_buckets(find_candidate_nodes(texts, forest)).join(
        metadata, "text_id"
    )
    bucketed = materialize(bucketed, "meetings")
    candidate_keys = bucketed.select(*ROW_KEY, "text_id")
    candidates = (
        join_lookup(
            _select_with_row_key(docs, "text"),
            candidate_keys,
            ROW_KEY,
            "text_hash",
            "inner",
        )
        .select("text_id", "text")
        .dropDuplicates(["text_id"])
        .join(bucketed.drop(*ROW_KEY), "text_id")
    )
    schema = candidates.drop("text").schema.add("shingles", "binary")
    return materialize(
        candidates.mapInArrow(partial(_compute_shingles, width), schema), "candidates"
    )


def _cluster_rows(
    docs: DataFrame, forest: LSHForest, width: int, side_shingles: int
) -> DataFrame:
    """Return each row's key, its ``n_links`` and the ``first`` row of its similarity class."""
    limit_arrow_batch_size(docs.sparkSession)
    signatures = _build_signature_rows(docs, forest, width)
    texts = signatures.where(
        (F.col("row_id") == F.col("text_id")) & (F.col("size") > 0)
    )
    candidates = _find_candidates(docs, texts, forest, width)
    matches = (
        verify_candidates(candidates.drop("first"), forest.threshold, side_shingles)
        .groupBy("text_id", "anchor")
        .agg(F.sum("links").alias("links"))
    )
    matches = materialize(matches, "links")

    edges = matches.select(
        F.col("text_id").cast("string"), F.col("anchor").cast("string")
    )
    components = connected_components(edges.toDF("left", "right"))
    linked = (
        matches.groupBy("text_id")
        .agg(F.sum("links").alias("links"))
        .join(components.selectExpr("bigint(node) AS text_id", "component"), "text_id")
        .join(candidates.select("text_id", "first"), "text_id")
    )
    linked = materialize(linked, "linked")
    first_rows = linked.groupBy("component").agg(F.min("first").alias("eldest"))
    classes = salted_join(linked, first_rows, ["component"], ["text_id"]).drop(
        "component", "first"
    )
    return join_lookup(signatures, classes, ["text_id"], "row_id").select(
        *ROW_KEY,
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("eldest", "first").alias("first"),
    )


def similarity_classes(
    docs: DataFrame,
    forest: LSHForest = LSHForest(),
    shingle_words: int = 5,
    side_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` for each row of ``docs``.

    Two rows are linked if the Jaccard similarity of their shingle sets, over whole texts and
    ignoring case, is at least the forest's threshold. ``n_links`` counts a row's links, including
    those to exact duplicates. A class is a connected component, identified by its smallest id.

    A null text or one without words has no links. A text shorter than one shingle is linked only
    to texts with the same words. Rows with null or duplicate ids are treated like any other;
    ``class_id`` is null only if no member has an id. Other columns are ignored, and empty input
    gives empty output.
    """
    clustered = _cluster_rows(docs, forest, shingle_words, side_shingles)
    return clustered.select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, forest: LSHForest = LSHForest(), shingle_words: int = 5
) -> DataFrame:
    """Keep exactly one row per class, the one with the smallest id, preserving all columns."""
    clustered = _cluster_rows(docs, forest, shingle_words, SHINGLES_PER_BLOCK)
    duplicates = (
        clustered.where(F.col("n_links") > 0)
        .groupBy(*ROW_KEY, (F.col("first") == _row_sort_key()).alias("stays"))
        .count()
        .where(~F.col("stays") | (F.col("count") > 1))
    )
    duplicates = materialize(duplicates, "duplicates")
    keyed_docs = _select_with_row_key(docs, F.struct("*").alias("row"))
    deduped = join_lookup(
        keyed_docs, duplicates.select(ROW_KEY), ROW_KEY, "text_hash", "left_anti"
    )

    # Identical copies of a row to keep share a key, so the anti join dropped them all. Restore one.
    restore_keys = duplicates.where("stays").select(ROW_KEY)
    if not restore_keys.isEmpty():
        restored = join_lookup(
            keyed_docs, restore_keys, ROW_KEY, "text_hash", "left_semi"
        ).dropDuplicates(ROW_KEY)
        deduped = deduped.unionByName(restored)
    return deduped.select("row.*")

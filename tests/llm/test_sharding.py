"""Test consistent hashing: exact balance, clockwise overflow and limited movement on resharding."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from footfall.llm.sharding import (
    HashRing,
    Route,
    assign_shards,
    compute_shard_capacities,
    overflow_routes,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, create_docs_df, with_conflicting_columns


def assert_balanced(rows: list, num_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_overflow_routes_match_hand_computed_example():
    ring = HashRing(points=(10, 20, 30, 40), owners=(0, 1, 0, 2))
    assert overflow_routes(ring, {0: 5, 1: 1}, room=[2, 2, 2]) == [
        Route(arc=0, first_rank=0, rows=2, shard=0, first_slot=0, hops=0),
        Route(arc=1, first_rank=0, rows=1, shard=1, first_slot=0, hops=0),
        Route(arc=0, first_rank=2, rows=1, shard=1, first_slot=1, hops=1),
        Route(arc=0, first_rank=3, rows=2, shard=2, first_slot=0, hops=3),
    ]


@pytest.mark.parametrize("slack", [0.0, 0.1])
def test_overflow_skips_only_full_shards(spark, slack):
    keys_df = spark.range(3_001).toDF("doc_id").withColumn("hash", F.xxhash64("doc_id"))
    assignments = assign_shards(keys_df, 7, virtual_nodes=4, slack=slack).collect()
    ring = HashRing.of(spark, 7, 4)
    capacities = compute_shard_capacities(3_001, 7, slack)
    loads = Counter(row.shard for row in assignments)
    assert len(assignments) == 3_001 and all(
        loads[shard] <= capacities[shard] for shard in loads
    )
    assert any(row.hops for row in assignments)
    for row in assignments:
        start_index = bisect_left(ring.points, row.hash)
        *skipped_shards, target_shard = (
            ring.owners[(start_index + hop) % 28] for hop in range(row.hops + 1)
        )
        assert target_shard == row.shard and all(
            loads[shard] == capacities[shard] for shard in skipped_shards
        )


def test_adding_shard_moves_few_rows_and_repartitioning_moves_none(spark):
    keys_df = spark.range(20_000).toDF("doc_id")
    before, after = (
        assign_shards(keys_df, num_shards).orderBy("doc_id").collect()
        for num_shards in (40, 41)
    )
    assert_balanced(before, 40)
    assert_balanced(after, 41)
    assert (
        sum(old.shard != new.shard for old, new in zip(before, after)) < 20_000 * 3 / 41
    )
    assert_rows_equal(assign_shards(keys_df.repartition(5), 40), map(tuple, before))


def test_assigns_null_skewed_and_duplicate_keys(spark, crowded):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "x")] * 40,
        *[(1, "long " * 1_000)] * 41,
    ]
    docs_df = with_conflicting_columns(
        create_docs_df(spark, rows), "shard", "arc", "slice", "rank"
    )
    sharded_df = assign_shards(docs_df, 4)
    assert_balanced(sharded_df.collect(), 4)
    assert_rows_equal(sharded_df.drop("shard", "slot", "hops"), docs_df.drop("shard"))


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert assign_shards(create_docs_df(spark, []), 3).isEmpty()
    with pytest.raises(ValueError, match="from 1 to"):
        assign_shards(create_docs_df(spark, []), 0)
    with pytest.raises(ValueError, match="negative"):
        compute_shard_capacities(10, 2, -0.1)

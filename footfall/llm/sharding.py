"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Each shard owns many points on the ring. A key maps to the first point at or after its hash, and
if that shard is full it overflows clockwise to the next one with capacity. See Mirrokni, Thorup and
Zadimoghaddam, "Consistent hashing with bounded loads" (SODA 2018).

All keys in an arc (the hash range ending at a point) share the same probe sequence. Overflow is
therefore computed from per-arc row counts, whose number depends only on the parameters, and each
row derives its shard and slot from its rank within the arc. Rows are processed without UDFs.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.skew import with_running_totals
from footfall.sources.folders import materialize

# Cap the ring size because both the ring and the routing table are broadcast.
MAX_POINTS = 1 << 20


def _array_literal(values: Sequence[int]) -> Column:
    """Build a constant array column from a single literal, regardless of its length."""
    return F.array_remove(F.split(F.lit(" ".join(map(str, values))), " "), "").cast(
        "array<long>"
    )


@dataclass(frozen=True)
class HashRing:
    """Sorted ring ``points`` and the shard that owns each. Adding shards never moves a point."""

    points: tuple[int, ...]
    owners: tuple[int, ...]

    @classmethod
    def of(cls, spark: SparkSession, num_shards: int, virtual_nodes: int) -> HashRing:
        if (
            num_shards < 1
            or virtual_nodes < 1
            or num_shards * virtual_nodes > MAX_POINTS
        ):
            raise ValueError(
                f"shards times virtual nodes must be from 1 to {MAX_POINTS}"
            )
        shard = F.col("id") % num_shards
        node = F.floor(F.col("id") / num_shards)
        nodes_df = spark.range(num_shards * virtual_nodes).select(
            F.xxhash64(shard, node), shard
        )
        return cls(*zip(*sorted(nodes_df.collect())))

    def arc(self, position: Column) -> Column:
        """Binary search for the index of the first point at or after ``position``."""
        points = _array_literal(self.points)
        steps = F.lit(
            [1 << bit for bit in reversed(range(len(self.points).bit_length()))]
        )

        def advance(index: Column, step: Column) -> Column:
            next_index = index + step
            return F.when(
                F.get(points, next_index - 1) < position, next_index
            ).otherwise(index)

        return F.aggregate(steps, F.lit(0), advance) % len(self.points)


class Route(NamedTuple):
    """Maps ``rows`` keys of an arc, starting at ``first_rank``, to shard slots from ``first_slot``."""

    arc: int
    first_rank: int
    rows: int
    shard: int
    first_slot: int
    hops: int


def compute_shard_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    """Return each shard's row capacity. With zero slack, these sum to exactly ``num_rows``."""
    if slack < 0:
        raise ValueError("slack must not be negative")
    base_capacity, remainder = divmod(
        num_rows + math.ceil(num_rows * slack), num_shards
    )
    return [base_capacity + (shard < remainder) for shard in range(num_shards)]


def overflow_routes(
    ring: HashRing, arc_counts: Mapping[int, int], room: Sequence[int]
) -> list[Route]:
    """Route keys clockwise one point at a time, filling each shard up to its capacity in ``room``.

    Each route either exhausts an arc or fills a shard, so there are at most points + shards routes.
    """
    routes, loads, pending, hops = (
        [],
        [0] * len(room),
        dict(sorted(arc_counts.items())),
        0,
    )
    while pending:
        for arc, remaining in pending.items():
            shard = ring.owners[(arc + hops) % len(ring.owners)]
            if assigned := min(remaining, room[shard] - loads[shard]):
                routes.append(
                    Route(
                        arc,
                        arc_counts[arc] - remaining,
                        assigned,
                        shard,
                        loads[shard],
                        hops,
                    )
                )
                loads[shard] += assigned
                pending[arc] -= assigned
        pending, hops = {
            arc: remaining for arc, remaining in pending.items() if remaining
        }, hops + 1
    return routes


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add ``shard``, ``slot`` (contiguous from 0 per shard) and clockwise ``hops`` columns.

    No shard gets more than ``1 + slack`` times the mean row count, rounded up. With zero slack,
    shard sizes differ by at most one; with some, fewer rows move when rows or shards are added.

    Each row is assigned exactly once. Null keys are treated like any other key. Rows with duplicate
    keys get distinct slots, ordered by a hash of the whole row, and may overflow into different
    shards. Existing columns with the output names are overwritten. Empty input gives empty output.
    """
    spark = df.sparkSession
    ring = HashRing.of(spark, num_shards, virtual_nodes)
    position = F.xxhash64(key)
    positions_df = df.select(
        F.struct("*").alias("row"),
        position.alias("position"),
        ring.arc(position).alias("arc"),
        F.xxhash64(F.struct("*").cast("string")).alias("tie"),
    )
    # Materialize to guarantee that the counts and ranks are computed from the same rows.
    positions_df = materialize(positions_df, "ring-positions")
    arc_counts = dict(positions_df.groupBy("arc").count().collect())
    routes = overflow_routes(
        ring,
        arc_counts,
        compute_shard_capacities(sum(arc_counts.values()), num_shards, slack),
    )
    route_cols = (
        _array_literal([getattr(r, name) for r in routes]).alias(name)
        for name in Route._fields
    )
    routes_df = spark.range(0, 1, numPartitions=1).select(
        F.inline(F.arrays_zip(*route_cols))
    )

    ranked_df = with_running_totals(
        positions_df, ["arc"], ["position", "tie"], {"rank": F.lit(1)}
    )
    route_offset = F.col("rank") - 1 - F.col("first_rank")
    output_row = (
        F.col("row")
        .withField("shard", F.col("shard").cast("int"))
        .withField("slot", F.col("first_slot") + route_offset)
        .withField("hops", F.col("hops"))
    )
    routed_df = ranked_df.join(F.broadcast(routes_df), "arc").where(
        (route_offset >= 0) & (route_offset < F.col("rows"))
    )
    return routed_df.select(output_row.alias("row")).select("row.*")

"""Compute connected components by iterative graph contraction.

Each iteration assigns the nodes new pseudo-random ranks and merges every node into the
lowest-ranked node locally connected to it. The graph shrinks by a constant factor each time, so
even a long chain needs only a logarithmic number of progressively cheaper iterations. See
Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.skew import salted_join
from footfall.sources.folders import materialize


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-ranked node reachable within any single batch of edges."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def find_local_components(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            endpoints = np.concatenate([batch["left"], batch["right"]])
            rank_order = np.argsort(
                np.concatenate([batch["left_rank"], batch["right_rank"]])
            )
            codes = np.empty(len(endpoints), dtype=np.int64)
            codes[rank_order], nodes = pd.factorize(endpoints[rank_order])
            left, right = np.split(codes, 2)
            parent = np.arange(len(nodes))
            while (parent[left] != parent[right]).any():
                roots = parent[left], parent[right]
                np.minimum.at(parent, np.maximum(*roots), np.minimum(*roots))
                while (parent[parent] != parent).any():
                    parent = parent[parent]
            yield pd.DataFrame({"node": nodes, "component": nodes[parent]})

    def rank(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column).alias(f"{column}_rank")

    return (
        edges.select("left", "right", rank("left"), rank("right"))
        .mapInPandas(find_local_components, "node string, component string")
        .groupBy("node")
        .agg(F.min_by("component", rank("component")).alias("component"))
    )


def relabel(
    df: DataFrame, column: str, labels: DataFrame, salt_column: str
) -> DataFrame:
    """Replace each node in ``column`` with its ``component`` from ``labels``, if it has one."""
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("label")
    )
    labelled = salted_join(df, lookup, [column], [salt_column])
    return labelled.withColumn(column, F.coalesce("label", column)).drop("label")


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an edge list with string columns ``left`` and ``right``.

    Returns ``node`` and ``component``. Each component is labelled with an arbitrary member node.
    """
    edges = materialize(edges.select("left", "right"), "edges")
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        mapping = materialize(
            _find_representatives(edges, seed=len(mappings)), "representatives"
        )
        mappings.append(mapping)
        contracted = relabel(
            relabel(edges, "left", mapping, "right"), "right", mapping, "left"
        )
        remaining_edges = contracted.where(F.col("left") != F.col("right")).select(
            F.least("left", "right").alias("left"),
            F.greatest("left", "right").alias("right"),
        )
        edges = materialize(remaining_edges.distinct(), "edges")

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = materialize(relabel(mapping, "component", labels, "node"), "labels")
    return labels

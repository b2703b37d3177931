"""Markov chain attribution: the removal effect of each medium on purchases.

The conversion probability lost by removing a medium is the probability of ever reaching it times
the probability of converting from it. Both come from one row of the fundamental matrix, the inverse
of a sparse matrix built from the transitions. Each task solves for the rows of one block of
mediums. Its input is the transition count per pair of mediums, so its size does not grow with
traffic, and unobserved pairs are never materialized.
"""

from __future__ import annotations

import math
from collections import deque

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.analyses.attribution import PURCHASE, TOUCH, get_touch_param
from footfall.functions.events import has_event_name
from footfall.functions.numbers import ratio
from footfall.functions.rows import explode_rows
from footfall.operators.skew import with_running_totals
from footfall.sources.folders import materialize

# Sentinel for the start state (as origin) and conversion state (as target). No medium is empty.
BOUNDARY_STATE = ""

BLOCK_MEDIUMS = 64

# The solver's residual tolerance, and how many previous directions it orthogonalizes against.
TOLERANCE = 1e-14
MAX_SEARCH_DIRECTIONS = 20


def count_transitions(events: DataFrame) -> DataFrame:
    """Count transitions from ``origin`` to ``target``, up to each user's first purchase.

    A journey that does not convert has no terminal transition.
    """
    markers = explode_rows(
        [
            {"kind": TOUCH, "target": get_touch_param("medium")},
            {
                "kind": PURCHASE,
                "target": F.when(has_event_name("purchase"), BOUNDARY_STATE),
            },
        ]
    )
    timeline = (
        events.dropna(subset=["user_key", "event_timestamp"])
        .select("user_key", "event_timestamp", markers)
        .where(F.col("target").isNotNull())
        .distinct()
    )
    is_purchase = (F.col("kind") == PURCHASE).cast("int")
    timeline_with_totals = with_running_totals(
        materialize(timeline, "journeys"),
        keys=["user_key"],
        order=["event_timestamp", "kind", "target"],
        totals={"purchases": is_purchase},
        previous={"origin": F.col("target")},
    )
    return (
        timeline_with_totals.where(F.col("purchases") == is_purchase)
        .where(F.col("origin").isNotNull() | (F.col("kind") == TOUCH))
        .groupBy(F.coalesce("origin", F.lit(BOUNDARY_STATE)).alias("origin"), "target")
        .agg(F.count("*").alias("moves"))
    )


def _compute_removal_effects(transitions: DataFrame, num_blocks: int) -> DataFrame:
    """Return each ``medium``, its ``touches`` and the expected purchases ``lost`` without it."""

    # Nested so that both are pickled by value and executors don't need this package installed.
    def solve_gcr(apply_operator, residual: np.ndarray) -> np.ndarray:
        """Solve for all columns at once with the generalized conjugate residual (GCR) method.

        It converges because no medium's incoming or outgoing transitions exceed its touch count.
        """
        solution = np.zeros_like(residual)
        history = deque(maxlen=MAX_SEARCH_DIRECTIONS)
        while (unconverged := np.abs(residual).max(axis=0) > TOLERANCE).any():
            direction = residual
            image = apply_operator(residual)
            for prev_direction, prev_image in history:
                beta = (image * prev_image).sum(axis=0)
                direction = direction - beta * prev_direction
                image = image - beta * prev_image
            norm = np.where(unconverged, np.linalg.norm(image, axis=0), np.inf)
            direction, image = direction / norm, image / norm
            history.append((direction, image))
            step_size = (residual * image).sum(axis=0)
            solution = solution + step_size * direction
            residual = residual - step_size * image
        return solution

    def solve_block(counts: pd.DataFrame) -> pd.DataFrame:
        touches = counts[counts.target != BOUNDARY_STATE].groupby("target").moves.sum()
        conversions = counts[counts.target == BOUNDARY_STATE].set_index("origin").moves
        transient_counts = counts[
            (counts.origin != BOUNDARY_STATE) & (counts.target != BOUNDARY_STATE)
        ]
        origins, targets = map(
            touches.index.get_indexer,
            (transient_counts.origin, transient_counts.target),
        )
        scale = np.sqrt(touches.to_numpy())[:, None]
        weights = (
            transient_counts.moves.to_numpy()[:, None] / scale[origins] / scale[targets]
        )

        def apply_operator(vectors: np.ndarray) -> np.ndarray:
            result = vectors.copy()
            np.subtract.at(result, targets, weights * vectors[origins])
            return result

        block_indices = np.arange(counts.block.iloc[0], len(touches), num_blocks)
        scaled_visits = (
            solve_gcr(
                apply_operator,
                (np.arange(len(touches))[:, None] == block_indices).astype(float),
            )
            / scale
        )
        purchases = (
            conversions.reindex(touches.index, fill_value=0).to_numpy() @ scaled_visits
        )
        lost_purchases = purchases / scaled_visits[block_indices].diagonal()
        return pd.DataFrame(
            {
                "medium": touches.index[block_indices],
                "touches": touches.array[block_indices],
                "lost": lost_purchases,
            }
        )

    replicated = transitions.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    by_block = replicated.repartition(num_blocks, "block").groupBy("block")
    return by_block.applyInPandas(
        solve_block, "medium string, touches long, lost double"
    )


def markov_attribution(
    events: DataFrame, mediums_per_block: int = BLOCK_MEDIUMS
) -> DataFrame:
    """Return the conversion probability with and without each medium, and its removal effect.

    A chain fitted to complete journeys reproduces their conversion rate and mean touches per
    medium. ``mediums_per_block`` controls task size and does not affect the result.
    """
    transitions = materialize(count_transitions(events), "moves")
    num_journeys, num_conversions, num_mediums = transitions.agg(
        *(
            F.sum(F.when(F.col(state_col) == BOUNDARY_STATE, F.col("moves")))
            for state_col in ("origin", "target")
        ),
        F.count_distinct(F.nullif("target", F.lit(BOUNDARY_STATE))),
    ).first()
    base_prob = ratio(F.lit(num_conversions or 0), F.lit(num_journeys))
    prob_after_removal = F.greatest(
        base_prob - ratio("lost", F.lit(num_journeys)), F.lit(0.0)
    )
    return _compute_removal_effects(
        transitions, math.ceil(num_mediums / mediums_per_block) or 1
    ).select(
        "medium",
        "touches",
        base_prob.alias("base_chance"),
        prob_after_removal.alias("chance_without"),
        (1 - ratio(prob_after_removal, base_prob)).alias("removal_effect"),
    )

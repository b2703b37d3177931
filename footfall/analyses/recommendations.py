"""Product recommendations from view, add-to-cart and purchase events.

This is a mixture model: a user picks a category by their own affinity, smoothed towards the global
distribution, and then a product by its popularity within that category. It is fitted from counts,
and never generates item-item pairs or scores the full user-item matrix.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.dates import day_literal
from footfall.functions.events import NOT_SET, has_event_name
from footfall.functions.rows import explode_rows
from footfall.operators.flatten import explode_items
from footfall.operators.ranking import share_of_sum
from footfall.operators.skew import salted_join
from footfall.sources.folders import materialize

INTEREST_EVENTS = ("view_item", "add_to_cart", "purchase")

# Weight of the global popularity prior, as a pseudo-count of products in the user's history.
PRIOR_PRODUCTS = 1.0


def interactions(events: DataFrame, before: date | None) -> DataFrame:
    """Return distinct user-item interactions before the cutoff date, with the item category."""
    return (
        events.where(has_event_name(*INTEREST_EVENTS) & F.col("user_key").isNotNull())
        .where(F.col("date_key") < day_literal(before))
        .select("user_key", explode_items("item_id", "item_category"))
        .where(F.col("item_id") != NOT_SET)
        .groupBy("user_key", "item_id")
        .agg(F.max("item_category").alias("item_category"))
    )


def _rank_products_by_popularity(user_items: DataFrame) -> DataFrame:
    """Rank products by user count, by category and globally: one row per ranking (``shelf``)."""
    category = F.coalesce(F.mode("item_category", deterministic=True), F.lit(""))
    products = user_items.groupBy("item_id").agg(
        F.count("*").alias("users"), category.alias("category")
    )
    ranking_rows = explode_rows(
        [
            {
                "shelf": F.concat(F.lit("category "), "category"),
                "appeal": F.col("in_category"),
            },
            {"shelf": "common", "appeal": 0.0},
        ]
    )
    popularity_window = Window.partitionBy("shelf").orderBy(F.desc("users"), "item_id")
    return (
        products.withColumn("popularity", share_of_sum("users"))
        .withColumn("in_category", share_of_sum("users", ["category"]))
        .select("item_id", "users", "popularity", ranking_rows)
        .withColumn("place", F.row_number().over(popularity_window))
    )


def recommend(user_items: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` unseen products for each user in ``user_items``, ranked by score.

    Within a ranking, the score increases with popularity. Candidates can therefore be limited to
    the top ``n + k`` of each of the user's rankings, where ``k`` is the number already seen there.
    This gives the exact top ``n`` of the whole catalogue, at a cost proportional to ``user_items``.
    """
    user_items = materialize(user_items, "interactions")
    rankings = materialize(_rank_products_by_popularity(user_items), "shelves")
    user_item_rankings = salted_join(
        user_items, rankings.select("item_id", "shelf"), ["item_id"], ["user_key"]
    )
    affinities = user_item_rankings.groupBy("user_key", "shelf").agg(
        F.count("*").alias("known")
    )
    candidate_ranks = materialize(affinities, "tastes").withColumn(
        "place", F.explode(F.sequence(F.lit(1), (F.col("known") + n).cast("int")))
    )
    score = F.col("known") * F.col("appeal") + PRIOR_PRODUCTS * F.col("popularity")
    candidates = (
        salted_join(
            candidate_ranks, rankings, ["shelf", "place"], ["user_key"], "inner"
        )
        .groupBy("user_key", "item_id")
        .agg(F.max(score).alias("score"))
        .join(user_items, ["user_key", "item_id"], "anti")
    )
    score_window = Window.partitionBy("user_key").orderBy(F.desc("score"), "item_id")
    return (
        candidates.withColumn("position", F.row_number().over(score_window))
        .where(F.col("position") <= n)
        .select("user_key", F.col("position").cast("long"), "item_id")
    )

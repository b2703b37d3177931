"""Skew-handling operators match the equivalent window or join while using smaller tasks."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from footfall.operators import skew
from footfall.operators.components import connected_components
from footfall.session import setting
from tests.compare import assert_rows_equal


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed rows: a third share a hot key, a third have a null key, the rest are two per key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id DIV 6) END AS key"
    return spark.range(3_000, numPartitions=6).selectExpr(
        key_expr, "id", "nullif(id % 7, 0) AS value"
    )


def get_max_group_size(df, *keys) -> int:
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0]


def test_sampling_detects_only_skewed_key(spark):
    keys_df = spark.range(1_000_000).selectExpr("IF(id % 3 = 0, 0, id % 1000) AS key")
    skewed_keys = skew.SkewedKeys.find(keys_df, ["key"])
    assert_rows_equal(keys_df.where(skewed_keys.include(["key"])).distinct(), [(0,)])


@pytest.mark.parametrize("order", [["id"], []], ids=["distinct rows", "copies"])
def test_skewed_keys_are_split_across_slices(crowded, rows, order):
    sliced_df = skew.slice_skewed_keys(rows, ["key"], order)
    assert_rows_equal(sliced_df.drop("slice"), rows)
    assert get_max_group_size(sliced_df, "key", "slice") <= 500


def test_running_totals_match_window_functions(crowded, rows):
    value = F.col("value")
    actual_df = skew.with_running_totals(
        rows, ["key"], ["id"], {"total": value}, {"before": value}
    )
    window = Window.partitionBy("key").orderBy("id")
    running_total = F.coalesce(F.sum(value).over(window), F.lit(0))
    assert_rows_equal(
        actual_df, rows.select("*", running_total, F.lag(value).over(window))
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(crowded, rows, how):
    lookup_df = (
        rows.where("id < 1500").groupBy("key").agg(F.min("id").alias("first_id"))
    )
    salted_df = skew.salted_join(rows, lookup_df, ["key"], ["id"], how)
    assert_rows_equal(salted_df, skew.null_safe_join(rows, lookup_df, ["key"], how))


def test_exact_counts_detect_skewed_keys_without_sampling(crowded, rows):
    counts_df = rows.groupBy(F.xxhash64("key").alias("key_hash")).count()
    skewed_df = (
        rows.where(skew.SkewedKeys.among(counts_df).include(["key"]))
        .select("key")
        .distinct()
    )
    assert_rows_equal(skewed_df, [("hot",), (None,)])


@pytest.fixture
def small_batches(spark):
    """Limit the Arrow batch size so each batch holds few edges, forcing several iterations."""
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 64):
        yield


def test_connected_components_of_long_chain_star_and_self_loop(spark, small_batches):
    edges = [(f"chain {n}", f"chain {n + 1}") for n in range(500)]
    edges += [("hub 0", f"hub {n}") for n in range(300)] + [("", "")]
    Random(0).shuffle(edges)
    labels_df = connected_components(
        spark.createDataFrame(edges, "left string, right string")
    )
    sizes_df = labels_df.groupBy(
        "component", F.substring_index("node", " ", 1).alias("kind")
    ).count()
    assert_rows_equal(
        sizes_df.drop("component"), [("chain", 501), ("hub", 300), ("", 1)]
    )
    assert sizes_df.select("component").distinct().count() == 3

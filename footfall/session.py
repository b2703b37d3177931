"""Spark session setup, and helpers for concurrent jobs, caching and temporary config overrides."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These settings do not affect results; the library works in any session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "20",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def local_settings(cores: int) -> dict[str, str]:
    """Return settings for local mode, where file listing is cheap and one task per core is enough."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    }


def get_spark_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Under ``spark-submit`` the cluster's own configuration applies."""
    builder = SparkSession.builder.appName("footfall")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently, so straggler tasks do not leave the cluster idle.

    Waits for all jobs to finish, then raises the first error, if any.
    """
    with ThreadPoolExecutor() as pool:
        targets = map(inheritable_thread_target(spark), jobs)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist them on exit. Lost cache blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)

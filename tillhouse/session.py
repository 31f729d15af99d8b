"""Spark session configuration and concurrent execution of independent steps."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_STEPS = 16

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Split skewed join partitions, even if that requires an extra shuffle downstream.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Partition sizes are measured after compression, which understates skew because a hot key's rows compress well.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Let AQE coalesce small cached batches instead of using a partition count sized for the largest table.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # List a day's few hundred files on the driver, which is faster than a listing job with one task per file.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Keep streaming state on disk instead of on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A refresh runs many short queries and streams, so share the codegen cache and reduce planning overhead.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tillhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with adaptive skew handling. Resource sizing is left to ``settings`` or spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to ``items`` in a thread pool, so that large tables don't block small ones.

    All calls finish before the first exception is raised. Their Spark jobs inherit the
    caller's job group and tags.
    """
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]

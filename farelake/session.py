"""Helpers for creating a Spark session and running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

PARALLEL_JOBS = 5

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A daily run compiles more stages than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_PARTITION_SIZE_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("farelake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def tune_for_partitioned_tables(spark: SparkSession) -> None:
    """Override two defaults that slow down partitioned tables, unless explicitly configured.

    By default, Spark lists files with one task per directory and coalesces a batch into a single
    task that writes every partition directory.
    """
    parallelism = max(spark.sparkContext.defaultParallelism, 8)
    for setting, value in {
        _LISTING_TASKS: parallelism,
        _MIN_PARTITION_SIZE_KEY: "64k",
    }.items():
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, value)


def parallel_map(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    Exceptions propagate only after all calls have finished, so no writes are left in progress.
    """
    with ThreadPoolExecutor(PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in input order."""
    return parallel_map(spark, lambda step: step(), steps)

"""SparkSession setup and helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from functools import cache
from statistics import median_low
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 6

# Local mode runs many short jobs, so query planning and compilation dominate the runtime.
_LOCAL_SETTINGS = {
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def create_local_session(cores: int | str = "*", memory: str = "8g") -> SparkSession:
    """Create a local-mode SparkSession. On a cluster, `spark-submit` supplies the settings instead."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName("fleetlife")
    spark = (
        builder.config(map=_LOCAL_SETTINGS)
        .config("spark.driver.memory", memory)
        .getOrCreate()
    )
    spark.conf.set(
        "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for CPU-bound stages, whose partitions should not be coalesced by size."""
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured_partitions, spark.sparkContext.defaultParallelism)


@contextmanager
def session_defaults(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A streaming query copies the config when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing parallelism for readers created in this context, to avoid one task per path."""
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_shuffle_partitions(spark)
        )
    }
    return session_defaults(spark, listing_conf)


def get_storage_memory_bytes(spark: SparkSession) -> int:
    """Estimate the total on-heap storage memory of the active executors, in bytes."""
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    memory_sizes = [executor.totalOnHeapStorageMemory() for executor in executors] or [
        0
    ]
    # Assume equally sized executors. The list includes the driver, which caches data only if it is the sole entry.
    return median_low(memory_sizes) * max(len(memory_sizes) - 1, 1)


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Apply `action` to each item using up to `max_workers` threads, and return the results in input order.

    Spark jobs started by `action` inherit the caller's job group, scheduler pool and scratch scope.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently, and return their results in input order."""
    return map_concurrently(spark, lambda job: job(), jobs)


def memoize(compute: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe wrapper that calls `compute` on first use and caches the result."""
    lock, cached_compute = Lock(), cache(compute)

    def wrapper() -> Result:
        with lock:
            return cached_compute()

    return wrapper

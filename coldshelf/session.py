"""Spark session configuration required by the library, and parallelism helpers."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

REQUIRED_SETTINGS = {
    # Days, cutoffs and policy conditions are all defined in UTC.
    "spark.sql.session.timeZone": "UTC",
    # One slice can hold much of a table. Split skewed join partitions even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A Python worker uses many times its batch size in memory and retains that memory between tasks.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# Unlike the default, this type has Parquet statistics, so cutoff filters can skip row groups in rewritten tables.
PLAIN_TIMESTAMPS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # One job generates more classes than the default cache size of 100, so every micro-batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Tables are read from explicit file lists. Listing a hundred files on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    **PLAIN_TIMESTAMPS,
}

_ORIGINAL_SETTINGS: WeakKeyDictionary[SparkSession, dict[str, list[str]]] = (
    WeakKeyDictionary()
)
_SETTINGS_LOCK = threading.Lock()


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    # Tables are read from explicit file lists, and by default Spark runs one listing task per file, up to 10,000.
    spark.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        get_task_count(spark),
    )
    return spark


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by ``settings``."""
    options = {**DEFAULT_SETTINGS, **(settings or {})}
    return configure_session(
        SparkSession.builder.appName("coldshelf").config(map=options).getOrCreate()
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. If threads overlap, the last to exit restores the original values."""
    with _SETTINGS_LOCK:
        saved_values = _ORIGINAL_SETTINGS.setdefault(spark, {})
        for key, value in settings.items():
            saved_values.setdefault(key, []).append(spark.conf.get(key))
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            for key in settings:
                previous_value = saved_values[key].pop()
                if not saved_values[key]:
                    spark.conf.set(key, previous_value)


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks for file I/O, whose cost Spark cannot estimate from shuffle size.

    Uses the shuffle partition count, with at least one task per core and, unless dynamic allocation is
    enabled, at most four per core.
    """
    cores = spark.sparkContext.defaultParallelism
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dynamic_allocation_enabled = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false") == "true"
    )
    return max(
        cores, partitions if dynamic_allocation_enabled else min(partitions, 4 * cores)
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    actions = list(actions)
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

"""Create a Spark session and run independent Spark jobs concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Performance tuning only; none of these settings affect results.
_RUNTIME_CONF = {
    # A megabyte of calendar Parquet holds about a million rows, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    # Calendar data shrinks about 10x in a shuffle, so by default AQE would coalesce it into oversized partitions.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # A Python worker holds several copies of each Arrow batch and retains that memory for later tasks.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20),
    # Split skewed join partitions even when this adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
SESSION_CONF = _RUNTIME_CONF | {
    "spark.ui.enabled": "false",
    # One load exceeds the default 100 codegen cache entries and reuses the same code for every wave or batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the call site of a column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_DISCOVERY_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Tables are partitioned by city, and the default of one listing task per directory is too costly in local mode.
_LOCAL_CONF = {_DISCOVERY_PARALLELISM_KEY: "64"}


def build_session(
    master: str | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. ``master`` defaults to the one passed to ``spark-submit``."""
    default_conf = SESSION_CONF | (
        _LOCAL_CONF if master and master.startswith("local") else {}
    )
    builder = SparkSession.builder.appName("stayscope").config(
        map=default_conf | (extra_conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_runtime_defaults(spark: SparkSession) -> None:
    """Apply runtime config defaults to an externally created session without overriding explicit settings."""
    for key, value in _RUNTIME_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def folders_listed_per_core(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit partition discovery to one task per core, unless it is already configured.

    By default Spark launches one task per directory, which costs far more than listing a city's few files.
    """
    if spark.conf.get(_DISCOVERY_PARALLELISM_KEY, None) is not None:
        yield
        return
    spark.conf.set(_DISCOVERY_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_DISCOVERY_PARALLELISM_KEY)


def concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in input order.

    This lets a small write use the cores left idle by a large write's stragglers. If any step
    fails, the first error is raised after all steps have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]

"""Spark session configuration and concurrent execution of independent actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings that the jobs rely on. Values set by the cluster or the user take precedence.
RUNTIME_DEFAULTS = {
    # Split skewed join partitions from high-volume markets even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike INT96, this encoding has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # JSON allows duplicate keys in an object.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Responses compress very well, so even small files benefit from being split across tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # Python workers need several times the batch size in memory that Spark does not manage.
    "spark.sql.execution.arrow.maxBytesPerBatch": "12m",
}

# Defaults for stateful streaming: keep state on disk rather than on the executor heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Defaults for ingestion: tasks write decoded responses to their partitions without sorting.
# Never reset, because a write planned with this setting fails if another thread reverts it.
ROUTING_DEFAULTS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

# Settings for sessions created by the library.
STARTUP_DEFAULTS = {
    "spark.app.name": "tidemark",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a Python call site for every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch uses more generated classes than fit in the default codegen cache of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session, with ``settings`` overriding the defaults."""
    defaults = {} if SparkSession.getActiveSession() else STARTUP_DEFAULTS
    spark = SparkSession.builder.config(
        map={**defaults, **(settings or {})}
    ).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = RUNTIME_DEFAULTS
) -> None:
    """Apply the default for each setting that is not already set."""
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so straggler tasks don't leave the cluster idle.

    Returns their results in order. All actions finish before the first failure is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]

"""Scratch storage in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path accessible to all executors, without creating it."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_temp_dir(spark: SparkSession) -> str:
    """Create a shared directory that is deleted when Spark stops or its scratch scope exits."""
    return _create_temp_folder(spark).path


def materialize(
    df: DataFrame,
    spark: SparkSession | None = None,
    split_by: Sequence[str] = (),
    rows_per_file: int | None = None,
) -> DataFrame:
    """Write ``df`` to a shared temporary directory as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, so a later join broadcasts the result only if it really is small. A streaming
    micro-batch has its own session; pass ``spark`` to read back in the main one. ``split_by``
    partitions the output so later filters can prune partitions; its columns must have low
    cardinality. ``rows_per_file`` caps the file size to balance the load across downstream tasks.
    """
    spark = spark or df.sparkSession
    path = create_temp_dir(spark)
    writer = (
        df.write.option("maxRecordsPerFile", rows_per_file)
        if rows_per_file
        else df.write
    )
    writer.parquet(path, mode="append", partitionBy=list(split_by) or None)
    return spark.read.schema(df.schema).parquet(path)


class RollingCheckpoint:
    """A checkpoint for iterative computations that keeps only the latest state on disk.

    Disk usage scales with the size of one iteration rather than the number of iterations.
    """

    def __init__(self):
        self._folder: TemporaryFolder | None = None

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, then delete its shuffle files and the previous checkpoint."""
        spark = df.sparkSession
        folder = _create_temp_folder(spark)
        with _override_conf(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
            df.write.parquet(folder.path, mode="append", compression="zstd")
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return spark.read.schema(df.schema).parquet(folder.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized in the block on exit, so streams don't accumulate temp files."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        # With concurrent threads, only the one that changed the setting restores it.
        if previous_value != value:
            spark.conf.set(name, previous_value)


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(spark, _get_scratch_root(spark))
    if stack := _cleanup_stack.get():
        stack.callback(folder.remove)
    return folder


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _get_local_scratch_root().name


@cache
def _get_local_scratch_root() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="tidemark-", ignore_cleanup_errors=True)

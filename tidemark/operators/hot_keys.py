"""Partition sizing and skew handling, so that large tables and hot keys don't overload tasks."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tidemark.scratch import materialize

# A group of up to this many rows takes a few megabytes and fits comfortably in one task.
TASK_ROWS = 100_000

# Target number of narrow rows per sort or aggregation task, and the minimum that justifies a task.
PARTITION_ROWS = 400_000
_MIN_TASK_ROWS = 10_000

Transform = Callable[[DataFrame], DataFrame]


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate the number of tasks for ``rows``. This runs a count, so they should be cheap to read.

    By default, Spark sizes partitions by compressed bytes. Narrow rows take many times more memory
    in a hash table or sort buffer, and a stage often holds several of those.
    """
    return _task_count_for_rows(rows.sparkSession, rows.count())


def deduplicate_rows(
    rows: DataFrame, keys: Sequence[str], limit: int = TASK_ROWS
) -> DataFrame:
    """Drop duplicate rows, keeping partition size independent of table size. Reads ``rows`` twice.

    If no group of ``keys`` has more than ``limit`` rows, the result is partitioned by ``keys``, so
    a subsequent join, aggregation or window on ``keys`` needs no further shuffle.
    """
    total_rows, max_group_size = (
        rows.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
    )
    num_partitions = _task_count_for_rows(rows.sparkSession, total_rows or 0)

    def deduplicate_in_key_partitions(df: DataFrame) -> DataFrame:
        return df.repartition(num_partitions, *keys).distinct()

    def deduplicate_skewed(df: DataFrame) -> DataFrame:
        return df.repartition(num_partitions, *df.columns).distinct()

    if (max_group_size or 0) <= limit:
        return deduplicate_in_key_partitions(rows)
    return dispatch_by_group_size(
        rows, keys, limit, deduplicate_in_key_partitions, deduplicate_skewed
    )


def find_oversized_groups(
    rows: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame | None:
    """Return the keys and ``count`` of groups over ``limit`` rows, or None if there are none."""
    hot_keys_df = materialize(rows.groupBy(*keys).count().filter(col("count") > limit))
    return None if hot_keys_df.isEmpty() else hot_keys_df


def dispatch_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    limit: int,
    ordinary: Transform,
    oversized: Transform,
) -> DataFrame:
    """Apply one of two equivalent transforms to each group, based on its size, and union the results.

    Groups of up to ``limit`` rows go to ``ordinary``, which may process a whole group in one task.
    Larger groups go to ``oversized``, which must split them across tasks, possibly at the cost of
    extra shuffles. ``keys`` must not be null.
    """
    keys = list(keys)
    hot_keys_df = find_oversized_groups(rows, keys, limit)
    if hot_keys_df is None:
        return ordinary(rows)
    return ordinary(rows.join(hot_keys_df, keys, "left_anti")).unionByName(
        oversized(rows.join(hot_keys_df, keys, "left_semi"))
    )


def join_aggregate(
    rows: DataFrame, aggregated_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a DataFrame aggregated by the same ``keys``, letting Spark split hot keys.

    Spark splits a skewed join only if both sides come directly from a shuffle. Without the hint,
    the final aggregation would run in the join's stage and a hot key would stay in one task.
    """
    return rows.join(aggregated_df.hint("rebalance"), list(keys), how)


def _task_count_for_rows(spark: SparkSession, rows: int) -> int:
    usable_cores = min(spark.sparkContext.defaultParallelism, rows // _MIN_TASK_ROWS)
    return max(math.ceil(rows / PARTITION_ROWS), usable_cores, 1)

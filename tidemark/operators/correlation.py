"""Tiled computation of correlation matrices for series with missing values.

Each group's series are hash-partitioned into blocks, and each pair of blocks forms one tile of the
group's matrix, computed in one task with a few matrix multiplications. Series are shuffled once per
tile instead of once per pair, and a group of any size can use as many tasks as it has tiles.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, count, expr

from tidemark.operators.hot_keys import join_aggregate
from tidemark.operators.matrices import to_matrix
from tidemark.scratch import materialize

BLOCK_SERIES = 500

# Below this fraction of the sum of squares, catastrophic cancellation makes a variance unreliable.
_MIN_RELIABLE_VARIANCE = 1e-4


def pairwise_correlation(
    series_df: DataFrame, min_overlap: int, block_size: int = BLOCK_SERIES
) -> DataFrame:
    """Compute the Pearson correlation of each pair of series in a group over their shared positions.

    Args:
        series_df: Integer ``group`` and ``id``, and parallel arrays ``positions`` and ``values``.

    Returns:
        ``group``, ``id_a`` < ``id_b``, the number of ``common`` positions (at least ``min_overlap``)
        and the ``correlation``, which is null if either series is constant over those positions.
    """
    series_df = materialize(series_df)
    block_counts_df = series_df.groupBy("group").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    tiles_df = (
        join_aggregate(series_df, block_counts_df, ["group"])
        .withColumn("block", expr("pmod(xxhash64(id), blocks)"))
        .withColumn("other", expr("explode(sequence(0, blocks - 1))"))
        .selectExpr(
            "*", "least(block, other) AS row", "greatest(block, other) AS column"
        )
    )

    def compute_tile(tile: pa.Table) -> pa.Table:
        return _correlate_tile(tile, min_overlap)

    return tiles_df.groupBy("group", "row", "column").applyInArrow(
        compute_tile,
        "group bigint, id_a bigint, id_b bigint, common bigint, correlation double",
    )


def _correlate_tile(tile: pa.Table, min_overlap: int) -> pa.Table:
    ids = tile["id"].to_numpy()
    blocks = tile["block"].to_numpy()
    values = to_matrix(tile["positions"], tile["values"], missing=np.nan)
    present = np.isfinite(values).astype(float)
    centred = np.nan_to_num(values - np.nanmean(values, axis=1, keepdims=True))

    overlap = present @ present.T
    pair_mask = (ids[:, None] < ids) & (overlap >= min_overlap)
    if tile["row"][0] != tile["column"][0]:
        pair_mask &= blocks[:, None] != blocks
    a, b = np.nonzero(pair_mask)

    # Entry (i, j) sums series i over the positions that it shares with series j.
    sums = centred @ present.T
    sum_squares = centred**2 @ present.T
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_sq_dev = sum_squares - sums**2 / overlap
        covariance = centred @ centred.T - sums * sums.T / overlap
        correlation = covariance[a, b] / np.sqrt(sum_sq_dev[a, b] * sum_sq_dev[b, a])
    is_unstable = sum_sq_dev <= _MIN_RELIABLE_VARIANCE * sum_squares
    for pair in np.flatnonzero(is_unstable[a, b] | is_unstable[b, a]):
        correlation[pair] = _stable_correlation(values[a[pair]], values[b[pair]])

    return pa.table(
        {
            "group": np.full(len(a), tile["group"][0].as_py()),
            "id_a": ids[a],
            "id_b": ids[b],
            "common": overlap[a, b].astype(np.int64),
            "correlation": pa.array(np.clip(correlation, -1, 1), from_pandas=True),
        }
    )


def _stable_correlation(x: np.ndarray, y: np.ndarray) -> float:
    both_finite = np.isfinite(x) & np.isfinite(y)
    x, y = x[both_finite], y[both_finite]
    return np.corrcoef(x, y)[0, 1] if np.ptp(x) > 0 and np.ptp(y) > 0 else np.nan

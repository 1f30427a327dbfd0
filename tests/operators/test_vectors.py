from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.brute_force import neighbour_recall
from tests.support import assert_same_rows, get_plan_metrics, collect_rows
from tidemark.operators.correlation import pairwise_correlation
from tidemark.operators.neighbours import nearest_neighbours, compute_search_params


@pytest.mark.parametrize("block_series", [4, 100])
def test_correlations_are_independent_of_block_size(spark, block_series):
    rng = np.random.default_rng(2)
    values = rng.normal(size=(18, 30))
    values[0] = 0.1
    values[1] = [1e6] * 15 + [0.3] * 15
    values[2] = [1e6] * 15 + list(rng.normal(size=15) * 1e-4)
    values[3, :15] = np.nan
    values[rng.random(values.shape) < 0.25] = np.nan
    valid_mask = ~np.isnan(values)

    expected = []
    for a, b in combinations(range(17), 2):
        x, y = values[[a, b]][:, valid_mask[a] & valid_mask[b]]
        if len(x) >= 8:
            has_variance = np.ptp(x) > 0 and np.ptp(y) > 0
            expected.append(
                (
                    1,
                    a,
                    b,
                    len(x),
                    float(np.corrcoef(x, y)[0, 1]) if has_variance else None,
                )
            )
    series = {
        "group": [1] * 17 + [2],
        "id": range(18),
        "positions": [np.flatnonzero(row_mask) for row_mask in valid_mask],
        "values": [row[row_mask] for row, row_mask in zip(values, valid_mask)],
    }
    actual = pairwise_correlation(
        spark.createDataFrame(pa.table(series)), 8, block_series
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("shape", ["clustered", "noise", "a third alike", "all alike"])
def test_recall_meets_threshold_across_data_distributions(spark, shape):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(900, 24))
    if shape == "clustered":
        vectors += 3 * rng.normal(size=(30, 24))[rng.integers(30, size=900)]
    vectors[: {"a third alike": 300, "all alike": 900}.get(shape, 0)] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

    df = spark.createDataFrame(pa.table({"id": range(900), "vector": list(vectors)}))
    neighbours_df = nearest_neighbours(df, 5, tile_vectors=200)
    rows = collect_rows(neighbours_df.select("id", "place", "neighbour", "similarity"))
    assert neighbour_recall(list(range(900)), vectors, rows, 5) >= 0.93


def test_fraction_of_cells_probed_decreases_with_dataset_size():
    search_params = [compute_search_params(10**exponent) for exponent in (3, 6, 9)]
    assert search_params == [(32, 20), (1000, 111), (31623, 623)]


def test_vectors_are_not_shuffled_once_per_probed_cell(spark):
    vectors = np.random.default_rng(5).normal(size=(900, 24))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = spark.createDataFrame(pa.table({"id": range(900), "vector": list(vectors)}))
    neighbours_df = nearest_neighbours(df, 5, width=100, tile_vectors=20)
    neighbours_df = neighbours_df.select("id", "place", "neighbour", "similarity")
    assert (
        neighbour_recall(list(range(900)), vectors, collect_rows(neighbours_df), 5) == 1
    )
    assert (
        sum(get_plan_metrics(neighbours_df, "shuffleBytesWritten"))
        < 20 * vectors.nbytes
    )

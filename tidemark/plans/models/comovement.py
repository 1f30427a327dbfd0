"""Similarity search and PCA over the markets' daily return vectors.

A vector has an entry for each day on which any market has a return. Missing returns are 0.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, arrow_udf, col, expr, inline

from tidemark.operators.matrices import to_lists, to_matrix
from tidemark.operators.neighbours import nearest_neighbours
from tidemark.schemas import Table
from tidemark.scratch import materialize

RETURN_PATTERNS = Table(
    "return_patterns",
    {"factor": "int", "day": "date", "value": "double"},
    key=("factor", "day"),
)


def similar_markets(series: DataFrame, k: int, width: float) -> DataFrame:
    """Find each market's ``k`` nearest neighbours by cosine similarity; no series may be all 0."""
    series = materialize(series)
    day_index, _ = _sum_returns_by_day(series)

    @arrow_udf("array<double>")
    def to_unit_vector(days: pa.Array, returns: pa.Array) -> pa.Array:
        matrix = to_matrix(days, returns, day_index)
        return to_lists(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))

    vectors = series.select(
        expr("market_id AS id"), to_unit_vector("days", "returns").alias("vector")
    )
    return nearest_neighbours(vectors, k, width).selectExpr(
        "id AS market_id", "place", "neighbour AS neighbour_id", "similarity"
    )


def return_factors(series: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Return the per-market scores and per-day loadings of the first ``k`` principal components."""
    series = materialize(series)
    day_index, totals = _sum_returns_by_day(series)
    market_count = series.count()
    means = totals / max(market_count, 1)
    # A single market is all zeros after centring, so the choice of components is arbitrary.
    components = (
        _fit_pca(series, day_index, k)
        if market_count > 1
        else np.eye(len(day_index), k)
    )

    @arrow_udf("array<double>")
    def project(days: pa.Array, returns: pa.Array) -> pa.Array:
        centred = to_matrix(days, returns, day_index) - means
        return to_lists(
            np.column_stack([(centred**2).sum(axis=1), centred @ components])
        )

    scores = series.withColumn("projection", project("days", "returns")).selectExpr(
        "market_id",
        "bigint(size(returns)) AS return_count",
        "projection[0] AS sum_squares",
        *(f"projection[{factor}] AS score_{factor}" for factor in range(1, k + 1)),
    )
    loadings = {
        "factor": np.tile(np.arange(1, k + 1), len(day_index)),
        "day": np.repeat(day_index, k).astype("datetime64[D]"),
        "value": components.ravel(),
    }
    return scores, series.sparkSession.createDataFrame(pa.table(loadings))


def _sum_returns_by_day(series: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sorted days that have returns and their sums, at most one row per day."""
    entries = series.select(inline(arrays_zip("days", "returns")))
    totals = (
        entries.groupBy("days")
        .agg(F.sum("returns").alias("total"))
        .toArrow()
        .sort_by("days")
    )
    return totals["days"].to_numpy(), totals["total"].to_numpy()


def _fit_pca(series: DataFrame, day_index: np.ndarray, k: int) -> np.ndarray:
    vectors = materialize(series.select(_dense_returns(day_index).alias("vector")))
    features = vectors.select(array_to_vector(col("vector")).alias("features"))
    return PCA(k=k, inputCol="features").fit(features).pc.toArray()


def _dense_returns(day_index: np.ndarray) -> Column:
    @arrow_udf("array<double>")
    def to_dense(days: pa.Array, returns: pa.Array) -> pa.Array:
        return to_lists(to_matrix(days, returns, day_index))

    return to_dense("days", "returns")

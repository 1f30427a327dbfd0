"""GARCH(1,1) volatility models (Bollerslev, 1986), one per market.

The long-run variance is fixed at the mean squared return, which leaves two parameters. The
likelihood can have several local maxima, so a coarse grid search over the feasible region is
followed by finer grids around the best point.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, sequence, size

from tidemark.operators.matrices import to_lists, to_matrix

_MAX_PERSISTENCE = 0.99
_GRID_STEP = 0.05
_REFINEMENT_STEPS = (0.02, 0.005)

# Markets per vectorised pass over time, sized to keep the working arrays in the CPU cache.
_MARKET_BATCH_SIZE = 128

_FITTED_COLUMNS = (
    "long_variance",
    "alpha",
    "beta",
    "log_likelihood",
    "next_volatility",
)


def fit_garch(series: DataFrame) -> DataFrame:
    """Fit each return series and forecast its next-day volatility; no series may be all 0."""

    @arrow_udf("array<double>")
    def fit(time_steps: pa.Array, returns: pa.Array) -> pa.Array:
        squared_returns = to_matrix(time_steps, returns, missing=np.nan) ** 2
        batch_starts = range(0, len(squared_returns), _MARKET_BATCH_SIZE)
        return to_lists(
            np.vstack(
                [
                    _fit_batch(squared_returns[i : i + _MARKET_BATCH_SIZE])
                    for i in batch_starts
                ]
            )
        )

    time_steps = sequence(lit(1), size("returns"))
    return series.withColumn("fit", fit(time_steps, "returns")).selectExpr(
        "market_id",
        "bigint(size(returns)) AS return_count",
        *(f"fit[{index}] AS {name}" for index, name in enumerate(_FITTED_COLUMNS)),
    )


def _fit_batch(squared_returns: np.ndarray) -> np.ndarray:
    """Return the fitted values for each row of squared returns. Rows are right-padded with NaN."""
    grid_values = np.arange(0, _MAX_PERSISTENCE, _GRID_STEP)
    alpha, beta = (
        axis.reshape(1, -1) for axis in np.meshgrid(grid_values, grid_values)
    )
    is_feasible = (alpha + beta <= _MAX_PERSISTENCE)[0]
    best = _select_best_candidate(
        squared_returns, alpha[:, is_feasible], beta[:, is_feasible]
    )

    offsets = [axis.reshape(1, -1) for axis in np.meshgrid(range(-2, 3), range(-2, 3))]
    for step in _REFINEMENT_STEPS:
        alpha = np.clip(best[:, [1]] + step * offsets[0], 0, _MAX_PERSISTENCE)
        # The epsilon keeps alpha + beta within the limit despite floating-point rounding.
        max_beta = np.maximum(_MAX_PERSISTENCE - alpha - 1e-12, 0)
        best = _select_best_candidate(
            squared_returns,
            alpha,
            np.clip(best[:, [2]] + step * offsets[1], 0, max_beta),
        )
    return best


def _select_best_candidate(
    squared_returns: np.ndarray, alpha: np.ndarray, beta: np.ndarray
) -> np.ndarray:
    """Return each market's maximum-likelihood fit among the columns of ``alpha`` and ``beta``."""
    long_variance = np.nanmean(squared_returns, axis=1, keepdims=True)
    omega = (1 - alpha - beta) * long_variance
    variance = np.broadcast_to(long_variance, omega.shape)
    log_likelihood = np.zeros(omega.shape)
    for squared_return in squared_returns.T[:, :, None]:
        observed = ~np.isnan(squared_return)
        log_likelihood -= (
            np.where(observed, np.log(variance) + squared_return / variance, 0) / 2
        )
        variance = np.where(
            observed, omega + alpha * squared_return + beta * variance, variance
        )
    results = np.broadcast_arrays(
        long_variance, alpha, beta, log_likelihood, np.sqrt(variance)
    )
    best_index = np.arange(len(squared_returns)), log_likelihood.argmax(axis=1)
    return np.column_stack([result[best_index] for result in results])

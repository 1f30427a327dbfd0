"""Split each market's history into regimes of stable volume and volatility.

Change points are found by binary segmentation: a segment is split where the ranks of its daily
volumes and absolute returns differ most between the two sides, provided the difference is
significant. Using ranks makes the test robust to market size, outliers and zero-volume days.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    collect_list,
    count,
    expr,
    inline,
    lag,
    pandas_udf,
    sort_array,
    struct,
    try_divide,
)

from tidemark.functions.times import utc_day
from tidemark.plans.candles.bars import last_positive_close
from tidemark.plans.candles.returns import daily_log_return

# A split's score must exceed _PENALTY * log(segment length). This is well above the usual
# information criteria, because volume and volatility cluster in short bursts within a regime.
_PENALTY = 5.0


def market_regimes(candles: DataFrame, min_days: int) -> DataFrame:
    """Return each market's regimes, numbered from 1, with their mean volume and daily volatility.

    ``first_day`` is the change point, and ``volume_ratio`` and ``volatility_ratio`` compare the
    regime with the previous one. A split leaves at least ``min_days`` on each side.
    """

    @pandas_udf("array<int>")
    def assign_regimes_udf(volumes: pd.Series, abs_returns: pd.Series) -> pd.Series:
        market_signals = (
            np.column_stack(pair).astype(float) for pair in zip(volumes, abs_returns)
        )
        return pd.Series(
            [_assign_regimes(signals, min_days) for signals in market_signals]
        )

    # Aggregating to one entry per day bounds the size of each market's collected array.
    histories = (
        candles.groupBy("market_id", utc_day("time_open").alias("day"))
        .agg(
            expr("sum(double(base_volume)) AS volume"),
            last_positive_close().alias("close"),
        )
        .withColumn("move", F.abs(daily_log_return()))
        .groupBy("market_id")
        .agg(sort_array(collect_list(struct("day", "volume", "move"))).alias("entry"))
    )
    regimes = (
        histories.withColumn("regime", assign_regimes_udf("entry.volume", "entry.move"))
        .select("market_id", inline(arrays_zip("regime", "entry")))
        .groupBy("market_id", "regime")
        .agg(
            F.min("entry.day").alias("first_day"),
            F.max("entry.day").alias("last_day"),
            count("*").alias("days"),
            avg("entry.volume").alias("mean_volume"),
            expr("sqrt(avg(entry.move * entry.move)) AS volatility"),
        )
    )
    window = Window.partitionBy("market_id").orderBy("regime")
    ratios = {"volume_ratio": "mean_volume", "volatility_ratio": "volatility"}
    return regimes.withColumns(
        {
            ratio: try_divide(name, lag(name).over(window))
            for ratio, name in ratios.items()
        }
    )


def _assign_regimes(signals: np.ndarray, min_days: int) -> np.ndarray:
    """Return the regime number of each row of ``signals``. NaN marks a missing value."""
    regime_ids = np.ones(len(signals), np.int32)
    pending = [(0, len(signals))]
    while pending:
        start, end = pending.pop()
        length = end - start
        if length < 2 * min_days:
            continue
        scores = sum(_change_point_scores(signal) for signal in signals[start:end].T)
        scores = scores[min_days - 1 : length - min_days]
        if scores.max() > _PENALTY * np.log(length):
            split = start + min_days + int(scores.argmax())
            regime_ids[split:] += 1
            pending += [(start, split), (split, end)]
    return regime_ids


def _change_point_scores(signal: np.ndarray) -> np.ndarray:
    """Return the squared rank-sum z-score for a split after each position."""
    is_valid = ~np.isnan(signal)
    sorted_values = np.sort(signal[is_valid])
    n = len(sorted_values)
    n_less, n_less_equal = (
        np.searchsorted(sorted_values, signal, side) for side in ("left", "right")
    )
    ranks = np.where(is_valid, (n_less + n_less_equal - n) / 2, 0)
    n_before = np.cumsum(is_valid)
    variance = (ranks**2).sum() * n_before * (n - n_before) / max(n * (n - 1), 1)
    return np.divide(
        np.cumsum(ranks) ** 2, variance, out=np.zeros(len(signal)), where=variance > 0
    )

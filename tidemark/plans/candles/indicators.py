"""Risk, trend and volume anomaly indicators. Per-candle values have no look-ahead bias."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from tidemark.functions.amounts import widen_to_decimal
from tidemark.operators.picking import first_per_key
from tidemark.operators.series import with_lag_lead, with_running_aggregates
from tidemark.operators.smoothing import double_smoothed_ema, with_ema
from tidemark.operators.trailing import trailing_lower_median, with_trailing_moments
from tidemark.plans.candles.bars import candle_series
from tidemark.scratch import materialize

# Crypto markets trade every day of the year.
_DAYS_PER_YEAR = 365

# Standard smoothing factors: 12, 26 and 9 periods for MACD, and Wilder's 14 for RSI.
_FAST = 2 / 13
_SLOW = 2 / 27
_SIGNAL = 2 / 10
_WILDER = 1 / 14


def rolling_volatility(candles: DataFrame, lookback: timedelta) -> DataFrame:
    """Compute log returns, and the mean close and annualised volatility over ``lookback``."""
    closes = with_lag_lead(
        _positive_closes(candles), candle_series(), previous={"previous": "close"}
    )
    returns = closes.withColumn("log_return", expr("ln(close / previous)")).drop(
        "previous"
    )
    rolling_stats = with_trailing_moments(
        returns, ["market_id"], "time_open", lookback, ["close", "log_return"]
    )
    return rolling_stats.select(
        "market_id",
        "time_open",
        "log_return",
        col("close_mean").alias("mean_close"),
        col("log_return_count").alias("return_count"),
        (col("log_return_stddev") * math.sqrt(_DAYS_PER_YEAR)).alias("volatility"),
    )


def trend_indicators(candles: DataFrame) -> DataFrame:
    """Compute EMAs, MACD and RSI over each market's full history."""
    indexed = with_running_aggregates(
        _positive_closes(candles),
        candle_series(),
        sums={"position": lit(1)},
        maxima={"previous": struct("time_open", "close")},
        inclusive=False,
    ).selectExpr(
        "market_id",
        "time_open",
        "close",
        "coalesce(position, 0) AS position",
        "close - previous.close AS move",
    )
    close = col("close").cast("double")
    ema_specs = {
        "ema_12": (close, _FAST),
        "ema_26": (close, _SLOW),
        "ema_9": (close, _SIGNAL),
        "gain": (expr("double(greatest(move, 0))"), _WILDER),
        "loss": (expr("double(greatest(-move, 0))"), _WILDER),
    }
    smoothed = with_ema(
        indexed, ["market_id"], "position", ema_specs, starts={"gain": 1, "loss": 1}
    )
    fast_signal, slow_signal = (
        double_smoothed_ema(col(name), alpha, col("ema_9"), _SIGNAL)
        for name, alpha in (("ema_12", _FAST), ("ema_26", _SLOW))
    )
    return smoothed.withColumn("macd_signal", fast_signal - slow_signal).selectExpr(
        "market_id",
        "time_open",
        "ema_12",
        "ema_26",
        "ema_12 - ema_26 AS macd",
        "macd_signal",
        "100 * try_divide(gain, gain + loss) AS rsi",
    )


def max_drawdown(candles: DataFrame) -> DataFrame:
    """Return each market's maximum drawdown with its peak, trough and recovery times."""
    closes = _positive_closes(candles)
    # Negate the timestamp so that ties on close resolve to the earliest candle.
    peak_candidate = expr(
        "struct(close, -unix_micros(time_open) AS earliness, time_open)"
    )
    drawdowns = (
        with_running_aggregates(
            closes, candle_series(), maxima={"peak": peak_candidate}
        )
        .filter("close < peak.close")
        .selectExpr(
            "market_id",
            "close / peak.close AS remaining",
            "peak.close AS peak_close",
            "peak.time_open AS peak_at",
            "time_open AS trough_at",
        )
    )
    max_drawdowns = materialize(
        first_per_key(drawdowns, ["market_id"], ["remaining", "trough_at"])
    )
    is_recovered = "time_open > trough_at AND close >= peak_close"
    return (
        closes.join(max_drawdowns, "market_id", "left")
        .groupBy("market_id")
        .agg(
            expr("1 - coalesce(max(remaining), 1) AS drawdown"),
            F.max("peak_at").alias("peak_at"),
            F.max("trough_at").alias("trough_at"),
            expr(f"min(time_open) FILTER (WHERE {is_recovered}) AS recovered_at"),
        )
    )


def volume_spikes(
    candles: DataFrame, lookback: timedelta, factor: int, min_history: int
) -> DataFrame:
    """Return candles whose volume exceeds ``factor`` times the median of the prior ``lookback``."""
    with_median = trailing_lower_median(
        candles, ["market_id"], "time_open", lookback, "base_volume"
    )
    is_spike = (
        (col("history") >= min_history)
        & (col("median") > 0)
        & (col("base_volume") > widen_to_decimal("median") * factor)
    )
    return with_median.filter(is_spike).selectExpr(
        "market_id",
        "time_open",
        "base_volume",
        "median AS usual_volume",
        "history",
        "base_volume / median AS ratio",
    )


def _positive_closes(candles: DataFrame) -> DataFrame:
    return candles.filter("close > 0").select("market_id", "time_open", "close")

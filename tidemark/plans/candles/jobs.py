"""Job entry points for candle analytics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.candles import bars, indicators, returns
from tidemark.schemas import CANDLES, MARKET_CONFIG, MARKETS
from tidemark.sources.store import read_tables


def candle_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert candles to quote units per base unit and add the volume-weighted average price."""
    return bars.candle_prices(*read_tables(spark, data_dir, CANDLES, MARKET_CONFIG))


def weekly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily candles to weekly."""
    return bars.weekly_candles(*read_tables(spark, data_dir, CANDLES))


def fill_candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series per market."""
    return bars.fill_gaps(*read_tables(spark, data_dir, CANDLES))


def rolling_volatility(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Compute log returns, rolling mean close and annualised rolling volatility per market."""
    return indicators.rolling_volatility(
        *read_tables(spark, data_dir, CANDLES), timedelta(days)
    )


def trend_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EMAs, MACD and RSI per market."""
    return indicators.trend_indicators(*read_tables(spark, data_dir, CANDLES))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's maximum drawdown and recovery time."""
    return indicators.max_drawdown(*read_tables(spark, data_dir, CANDLES))


def volume_spikes(
    spark: SparkSession,
    data_dir: str,
    days: int = 30,
    factor: int = 8,
    min_history: int = 10,
) -> DataFrame:
    """Find the days on which a market's volume far exceeded its trailing median."""
    (candles,) = read_tables(spark, data_dir, CANDLES)
    return indicators.volume_spikes(candles, timedelta(days), factor, min_history)


def return_correlation(
    spark: SparkSession, data_dir: str, min_days: int = 30
) -> DataFrame:
    """Compute the pairwise correlation of daily returns between markets on each exchange."""
    return returns.return_correlation(
        *read_tables(spark, data_dir, CANDLES, MARKETS), min_days
    )

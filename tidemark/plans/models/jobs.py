"""Jobs that fit models."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.neighbours import SEARCH_WIDTH
from tidemark.plans.candles.returns import non_constant_return_series, return_series
from tidemark.plans.models import comovement, garch, inflation, regimes, segments
from tidemark.plans.models.mid_direction import backtest_mid_direction
from tidemark.plans.models.volume_forecast import backtest_volume_forecast
from tidemark.plans.valuation.volume import read_valued_candles
from tidemark.schemas import ASSET_METRICS, BOOKS, CANDLES, MARKET_CONFIG
from tidemark.sources.store import Store, read_tables

# Default train/test split timestamps for the backtests.
FORECAST_SPLIT = datetime(2024, 2, 1, tzinfo=UTC)
DIRECTION_SPLIT = datetime(2024, 2, 27, tzinfo=UTC)


def forecast_volume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split: datetime = FORECAST_SPLIT,
) -> DataFrame:
    """Forecast each market's daily volume from ``split`` onwards and record the error metrics."""
    candles, config = read_tables(spark, data_dir, CANDLES, MARKET_CONFIG)
    backtest = backtest_volume_forecast(candles, config, split)
    backtest.report(Store.at(spark, out_dir))
    return backtest.predictions


def predict_mid_direction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split: datetime = DIRECTION_SPLIT,
) -> DataFrame:
    """Predict each book's next mid rate move from ``split`` onwards and record the metrics."""
    backtest = backtest_mid_direction(*read_tables(spark, data_dir, BOOKS), split)
    backtest.report(Store.at(spark, out_dir))
    return backtest.predictions


def cluster_markets(
    spark: SparkSession, data_dir: str, clusters: int = 4, min_candles: int = 10
) -> DataFrame:
    """Cluster markets by trading volume, volume variability and price range."""
    candles, config = read_tables(spark, data_dir, CANDLES, MARKET_CONFIG)
    profiles = segments.trading_profiles(candles, config, min_candles)
    return segments.cluster_markets(profiles, clusters)


def similar_markets(
    spark: SparkSession,
    data_dir: str,
    count: int = 5,
    min_returns: int = 30,
    width: float = SEARCH_WIDTH,
) -> DataFrame:
    """Find each market's nearest neighbours by return similarity, across all exchanges.

    The search is approximate; a larger ``width`` improves recall at proportionally higher cost.
    """
    series = non_constant_return_series(
        *read_tables(spark, data_dir, CANDLES), min_returns
    )
    return comovement.similar_markets(series, count, width)


def return_factors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    count: int = 3,
    min_returns: int = 30,
) -> DataFrame:
    """Write the common factors of daily returns and return each market's factor exposures."""
    series = return_series(*read_tables(spark, data_dir, CANDLES), min_returns)
    scores, factors = comovement.return_factors(series, count)
    Store.at(spark, out_dir)[comovement.RETURN_PATTERNS].replace(factors)
    return scores


def volatility_models(
    spark: SparkSession, data_dir: str, min_returns: int = 60
) -> DataFrame:
    """Fit a GARCH(1,1) model to every market and forecast its next day's volatility."""
    return garch.fit_garch(
        non_constant_return_series(*read_tables(spark, data_dir, CANDLES), min_returns)
    )


def regime_changes(spark: SparkSession, data_dir: str, min_days: int = 14) -> DataFrame:
    """Detect each market's volume and volatility regimes and the change points between them."""
    return regimes.market_regimes(*read_tables(spark, data_dir, CANDLES), min_days)


def inflated_volume_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score markets for signs of inflated reported volume."""
    store = Store(spark, data_dir)
    valued_candles = read_valued_candles(store, store.read(ASSET_METRICS))
    return inflation.inflated_volume_scores(valued_candles, store.read(BOOKS))

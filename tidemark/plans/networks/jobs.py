"""Jobs that analyse the graph of assets and trading pairs."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.networks import arbitrage, assets
from tidemark.plans.valuation.volume import read_scaled_candles
from tidemark.schemas import ASSET_METRICS, BOOKS, CANDLES, MARKETS
from tidemark.sources.store import Store, read_tables


def cross_exchange_arbitrage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best cross-exchange arbitrage opportunity for each pair and hour."""
    return arbitrage.cross_exchange_arbitrage(
        *read_tables(spark, data_dir, BOOKS, MARKETS)
    )


def triangular_arbitrage(
    spark: SparkSession, data_dir: str, min_gain: float = 1.001
) -> DataFrame:
    """Find profitable three-asset trading cycles per exchange and hour."""
    return arbitrage.triangular_arbitrage(
        *read_tables(spark, data_dir, BOOKS, MARKETS), min_gain
    )


def best_conversion_routes(
    spark: SparkSession, data_dir: str, goal: str = "orun", max_trades: int = 4
) -> DataFrame:
    """Find the best route for converting each asset into a target asset on one exchange."""
    books, markets = read_tables(spark, data_dir, BOOKS, MARKETS)
    return arbitrage.conversion_routes(books, markets, goal, max_trades)


def arbitrage_cycles(
    spark: SparkSession, data_dir: str, fee: float = 0.001
) -> DataFrame:
    """Check whether each exchange's latest books allow a profitable cycle of any length."""
    return arbitrage.arbitrage_cycles(
        *read_tables(spark, data_dir, BOOKS, MARKETS), fee
    )


def propagate_usd_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive USD prices from traded pairs for assets that the vendor doesn't cover."""
    store = Store(spark, data_dir)
    return assets.propagate_usd_prices(
        read_scaled_candles(store), store.read(ASSET_METRICS)
    )


def asset_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of mutually convertible assets, per exchange and month."""
    return assets.asset_components(*read_tables(spark, data_dir, CANDLES, MARKETS))


def asset_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the centrality of each exchange's assets using weighted PageRank."""
    return assets.asset_centrality(*read_tables(spark, data_dir, CANDLES, MARKETS))

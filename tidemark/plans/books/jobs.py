"""Job entry points for order book analytics."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.books import depth, history, quotes, sizes
from tidemark.plans.responses.flatten import explode_orders
from tidemark.schemas import ASSET_METRICS, BOOKS, CANDLES, MARKET_CONFIG, MARKETS
from tidemark.sources.bodies import ORDERBOOK
from tidemark.sources.responses import read_responses
from tidemark.sources.store import Store, read_tables


def top_of_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the best bid and ask, their sizes and the spread of every snapshot."""
    return quotes.top_of_book(*read_tables(spark, data_dir, BOOKS))


def mid_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly OHLC bars of the mid rate."""
    return quotes.mid_price_bars(*read_tables(spark, data_dir, BOOKS))


def time_weighted_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's daily time-weighted spread and quoted duration."""
    return quotes.time_weighted_spread(*read_tables(spark, data_dir, BOOKS))


def candle_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the quotes captured during each candle's interval."""
    return quotes.candle_quotes(*read_tables(spark, data_dir, CANDLES, BOOKS))


def depth_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative depth of each market's latest book."""
    return depth.depth_curve(*read_tables(spark, data_dir, BOOKS))


def consolidated_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one end-of-day order book per pair, merged across all exchanges."""
    return depth.consolidated_book(*read_tables(spark, data_dir, BOOKS, MARKETS))


def book_depth_usd(spark: SparkSession, data_dir: str, percent: int = 2) -> DataFrame:
    """Compute USD liquidity near the mid rate of every snapshot."""
    tables = read_tables(spark, data_dir, BOOKS, MARKETS, MARKET_CONFIG, ASSET_METRICS)
    return depth.depth_in_usd(*tables, percent)


def slippage(spark: SparkSession, data_dir: str, lots: int = 25) -> DataFrame:
    """Compute the slippage of a multi-lot market order against both sides of every snapshot."""
    return depth.slippage(*read_tables(spark, data_dir, BOOKS, MARKET_CONFIG), lots)


def level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of added, resized and removed price levels."""
    return history.level_changes(*read_tables(spark, data_dir, BOOKS))


def level_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each price level stays in the book."""
    return history.level_lifetimes(*read_tables(spark, data_dir, BOOKS))


def compact_books(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store each run of unchanged snapshots once, and return a summary of the runs."""
    output_store = Store.at(spark, out_dir)
    history.compact_books(*read_tables(spark, data_dir, BOOKS), output_store)
    return history.summarise_compacted_runs(output_store)


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate level size quantiles per base asset and side."""
    return sizes.size_quantiles(*read_tables(spark, data_dir, BOOKS, MARKETS))


def approx_distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each exchange's distinct price level count per day and trailing week."""
    return sizes.distinct_levels(*read_tables(spark, data_dir, BOOKS, MARKETS))


def frequent_order_sizes(
    spark: SparkSession, data_dir: str, percent: int = 5
) -> DataFrame:
    """Find each pair's most frequent order sizes, a sign of automated quoting."""
    orders = explode_orders(read_responses(spark, data_dir, ORDERBOOK))
    return sizes.frequent_order_sizes(orders, percent)

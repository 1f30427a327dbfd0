"""Read-only jobs over the stored tables."""

from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.access import adhoc, metrics, views
from tidemark.schemas import BOOKS, CANDLES, EXCHANGES, MARKET_CONFIG, MARKETS
from tidemark.sources.store import Store, read_tables

# Default job parameters.
MAIN_ASSETS = ("velk", "orun", "tazu", "pegu")
FIRST_METRIC_DAY = date(2023, 9, 2)
LAST_METRIC_DAY = date(2024, 2, 29)
ACTIVITY_PARAMETERS = {"since": datetime(2024, 2, 25, tzinfo=UTC)}
RECENT_SELLS_PREDICATE = """side = 'sell'
    AND snapshot_ts >= TIMESTAMP '2024-02-27 00:00:00Z'
    AND snapshot_ts < TIMESTAMP '2024-02-29 00:00:00Z'"""


def candle_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored candles with exchange and market names and volumes in conventional units."""
    tables = read_tables(spark, data_dir, CANDLES, MARKETS, MARKET_CONFIG, EXCHANGES)
    return views.candle_view(*tables)


def book_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored order book levels with exchange, market and asset names."""
    return views.book_view(*read_tables(spark, data_dir, BOOKS, MARKETS, EXCHANGES))


def table_scan(
    spark: SparkSession,
    data_dir: str,
    table: str = "books",
    columns: Sequence[str] | None = None,
    predicate: str | None = None,
) -> DataFrame:
    """Read a stored table with an optional column list and an optional SQL predicate."""
    return adhoc.scan_table(Store(spark, data_dir), table, columns, predicate)


def recent_sell_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan two days of sell levels, using a predicate and a projection that omits ``side``."""
    columns = ["market_id", "snapshot_ts", "rate", "qty"]
    return table_scan(spark, data_dir, "books", columns, RECENT_SELLS_PREDICATE)


def sql_query(
    spark: SparkSession,
    data_dir: str,
    statement: str = adhoc.EXCHANGE_ACTIVITY_SQL,
    parameters: Mapping[str, Any] = ACTIVITY_PARAMETERS,
) -> DataFrame:
    """Run SQL over the five stored tables; by default an activity summary per exchange."""
    return adhoc.run_sql(Store(spark, data_dir), statement, parameters)


def metric_scan(
    spark: SparkSession,
    data_dir: str,
    metric: str = "price_usd",
    assets: Sequence[str] = MAIN_ASSETS,
    start: date | str = FIRST_METRIC_DAY,
    end: date | str = LAST_METRIC_DAY,
    from_series: bool = False,
) -> DataFrame:
    """Return a vendor metric for the given assets and date range, in long format."""
    long_df = metrics.read_metric(Store(spark, data_dir), metric, from_series)
    return metrics.filter_metric(long_df, assets, start, end)


def metric_table(
    spark: SparkSession,
    data_dir: str,
    metric: str = "price_usd",
    assets: Sequence[str] = MAIN_ASSETS,
    start: date | str = FIRST_METRIC_DAY,
    end: date | str = LAST_METRIC_DAY,
    from_series: bool = False,
) -> DataFrame:
    """Return a vendor metric for the given assets and date range, with one column per asset."""
    long_df = metric_scan(spark, data_dir, metric, assets, start, end, from_series)
    return metrics.pivot_metric(long_df, assets)

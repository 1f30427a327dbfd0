"""Jobs that replay a stored table through a streaming query and return the resulting table.

The query stops after each batch and restarts from its checkpoint. To process a live directory
instead, call the ``start_`` function that the job uses.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tidemark.schemas import (
    ASSET_METRICS,
    BOOKS,
    CANDLES,
    MARKET_CONFIG,
    MARKETS,
    PAYLOADS,
    STAGED_CANDLES,
    Table,
)
from tidemark.sources.landing import land_payloads, stream_lines
from tidemark.sources.store import Store, read_tables
from tidemark.streaming import candles, ingest, quotes, requests
from tidemark.streaming.runner import replay, stream_table

QueryStarter = Callable[[DataFrame], StreamingQuery]


def incremental_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the five tables from a stream of landed responses and summarize them by pair."""
    store = Store.at(spark, out_dir)
    replay(
        Store(spark, data_dir).read(PAYLOADS),
        col("payload_id"),
        f"{store.folder.path}/replayed/lines",
        lambda folder: ingest.start_ingest(stream_lines(spark, folder), store),
        land=land_payloads,
    )
    return ingest.summarize_store_by_pair(store)


def stream_candle_upserts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert a stream of restated candles into the stored candles, keeping the latest version."""
    data = Store(spark, data_dir)
    store = data.branch(out_dir)
    _replay_staged_candles(
        data, store, lambda staged: candles.start_candle_upserts(staged, store)
    )
    return store.read(CANDLES)


def stream_daily_usd_volume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a daily USD volume report in which restated candles replace their earlier values."""
    data = Store(spark, data_dir)
    store = Store.at(spark, out_dir)
    lookups = read_tables(spark, data_dir, MARKETS, MARKET_CONFIG, ASSET_METRICS)
    _replay_staged_candles(
        data,
        store,
        lambda staged: candles.start_daily_usd_volume(staged, store, *lookups),
    )
    return store[candles.LIVE_DAILY_VOLUME].read()


def stream_latest_quotes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a table of the latest best bid and ask for each market."""
    data = Store(spark, data_dir)
    store = Store.at(spark, out_dir)
    _replay_books(data, store, lambda books: quotes.start_latest_quotes(books, store))
    return store[quotes.LATEST_QUOTES].read()


def stream_price_jumps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, percent: int = 5
) -> DataFrame:
    """Generate alerts for mid rates that move by more than ``percent`` between snapshots."""
    data = Store(spark, data_dir)
    store = Store.at(spark, out_dir)
    alerts = quotes.PriceJumpAlerts(store, percent)
    _replay_books(data, store, alerts.start)
    alerts.finish()
    return store[quotes.PRICE_JUMPS].read()


def stream_failure_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the request failure rate per exchange and kind over sliding one-hour windows."""
    data = Store(spark, data_dir)
    store = Store.at(spark, out_dir)
    _replay_requests(
        data, store, lambda payloads: requests.start_failure_rates(payloads, store)
    )
    return store[requests.FAILURE_RATES].read()


def stream_collection_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group each exchange's requests into sessions separated by gaps of inactivity."""
    data = Store(spark, data_dir)
    store = Store.at(spark, out_dir)
    _replay_requests(
        data, store, lambda payloads: requests.start_sessions(payloads, store)
    )
    return store[requests.SESSIONS].read()


def stream_book_candle_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pair each candle response with the order book fetched just before it."""
    data = Store(spark, data_dir)
    store = Store.at(spark, out_dir)
    _replay_requests(
        data, store, lambda df: requests.start_book_candle_pairs(df, df, store)
    )
    return store[requests.BOOK_CANDLE_PAIRS].read()


def _replay_staged_candles(data: Store, store: Store, start: QueryStarter) -> None:
    _replay_table(
        data.read(STAGED_CANDLES), STAGED_CANDLES, col("row_id"), store, start
    )


def _replay_books(data: Store, store: Store, start: QueryStarter) -> None:
    _replay_table(data.read(BOOKS), BOOKS, unix_micros("snapshot_ts"), store, start)


def _replay_requests(data: Store, store: Store, start: QueryStarter) -> None:
    _replay_table(
        data.read(PAYLOADS).drop("body"), PAYLOADS, col("payload_id"), store, start
    )


def _replay_table(
    df: DataFrame, table: Table, order: Column, store: Store, start: QueryStarter
) -> None:
    landing_dir = f"{store.folder.path}/replayed/{table.name}"
    replay(
        df,
        order,
        landing_dir,
        lambda folder: start(stream_table(store.spark, folder, table)),
    )

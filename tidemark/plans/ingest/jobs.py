"""Jobs that write to the store."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidemark.plans.access.metrics import METRIC_SERIES
from tidemark.plans.ingest import (
    archive,
    collector,
    dimensions,
    facts,
    metric_feed,
    routing,
    staging,
)
from tidemark.plans.valuation.volume import build_daily_usd_volume_report
from tidemark.schemas import (
    ASSET_METRICS,
    CANDLES,
    COLLECTOR_RUNS,
    EXCHANGES,
    MARKETS,
    METRIC_FEED,
    PAYLOADS,
    STAGED_CANDLES,
    STAGED_LEVELS,
)
from tidemark.scratch import materialize
from tidemark.session import run_concurrently
from tidemark.sources.bodies import CANDLE_LISTS, CONFIG, ORDERBOOK
from tidemark.sources.landing import land_payloads
from tidemark.sources.responses import filter_accepted, decode
from tidemark.sources.store import Store


def ingest_all(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land the payloads, run a full ingestion, and summarise the store by exchange."""
    store = Store(spark, data_dir).branch(out_dir)
    book_totals = collector.collect(
        store.read(COLLECTOR_RUNS),
        land_payloads(store.read(PAYLOADS)),
        store,
        total_books=True,
    )
    return collector.summarise_store_by_exchange(store, book_totals)


def collect_and_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild markets and candles from the payloads alone, and report the daily USD volume."""
    source = Store(spark, data_dir)
    store = Store.at(spark, out_dir)
    collector.collect(
        None, land_payloads(source.read(PAYLOADS)), store, keep_books=False
    )
    return build_daily_usd_volume_report(store, source.read(ASSET_METRICS))


def register_exchanges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert newly configured exchanges, and return all stored ones with an ``is_new`` flag."""
    store = Store(spark, data_dir).branch(out_dir)
    new_exchanges = dimensions.register_exchanges(store, store.read(COLLECTOR_RUNS))
    flags = new_exchanges.selectExpr("exchange_id", "true AS is_new")
    return (
        store.read(EXCHANGES)
        .join(flags, "exchange_id", "left")
        .fillna({"is_new": False})
    )


def refresh_markets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the configuration responses, and return the listed markets with their rules."""
    store = Store(spark, data_dir).branch(out_dir)
    responses = materialize(decode(_read_payloads_by_kind(store, CONFIG), [CONFIG]))
    routed = routing.route(responses, store.read(EXCHANGES), store.read(MARKETS))
    configs = filter_accepted(responses, CONFIG)
    run_concurrently(
        spark,
        lambda: dimensions.refresh_markets(store, configs),
        lambda: routing.quarantine_rejects(store, routed),
    )
    return dimensions.get_stored_listings(store, configs)


def ingest_books(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the order book responses as price levels, and return the new levels."""
    store = Store(spark, data_dir).branch(out_dir)
    return _apply_facts(store, ORDERBOOK, facts.append_books)


def ingest_candles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the daily candle responses, and return all stored candles."""
    store = Store(spark, data_dir).branch(out_dir)
    _apply_facts(store, CANDLE_LISTS, facts.merge_candles)
    return store.read(CANDLES)


def route_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine and return responses that are invalid or have no registered exchange or market."""
    store = Store(spark, data_dir).branch(out_dir)
    responses = decode(store.read(PAYLOADS))
    routed = routing.route(responses, store.read(EXCHANGES), store.read(MARKETS))
    routing_results = materialize(
        routing.clear_accepted_bodies(routed).select(*routing.REJECTS.columns)
    )
    routing.quarantine_rejects(store, routing_results)
    return (
        routing_results.filter("stage IS NOT NULL")
        .drop("period", "status", "body")
        .distinct()
    )


def insert_if_absent(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill staged candles without updating existing ones, and return the inserted rows."""
    store = Store(spark, data_dir).branch(out_dir)
    return staging.insert_staged(store[CANDLES], store.read(STAGED_CANDLES))


def upsert_replace(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert staged batches of candles in write order, and return all stored candles."""
    store = Store(spark, data_dir).branch(out_dir)
    staging.upsert_staged(store[CANDLES], store.read(STAGED_CANDLES))
    return store.read(CANDLES)


def enforce_not_null(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate staged batches of candles against the NOT NULL constraints."""
    store = Store(spark, data_dir).branch(out_dir)
    return staging.validate_batches(store[CANDLES], store.read(STAGED_CANDLES))


def snapshot_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append staged price levels to the books, and return the appended rows."""
    store = Store(spark, data_dir).branch(out_dir)
    return staging.append_staged_levels(store, store.read(STAGED_LEVELS))


def load_metric_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the vendor feed into the daily metrics, and return the full table."""
    store = Store(spark, data_dir).branch(out_dir)
    metric_feed.load_feed(store, store.read(METRIC_FEED))
    return store.read(ASSET_METRICS)


def vendor_metric_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert every vendor metric, regardless of name, and return the full metric series table."""
    store = Store(spark, data_dir).branch(out_dir)
    metric_feed.load_series(store, store.read(METRIC_FEED))
    return store[METRIC_SERIES].read()


def archive_old_books(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, keep_days: int = 3
) -> DataFrame:
    """Archive old snapshots except each market's last per day, and summarise both tables by day."""
    store = Store(spark, data_dir).branch(out_dir)
    archive.archive_old_books(store, keep_days)
    return archive.summarise_storage_by_day(store)


def _read_payloads_by_kind(store: Store, kind: str) -> DataFrame:
    return store.read(PAYLOADS).filter(col("kind") == kind)


def _apply_facts(
    store: Store, kind: str, write_fn: Callable[[Store, DataFrame], Any]
) -> Any:
    routed = collector.route_payloads(
        store, _read_payloads_by_kind(store, kind), [kind]
    )
    result, _ = run_concurrently(
        store.spark,
        lambda: write_fn(store, routed),
        lambda: routing.quarantine_rejects(store, routed),
    )
    return result

"""Streaming ingestion of landed response files into the five stored tables."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.amounts import exact_sum
from tidemark.operators.merge import insert_if_absent, remove_rows, upsert
from tidemark.operators.picking import last_per_key
from tidemark.plans.ingest import collector, facts, routing
from tidemark.plans.ingest.routing import STORED_PAIR_KEY
from tidemark.schemas import (
    CANDLE_VERSION_COLUMNS,
    CANDLES,
    EXCHANGES,
    MARKET_CONFIG,
    MARKETS,
    PAYLOADS,
    SNAPSHOT_KEY,
    STORED_TABLES,
    Table,
)
from tidemark.scratch import materialize
from tidemark.session import run_concurrently
from tidemark.sources.bodies import CANDLE_LISTS, ORDERBOOK
from tidemark.sources.store import Store
from tidemark.streaming.runner import start_append_query

# Deduplication state: the payload and market id accepted for each pair and fetch time. The books
# table can't provide this: an empty book has no rows, and a renamed pair gets a new market id.
BOOK_CLAIMS = Table(
    "book_claims",
    {
        "exchange_id": "bigint",
        "base": "string",
        "quote": "string",
        "fetched_at": "timestamp",
        "payload_id": "bigint",
        "market_id": "bigint",
    },
    key=(*STORED_PAIR_KEY, "fetched_at"),
    partition=("fetched_at", "day"),
)

# Valid responses for pairs that aren't listed yet. Unlike rejects, these are read by every batch.
PENDING_PAYLOADS = replace(routing.REJECTS, name="waiting_payloads")


def start_ingest(
    lines: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Ingest a stream of landed lines into ``store``.

    Config responses register their own exchange. A book or candle response for an unlisted pair
    is held in ``PENDING_PAYLOADS`` and ingested once a config lists that pair.
    """
    store.create(*STORED_TABLES)
    return start_append_query(
        lines, store, "ingest", partial(apply_lines, store), interval
    )


def apply_lines(store: Store, lines: DataFrame) -> None:
    """Ingest one batch of landed lines, loading dimensions before facts."""
    payloads = collector.parse_landed_lines(store, lines)
    configs, valid_listings = collector.register_listings(
        store, payloads, register_senders=True
    )

    dimensions = store.read(EXCHANGES), store.read(MARKETS)
    pending_df = routing.with_market_ids(read_pending_responses(store), *dimensions)
    resolved_df = pending_df.filter("market_id IS NOT NULL").select(*PAYLOADS.columns)
    if store.has(PENDING_PAYLOADS):
        resolved_df = materialize(resolved_df)
    responses = resolved_df.union(
        payloads.filter("NOT is_config").select(*PAYLOADS.columns)
    )
    routed_df = collector.route_after_configs(store, responses, configs, valid_listings)
    run_concurrently(
        store.spark,
        lambda: _append_claimed_books(
            store, collector.get_resolved_responses(routed_df, ORDERBOOK)
        ),
        lambda: facts.merge_candles(
            store, collector.get_resolved_responses(routed_df, CANDLE_LISTS)
        ),
        lambda: routing.quarantine_rejects(
            store, routed_df.filter(~routing.is_unresolved())
        ),
        lambda: upsert(
            store[PENDING_PAYLOADS], routed_df.filter(routing.is_unresolved())
        ),
    )
    # Delete last, so that retrying a failed batch reprocesses the same pending responses.
    remove_rows(store[PENDING_PAYLOADS], resolved_df)


def read_pending_responses(store: Store) -> DataFrame:
    """Read the valid responses whose pair has not yet been listed by a config."""
    return store[PENDING_PAYLOADS].read()


def summarize_store_by_pair(store: Store) -> DataFrame:
    """Summarize the stored data for each listed pair, across all of its market names."""
    markets = store.read(MARKETS)
    config_version = struct("last_updated", *MARKET_CONFIG.lineage)
    listed_pairs = (
        markets.join(store[MARKET_CONFIG].read(lineage=True), "market_id")
        .groupBy(*STORED_PAIR_KEY)
        .agg(
            count("*").alias("market_names"),
            max_by("lot_size", config_version).alias("lot_size"),
        )
    )
    book_stats = (
        facts.read_exact_levels(store)
        .groupBy(*SNAPSHOT_KEY)
        .count()
        .join(markets, "market_id")
        .groupBy(*STORED_PAIR_KEY)
        .agg(count("*").alias("snapshots"), F.sum("count").alias("levels"))
    )
    versions = store[CANDLES].read(lineage=True).join(markets, "market_id")
    candle_stats = (
        last_per_key(versions, [*STORED_PAIR_KEY, "time_open"], CANDLE_VERSION_COLUMNS)
        .groupBy(*STORED_PAIR_KEY)
        .agg(
            count("*").alias("candle_count"),
            exact_sum("base_volume").alias("base_volume"),
        )
    )
    metric_columns = ("snapshots", "levels", "candle_count", "base_volume")
    return (
        listed_pairs.join(book_stats, STORED_PAIR_KEY, "left")
        .join(candle_stats, STORED_PAIR_KEY, "left")
        .join(store.read(EXCHANGES), "exchange_id")
        .selectExpr(
            "name AS exchange",
            "base",
            "quote",
            "market_names",
            "lot_size",
            *(f"coalesce({name}, 0) AS {name}" for name in metric_columns),
        )
    )


def _append_claimed_books(store: Store, responses: DataFrame) -> None:
    # Summarize before joining the claims, so that only the write has to execute that join.
    if batch_summary := facts.summarise_book_batch(responses):
        claimed_books = _claim_books(
            store, facts.get_resolved_books(responses), batch_summary.days
        )
        facts.append_books(store, claimed_books, batch_summary)


def _claim_books(store: Store, books: DataFrame, days: list[date]) -> DataFrame:
    """Claim and return the first book per pair and fetch time, with its original market id."""
    claims_table = store[BOOK_CLAIMS]
    insert_if_absent(
        claims_table, books.select(*BOOK_CLAIMS.columns), order=["payload_id"]
    )
    claims_df = claims_table.read(claims_table.periods_of_days(days)).select(
        "payload_id", "market_id"
    )
    return books.drop("market_id").join(claims_df, "payload_id")

"""Batch ingestion of a landing directory into the five stored tables.

Every write is atomic and idempotent, and dimensions are written before the facts that reference
them. A run that was interrupted at any point can therefore simply be rerun.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, when

from tidemark.functions.amounts import exact_sum
from tidemark.plans.ingest import dimensions, facts, routing
from tidemark.schemas import CANDLES, EXCHANGES, MARKET_CONFIG, MARKETS, STORED_TABLES
from tidemark.scratch import materialize
from tidemark.session import ROUTING_DEFAULTS, apply_defaults, run_concurrently
from tidemark.sources.bodies import CANDLE_LISTS, CONFIG, ORDERBOOK
from tidemark.sources.landing import (
    parse_lines,
    read_lines,
    filter_readable,
    quarantine_unreadable_lines,
)
from tidemark.sources.responses import RESPONSE_KINDS, filter_accepted, decode
from tidemark.sources.store import Store

# Decoding is the most expensive step. A few large files would leave most cores idle on stragglers.
_PAYLOADS_PER_FILE = 5_000


def collect(
    collector_runs: DataFrame | None,
    landing: str,
    store: Store,
    keep_books: bool = True,
    total_books: bool = False,
) -> DataFrame | None:
    """Ingest the responses in the ``landing`` directory into ``store``.

    Args:
        collector_runs: Collector runs that list the exchanges to register. If None, every
            exchange that sent a valid configuration is registered.
        keep_books: Whether to store the order books. Invalid ones are quarantined either way.
        total_books: Whether a run that stores books also returns per-market totals of existing and
            new levels. This saves :func:`summarise_store_by_exchange` a second scan of the levels.
    """
    store.create(*STORED_TABLES)
    initial_tasks = [
        lambda: parse_landed_lines(store, read_lines(store.spark, landing))
    ]
    if collector_runs is not None:
        initial_tasks.append(
            lambda: dimensions.register_exchanges(store, collector_runs)
        )
    payloads, *_ = run_concurrently(store.spark, *initial_tasks)
    configs, valid_configs = register_listings(
        store, payloads, register_senders=collector_runs is None
    )

    routed = route_after_configs(
        store, payloads.filter("NOT is_config"), configs, valid_configs
    )
    append_books = facts.append_and_total_books if total_books else facts.append_books
    books, *_ = run_concurrently(
        store.spark,
        lambda: (
            append_books(store, get_resolved_responses(routed, ORDERBOOK))
            if keep_books
            else None
        ),
        lambda: facts.merge_candles(
            store, get_resolved_responses(routed, CANDLE_LISTS)
        ),
        lambda: routing.quarantine_rejects(store, routed),
    )
    return books if total_books else None


def parse_landed_lines(store: Store, lines: DataFrame) -> DataFrame:
    """Parse landed lines once, quarantine the unreadable ones, and return the payloads.

    Configurations are staged in their own partition, so applying them first scans nothing else.
    """
    envelopes = parse_lines(lines).withColumn(
        "is_config", col("kind").eqNullSafe(CONFIG)
    )
    envelopes = materialize(envelopes, store.spark, ["is_config"], _PAYLOADS_PER_FILE)
    quarantine_unreadable_lines(store, envelopes)
    return filter_readable(envelopes)


def register_listings(
    store: Store, payloads: DataFrame, register_senders: bool
) -> tuple[DataFrame, DataFrame | None]:
    """Register the markets, and optionally the exchanges, of the valid configuration payloads.

    Returns all decoded configurations, so that none has to be parsed again, and the valid
    subset, or None if it is empty.
    """
    configs = materialize(decode(payloads.filter("is_config"), [CONFIG]))
    valid_configs = filter_accepted(configs, CONFIG)
    if valid_configs.isEmpty():
        return configs, None
    if register_senders:
        dimensions.register_responding_exchanges(store, valid_configs)
    dimensions.register_markets(store, valid_configs)
    return configs, valid_configs


def route_after_configs(
    store: Store,
    fact_payloads: DataFrame,
    configs: DataFrame,
    valid_configs: DataFrame | None,
) -> DataFrame:
    """Route the decoded ``configs`` and all other payloads while upserting the trading rules."""
    responses = decode(fact_payloads, [ORDERBOOK, CANDLE_LISTS])
    responses = responses.unionByName(configs.drop(CONFIG), allowMissingColumns=True)
    tasks = [partial(_route_responses, store, responses.drop("is_config"))]
    if valid_configs is not None:
        tasks.append(partial(dimensions.update_rules, store, valid_configs))
    return run_concurrently(store.spark, *tasks)[0]


def route_payloads(
    store: Store, payloads: DataFrame, kinds: Sequence[str] = RESPONSE_KINDS
) -> DataFrame:
    """Decode and route each payload once for all writers, which tolerate duplicates.

    Only rejected payloads keep their raw body.
    """
    return _route_responses(store, decode(payloads, kinds))


def get_resolved_responses(routed: DataFrame, kind: str) -> DataFrame:
    """Return the resolved responses of one kind, pruning all other partitions."""
    return routed.filter(col("placed_kind") == kind)


def summarise_store_by_exchange(
    store: Store, books: DataFrame | None = None
) -> DataFrame:
    """Return the stored row counts, total quantity and total volume for each exchange.

    Args:
        books: The totals just returned by :func:`collect`; recomputed from the store by default.
    """
    configured_markets = store.read(MARKET_CONFIG).selectExpr(
        "market_id", "1 AS config_rows"
    )
    if books is None:
        books = facts.level_totals(facts.read_exact_levels(store), "market_id")
    candles = store.read(CANDLES).groupBy("market_id")
    candles = candles.agg(
        count("*").alias("candle_rows"), exact_sum("base_volume").alias("vol")
    )
    markets = (
        store.read(MARKETS)
        .selectExpr("market_id", "exchange_id", "1 AS market_rows")
        .join(configured_markets, "market_id", "left")
        .join(books, "market_id", "left")
        .join(candles, "market_id", "left")
    )
    count_columns = ("market_rows", "config_rows", "book_rows", "candle_rows")
    return (
        markets.join(store.read(EXCHANGES), "exchange_id", "right")
        .groupBy(col("name").alias("exchange"))
        .agg(
            *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns),
            exact_sum("qty").alias("total_qty"),
            exact_sum("vol").alias("total_base_volume"),
        )
    )


def _route_responses(store: Store, responses: DataFrame) -> DataFrame:
    routed = routing.route(responses, store.read(EXCHANGES), store.read(MARKETS))
    if ORDERBOOK in responses.columns:
        routed = facts.reject_oversized_books(routed)
    routed = routing.clear_accepted_bodies(routed).drop(CONFIG)
    # Each writer reads only its own partitions. A rejected response's kind can be arbitrary text,
    # so it is not used as a partition value.
    routed = routed.withColumn("placed_kind", when(facts.is_resolved(), col("kind")))
    apply_defaults(routed.sparkSession, ROUTING_DEFAULTS)
    return materialize(routed, store.spark, ["stage", "placed_kind"])

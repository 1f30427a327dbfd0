"""Resolve the exchange and market ids of each response, and quarantine rejected responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, when

from tidemark.operators.hot_keys import join_aggregate
from tidemark.operators.merge import remove_rows, upsert
from tidemark.schemas import PAYLOADS, Table
from tidemark.sources.bodies import CONFIG
from tidemark.sources.store import Store

REJECTS = Table(
    "rejected_payloads",
    {**PAYLOADS.columns, "stage": "string", "reason": "string"},
    key=("payload_id",),
    partition=("fetched_at", "day"),
)

STORED_PAIR_KEY = ["exchange_id", "base", "quote"]

# Rejection stages for valid responses whose exchange or market isn't registered yet.
UNKNOWN_EXCHANGE = "exchange"
UNKNOWN_MARKET = "market"


def is_unresolved() -> Column:
    """Return whether a routed response is valid but its exchange or market isn't registered."""
    return col("stage").isin(UNKNOWN_EXCHANGE, UNKNOWN_MARKET).eqNullSafe(True)


def with_exchange_ids(df: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Add the ``exchange_id`` of each row's ``exchange``; null if that name isn't registered."""
    return df.join(exchanges.withColumnRenamed("name", "exchange"), "exchange", "left")


def get_active_markets(markets: DataFrame) -> DataFrame:
    """Return the active ``market_id`` for each ``exchange_id``, ``base`` and ``quote``.

    A request identifies a pair, not a market. If the pair was listed under several names, the
    most recently registered market is the active one.
    """
    return markets.groupBy(*STORED_PAIR_KEY).agg(F.max("market_id").alias("market_id"))


def with_market_ids(
    df: DataFrame, exchanges: DataFrame, markets: DataFrame
) -> DataFrame:
    """Add the ``exchange_id`` and ``market_id`` of a row's exchange and pair; null if unknown."""
    enriched = with_exchange_ids(df, exchanges)
    return join_aggregate(
        enriched, get_active_markets(markets), STORED_PAIR_KEY, "left"
    )


def route(responses: DataFrame, exchanges: DataFrame, markets: DataFrame) -> DataFrame:
    """Add exchange and market ids to decoded responses, and reject valid ones with no match."""
    routed = with_market_ids(responses, exchanges, markets)
    routed = reject_responses(
        routed, isnull("exchange_id"), UNKNOWN_EXCHANGE, "exchange is not registered"
    )
    is_unknown_market = isnull("market_id") & (col("kind") != CONFIG)
    return reject_responses(
        routed,
        is_unknown_market,
        UNKNOWN_MARKET,
        "the exchange has no market for this pair",
    )


def reject_responses(
    responses: DataFrame, condition: Column, stage: str, reason: str
) -> DataFrame:
    """Mark the responses that match ``condition`` as rejected, preserving any earlier rejection."""
    return responses.withColumns(
        {
            "stage": coalesce("stage", when(condition, stage)),
            "reason": coalesce("reason", when(condition, reason)),
        }
    )


def clear_accepted_bodies(responses: DataFrame) -> DataFrame:
    """Set the raw body of each accepted response to null."""
    return responses.withColumn("body", expr("if(stage IS NULL, NULL, body)"))


def quarantine_rejects(store: Store, responses: DataFrame) -> None:
    """Quarantine the rejected responses, including their bodies, for inspection or replay.

    Each is stored once, with its latest stage and reason. Previously unresolved responses that
    are now accepted are removed.
    """
    rejects = store[REJECTS]
    if store.has(REJECTS):
        previously_unresolved = rejects.read(rejects.periods_of(responses)).filter(
            is_unresolved()
        )
        if not previously_unresolved.isEmpty():
            resolved = previously_unresolved.join(
                responses.filter("stage IS NULL"), "payload_id", "left_semi"
            )
            remove_rows(rejects, resolved)
    upsert(rejects, responses.filter("stage IS NOT NULL").select(*REJECTS.columns))

"""Rebuild change history from raw responses, since the store overwrites earlier versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, inline, struct

from tidemark.functions.amounts import atoms_to_units
from tidemark.operators.picking import last_per_key
from tidemark.operators.series import (
    split_into_even_chunks,
    with_lag_lead,
    with_running_aggregates,
)
from tidemark.plans.responses.flatten import (
    ARRIVAL_ORDER,
    PAIR_KEY,
    explode_candles,
    explode_markets,
    resolved_markets,
)
from tidemark.schemas import CANDLE_VALUE_COLUMNS, TRADING_RULES, Table
from tidemark.scratch import materialize
from tidemark.sources.bodies import DAILY

_MARKET_COLUMNS = ("exchange", "name", "base", "quote")

CONFIG_HISTORY = Table(
    "market_config_history",
    {
        **dict.fromkeys(_MARKET_COLUMNS, "string"),
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        **dict.fromkeys(TRADING_RULES, "bigint"),
    },
    key=(*_MARKET_COLUMNS, "valid_from"),
)


def build_config_history(configs: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each market's trading rules, with one version per change."""
    entries = last_per_key(
        explode_markets(configs),
        [*_MARKET_COLUMNS, "fetched_at"],
        ["payload_id", "pos"],
    )
    snapshots = entries.select(
        *_MARKET_COLUMNS,
        col("fetched_at").alias("valid_from"),
        struct(*TRADING_RULES).alias("rules"),
    )
    snapshots, series = split_into_even_chunks(
        snapshots, _MARKET_COLUMNS, ["valid_from"]
    )
    changes = with_lag_lead(snapshots, series, previous={"old_rules": "rules"}).filter(
        "NOT rules <=> old_rules"
    )
    changes, series = split_into_even_chunks(changes, _MARKET_COLUMNS, ["valid_from"])
    versions = with_lag_lead(changes, series, following={"valid_to": "valid_from"})
    return versions.select(*_MARKET_COLUMNS, "valid_from", "valid_to", "rules.*")


def get_market_listings(configs: DataFrame) -> DataFrame:
    """Return the listed ``markets`` per exchange and ``fetched_at``, keeping the last payload."""
    listings = configs.withColumn("markets", resolved_markets()).selectExpr(
        "exchange",
        "fetched_at",
        "payload_id",
        "transform(markets, m -> struct(m.name, m.base, m.quote)) AS markets",
    )
    return last_per_key(listings, ["exchange", "fetched_at"], ["payload_id"]).drop(
        "payload_id"
    )


def detect_listing_events(configs: DataFrame) -> DataFrame:
    """Detect market listings and delistings by diffing each exchange's consecutive configurations."""
    listings, series = split_into_even_chunks(
        get_market_listings(configs), ["exchange"], ["fetched_at"]
    )
    with_previous = with_lag_lead(listings, series, previous={"earlier": "markets"})
    return (
        with_previous.filter("markets != earlier")
        .selectExpr(
            "exchange",
            "fetched_at AS seen_at",
            """stack(2, 'listed', array_except(markets, earlier),
                        'delisted', array_except(earlier, markets)) AS (event, changed)""",
        )
        .select("exchange", inline("changed"), "seen_at", "event")
    )


def count_candle_restatements(responses: DataFrame) -> DataFrame:
    """Count each daily candle's versions, its changes, and the changes made after it closed."""
    candle_key = [*PAIR_KEY, "time_open"]
    entries = explode_candles(responses.filter(col("period") == DAILY))
    versions = last_per_key(entries, ["payload_id", "time_open"], ["pos"]).select(
        *candle_key,
        "fetched_at",
        "payload_id",
        struct("time_close", *CANDLE_VALUE_COLUMNS).alias("content"),
        expr("fetched_at >= time_close AS closed"),
    )
    with_adjacent = with_lag_lead(
        *split_into_even_chunks(versions, candle_key, ["fetched_at", "payload_id"]),
        previous={"old_content": "content", "was_closed": "closed"},
        following={"next_id": "payload_id"},
    )
    return (
        with_adjacent.withColumn("changed", expr("content != old_content"))
        .groupBy(*candle_key)
        .agg(
            count("*").alias("versions"),
            count_if("changed").alias("changes"),
            expr("count_if(changed AND was_closed) AS late_changes"),
            expr(
                "max(content.base_volume) FILTER (WHERE old_content IS NULL) AS first_volume"
            ),
            expr(
                "max(content.base_volume) FILTER (WHERE next_id IS NULL) AS last_volume"
            ),
            expr("max(fetched_at) FILTER (WHERE changed) AS last_changed_at"),
        )
    )


def point_in_time_volumes(responses: DataFrame, configs: DataFrame) -> DataFrame:
    """Convert each daily candle's latest volumes to units, using the factors as of its fetch time.

    The store scales all candles by the current factors, which misstates those fetched before a
    factor changed. Factors and volumes are null for a candle fetched before its pair was listed.
    """
    entries = explode_candles(responses.filter(col("period") == DAILY))
    candles = materialize(
        last_per_key(entries, [*PAIR_KEY, "time_open"], ARRIVAL_ORDER)
    )
    fetch_key = [*PAIR_KEY, "fetched_at"]
    listings = last_per_key(explode_markets(configs), fetch_key, ARRIVAL_ORDER).select(
        *fetch_key, struct("fetched_at", "base_factor", "quote_factor").alias("listed")
    )
    timeline = listings.unionByName(
        candles.select(*fetch_key), allowMissingColumns=True
    )
    timeline = timeline.groupBy(*fetch_key).agg(F.max("listed").alias("listed"))
    timeline, series = split_into_even_chunks(timeline, PAIR_KEY, ["fetched_at"])
    effective_factors = with_running_aggregates(
        timeline, series, maxima={"rules": "listed"}
    )
    return candles.join(effective_factors, fetch_key).select(
        *PAIR_KEY,
        "time_open",
        "fetched_at",
        "rules.base_factor",
        "rules.quote_factor",
        atoms_to_units("base_volume", "rules.base_factor").alias("base_vol"),
        atoms_to_units("quote_volume", "rules.quote_factor").alias("quote_vol"),
    )

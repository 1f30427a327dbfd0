"""Denormalized views of the fact tables with ids resolved to names. Row counts are preserved."""

from pyspark.sql import DataFrame

from tidemark.functions.amounts import atoms_to_units


def with_market(facts: DataFrame, markets: DataFrame) -> DataFrame:
    """Add ``exchange_id``, ``market``, ``base_asset`` and ``quote_asset``; null if unknown."""
    market_lookup = markets.selectExpr(
        "market_id",
        "exchange_id",
        "name AS market",
        "base AS base_asset",
        "quote AS quote_asset",
    )
    return facts.join(market_lookup, "market_id", "left")


def with_exchange(facts: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Add the ``exchange`` name of each row's ``exchange_id``; null if unknown."""
    return facts.join(
        exchanges.withColumnRenamed("name", "exchange"), "exchange_id", "left"
    )


def scaled_candles(
    candles: DataFrame, markets: DataFrame, config: DataFrame
) -> DataFrame:
    """Add market details, conversion factors, and ``base_vol`` and ``quote_vol`` in units.

    Conversion factors are not versioned, so the current ones apply to all of a market's candles.
    """
    factors = config.selectExpr(
        "market_id AS configured_id", "base_factor", "quote_factor"
    )
    enriched = with_market(candles, markets)
    join_condition = (
        enriched.market_id == factors.configured_id
    ) & enriched.market.isNotNull()
    return (
        enriched.join(factors, join_condition, "left")
        .drop("configured_id")
        .withColumns(
            {
                "base_vol": atoms_to_units("base_volume", "base_factor"),
                "quote_vol": atoms_to_units("quote_volume", "quote_factor"),
            }
        )
    )


def candle_view(
    candles: DataFrame, markets: DataFrame, config: DataFrame, exchanges: DataFrame
) -> DataFrame:
    """Return candles with exchange and market names and volumes in units. Rates are unscaled."""
    return with_exchange(scaled_candles(candles, markets, config), exchanges).select(
        "market_id",
        "exchange",
        "market",
        "time_open",
        "time_close",
        "base_vol",
        "quote_vol",
        "high",
        "low",
        "open",
        "close",
        "base_asset",
    )


def book_view(books: DataFrame, markets: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Return levels with exchange, market and asset names. Rates and quantities are unscaled."""
    return with_exchange(with_market(books, markets), exchanges).select(
        "market_id",
        "exchange",
        "market",
        "snapshot_ts",
        "side",
        "rate",
        "qty",
        "base_asset",
        "quote_asset",
    )

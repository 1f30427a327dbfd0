"""Flatten valid responses into rows. Each row keeps the other columns of its response."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, expr, inline, min_by, posexplode

from tidemark.functions.amounts import exact_sum
from tidemark.functions.labels import root_symbol, side_label
from tidemark.operators.picking import last_per_key
from tidemark.sources.bodies import (
    CANDLE_FIELDS,
    CANDLE_LISTS,
    CONFIG,
    ORDERBOOK,
    RULE_FIELDS,
    TIMESTAMP_FIELDS,
)

# Sort columns that define the arrival order of array entries; later entries supersede earlier ones.
ARRIVAL_ORDER = ("fetched_at", "payload_id", "pos")

# Columns that identify the trading pair of an order book or candle request.
PAIR_KEY = ("exchange", "base", "quote")


def asset_catalog(configs: DataFrame) -> DataFrame:
    """Return the assets in each exchange's latest configuration, including those no market uses."""
    latest_configs = last_per_key(configs, ["exchange"], ["fetched_at", "payload_id"])
    return latest_configs.select(
        "exchange", "fetched_at", inline("config.assets")
    ).select(
        "exchange",
        col("id").alias("asset_id"),
        "symbol",
        root_symbol("symbol").alias("root"),
        col("unitinfo.conventional.conversionFactor").alias("factor"),
        "fetched_at",
    )


def resolved_markets() -> Column:
    """Return a configuration's markets array, with asset ids resolved to symbols and factors.

    Asset ids are scoped to their own response, so the lookup is done within the row.
    """
    fields = ["m.name"]
    for side in ("base", "quote"):
        asset_expr = f"get(config.assets, int(array_position(ids, m.{side})) - 1)"
        fields += [
            f"m.{side} AS {side}_id",
            f"{asset_expr}.symbol AS {side}",
            f"{asset_expr}.unitinfo.conventional.conversionFactor AS {side}_factor",
        ]
    fields += [f"m.{field} AS {column}" for field, column in RULE_FIELDS.items()]
    markets_expr = f"transform(config.markets, m -> struct({', '.join(fields)}))"
    return expr(f"transform(array(config.assets.id), ids -> {markets_expr})[0]")


def explode_markets(configs: DataFrame) -> DataFrame:
    """Return one row per listed market, with its ``pos``, symbols, factors and trading rules."""
    exploded = configs.select("*", posexplode(resolved_markets()).alias("pos", "entry"))
    return exploded.drop(CONFIG, "base", "quote").select("*", "entry.*").drop("entry")


def explode_orders(books: DataFrame) -> DataFrame:
    """Return one row per order, with its ``pos``, ``rate``, ``qty``, ``side_code`` and ``side``."""
    return (
        books.select("*", posexplode("orderbook.orders").alias("pos", "entry"))
        .selectExpr("*", "entry.rate", "entry.qty", "entry.side AS side_code")
        .withColumn("side", side_label("side_code"))
        .drop(ORDERBOOK, "entry")
    )


def aggregate_price_levels(
    books: DataFrame, keys: Sequence[str], sum_func: Callable[[str], Column] = exact_sum
) -> DataFrame:
    """Aggregate the orders of each book, identified by ``keys``, into one price level per rate.

    A level has the exact total ``qty`` and the ``side`` of its first order. Orders with a null rate
    are dropped. If all totals are known to fit in 64 bits, ``sum_func`` can be ``fitting_sum``.
    """
    return (
        explode_orders(books)
        .filter("rate IS NOT NULL")
        .groupBy(*keys, "rate")
        .agg(
            side_label(min_by("side_code", "pos")).alias("side"),
            sum_func("qty").alias("qty"),
        )
    )


def explode_candles(responses: DataFrame) -> DataFrame:
    """Zip and explode the parallel arrays into one row per candle, with its ``pos`` and fields."""
    array_cols = [
        col(f"{CANDLE_LISTS}.{field}").alias(field) for field in CANDLE_FIELDS
    ]
    select_exprs = [
        (
            f"timestamp_millis(entry.{field}) AS {column}"
            if field in TIMESTAMP_FIELDS
            else f"entry.{field} AS {column}"
        )
        for field, column in CANDLE_FIELDS.items()
    ]
    return (
        responses.select("*", posexplode(arrays_zip(*array_cols)).alias("pos", "entry"))
        .selectExpr("*", *select_exprs)
        .drop(CANDLE_LISTS, "entry")
    )

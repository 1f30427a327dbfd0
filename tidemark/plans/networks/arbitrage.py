"""Find arbitrage and conversion routes from top-of-book quotes. Order sizes are ignored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc,
    col,
    expr,
    inline,
    isnotnull,
    max_by,
    struct,
)

from tidemark.functions.amounts import RATE_SCALE
from tidemark.functions.times import utc_hour
from tidemark.operators.graphs.triangles import triangle_products
from tidemark.operators.graphs.walks import find_best_routes, find_profitable_cycles
from tidemark.operators.picking import top_per_key
from tidemark.plans.books.levels import quoted_snapshots
from tidemark.scratch import materialize


def latest_offers(
    books: DataFrame, markets: DataFrame, *group_cols: Column
) -> DataFrame:
    """Return ``bid`` and ``ask`` from the latest quoted snapshot per market and ``group_cols``."""
    return (
        quoted_snapshots(books)
        .groupBy("market_id", *group_cols)
        .agg(*(max_by(rate, "snapshot_ts").alias(rate) for rate in ("bid", "ask")))
        .join(markets, "market_id")
    )


def hourly_offers(books: DataFrame, markets: DataFrame) -> DataFrame:
    """Return each market's latest quote per ``hour``. Quotes are not forward-filled."""
    return latest_offers(books, markets, utc_hour("snapshot_ts").alias("hour"))


def build_trade_edges(offers: DataFrame, *keys: str) -> DataFrame:
    """Convert quotes to directed edges between symbols: sell base at the bid, buy it at the ask."""
    return offers.selectExpr(
        *keys,
        "market_id AS label",
        f"""stack(2, base, quote, bid / {RATE_SCALE},
                     quote, base, {RATE_SCALE} / ask) AS (source, target, multiplier)""",
    )


def cross_exchange_arbitrage(books: DataFrame, markets: DataFrame) -> DataFrame:
    """Find the largest positive margin from one exchange's ask to another's bid, per hour and pair.

    The best trade uses one of the top two exchanges on each side, so at most four combinations
    need checking, regardless of how many exchanges list the pair.
    """
    pair_hour_key = ["hour", "base", "quote"]
    exchange_legs = (
        hourly_offers(books, markets)
        .selectExpr("*", "stack(2, true, ask, false, -bid) AS (buying, cost)")
        .groupBy(*pair_hour_key, "buying", "exchange_id")
        .agg(F.min(struct("cost", "market_id", "exchange_id")).alias("leg"))
    )
    candidates = (
        top_per_key(exchange_legs, [*pair_hour_key, "buying"], [asc("leg")], 2)
        .groupBy(*pair_hour_key)
        .agg(
            expr("collect_list(leg) FILTER (WHERE buying) AS buys"),
            expr("collect_list(leg) FILTER (WHERE NOT buying) AS sells"),
        )
    )
    best_trade = expr("""array_min(flatten(transform(buys, buy -> transform(
        filter(sells, sell -> sell.exchange_id != buy.exchange_id),
        sell -> struct(buy.cost + sell.cost AS cost,
                       buy.market_id AS buy_market_id, sell.market_id AS sell_market_id,
                       buy.cost AS ask, -sell.cost AS bid)))))""")
    return (
        candidates.select(*pair_hour_key, inline(array(best_trade)))
        .filter("cost < 0")
        .withColumn("gain_bps", expr("(bid - ask) / ask * 1e4"))
        .drop("cost")
    )


def triangular_arbitrage(
    books: DataFrame, markets: DataFrame, min_gain: float
) -> DataFrame:
    """Find three-trade cycles that yield more than ``min_gain``, per exchange and hour."""
    keys = ["exchange_id", "hour"]
    cycles = triangle_products(
        build_trade_edges(hourly_offers(books, markets), *keys), keys
    )
    return cycles.filter(col("product") > min_gain).selectExpr(
        *keys, "a AS symbol_a", "b AS symbol_b", "c AS symbol_c", "product AS gain"
    )


def conversion_routes(
    books: DataFrame, markets: DataFrame, target_symbol: str, max_trades: int
) -> DataFrame:
    """Find the highest-yielding route from each symbol to ``target_symbol``, per exchange."""
    edges = build_trade_edges(latest_offers(books, markets), "exchange_id")
    return find_best_routes(edges, ["exchange_id"], target_symbol, max_trades).select(
        "exchange_id",
        expr("source AS symbol"),
        expr("product AS multiplier"),
        _route_text(),
    )


def arbitrage_cycles(books: DataFrame, markets: DataFrame, fee: float) -> DataFrame:
    """Check each exchange's latest quotes for a profitable cycle after fees, with one example."""
    edges = build_trade_edges(latest_offers(books, markets), "exchange_id")
    edges = materialize(edges.withColumn("multiplier", col("multiplier") * (1 - fee)))
    return (
        edges.select("exchange_id")
        .distinct()
        .join(find_profitable_cycles(edges, ["exchange_id"]), "exchange_id", "left")
        .select(
            "exchange_id",
            isnotnull("node").alias("has_cycle"),
            col("node").alias("start_symbol"),
            _route_text(),
        )
    )


def _route_text() -> Column:
    return array_join(col("route").cast("array<string>"), ",").alias("route")

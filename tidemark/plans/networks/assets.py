"""Price propagation, connected components and centrality on each exchange's asset graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.labels import root_symbol
from tidemark.functions.times import utc_day, utc_month
from tidemark.operators.graphs.components import connected_components
from tidemark.operators.graphs.pagerank import pagerank
from tidemark.operators.graphs.spreading import propagate_values
from tidemark.plans.valuation.pricing import get_midnight_prices


def propagate_usd_prices(scaled_candles: DataFrame, metrics: DataFrame) -> DataFrame:
    """Price each exchange's traded assets by day, from the vendor or through traded pairs.

    ``hops`` is the number of pairs between an asset and the nearest vendor-priced asset. Both
    ``hops`` and ``price_usd`` are null if no such path exists.
    """
    keys = ["exchange_id", "day"]
    prices = get_midnight_prices(metrics).selectExpr(
        "asset AS source", "day", "price_usd AS known"
    )
    edges = (
        scaled_candles.filter(
            "base_vol > 0 AND quote_vol > 0 AND base_factor > 0 AND quote_factor > 0"
        )
        .withColumns({side: root_symbol(f"{side}_asset") for side in ("base", "quote")})
        .withColumn("day", utc_day("time_open"))
        .filter("base != quote")
        .selectExpr(
            *keys,
            """stack(2, quote, base, quote_vol / base_vol,
                        base, quote, base_vol / quote_vol) AS (source, target, multiplier)""",
        )
        .join(prices, ["source", "day"], "left")
    )
    return propagate_values(edges, keys).withColumnsRenamed(
        {"node": "asset", "value": "price_usd"}
    )


def asset_components(candles: DataFrame, markets: DataFrame) -> DataFrame:
    """Find connected components of symbols linked by active markets, per exchange and month."""
    edges = (
        candles.filter("base_volume > 0")
        .select("market_id", utc_month("time_open").alias("month"))
        .distinct()
        .join(markets, "market_id")
        .withColumnsRenamed({"base": "source", "quote": "target"})
    )
    return connected_components(edges, ["exchange_id", "month"]).withColumnRenamed(
        "node", "symbol"
    )


def asset_centrality(candles: DataFrame, markets: DataFrame) -> DataFrame:
    """Compute PageRank for each exchange's symbols, weighting pairs by traded candle count."""
    edges = (
        candles.filter("base_volume > 0")
        .groupBy("market_id")
        .count()
        .join(markets.filter("base != quote"), "market_id")
        .selectExpr("*", "stack(2, base, quote, quote, base) AS (source, target)")
        .groupBy("exchange_id", "source", "target")
        .agg(F.sum("count").alias("weight"))
    )
    return pagerank(edges, ["exchange_id"]).withColumnRenamed("node", "symbol")

"""Compare rates across exchanges and against vendor prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, expr

from tidemark.functions.amounts import (
    widen_to_decimal,
    exact_sum,
    nan_to_null,
    rate_to_price,
)
from tidemark.functions.labels import root_symbol
from tidemark.functions.times import utc_midnight, utc_day, utc_month
from tidemark.operators.medians import lower_median
from tidemark.plans.valuation.pricing import get_midnight_prices


def compute_price_coverage(
    candles: DataFrame, markets: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Count, per base asset, the days that need a price and how many of them the vendor covers."""
    market_assets = markets.select("market_id", root_symbol("base").alias("asset"))
    market_counts = (
        market_assets.join(
            candles.select("market_id").distinct(), "market_id", "left_semi"
        )
        .groupBy("asset")
        .agg(count("*").alias("market_count"))
    )
    required_days = candles.join(market_assets, "market_id").select(
        "asset", utc_day("time_open").alias("day")
    )
    prices = metrics.select("asset", "time", nan_to_null("price_usd").alias("price"))
    coverage = (
        required_days.distinct()
        .withColumn("time", utc_midnight("day"))
        .join(prices, ["asset", "time"], "left")
        .groupBy("asset")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("needed_days"),
            count("price").alias("priced_days"),
            expr("min(day) FILTER (WHERE price IS NULL) AS first_unpriced"),
        )
    )
    return coverage.join(market_counts, "asset").select(
        "asset",
        "first_day",
        "last_day",
        "market_count",
        "needed_days",
        "priced_days",
        "first_unpriced",
    )


def compute_reference_rates(candles: DataFrame, markets: DataFrame) -> DataFrame:
    """Compute each pair's volume-weighted median daily close across exchanges, with its range.

    Unlike the mean, the median is robust to an outlier close in an illiquid market.
    """
    group_keys = ["base", "quote", "day"]
    closes = (
        candles.filter("close > 0 AND base_volume > 0")
        .join(markets, "market_id")
        .withColumn("day", utc_day("time_open"))
    )
    daily_stats = closes.groupBy(*group_keys).agg(
        F.min("close").alias("lowest_close"),
        F.max("close").alias("highest_close"),
        count_distinct("exchange_id").alias("exchange_count"),
        exact_sum("base_volume").alias("total_volume"),
    )
    medians = lower_median(
        closes, group_keys, "close", "reference_rate", widen_to_decimal("base_volume")
    )
    return medians.join(daily_stats, group_keys)


def compute_implied_price_deviation(
    scaled_candles: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Summarize the ratio of each market's close to the vendor's cross rate, by month.

    A ratio of 1 means they agree. A persistent premium gives a ratio slightly above 1, and an
    incorrect conversion factor gives a power of ten.
    """
    priced = scaled_candles.filter(
        "close > 0 AND base_volume > 0 AND base_factor > 0 AND quote_factor > 0"
    ).withColumn("day", utc_day("time_open"))
    for side in ("base", "quote"):
        prices = get_midnight_prices(metrics).withColumnRenamed(
            "price_usd", f"{side}_price"
        )
        priced = priced.withColumn("asset", root_symbol(f"{side}_asset"))
        priced = priced.join(prices, ["asset", "day"])
    close_price = rate_to_price("close", "base_factor", "quote_factor")
    return (
        priced.withColumn("ratio", close_price * col("quote_price") / col("base_price"))
        .groupBy("market_id", utc_month("time_open").alias("month"))
        .agg(
            count("*").alias("candle_count"),
            avg("ratio").alias("mean_ratio"),
            F.min("ratio").alias("min_ratio"),
            F.max("ratio").alias("max_ratio"),
        )
    )

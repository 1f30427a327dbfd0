"""Daily log returns and their pairwise correlation between markets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    lag,
    log,
    size,
    sort_array,
    struct,
    when,
)

from tidemark.functions.times import DAY, time_bucket
from tidemark.operators.correlation import pairwise_correlation
from tidemark.plans.candles.bars import last_positive_close


def daily_log_return() -> Column:
    """Return the daily log return, null after a gap. Expects one ``close`` per market and day."""
    day_window = Window.partitionBy("market_id").orderBy("day")
    is_consecutive = lag("day").over(day_window) == col("day") - 1
    return when(is_consecutive, log(col("close") / lag("close").over(day_window)))


def return_series(candles: DataFrame, min_returns: int) -> DataFrame:
    """Return one row per market with at least ``min_returns`` daily log returns.

    ``days`` (since the epoch, ascending) and ``returns`` are parallel arrays. They are built from
    one close per day, so their length is bounded by the date range regardless of candle count.
    """
    closes = (
        candles.filter("close > 0")
        .groupBy("market_id", time_bucket("time_open", DAY).cast("int").alias("day"))
        .agg(last_positive_close().alias("close"))
    )
    return (
        closes.withColumn("value", daily_log_return())
        .filter("value IS NOT NULL")
        .groupBy("market_id")
        .agg(sort_array(collect_list(struct("day", "value"))).alias("series"))
        .filter(size("series") >= min_returns)
        .selectExpr("market_id", "series.day AS days", "series.value AS returns")
    )


def non_constant_return_series(candles: DataFrame, min_returns: int) -> DataFrame:
    """Filter :func:`return_series` to markets with at least one non-zero return."""
    return return_series(candles, min_returns).filter(
        "exists(returns, value -> value != 0)"
    )


def return_correlation(
    candles: DataFrame, markets: DataFrame, min_days: int
) -> DataFrame:
    """Correlate each pair of an exchange's markets with at least ``min_days`` of overlap."""
    series = return_series(candles, min_days).join(markets, "market_id")
    correlations = pairwise_correlation(
        series.selectExpr(
            "exchange_id AS group",
            "market_id AS id",
            "days AS positions",
            "returns AS values",
        ),
        min_days,
    )
    return correlations.selectExpr(
        "id_a AS market_a",
        "id_b AS market_b",
        "group AS exchange_id",
        "common AS common_days",
        "correlation",
    )

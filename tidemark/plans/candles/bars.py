"""Price conversion, resampling and gap filling for candle charts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, expr, last, lead

from tidemark.functions.amounts import exact_sum, positive_or_null, rate_to_price
from tidemark.functions.times import WEEK, utc_day, utc_week
from tidemark.operators.series import SeriesSpec


def candle_series() -> SeriesSpec:
    """Return the series spec that orders each market's candles by time."""
    return SeriesSpec.by_time(["market_id"], "time_open", width=WEEK)


def last_positive_close() -> Column:
    """Return an aggregate for the latest positive close. Candles with no trades store zeros."""
    return expr("max_by(close, time_open) FILTER (WHERE close > 0)")


def candle_prices(candles: DataFrame, config: DataFrame) -> DataFrame:
    """Convert each candle's rates to quote units per base unit and compute its VWAP."""
    prices = [
        rate_to_price(rate, "base_factor", "quote_factor").alias(f"{rate}_price")
        for rate in ("open", "high", "low", "close")
    ]
    base_vol, quote_vol = (
        positive_or_null(f"{s}_volume") / positive_or_null(f"{s}_factor")
        for s in ("base", "quote")
    )
    return candles.join(config, "market_id", "left").select(
        "market_id", "time_open", *prices, (quote_vol / base_vol).alias("vwap")
    )


def weekly_candles(candles: DataFrame) -> DataFrame:
    """Resample to weekly candles. Days with no trades are counted but excluded from OHLC."""
    traded_filter = (
        "FILTER (WHERE base_volume > 0 AND least(open, high, low, close) > 0)"
    )
    return candles.groupBy("market_id", utc_week("time_open").alias("week")).agg(
        count("*").alias("candle_count"),
        exact_sum("base_volume").alias("base_volume"),
        exact_sum("quote_volume").alias("quote_volume"),
        expr(f"min_by(open, time_open) {traded_filter} AS open"),
        expr(f"max(high) {traded_filter} AS high"),
        expr(f"min(low) {traded_filter} AS low"),
        expr(f"max_by(close, time_open) {traded_filter} AS close"),
    )


def fill_gaps(candles: DataFrame) -> DataFrame:
    """Return one row per market and day; gaps get a forward-filled close and zero volume."""
    daily = candles.groupBy("market_id", utc_day("time_open").alias("stored_day")).agg(
        exact_sum("base_volume").alias("base_volume"),
        last_positive_close().alias("close"),
    )
    # After aggregation, each market has at most one row per calendar day.
    day_window = Window.partitionBy("market_id").orderBy("stored_day")
    running_window = day_window.rowsBetween(Window.unboundedPreceding, 0)
    close_day = expr("if(close IS NULL, NULL, stored_day)")
    forward_filled = daily.withColumns(
        {
            "last_close": last("close", ignorenulls=True).over(running_window),
            "close_day": F.max(close_day).over(running_window),
            "gap": datediff(lead("stored_day").over(day_window), "stored_day") - 1,
        }
    )
    return forward_filled.selectExpr(
        "*", "explode(sequence(0, coalesce(gap, 0))) AS days_on"
    ).selectExpr(
        "market_id",
        "date_add(stored_day, days_on) AS day",
        "days_on > 0 AS filled",
        "if(days_on > 0, 0, base_volume) AS base_volume",
        "last_close AS close",
        "datediff(stored_day, close_day) + days_on AS stale_days",
    )

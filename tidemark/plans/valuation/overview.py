"""Build the market overview table for the dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, expr, lit, max_by, when

from tidemark.functions.amounts import rate_to_price
from tidemark.functions.times import WEEK, utc_midnight, shift_timestamp, utc_day
from tidemark.plans.access.views import scaled_candles, with_exchange
from tidemark.plans.books.levels import best_quotes
from tidemark.plans.valuation.volume import (
    build_candle_price_calendar,
    with_base_volume_usd,
)
from tidemark.schemas import STORED_TABLES, Table
from tidemark.scratch import materialize
from tidemark.sources.store import Store

# Trailing window length in days for each volume column.
_VOLUME_WINDOW_DAYS = {"usd_1d": 1, "usd_7d": 7, "usd_30d": 30}

MARKET_OVERVIEW = Table(
    "market_overview",
    {
        "market_id": "bigint",
        "exchange": "string",
        "market": "string",
        **dict.fromkeys(["last_price", "ratio_7d", *_VOLUME_WINDOW_DAYS], "double"),
        "snapshot_ts": "timestamp",
        "spread_bps": "double",
    },
    key=("market_id",),
)


def publish_overview(store: Store, metrics: DataFrame) -> None:
    """Overwrite ``MARKET_OVERVIEW`` with one row per stored market.

    Each row has the last positive close as a price, its ratio to the close a week earlier, trailing
    USD volumes up to the store's latest candle, and the spread of the latest order book.
    """
    exchanges, markets, config, books, candles = map(store.read, STORED_TABLES)
    spreads = (
        best_quotes(books)
        .groupBy("market_id")
        .agg(
            F.max("snapshot_ts").alias("snapshot_ts"),
            max_by("spread_bps", "snapshot_ts").alias("spread_bps"),
        )
    )
    overview = with_exchange(markets.withColumnRenamed("name", "market"), exchanges)
    for df in (
        config,
        _compute_close_stats(candles),
        _compute_trailing_volumes(candles, markets, config, metrics),
        spreads,
    ):
        overview = overview.join(df, "market_id", "left")
    overview = overview.withColumn(
        "last_price", rate_to_price("last_close", "base_factor", "quote_factor")
    )
    store[MARKET_OVERVIEW].replace(overview.fillna(0, list(_VOLUME_WINDOW_DAYS)))


def _compute_close_stats(candles: DataFrame) -> DataFrame:
    closes = candles.filter("close > 0")
    latest_closes = closes.groupBy("market_id").agg(
        max_by("close", "time_open").alias("last_close"),
        shift_timestamp(F.max("time_open"), -WEEK).alias("week_before"),
    )
    prior_week_close = max_by(
        "close", expr("if(time_open <= week_before, time_open, NULL)")
    )
    return (
        closes.join(materialize(latest_closes), "market_id")
        .groupBy("market_id", "last_close")
        .agg((col("last_close") / prior_week_close).alias("ratio_7d"))
    )


def _compute_trailing_volumes(
    candles: DataFrame, markets: DataFrame, config: DataFrame, metrics: DataFrame
) -> DataFrame:
    (latest_day,) = candles.agg(utc_day(F.max("time_open"))).first()
    window_filters = {
        name: col("time_open") >= utc_midnight(date_sub(lit(latest_day), days - 1))
        for name, days in _VOLUME_WINDOW_DAYS.items()
    }
    recent_candles = scaled_candles(
        candles.filter(window_filters["usd_30d"]), markets, config
    )
    valued = with_base_volume_usd(
        recent_candles, metrics, build_candle_price_calendar(candles, markets, metrics)
    )
    usd_volume = col("base_vol_usd")
    return valued.groupBy("market_id").agg(
        *(
            F.sum(when(condition, usd_volume)).alias(name)
            for name, condition in window_filters.items()
        )
    )

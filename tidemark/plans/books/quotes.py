"""Top-of-book metrics, per snapshot and aggregated over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    rank,
    sequence,
    when,
)

from tidemark.functions.amounts import widen_to_decimal
from tidemark.functions.labels import BUY, SELL, first_matching_label
from tidemark.functions.times import (
    MICROSECOND,
    micros_between,
    utc_midnight,
    shift_timestamp,
    utc_day,
    utc_hour,
)
from tidemark.operators.series import with_lag_lead
from tidemark.operators.temporal import interval_join
from tidemark.plans.books.levels import (
    IS_VALID_LEVEL,
    IS_QUOTED,
    LEVEL_KEY,
    best_quotes,
    mask_columns_unless,
    outwards,
    quoted_snapshots,
    snapshot_series,
    with_mid,
)
from tidemark.schemas import SNAPSHOT_KEY


def top_of_book(books: DataFrame) -> DataFrame:
    """Return each snapshot's best bid and ask with their sizes, its ``state``, mid and spread."""
    # Spark also applies the rank filter before the shuffle, so only top-ranked rows are shuffled.
    # Ranking per input partition keeps large snapshots distributed across tasks.
    masked = books.selectExpr(
        *mask_columns_unless(IS_VALID_LEVEL), "spark_partition_id() AS origin"
    )
    rate_rank = rank().over(
        Window.partitionBy(*SNAPSHOT_KEY, "side", "origin").orderBy(outwards())
    )
    candidates = (
        masked.withColumn("place", rate_rank)
        .filter("place = 1")
        .drop("origin")
        .distinct()
    )
    levels = candidates.groupBy(*LEVEL_KEY).agg(
        F.sum(widen_to_decimal("qty")).alias("qty")
    )
    buy_rate, sell_rate = (
        when(col("side") == side, col("rate")) for side in (BUY, SELL)
    )
    best_levels = levels.groupBy(*SNAPSHOT_KEY).agg(
        F.max(buy_rate).alias("bid"),
        F.min(sell_rate).alias("ask"),
        max_by("qty", buy_rate).alias("bid_qty"),
        min_by("qty", sell_rate).alias("ask_qty"),
    )
    state_conditions = {
        "quoted": expr(IS_QUOTED),
        "crossed": expr("bid >= ask"),
        "one_sided": expr("coalesce(bid, ask) IS NOT NULL"),
        "empty": lit(True),
    }
    return with_mid(
        best_levels.withColumn("state", first_matching_label(state_conditions))
    )


def mid_price_bars(books: DataFrame) -> DataFrame:
    """Return hourly OHLC bars of each market's mid rate."""
    return (
        quoted_snapshots(books)
        .groupBy("market_id", utc_hour("snapshot_ts").alias("hour"))
        .agg(
            min_by("mid", "snapshot_ts").alias("open_mid"),
            F.max("mid").alias("high_mid"),
            F.min("mid").alias("low_mid"),
            max_by("mid", "snapshot_ts").alias("close_mid"),
            count("*").alias("snapshots"),
        )
    )


def time_weighted_spread(books: DataFrame) -> DataFrame:
    """Return daily spread and quoted duration per market; a snapshot is valid until the next."""
    quote_intervals = with_lag_lead(
        *snapshot_series(best_quotes(books)), following={"next_ts": "snapshot_ts"}
    )
    days = sequence(
        utc_day("snapshot_ts"), utc_day(shift_timestamp("next_ts", -MICROSECOND))
    )
    day_overlap_us = micros_between(
        greatest("snapshot_ts", utc_midnight("day")),
        least("next_ts", utc_midnight(date_add("day", 1))),
    )
    return (
        quote_intervals.withColumn("day", explode(days))
        .withColumn("covered", day_overlap_us)
        .withColumn("quoted", expr(f"if({IS_QUOTED}, covered, 0)"))
        .groupBy("market_id", "day")
        .agg(
            F.sum("covered").alias("covered_us"),
            F.sum("quoted").alias("quoted_us"),
            expr("try_divide(sum(spread_bps * quoted), sum(quoted)) AS spread_bps"),
        )
    )


def candle_quotes(candles: DataFrame, books: DataFrame) -> DataFrame:
    """Summarise the quotes captured during each candle's interval."""
    join_args = (["market_id"], "snapshot_ts", "time_open", "time_close")
    matched = interval_join(quoted_snapshots(books), candles, *join_args)
    twice_mid = widen_to_decimal("bid") + widen_to_decimal("ask")
    mid_in_range = twice_mid.between(
        widen_to_decimal("low") * 2, widen_to_decimal("high") * 2
    )
    return matched.groupBy("market_id", "time_open").agg(
        count("*").alias("snapshots"),
        avg("spread_bps").alias("mean_spread_bps"),
        max_by("mid", "snapshot_ts").alias("last_mid"),
        F.max("close").alias("close"),
        count_if(~mid_in_range).alias("outside_range"),
    )

"""Order and level size statistics over the full history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    unix_date,
    xxhash64,
)

from tidemark.functions.times import utc_day
from tidemark.operators.hot_keys import join_aggregate
from tidemark.scratch import materialize

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Sketch sizes: a rank error near 0.07% for quantiles, and a standard error of 0.8% for counts.
_QUANTILE_SKETCH_SIZE = 4096
_DISTINCT_SKETCH_BITS = 14


def size_quantiles(books: DataFrame, markets: DataFrame) -> DataFrame:
    """Return approximate quantiles of level size per base symbol and side.

    A KLL sketch preserves 64-bit precision, whereas ``percentile_approx`` casts to double and
    could return a size that is not in the data.
    """
    sketches = (
        books.filter("qty > 0")
        .join(markets, "market_id")
        .groupBy("base", "side")
        .agg(
            count("*").alias("row_count"),
            kll_sketch_agg_bigint("qty", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    quantiles = {
        name: kll_sketch_get_quantile_bigint("sketch", lit(rank))
        for name, rank in _QUANTILES.items()
    }
    return sketches.withColumns(quantiles).drop("sketch")


def distinct_levels(books: DataFrame, markets: DataFrame) -> DataFrame:
    """Estimate the distinct level count per exchange, daily and over a trailing 7-day window."""
    level_hash = xxhash64("market_id", "side", "rate")
    daily_sketches = (
        books.join(markets, "market_id")
        .groupBy("exchange_id", utc_day("snapshot_ts").alias("day"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(level_hash, _DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    week_window = (
        Window.partitionBy("exchange_id").orderBy(unix_date("day")).rangeBetween(-6, 0)
    )
    estimates = {
        "levels_day": hll_sketch_estimate("sketch"),
        "levels_7d": hll_sketch_estimate(hll_union_agg("sketch").over(week_window)),
    }
    return daily_sketches.withColumns(estimates).drop("sketch")


def frequent_order_sizes(orders: DataFrame, percent: int) -> DataFrame:
    """Return the sizes that make up at least ``percent`` of a pair's orders, with exact counts."""
    pair_key = ["base", "quote"]
    counts = materialize(
        orders.filter("qty > 0")
        .groupBy(*pair_key, "qty")
        .agg(count("*").alias("order_count"))
    )
    totals = counts.groupBy(*pair_key).agg(F.sum("order_count").alias("pair_orders"))
    return join_aggregate(counts, totals, pair_key).filter(
        col("order_count") * 100 >= col("pair_orders") * percent
    )

"""Trading volume reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    grouping_id,
    isnull,
    unix_date,
)

from tidemark.functions.amounts import sum_or_zero
from tidemark.functions.labels import root_symbol
from tidemark.functions.times import utc_day, utc_month, utc_week
from tidemark.operators.hot_keys import join_aggregate
from tidemark.operators.picking import top_per_key
from tidemark.plans.access.views import scaled_candles, with_exchange, with_market
from tidemark.plans.valuation.pricing import convert_value_usd, build_price_calendar
from tidemark.schemas import CANDLES, MARKET_CONFIG, MARKETS
from tidemark.scratch import materialize
from tidemark.sources.store import Store


def read_scaled_candles(store: Store) -> DataFrame:
    """Read candles joined to their market, with volumes converted from atoms to units."""
    return scaled_candles(
        store.read(CANDLES), store.read(MARKETS), store.read(MARKET_CONFIG)
    )


def get_market_time_ranges(candles: DataFrame, markets: DataFrame) -> DataFrame:
    """Return each market's first and last ``time_open``, which is all the price calendar needs."""
    time_bounds = explode(array(F.min("time_open"), F.max("time_open"))).alias(
        "time_open"
    )
    return with_market(candles.groupBy("market_id").agg(time_bounds), markets)


def build_candle_price_calendar(
    candles: DataFrame, markets: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Build the price calendar for the candles' base assets."""
    return build_price_calendar(
        get_market_time_ranges(candles, markets), metrics, "time_open", "base_asset"
    )


def with_base_volume_usd(
    scaled_df: DataFrame, metrics: DataFrame, calendar: DataFrame | None = None
) -> DataFrame:
    """Add ``base_vol_usd`` to scaled candles, producing the ``valued_df`` the reports expect."""
    return convert_value_usd(
        scaled_df, metrics, "time_open", "base_asset", "base_vol", calendar
    )


def read_valued_candles(store: Store, metrics: DataFrame) -> DataFrame:
    """Read scaled candles and add their base volume in USD."""
    calendar = build_candle_price_calendar(
        store.read(CANDLES), store.read(MARKETS), metrics
    )
    return with_base_volume_usd(read_scaled_candles(store), metrics, calendar)


def sum_by_day_and_market(df: DataFrame, value: str, output_col: str) -> DataFrame:
    """Sum ``value`` by UTC day and market name across exchanges; all-null groups sum to 0."""
    return (
        df.filter("market IS NOT NULL")
        .groupBy(utc_day("time_open").alias("day"), "market")
        .agg(sum_or_zero(value).alias(output_col))
    )


def compute_daily_usd_volume(valued_df: DataFrame) -> DataFrame:
    """Sum traded base volume in USD by day and market name."""
    return sum_by_day_and_market(valued_df, "base_vol_usd", "usd_volume")


def build_daily_usd_volume_report(store: Store, metrics: DataFrame) -> DataFrame:
    """Build the daily USD volume report from a store, ordered by day and market."""
    return compute_daily_usd_volume(read_valued_candles(store, metrics)).orderBy(
        "day", "market"
    )


def compute_volume_rollup(valued_df: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Roll up USD volume by month, exchange and market; ``depth`` 0 is the grand total."""
    # Pre-aggregate by market so the rollup does not expand every candle into four rows.
    market_totals = valued_df.groupBy(
        utc_month("time_open").alias("month"), "exchange_id", "market"
    ).agg(
        count("*").alias("candle_count"),
        count_if(isnull("base_vol_usd")).alias("unpriced"),
        sum_or_zero("base_vol_usd").alias("usd_volume"),
    )
    rollup_cols = ["month", "exchange", "market"]
    measure_cols = ["candle_count", "unpriced", "usd_volume"]
    depth = (len(rollup_cols) - bit_count(grouping_id())).alias("depth")
    return (
        with_exchange(market_totals, exchanges)
        .filter("exchange IS NOT NULL")
        .rollup(*rollup_cols)
        .agg(depth, *(F.sum(name).alias(name) for name in measure_cols))
        .select("depth", *rollup_cols, *measure_cols)
    )


def top_markets(valued_df: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` markets by weekly USD volume, with share and previous week's volume."""
    weekly_volumes = materialize(
        valued_df.groupBy(utc_week("time_open").alias("week"), "market_id", "market")
        .agg(F.sum("base_vol_usd").alias("usd_volume"))
        .filter("usd_volume > 0")
    )
    top_markets = top_per_key(
        weekly_volumes, ["week"], [desc("usd_volume"), asc("market_id")], top_n
    )
    previous_week = weekly_volumes.selectExpr(
        "date_add(week, 7) AS week", "market_id", "usd_volume AS previous_usd_volume"
    )
    return (
        top_markets.join(
            weekly_volumes.groupBy("week").agg(F.sum("usd_volume").alias("total")),
            "week",
        )
        .withColumn("share", col("usd_volume") / col("total"))
        .join(previous_week, ["week", "market_id"], "left")
        .select(
            "week",
            "place",
            "market_id",
            "market",
            "usd_volume",
            "share",
            "previous_usd_volume",
        )
    )


def compute_exchange_share(scaled_df: DataFrame) -> DataFrame:
    """Compute each exchange's monthly share of a pair, and the pair's Herfindahl ``concentration``."""
    group_cols = ["month", "base_root", "quote_root"]
    volumes = (
        scaled_df.filter("base_volume > 0 AND base_factor > 0")
        .groupBy(
            utc_month("time_open").alias("month"),
            root_symbol("base_asset").alias("base_root"),
            root_symbol("quote_asset").alias("quote_root"),
            "exchange_id",
        )
        .agg(F.sum("base_vol").alias("base_vol"))
    )
    totals = volumes.groupBy(*group_cols).agg(
        F.sum("base_vol").alias("total"), expr("sum(base_vol * base_vol) AS squares")
    )
    return join_aggregate(volumes, totals, group_cols).selectExpr(
        *volumes.columns,
        "base_vol / total AS share",
        "squares / (total * total) AS concentration"
    )


def compute_asset_turnover(scaled_df: DataFrame) -> DataFrame:
    """Compute daily units traded per asset, as base and as quote, with a trailing 7-day total."""
    legs = scaled_df.selectExpr(
        "market_id",
        "time_open",
        """stack(2, true, base_asset, base_vol, base_factor,
                    false, quote_asset, quote_vol, quote_factor)
           AS (is_base, symbol, units, factor)""",
    ).filter("units > 0 AND factor > 0")
    group_cols = [
        root_symbol("symbol").alias("asset"),
        utc_day("time_open").alias("day"),
    ]
    daily_turnover = legs.groupBy(*group_cols).agg(
        expr("sum(if(is_base, units, 0)) AS as_base"),
        expr("sum(if(is_base, 0, units)) AS as_quote"),
        count_distinct("market_id").alias("market_count"),
    )
    # After aggregation each asset has one row per day, regardless of how many markets trade it.
    trailing_window = (
        Window.partitionBy("asset").orderBy(unix_date("day")).rangeBetween(-6, 0)
    )
    return daily_turnover.withColumn(
        "trailing_7d", F.sum(col("as_base") + col("as_quote")).over(trailing_window)
    )

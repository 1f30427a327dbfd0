"""Read-only jobs that each return one intermediate result of a larger job, over the full input."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tidemark.functions import labels, times
from tidemark.functions.amounts import nan_to_null
from tidemark.operators.columns import map_columns
from tidemark.plans.access import metrics
from tidemark.plans.access.jobs import MAIN_ASSETS, candle_view
from tidemark.plans.ingest import dimensions, routing
from tidemark.plans.responses import flatten
from tidemark.plans.valuation import pricing, volume
from tidemark.schemas import (
    ASSET_METRICS,
    BOOKS,
    CANDLES,
    COLLECTOR_RUNS,
    EXCHANGES,
    MARKETS,
    METRIC_FEED,
    SNAPSHOT_KEY,
    STAGED_LEVELS,
)
from tidemark.sources.bodies import CANDLE_FIELDS, CANDLE_LISTS, CONFIG, ORDERBOOK
from tidemark.sources.responses import read_responses
from tidemark.sources.store import Store, read_tables

MAIN_EXCHANGE = "amberquay.example"

# Maps stored candle columns to their field names in the exchange API.
API_COLUMN_MAPPING = {
    "market_id": "market_id",
    **{column: name for name, column in CANDLE_FIELDS.items()},
}


def split_exchange_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per exchange name in each collector run's settings."""
    return dimensions.listed_exchanges(*read_tables(spark, data_dir, COLLECTOR_RUNS))


def filter_by_exchange(
    spark: SparkSession, data_dir: str, name: str = MAIN_EXCHANGE
) -> DataFrame:
    """Return the stored markets of the exchange with the given name."""
    markets, exchanges = read_tables(spark, data_dir, MARKETS, EXCHANGES)
    selected_exchange = exchanges.filter(col("name") == name)
    return markets.join(selected_exchange, "exchange_id", "left_semi").select(
        *MARKETS.columns
    )


def resolve_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each listed market's base and quote asset ids to symbols and conversion factors."""
    return flatten.explode_markets(read_responses(spark, data_dir, CONFIG)).select(
        "payload_id",
        "pos",
        "base_id",
        "base",
        "base_factor",
        "quote_id",
        "quote",
        "quote_factor",
    )


def attach_market_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the id of each market listed by a stored exchange; null for new markets."""
    joined = _read_listed_markets(spark, data_dir).join(
        *read_tables(spark, data_dir, MARKETS), list(MARKETS.key), "left"
    )
    return joined.select("payload_id", "pos", *MARKETS.key, "market_id")


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the markets that the next run will insert, with their surrogate keys."""
    listings, (markets,) = _read_listed_markets(spark, data_dir), read_tables(
        spark, data_dir, MARKETS
    )
    return dimensions.assign_surrogate_keys(
        listings, markets, MARKETS.key, flatten.ARRIVAL_ORDER
    )


def attach_book_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exchange id, market id and snapshot time each valid book would be stored under."""
    books = read_responses(spark, data_dir, ORDERBOOK)
    keyed_books = routing.with_market_ids(
        books, *read_tables(spark, data_dir, EXCHANGES, MARKETS)
    )
    return keyed_books.selectExpr(
        "payload_id", "exchange_id", "market_id", "fetched_at AS snapshot_ts"
    )


def label_order_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per exchange and side code, with the side label that each code maps to."""
    orders = flatten.explode_orders(read_responses(spark, data_dir, ORDERBOOK))
    return orders.groupBy("exchange", "side_code", "side").agg(
        count("*").alias("orders")
    )


def book_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the orders of each valid book into price levels."""
    return flatten.aggregate_price_levels(
        read_responses(spark, data_dir, ORDERBOOK), ["payload_id"]
    )


def epoch_ms_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each received candle's open and close times from epoch milliseconds to timestamps."""
    candles = flatten.explode_candles(read_responses(spark, data_dir, CANDLE_LISTS))
    return candles.select("payload_id", "pos", "time_open", "time_close")


def parse_utc_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each staged level's snapshot time as UTC; invalid timestamps become null."""
    (staged,) = read_tables(spark, data_dir, STAGED_LEVELS)
    return staged.withColumn("snapshot_ts", times.parse_utc_timestamp("snapshot_text"))


def normalize_timezone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each feed row's zoned timestamp to UTC; invalid timestamps become null."""
    (feed,) = read_tables(spark, data_dir, METRIC_FEED)
    utc_timestamp = times.parse_zoned_timestamp("time_text")
    return feed.select("feed_id", "time_text", utc_timestamp.alias("time"))


def select_rename(
    spark: SparkSession, data_dir: str, mapping: Mapping[str, str] = API_COLUMN_MAPPING
) -> DataFrame:
    """Select, reorder and rename the stored candle columns according to ``mapping``."""
    return map_columns(*read_tables(spark, data_dir, CANDLES), mapping)


def sort_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored book snapshot with its levels sorted by ascending rate."""
    return (
        Store(spark, data_dir).read(BOOKS).orderBy(*SNAPSHOT_KEY, "rate", "side", "qty")
    )


def resolve_root_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's symbols along with the root symbols used for price lookups."""
    root_cols = [
        labels.root_symbol(side).alias(f"{side}_root") for side in ("base", "quote")
    ]
    return (
        Store(spark, data_dir)
        .read(MARKETS)
        .select("market_id", "base", "quote", *root_cols)
    )


def atoms_to_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candle's volumes in atoms and in units, with the conversion factors."""
    amount_cols = [
        f"{side}_{suffix}"
        for side in ("base", "quote")
        for suffix in ("volume", "factor", "vol")
    ]
    scaled = volume.read_scaled_candles(Store(spark, data_dir))
    return scaled.select("market_id", "time_open", *amount_cols)


def distinct_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assets that need prices for candle valuation, with the time range of each."""
    time_ranges = volume.get_market_time_ranges(
        *read_tables(spark, data_dir, CANDLES, MARKETS)
    )
    return pricing.get_asset_time_ranges(time_ranges, "time_open", "base_asset").filter(
        "asset IS NOT NULL"
    )


def time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest candle open times that need a price."""
    (candles,) = read_tables(spark, data_dir, CANDLES)
    return candles.selectExpr(
        "min(time_open) AS first_time", "max(time_open) AS last_time"
    )


def day_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range to request from the price vendor."""
    day_cols = [
        times.utc_day(f"{bound}_time").alias(f"{bound}_day")
        for bound in ("first", "last")
    ]
    return time_bounds(spark, data_dir).select(*day_cols)


def metric_pivot(
    spark: SparkSession,
    data_dir: str,
    metric: str = "supply",
    assets: Sequence[str] = MAIN_ASSETS,
) -> DataFrame:
    """Pivot the full history of a vendor metric into one column per selected asset."""
    return metrics.pivot_metric(
        metrics.read_metric(Store(spark, data_dir), metric), assets
    )


def asof_price_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each candle to the timestamp of the vendor price used to value it."""
    candles, markets, asset_metrics = read_tables(
        spark, data_dir, CANDLES, MARKETS, ASSET_METRICS
    )
    calendar = volume.build_candle_price_calendar(candles, markets, asset_metrics)
    return pricing.with_price_time(
        candles.select("market_id", "time_open"), calendar, "time_open"
    )


def compute_base_volume_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candle's base volume, the USD price of its base asset, and their product."""
    store = Store(spark, data_dir)
    scaled = volume.read_scaled_candles(store)
    asset_metrics = store.read(ASSET_METRICS)
    priced = pricing.with_calendar_price(
        scaled, asset_metrics, "time_open", "base_asset"
    )
    usd_volume = nan_to_null(col("base_vol") * col("price_usd")).alias("base_vol_usd")
    return priced.select("market_id", "time_open", "base_vol", "price_usd", usd_volume)


def attach_usd_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add USD volume to the full candle view, with one output row per input row."""
    candles, (asset_metrics,) = candle_view(spark, data_dir), read_tables(
        spark, data_dir, ASSET_METRICS
    )
    return pricing.convert_value_usd(
        candles, asset_metrics, "time_open", "base_asset", "base_vol"
    )


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every candle's volume in units and USD, oldest first."""
    output_cols = ["time_open", "market_id", "market", "base_vol", "base_vol_usd"]
    return (
        attach_usd_volume(spark, data_dir)
        .select(*output_cols)
        .orderBy("time_open", "market_id")
    )


def daily_market_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum base volume in units per day and market name, before USD conversion."""
    scaled = volume.read_scaled_candles(Store(spark, data_dir))
    return volume.sum_by_day_and_market(scaled, "base_vol", "base_vol")


def _read_listed_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    configs = read_responses(spark, data_dir, CONFIG)
    return dimensions.listed_markets(configs, *read_tables(spark, data_dir, EXCHANGES))

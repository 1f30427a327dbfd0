"""Jobs that value and compare traded volume."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.valuation import comparison, overview, pricing, refresh, volume
from tidemark.schemas import ASSET_METRICS, CANDLES, EXCHANGES, MARKETS, STAGED_CANDLES
from tidemark.sources.store import Store, read_tables


def daily_usd_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report of traded base volume in USD per day and market."""
    store = Store(spark, data_dir)
    return volume.build_daily_usd_volume_report(store, store.read(ASSET_METRICS))


def convert_value_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candle's base volume in USD, with the timestamp of the price used."""
    return _read_valued_candles(Store(spark, data_dir)).select(
        "market_id", "time_open", "base_asset", "base_vol", "price_time", "base_vol_usd"
    )


def value_both_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candle's base and quote volume in USD, with the quote-to-base ratio."""
    store = Store(spark, data_dir)
    legs = {leg: (f"{leg}_asset", f"{leg}_vol") for leg in ("base", "quote")}
    scaled = volume.read_scaled_candles(store)
    suffixes = ("asset", "vol", "price_time", "vol_usd")
    return pricing.convert_legs_to_usd(
        scaled, store.read(ASSET_METRICS), "time_open", legs
    ).selectExpr(
        "market_id",
        "time_open",
        *(f"{leg}_{suffix}" for suffix in suffixes for leg in legs),
        "if(base_vol_usd > 0 AND quote_vol_usd > 0, quote_vol_usd / base_vol_usd, NULL) leg_ratio",
    )


def last_known_price_valuation(
    spark: SparkSession, data_dir: str, max_age_days: int = 7
) -> DataFrame:
    """Value each candle's quote volume at its asset's last known price within ``max_age_days``."""
    store = Store(spark, data_dir)
    priced = pricing.with_last_known_price(
        volume.read_scaled_candles(store),
        store.read(ASSET_METRICS),
        "time_open",
        "quote_asset",
        timedelta(days=max_age_days),
    )
    return priced.selectExpr(
        "market_id",
        "time_open",
        "quote_asset",
        "quote_vol",
        "price_time",
        "quote_vol * price_usd AS quote_vol_usd",
    )


def refresh_daily_volume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the stored daily report from staged candles and return the old and new volumes."""
    store = Store(spark, data_dir).branch(out_dir)
    metrics = store.read(ASSET_METRICS)
    if not store.has(refresh.REPORT_CALENDAR):
        refresh.build_report(store, metrics)
    previous_report = store.read(refresh.DAILY_VOLUME).withColumnRenamed(
        "usd_volume", "usd_before"
    )
    refresh.refresh_report(store, store.read(STAGED_CANDLES), metrics)
    return store.read(refresh.DAILY_VOLUME).join(
        previous_report, ["day", "market"], "left"
    )


def market_overview(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish every market's latest price, weekly change, trailing USD volume and spread."""
    store = Store(spark, data_dir).branch(out_dir)
    overview.publish_overview(store, store.read(ASSET_METRICS))
    return store.read(overview.MARKET_OVERVIEW)


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly USD volume by exchange and market, with subtotals and a grand total."""
    store = Store(spark, data_dir)
    return volume.compute_volume_rollup(
        _read_valued_candles(store), store.read(EXCHANGES)
    )


def top_markets(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return each week's top markets by USD volume."""
    return volume.top_markets(_read_valued_candles(Store(spark, data_dir)), count)


def exchange_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each exchange's monthly share of the traded volume of each pair."""
    return volume.compute_exchange_share(
        volume.read_scaled_candles(Store(spark, data_dir))
    )


def asset_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily traded amount of each asset across all markets."""
    return volume.compute_asset_turnover(
        volume.read_scaled_candles(Store(spark, data_dir))
    )


def price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the vendor's coverage of the assets and days that need prices."""
    return comparison.compute_price_coverage(
        *read_tables(spark, data_dir, CANDLES, MARKETS, ASSET_METRICS)
    )


def reference_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's volume-weighted median daily closing rate across exchanges."""
    return comparison.compute_reference_rates(
        *read_tables(spark, data_dir, CANDLES, MARKETS)
    )


def implied_price_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each market's closing prices with the vendor's cross rates, by month."""
    store = Store(spark, data_dir)
    scaled = volume.read_scaled_candles(store)
    return comparison.compute_implied_price_deviation(scaled, store.read(ASSET_METRICS))


def _read_valued_candles(store: Store) -> DataFrame:
    return volume.read_valued_candles(store, store.read(ASSET_METRICS))

"""Jobs that process the ``payloads`` table."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.responses import drift, flatten, history, screening
from tidemark.schemas import PAYLOADS
from tidemark.sources import landing
from tidemark.sources.bodies import (
    CANDLE_FIELDS,
    CANDLE_LISTS,
    CONFIG,
    ORDERBOOK,
    RULE_FIELDS,
)
from tidemark.sources.responses import read_responses
from tidemark.sources.store import Store, read_tables


def payload_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the payloads to landing files, read them back and classify them as usable or failed."""
    landing_dir = landing.land_payloads(*read_tables(spark, data_dir, PAYLOADS))
    envelopes = landing.parse_lines(landing.read_lines(spark, landing_dir))
    return screening.classify_payloads(envelopes, Store.at(spark, out_dir))


def validate_required_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first required key missing from each response."""
    return screening.find_first_missing_keys(*read_tables(spark, data_dir, PAYLOADS))


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types observed per exchange, and when each was first and last seen."""
    return drift.schema_drift(*read_tables(spark, data_dir, PAYLOADS))


def asset_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exchange's currently listed assets, with symbols and conversion factors."""
    return flatten.asset_catalog(read_responses(spark, data_dir, CONFIG))


def flatten_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per market per configuration response, with symbols, factors and rules."""
    market_cols = [
        "name",
        "base",
        "quote",
        "base_factor",
        "quote_factor",
        *RULE_FIELDS.values(),
    ]
    markets = flatten.explode_markets(read_responses(spark, data_dir, CONFIG))
    return markets.select("payload_id", "pos", "exchange", "fetched_at", *market_cols)


def flatten_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order in each book response, before aggregation into price levels."""
    orders = flatten.explode_orders(read_responses(spark, data_dir, ORDERBOOK))
    return orders.select(
        "payload_id", "pos", *flatten.PAIR_KEY, "fetched_at", "rate", "qty", "side"
    )


def candle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of every candle, across all periods."""
    candles = flatten.explode_candles(read_responses(spark, data_dir, CANDLE_LISTS))
    return candles.select(
        "payload_id", "pos", *flatten.PAIR_KEY, "period", *CANDLE_FIELDS.values()
    )


def market_config_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the SCD Type 2 table of trading rules and return its contents."""
    table = Store.at(spark, out_dir)[history.CONFIG_HISTORY]
    table.replace(history.build_config_history(read_responses(spark, data_dir, CONFIG)))
    return table.read()


def market_listing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market listing and delisting events of each exchange."""
    return history.detect_listing_events(read_responses(spark, data_dir, CONFIG))


def candle_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often exchanges restate daily candles, particularly those already closed."""
    return history.count_candle_restatements(
        read_responses(spark, data_dir, CANDLE_LISTS)
    )


def point_in_time_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily candle volumes in units, using the conversion factors as of fetch time."""
    candles, configs = (
        read_responses(spark, data_dir, kind) for kind in (CANDLE_LISTS, CONFIG)
    )
    return history.point_in_time_volumes(candles, configs)

"""Audit jobs that report data quality issues without modifying the data."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.access.adhoc import scan_table
from tidemark.plans.quality import collection_audits, profiles, store_audits
from tidemark.schemas import (
    BOOKS,
    CANDLES,
    MARKET_CONFIG,
    MARKETS,
    PAYLOADS,
    STORED_TABLES,
)
from tidemark.sources.bodies import CANDLE_LISTS
from tidemark.sources.responses import read_responses
from tidemark.sources.store import Store, read_tables

STORED_NAMES = tuple(table.name for table in STORED_TABLES)


def profile_store(
    spark: SparkSession, data_dir: str, tables: Sequence[str] | str = STORED_NAMES
) -> DataFrame:
    """Compute counts, min, max and mode for every column of the named stored tables."""
    store = Store(spark, data_dir)
    names = tables.split(",") if isinstance(tables, str) else tables
    return profiles.profile_tables({name: scan_table(store, name) for name in names})


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity across the five stored tables."""
    return store_audits.integrity_audit(*read_tables(spark, data_dir, *STORED_TABLES))


def candle_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candles that are internally inconsistent or discontinuous with the previous candle."""
    return store_audits.candle_audit(*read_tables(spark, data_dir, CANDLES))


def book_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report book levels that violate their market's lot size or rate step, per market and day."""
    return store_audits.book_rule_audit(
        *read_tables(spark, data_dir, BOOKS, MARKET_CONFIG)
    )


def factor_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols whose conversion factor differs between markets."""
    tables = read_tables(spark, data_dir, MARKETS, MARKET_CONFIG, CANDLES)
    return store_audits.factor_conflicts(*tables)


def exchange_outages(
    spark: SparkSession, data_dir: str, min_failures: int = 3
) -> DataFrame:
    """Find periods of consecutive failed requests for each exchange."""
    return collection_audits.exchange_outages(
        *read_tables(spark, data_dir, PAYLOADS), min_failures
    )


def run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listed pairs whose book and candles were fetched in each collection run."""
    return collection_audits.run_completeness(*read_tables(spark, data_dir, PAYLOADS))


def snapshot_gaps(spark: SparkSession, data_dir: str, factor: int = 3) -> DataFrame:
    """Find gaps in each market's book history, relative to its median snapshot interval."""
    return collection_audits.snapshot_gaps(*read_tables(spark, data_dir, BOOKS), factor)


def reconcile_candle_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each exchange's hourly candles with its daily candles."""
    return collection_audits.reconcile_candle_periods(
        read_responses(spark, data_dir, CANDLE_LISTS)
    )


def data_freshness(
    spark: SparkSession, data_dir: str, max_age_hours: int = 48
) -> DataFrame:
    """Report each market's latest config, book and candle updates, and which are stale."""
    tables = read_tables(spark, data_dir, MARKETS, MARKET_CONFIG, BOOKS, CANDLES)
    return collection_audits.data_freshness(*tables, timedelta(hours=max_age_hours))

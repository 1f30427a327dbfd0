"""Full builds and incremental refreshes of the stored daily USD volume report."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, sequence

from tidemark.functions.times import MICROSECOND, shift_timestamp, utc_day
from tidemark.operators.merge import find_changes
from tidemark.plans.access.views import scaled_candles
from tidemark.plans.ingest.staging import candle_versions
from tidemark.plans.valuation.volume import (
    build_candle_price_calendar,
    compute_daily_usd_volume,
    with_base_volume_usd,
)
from tidemark.schemas import (
    CANDLE_VERSION_COLUMNS,
    CANDLES,
    MARKET_CONFIG,
    MARKETS,
    Table,
)
from tidemark.scratch import materialize
from tidemark.sources.store import Store

DAILY_VOLUME = Table(
    "daily_usd_volume",
    {"day": "date", "market": "string", "usd_volume": "double"},
    key=("day", "market"),
    partition=("day", "month"),
)

# The price calendar used to compute the stored report.
REPORT_CALENDAR = Table("daily_usd_volume_calendar", {"price_time": "timestamp"})


def build_report(store: Store, metrics: DataFrame) -> None:
    """Rebuild the full report. Rerun when markets, conversion factors or past prices change."""
    candles = store.read(CANDLES)
    report_table = store[DAILY_VOLUME]
    calendar = build_candle_price_calendar(candles, store.read(MARKETS), metrics)
    report_table.replace(
        _compute_report(store, candles, metrics, calendar),
        report_table.periods_of(report_table.read()),
    )
    store[REPORT_CALENDAR].replace(calendar)


def refresh_report(store: Store, staged_candles: DataFrame, metrics: DataFrame) -> None:
    """Upsert staged candles, keeping the latest version, and recompute the affected report days.

    A day is affected if one of its candles changes, or if a new asset or an earlier candle adds a
    price time that now applies to one of its candles. The candles are written last, so retrying an
    interrupted refresh detects the same changes.
    """
    candles_table = store[CANDLES]
    key_cols = list(CANDLES.key)
    changes, changed_partitions = find_changes(
        candles_table, candle_versions(staged_candles), key_cols, CANDLE_VERSION_COLUMNS
    )
    changes = materialize(changes)
    if changes.isEmpty():
        return

    all_versions = candles_table.read(lineage=True).unionByName(changes)
    calendar = build_candle_price_calendar(all_versions, store.read(MARKETS), metrics)
    affected_days = _find_affected_days(store, changes, calendar)

    unchanged = candles_table.read_days(affected_days, lineage=True).join(
        changes, key_cols, "left_anti"
    )
    recomputed = _compute_report(
        store, unchanged.unionByName(changes), metrics, calendar
    )
    report_table = store[DAILY_VOLUME]
    partitions = report_table.periods_of_days(affected_days)
    unaffected = report_table.read(partitions).filter(~col("day").isin(affected_days))
    report_table.replace(unaffected.unionByName(recomputed), partitions)
    store[REPORT_CALENDAR].replace(calendar)
    candles_table.update(changes, changed_partitions)


def _compute_report(
    store: Store, candles: DataFrame, metrics: DataFrame, calendar: DataFrame
) -> DataFrame:
    scaled_df = scaled_candles(candles, store.read(MARKETS), store.read(MARKET_CONFIG))
    return compute_daily_usd_volume(with_base_volume_usd(scaled_df, metrics, calendar))


def _find_affected_days(
    store: Store, changes: DataFrame, calendar: DataFrame
) -> list[date]:
    """Return the days with changed candles, plus reported days covered by a new price time."""
    effective_days = sequence(
        utc_day("price_time"), utc_day(shift_timestamp("next_time", -MICROSECOND))
    )
    new_price_times = calendar.join(
        store[REPORT_CALENDAR].read(), "price_time", "left_anti"
    )
    repriced_days = new_price_times.select(explode(effective_days).alias("day"))
    stale_days = (
        store[DAILY_VOLUME].read().join(repriced_days, "day", "left_semi").select("day")
    )
    affected_days = changes.select(utc_day("time_open")).union(stale_days).distinct()
    return [day for (day,) in affected_days.collect()]

"""Streaming queries over restated candles."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.amounts import sum_or_zero
from tidemark.functions.times import utc_day
from tidemark.operators.hot_keys import join_aggregate
from tidemark.operators.merge import upsert
from tidemark.plans.access.views import scaled_candles, with_market
from tidemark.plans.ingest.staging import candle_versions, quarantine_incomplete_rows
from tidemark.plans.valuation.pricing import with_last_known_price
from tidemark.schemas import CANDLE_VERSION_COLUMNS, CANDLES, Table
from tidemark.scratch import materialize
from tidemark.session import run_concurrently
from tidemark.sources.store import Store
from tidemark.streaming.runner import start_append_query

LIVE_DAILY_VOLUME = Table(
    "live_daily_usd_volume",
    {
        "day": "date",
        "market": "string",
        "candle_count": "bigint",
        "usd_volume": "double",
    },
    key=("day", "market"),
    partition=("day", "month"),
)


def start_candle_upserts(
    staged: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Upsert a stream of staged candles, never replacing a newer version with an older one."""
    return start_append_query(
        staged, store, "candle_upserts", partial(merge_staged, store), interval
    )


def merge_staged(store: Store, staged: DataFrame) -> None:
    """Upsert one batch of staged candles and quarantine rows that contain nulls."""
    run_concurrently(
        store.spark,
        lambda: upsert(
            store[CANDLES], candle_versions(staged), version=CANDLE_VERSION_COLUMNS
        ),
        lambda: quarantine_incomplete_rows(store[CANDLES], staged),
    )


def start_daily_usd_volume(
    staged: DataFrame,
    store: Store,
    markets: DataFrame,
    config: DataFrame,
    metrics: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a daily USD volume report from staged candles, valued at last known prices.

    Each report row affected by a batch is recomputed from the latest candles, so a restated
    candle replaces its earlier contribution and rounding errors don't accumulate.
    """
    key = list(LIVE_DAILY_VOLUME.key)
    day_column = {"day": utc_day("time_open")}
    usd_value = expr("if(base_factor > 0, base_vol * price_usd, NULL)")

    def process_batch(batch_df: DataFrame) -> None:
        merge_staged(store, batch_df)
        versions = candle_versions(batch_df)
        affected_keys = (
            with_market(versions, markets)
            .withColumns(day_column)
            .select(*key)
            .distinct()
        )
        latest_candles = store[CANDLES].read_days(store[CANDLES].days_of(versions))
        scaled_df = scaled_candles(latest_candles, markets, config).withColumns(
            day_column
        )
        scaled_df = join_aggregate(scaled_df, affected_keys, key, "left_semi")
        daily_volume = (
            with_last_known_price(scaled_df, metrics, "time_open", "base_asset")
            .groupBy(*key)
            .agg(
                count("*").alias("candle_count"),
                sum_or_zero(usd_value).alias("usd_volume"),
            )
        )
        upsert(store[LIVE_DAILY_VOLUME], materialize(daily_volume))

    return start_append_query(
        staged, store, "daily_usd_volume", process_batch, interval
    )

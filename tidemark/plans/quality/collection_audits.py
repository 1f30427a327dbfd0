"""Audit data collection for failed requests, missed markets, gaps and mismatched candles."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tidemark.functions.amounts import exact_sum
from tidemark.functions.times import micros_between, shift_timestamp
from tidemark.operators.hot_keys import join_aggregate
from tidemark.operators.medians import lower_median
from tidemark.operators.picking import last_per_key
from tidemark.operators.series import (
    collapse_runs,
    split_into_even_chunks,
    with_lag_lead,
)
from tidemark.operators.temporal import interval_join
from tidemark.plans.books.levels import build_snapshot_timeline
from tidemark.plans.responses.flatten import ARRIVAL_ORDER, PAIR_KEY, explode_candles
from tidemark.plans.responses.history import get_market_listings
from tidemark.scratch import materialize
from tidemark.sources.bodies import CANDLE_LISTS, CONFIG, DAILY, HOURLY, ORDERBOOK
from tidemark.sources.responses import is_failed_request, get_valid_responses


def exchange_outages(payloads: DataFrame, min_failures: int) -> DataFrame:
    """Find runs of at least ``min_failures`` consecutive failed requests per exchange."""
    order_by = ["started_at", "first_payload_id"]
    requests = payloads.select(
        "exchange",
        col("payload_id").alias("first_payload_id"),
        col("fetched_at").alias("started_at"),
        is_failed_request().alias("failed"),
    ).distinct()
    lead_columns = {"next_id": "first_payload_id", "recovered_at": "started_at"}
    failures = (
        with_lag_lead(
            *split_into_even_chunks(requests, ["exchange"], order_by),
            following=lead_columns,
        )
        .filter("failed")
        .withColumn("failures", lit(1))
        .withColumn("last", struct("started_at", "first_payload_id", *lead_columns))
    )
    outages = collapse_runs(
        *split_into_even_chunks(failures, ["exchange"], order_by),
        continues=lambda previous: previous("last.next_id") == col("first_payload_id"),
        merges={"failures": F.sum, "last": F.max},
    )
    return outages.filter(col("failures") >= min_failures).selectExpr(
        "exchange",
        "first_payload_id",
        "started_at",
        "last.started_at AS last_failed_at",
        "failures",
        "last.recovered_at",
    )


def run_completeness(payloads: DataFrame) -> DataFrame:
    """Count the listed pairs fetched in each collection run (one config response to the next)."""
    listings = get_market_listings(get_valid_responses(payloads, CONFIG))
    runs = with_lag_lead(
        *split_into_even_chunks(listings, ["exchange"], ["fetched_at"]),
        following={"ended_at": "fetched_at"},
    )
    expected = (
        runs.select("exchange", "fetched_at", "ended_at", inline("markets"))
        .drop("name")
        .distinct()
        .withColumn("kind", explode(lit([ORDERBOOK, CANDLE_LISTS])))
        .withColumn("is_fetch", lit(False))
    )
    fetch_cols = [*PAIR_KEY, "kind", "fetched_at", lit(True).alias("is_fetch")]
    books = get_valid_responses(payloads, ORDERBOOK).select(*fetch_cols)
    candles = get_valid_responses(
        payloads.filter(col("period") == DAILY), CANDLE_LISTS
    ).select(*fetch_cols)

    # In time order, an expected fetch is fulfilled if the next event is a fetch in the same run.
    events = expected.unionByName(
        books.union(candles).distinct(), allowMissingColumns=True
    )
    events = with_lag_lead(
        *split_into_even_chunks(
            events, [*PAIR_KEY, "kind"], ["fetched_at", "is_fetch"]
        ),
        following={"next_fetch": expr("if(is_fetch, fetched_at, NULL)")},
    )
    was_fetched = expr(
        "next_fetch IS NOT NULL AND (ended_at IS NULL OR next_fetch < ended_at)"
    )
    is_book = col("kind") == ORDERBOOK
    return (
        events.filter("NOT is_fetch")
        .groupBy("exchange", col("fetched_at").alias("started_at"))
        .agg(
            count_if(is_book).alias("pairs"),
            count_if(is_book & was_fetched).alias("with_book"),
            count_if(~is_book & was_fetched).alias("with_candles"),
        )
        .withColumn("complete", expr("with_book = pairs AND with_candles = pairs"))
    )


def snapshot_gaps(books: DataFrame, factor: int) -> DataFrame:
    """Find gaps between snapshots longer than ``factor`` times the market's median interval."""
    intervals = materialize(
        build_snapshot_timeline(books)
        .filter("next_ts IS NOT NULL")
        .select(
            "market_id",
            col("snapshot_ts").alias("gap_start"),
            col("next_ts").alias("gap_end"),
            micros_between("snapshot_ts", "next_ts").alias("gap_us"),
        )
    )
    medians = lower_median(intervals, ["market_id"], "gap_us", "usual_us")
    with_median = join_aggregate(intervals, medians, ["market_id"])
    return with_median.filter(col("gap_us") > col("usual_us") * factor)


def reconcile_candle_periods(responses: DataFrame) -> DataFrame:
    """Reconcile each daily candle with the hourly candles starting in it, using latest versions."""
    candles = explode_candles(responses.filter(col("period").isin(DAILY, HOURLY)))
    candle_key = [*PAIR_KEY, "period", "time_open"]
    latest = materialize(
        last_per_key(candles, candle_key, ARRIVAL_ORDER).select(
            *candle_key, "time_close", "base_volume", "high", "low"
        )
    )
    hourly = latest.filter(col("period") == HOURLY).selectExpr(
        *PAIR_KEY, "time_open AS hour", "struct(base_volume, high, low) AS part"
    )
    daily = latest.filter(col("period") == DAILY)
    return (
        interval_join(hourly, daily, PAIR_KEY, "hour", "time_open", "time_close")
        .groupBy(*PAIR_KEY, "time_open")
        .agg(
            count("*").alias("hours"),
            F.max("base_volume").alias("daily_volume"),
            exact_sum("part.base_volume").alias("hourly_volume"),
            (exact_sum("part.base_volume") == F.max("base_volume")).alias(
                "volume_matches"
            ),
            expr(
                "max(part.high) = max(high) AND min(part.low) = min(low) AS range_matches"
            ),
        )
    )


def data_freshness(
    markets: DataFrame,
    config: DataFrame,
    books: DataFrame,
    candles: DataFrame,
    max_age: timedelta,
) -> DataFrame:
    """Report each market's latest config, book and candle updates, and which are ``stale``.

    Staleness is relative to each table's latest row, so a market that is no longer collected is
    flagged, but stopping the collector doesn't flag every market.
    """
    sources = {
        "config": (config, "last_updated"),
        "book": (books, "snapshot_ts"),
        "candles": (candles, "fetched_at"),
    }
    report = markets.selectExpr("market_id", "exchange_id", "name AS market")
    stale_labels = []
    for name, (df, time_col) in sources.items():
        latest_col = f"last_{name}"
        latest = materialize(
            df.groupBy("market_id").agg(F.max(time_col).alias(latest_col))
        )
        cutoff = latest.agg(shift_timestamp(F.max(latest_col), -max_age)).scalar()
        report = report.join(latest, "market_id", "left")
        stale_labels.append(when(isnull(latest_col) | (col(latest_col) < cutoff), name))
    return report.withColumn("stale", concat_ws(",", *stale_labels))

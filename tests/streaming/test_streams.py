"""Streaming results match batch results despite out-of-order input and mid-batch crashes."""

from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    NOON,
    assert_same_rows,
    make_book_body,
    make_candle_body,
    make_config_body,
    make_df,
    payload,
    collect_rows,
    run_reference_sql,
)
from tidemark.functions.times import HOUR
from tidemark.plans.ingest.routing import REJECTS
from tidemark.schemas import (
    ASSET_METRICS,
    BOOKS,
    CANDLES,
    EXCHANGES,
    MARKET_CONFIG,
    MARKETS,
    PAYLOADS,
    STAGED_CANDLES,
)
from tidemark.sources.landing import land_payloads, stream_lines
from tidemark.sources.store import Store, read_tables
from tidemark.streaming import candles, ingest, quotes, requests
from tidemark.streaming.runner import replay, start_append_query, stream_table


@pytest.fixture
def feed(spark, awkward_dir, tmp_path, crash_before):
    """Stream a shuffled or sorted table in three batches, crashing on a write in the second."""

    def run_stream(source, start_query, crash_table, sort_by=None):
        table = pq.read_table(f"{awkward_dir}/{source.name}.parquet")
        table = table.take(Random(2).sample(range(len(table)), len(table)))
        table = table.sort_by(sort_by) if sort_by else table
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()
        batch_size = len(table) // 3 + 1
        for batch_id in range(3):
            pq.write_table(
                table.slice(batch_id * batch_size, batch_size),
                landing_dir / f"{batch_id}.parquet",
            )
            stream_df = stream_table(spark, str(landing_dir), source)
            if batch_id == 1:
                crash_before(crash_table)
                with pytest.raises(StreamingQueryException, match="simulated crash"):
                    start_query(stream_df).awaitTermination()
            start_query(stream_df).awaitTermination()

    return run_stream


def test_restarted_stream_reads_only_new_files(spark, store, tmp_path):
    rows = [(exchange_id, f"{exchange_id}.example") for exchange_id in range(9)]
    batches = []

    def start_query(landing_dir):
        stream_df = stream_table(spark, landing_dir, EXCHANGES)
        return start_append_query(
            stream_df, store, "watch", lambda df: batches.append(collect_rows(df))
        )

    exchanges_df = make_df(spark, EXCHANGES, rows)
    replay(
        exchanges_df, exchanges_df.exchange_id, str(tmp_path / "landing"), start_query
    )
    assert [sorted(batch) for batch in batches] == [rows[:3], rows[3:6], rows[6:]]


def test_candle_upserts(spark, awkward_dir, feed):
    store = Store(spark, awkward_dir).branch()
    feed(STAGED_CANDLES, lambda df: candles.start_candle_upserts(df, store), CANDLES)
    assert_same_rows(
        store.read(CANDLES), run_reference_sql(awkward_dir, "stream_candle_upserts")
    )


def test_daily_usd_volume(spark, awkward_dir, store, feed):
    lookup_dfs = read_tables(spark, awkward_dir, MARKETS, MARKET_CONFIG, ASSET_METRICS)
    output_table = candles.LIVE_DAILY_VOLUME
    feed(
        STAGED_CANDLES,
        lambda df: candles.start_daily_usd_volume(df, store, *lookup_dfs),
        output_table,
    )
    assert_same_rows(
        store.read(output_table),
        run_reference_sql(awkward_dir, "stream_daily_usd_volume"),
    )


def start_pairs(payloads, store):
    return requests.start_book_candle_pairs(payloads, payloads, store)


@pytest.mark.parametrize(
    ("name", "source", "start", "result"),
    [
        (
            "stream_latest_quotes",
            BOOKS,
            quotes.start_latest_quotes,
            quotes.LATEST_QUOTES,
        ),
        (
            "stream_failure_rates",
            PAYLOADS,
            requests.start_failure_rates,
            requests.FAILURE_RATES,
        ),
        (
            "stream_collection_sessions",
            PAYLOADS,
            requests.start_sessions,
            requests.SESSIONS,
        ),
        ("stream_book_candle_pairs", PAYLOADS, start_pairs, requests.BOOK_CANDLE_PAIRS),
    ],
)
def test_monitors_match_reference_sql(
    awkward_dir, store, feed, name, source, start, result
):
    feed(source, lambda df: start(df, store), result)
    assert_same_rows(store.read(result), run_reference_sql(awkward_dir, name))


def test_price_jumps_are_written_once_when_snapshots_span_batches(
    awkward_dir, store, feed
):
    alerts = quotes.PriceJumpAlerts(store)
    feed(BOOKS, alerts.start, quotes.RECENT_QUOTES, sort_by="snapshot_ts")
    alerts.finish()
    assert_same_rows(
        store.read(quotes.PRICE_JUMPS),
        run_reference_sql(awkward_dir, "stream_price_jumps"),
    )


def test_replayed_partial_snapshot_raises_no_false_alert(spark, store):
    def make_book_rows(hours, bid, ask):
        return [
            (1, NOON + hours * HOUR, "buy", bid, 1),
            (1, NOON + hours * HOUR, "sell", ask, 1),
        ]

    first_df = make_df(
        spark, BOOKS, make_book_rows(0, 99, 101) + make_book_rows(1, 99, 101)
    )
    second_df = make_df(
        spark,
        BOOKS,
        make_book_rows(1, 10, 102)
        + make_book_rows(2, 104, 106)
        + make_book_rows(3, 199, 201),
    )
    alerts = quotes.PriceJumpAlerts(store)
    for batch_df in (first_df, second_df, second_df):
        alerts.apply(batch_df)
    assert store[quotes.PRICE_JUMPS].read().isEmpty()
    alerts.finish()
    assert collect_rows(
        store.read(quotes.PRICE_JUMPS).select("mid", "previous_mid")
    ) == [(200.0, 105.0)]


def test_lagging_market_raises_alert_and_late_rows_are_retained(spark, store):
    def make_book_rows(market_id, hours, mid):
        snapshot_ts = NOON + hours * HOUR
        return [
            (market_id, snapshot_ts, "buy", mid - 1, 1),
            (market_id, snapshot_ts, "sell", mid + 1, 1),
        ]

    alerts = quotes.PriceJumpAlerts(store)
    alerts.apply(
        make_df(spark, BOOKS, make_book_rows(1, 0, 100) + make_book_rows(2, 5, 100))
    )
    alerts.apply(
        make_df(spark, BOOKS, make_book_rows(1, 1, 200) + make_book_rows(2, 4, 300))
    )
    alerts.finish()
    assert collect_rows(
        store.read(quotes.PRICE_JUMPS).select("market_id", "change")
    ) == [(1, 1.0)]
    assert_same_rows(store.read(quotes.LATE_LEVELS), make_book_rows(2, 4, 300))


def test_book_with_overflowing_level_is_reported_and_still_counted(spark, store):
    # The responses are synthetic test data.
    responses = [
        payload(1, "config", make_config_body(("a_b", "a", "b", 10))),
        payload(
            2, "orderbook", make_book_body((1, 2**62, 1), (2, 1, 2), (1, 2**62, 1))
        ),
    ]
    landing_dir = land_payloads(make_df(spark, PAYLOADS, responses))
    ingest.start_ingest(stream_lines(spark, landing_dir), store).awaitTermination()
    assert collect_rows(
        ingest.summarize_store_by_pair(store).select("snapshots", "levels")
    ) == [(1, 2)]
    assert collect_rows(store.read(REJECTS).select("payload_id", "stage")) == [
        (2, "level")
    ]


def test_ingest_defers_early_arriving_facts_and_handles_renamed_pair(
    spark, store, tmp_path, crash_before
):
    # The responses are synthetic test data.
    early_book = payload(1, "orderbook", make_book_body((5, 1, 1), (6, 1, 2)))
    batches = [
        [early_book, payload(2, "candles", make_candle_body((NOON, 50)), NOON + HOUR)],
        [
            payload(3, "config", make_config_body(("old", "a", "b", 10))),
            payload(4, "orderbook", make_book_body(), NOON + HOUR),
            payload(5, "orderbook", make_book_body((5, 1, 1)), quote="never"),
        ],
        [
            payload(
                6,
                "config",
                make_config_body(("new", "a", "b", 20), ("old", "a", "b", 30)),
            ),
            payload(7, "orderbook", make_book_body((5, 1, 1)), NOON + HOUR),
            payload(8, "candles", make_candle_body((NOON, 40))),
            early_book,
        ],
    ]

    def run_ingest():
        ingest.start_ingest(stream_lines(spark, landing_dir), store).awaitTermination()

    landing_dir = str(tmp_path / "landing")
    pending_ids = []
    for batch_id, batch in enumerate(batches):
        land_payloads(make_df(spark, PAYLOADS, batch), landing_dir)
        if batch_id == 1:
            crash_before(BOOKS)
            with pytest.raises(StreamingQueryException, match="simulated crash"):
                run_ingest()
        run_ingest()
        pending_ids.append(
            sorted(
                row.payload_id for row in ingest.read_pending_responses(store).collect()
            )
        )

    assert pending_ids == [[1, 2], [5], [5]]
    assert collect_rows(ingest.summarize_store_by_pair(store)) == [
        ("x.example", "a", "b", 2, 30, 1, 2, 1, 50)
    ]

"""Ingest tests. All API responses, valid or malformed, are synthetic."""

import pytest

from tests.support import (
    NOON,
    assert_same_rows,
    at,
    make_book_body,
    make_candle,
    make_candle_body,
    make_config_body,
    run_duckdb_query,
    make_df,
    payload,
    collect_rows,
    run_reference_sql,
    write_tables,
)
from tidemark.functions.times import DAY, HOUR
from tidemark.plans.ingest import facts, jobs, staging
from tidemark.plans.ingest.archive import ARCHIVED_BOOKS
from tidemark.plans.ingest.collector import collect, route_payloads
from tidemark.plans.ingest.metric_feed import UNUSABLE_FEED_ROWS
from tidemark.plans.ingest.routing import REJECTS
from tidemark.schemas import (
    BOOKS,
    CANDLES,
    COLLECTOR_RUNS,
    EXCHANGES,
    MARKET_CONFIG,
    MARKETS,
    PAYLOADS,
    STAGED_CANDLES,
)
from tidemark.sources.landing import UNREADABLE_LINES, land_payloads
from tidemark.sources.store import Store
from tidemark.streaming.candles import merge_staged

DAY_START = at("2024-03-01")
RESPONSES = [
    payload(
        1, "config", make_config_body(("a_b", "a", "b", 10), ("a_b", "a", "c", 20))
    ),
    payload(
        2,
        "orderbook",
        make_book_body((100, 5, 2), (100, 7, 1), (90, 1, 1), (110, 2, 0)),
    ),
    payload(3, "orderbook", make_book_body((1, 1, 1))),
    payload(4, "orderbook", make_book_body(), NOON + HOUR),
    payload(5, "orderbook", "{", NOON + 2 * HOUR),
    payload(
        6,
        "orderbook",
        make_book_body((1, 2**62, 1), (2, 1, 2), (1, 2**62, 1)),
        NOON + 3 * HOUR,
    ),
    payload(
        7, "orderbook", make_book_body((1, 2**62, 1), (2, 2**62, 2)), NOON + 4 * HOUR
    ),
    payload(8, "candles", make_candle_body((DAY_START, 50)), NOON + HOUR),
    payload(9, "candles", make_candle_body((DAY_START, 40))),
    payload(
        10,
        "candles",
        make_candle_body((DAY_START, 3), hours=1),
        NOON + 2 * HOUR,
        period="1h",
    ),
    payload(11, "candles", make_candle_body((DAY_START, 1)), quote="unlisted"),
    payload(
        12, "config", make_config_body(("a_b", "a", "b", 10)), exchange="stray.example"
    ),
]


@pytest.fixture
def run_collection(spark, store, tmp_path):
    landing_dir = land_payloads(
        make_df(spark, PAYLOADS, RESPONSES * 2), str(tmp_path / "landing")
    )
    (tmp_path / "landing" / "cut.json").write_text('{"payload_id": 13, "exch')
    store[EXCHANGES].append(make_df(spark, EXCHANGES, [(1, "x.example")]))
    collector_runs_df = make_df(
        spark, COLLECTOR_RUNS, [(1, NOON, "z.example,x.example,y.example")]
    )
    return lambda: collect(collector_runs_df, landing_dir, store)


def assert_responses_ingested(store):
    assert_same_rows(
        store.read(EXCHANGES), [(1, "x.example"), (2, "z.example"), (3, "y.example")]
    )
    assert_same_rows(
        store.read(MARKETS), [(1, 1, "a_b", "a", "b"), (2, 1, "a_b", "a", "c")]
    )
    assert_same_rows(
        store.read(MARKET_CONFIG).select("market_id", "lot_size"), [(1, 10), (2, 20)]
    )
    levels = [(NOON, "buy", 90, 1), (NOON, "sell", 100, 12), (NOON, "sell", 110, 2)]
    levels += [(NOON + 4 * HOUR, "buy", 1, 2**62), (NOON + 4 * HOUR, "sell", 2, 2**62)]
    assert_same_rows(store.read(BOOKS), [(1, *level) for level in levels])
    assert_same_rows(
        store.read(CANDLES).select("time_open", "base_volume"), [(DAY_START, 50)]
    )
    expected_rejects = [(5, "response"), (6, "level"), (11, "market"), (12, "exchange")]
    assert_same_rows(
        store.read(REJECTS).select("payload_id", "stage"), expected_rejects
    )
    assert store.read(UNREADABLE_LINES).count() == 1
    assert_same_rows(
        store.read(facts.OVERSIZED_BOOKS).select("rate", "qty"), [(1, 2**63), (2, 1)]
    )


def test_collection_is_idempotent(store, run_collection):
    for _ in range(2):
        run_collection()
        assert_responses_ingested(store)


@pytest.mark.parametrize(
    "tables", [(EXCHANGES, MARKETS, MARKET_CONFIG, BOOKS), (CANDLES,)]
)
def test_collection_recovers_from_crash_before_each_write(
    store, run_collection, crash_before, tables
):
    for table in tables:
        crash_before(table)
        with pytest.raises(OSError):
            run_collection()
    run_collection()
    assert_responses_ingested(store)


def test_rejects_are_stored_with_reason_and_original_body(spark, data_dir, store):
    rejects_df = jobs.route_rejects(spark, data_dir, store.folder.path)
    assert_same_rows(
        rejects_df.drop("reason"), run_reference_sql(data_dir, "rejection_stages")
    )
    assert rejects_df.filter("coalesce(reason, '') = ''").isEmpty()
    stored_rejects_df = store.read(REJECTS).select(*PAYLOADS.columns)
    assert stored_rejects_df.subtract(Store(spark, data_dir).read(PAYLOADS)).isEmpty()


def test_each_staged_row_is_validated_or_quarantined_exactly_once(
    spark, awkward_dir, store
):
    jobs.enforce_not_null(spark, awkward_dir, store.folder.path)
    validated_df = store.read(staging.validated_table(CANDLES)).select("row_id")
    quarantined_df = store.read(staging.quarantine_table(CANDLES)).select("row_id")
    staged_ids = run_duckdb_query(
        awkward_dir, "SELECT DISTINCT row_id FROM staged_candles"
    )
    assert_same_rows(validated_df.union(quarantined_df), staged_ids)


def test_rejected_batches_are_quarantined_in_full(spark, awkward_dir, store):
    jobs.upsert_replace(spark, awkward_dir, store.folder.path)
    batches = run_reference_sql(awkward_dir, "enforce_not_null").to_pylist()
    rejected_batches = [
        (b["batch_id"], b["row_count"]) for b in batches if not b["replace_allowed"]
    ]
    quarantined_df = store.read(staging.quarantine_table(CANDLES))
    assert_same_rows(quarantined_df.groupBy("batch_id").count(), rejected_batches)


def test_staged_levels_are_either_appended_or_skipped(spark, tmp_path):
    valid_row = (1, "2024-03-01 12:00:00", "buy", 5, 6)
    staged_rows = [
        valid_row,
        valid_row,
        (1, "2024-02-30 00:00:00", "buy", 5, 6),
        (1, None, "buy", None, 6),
    ]
    store_dir = write_tables(
        tmp_path, books=[(1, NOON, "buy", 5, 6)], staged_levels=staged_rows
    )
    assert jobs.snapshot_append(spark, store_dir, store_dir).count() == 2

    store = Store(spark, store_dir)
    assert_same_rows(store.read(BOOKS), [(1, NOON, "buy", 5, 6)] * 3)
    reasons_df = store.read(staging.SKIPPED_LEVELS).select("reason")
    assert_same_rows(reasons_df, [("invalid time",), ("null in rate, snapshot_text",)])


def test_invalid_feed_rows_are_stored_with_reason(spark, awkward_dir, store):
    for _ in range(2):
        loaded_df = jobs.load_metric_feed(spark, awkward_dir, store.folder.path)
    assert_same_rows(loaded_df, run_reference_sql(awkward_dir, "load_metric_feed"))
    invalid_df = store.read(UNUSABLE_FEED_ROWS)
    reasons = ["no asset", "unknown metric", "invalid time", "invalid value"]
    assert_same_rows(
        invalid_df.select("reason").distinct(), [(reason,) for reason in reasons]
    )
    assert invalid_df.count() == invalid_df.select("feed_id").distinct().count()


def test_rerun_deduplicates_rejects_and_removes_resolved_ones(spark, tmp_path):
    responses = [RESPONSES[payload_id - 1] for payload_id in (1, 2, 5, 11)] * 2
    tables = {
        "exchanges": [],
        "markets": [],
        "market_config": [],
        "payloads": responses,
    }
    store_dir = write_tables(
        tmp_path, collector_runs=[(1, NOON, "x.example")], **tables
    )

    def assert_rejects(*expected):
        returned_df = jobs.route_rejects(spark, store_dir, store_dir)
        for rejects_df in (returned_df, Store(spark, store_dir).read(REJECTS)):
            assert_same_rows(
                rejects_df.select("payload_id", "stage"), [(5, "response"), *expected]
            )

    assert_rejects((1, "exchange"), (2, "exchange"), (11, "exchange"))
    jobs.register_exchanges(spark, store_dir, store_dir)
    assert_rejects((2, "market"), (11, "market"))
    jobs.refresh_markets(spark, store_dir, store_dir)
    assert_rejects((11, "market"))


@pytest.mark.parametrize("kinds", [("staged", "payload"), ("payload", "staged")])
def test_ids_break_ties_only_within_same_source_kind(spark, tmp_path, kinds):
    dimension_tables = {
        "exchanges": [(1, "x.example")],
        "markets": [(1, 1, "a_b", "a", "b")],
    }
    store = Store(spark, write_tables(tmp_path, **dimension_tables))

    def upsert_and_get_volume(kind, record_id):
        if kind == "staged":
            row = (record_id, 1, *make_candle(1, NOON, record_id))
            merge_staged(store, make_df(spark, STAGED_CANDLES, [row]))
        else:
            payloads_df = make_df(
                spark,
                PAYLOADS,
                [payload(record_id, "candles", make_candle_body((NOON, record_id)))],
            )
            facts.merge_candles(store, route_payloads(store, payloads_df, ["candles"]))
        return store.read(CANDLES).first().base_volume

    first_kind, second_kind = kinds
    assert upsert_and_get_volume(first_kind, 900) == 900
    assert (
        upsert_and_get_volume(second_kind, 5)
        == upsert_and_get_volume(second_kind, 4)
        == 5
    )


def test_rebuild_records_order_book_rejects_without_storing_books(
    spark, tmp_path, store
):
    input_dir = write_tables(
        tmp_path / "input", payloads=RESPONSES[:5], asset_metrics=[]
    )
    jobs.collect_and_report(spark, input_dir, store.folder.path)
    assert collect_rows(store.read(REJECTS).select("payload_id", "kind")) == [
        (5, "orderbook")
    ]
    assert store.read(BOOKS).isEmpty()


def test_archiving_recovers_from_crash_before_each_write_and_is_idempotent(
    spark, tmp_path, crash_before
):
    expired_rows = [(1, NOON - 3 * DAY - HOUR, "buy", 5, 6)] * 2
    times = [NOON - 3 * DAY, NOON - 2 * DAY - HOUR, NOON - 2 * DAY, NOON]
    retained_rows = [(1, time, "buy", 5, 6) for time in times] + [
        (2, *expired_rows[0][1:])
    ]
    store_dir = write_tables(tmp_path, books=expired_rows + retained_rows)
    for table in (ARCHIVED_BOOKS, BOOKS):
        crash_before(table)
        with pytest.raises(OSError):
            jobs.archive_old_books(spark, store_dir, store_dir)
    jobs.archive_old_books(spark, store_dir, store_dir)
    files_before_rerun = set(tmp_path.rglob("*"))
    jobs.archive_old_books(spark, store_dir, store_dir)
    assert set(tmp_path.rglob("*")) == files_before_rerun
    assert_same_rows(Store(spark, store_dir).read(BOOKS), retained_rows)
    assert_same_rows(Store(spark, store_dir).read(ARCHIVED_BOOKS), expired_rows)

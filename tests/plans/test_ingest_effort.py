"""Test that ingest avoids recomputation and partitions work evenly. API responses are synthetic."""

import pytest
from pyspark.sql.functions import input_file_name

from tests.support import (
    NOON,
    assert_same_rows,
    make_book_body,
    make_candle_body,
    make_config_body,
    make_df,
    payload,
    get_physical_plan,
    get_plan_metrics,
    write_tables,
)
from tidemark.functions.amounts import fitting_sum
from tidemark.functions.times import DAY, HOUR
from tidemark.plans.ingest import collector, jobs
from tidemark.plans.ingest.routing import REJECTS
from tidemark.schemas import BOOKS, CANDLES, PAYLOADS, STORED_TABLES
from tidemark.scratch import materialize
from tidemark.sources.landing import land_payloads, read_lines
from tidemark.sources.store import Store, StoredTable
from tidemark.streaming.ingest import (
    BOOK_CLAIMS,
    PENDING_PAYLOADS,
    apply_lines,
    summarize_store_by_pair,
)

CONFIG_PAYLOAD = payload(1, "config", make_config_body(("a_b", "a", "b", 10)))


def land_and_read_payloads(spark, responses):
    return read_lines(
        spark, land_payloads(make_df(spark, PAYLOADS, responses).coalesce(1))
    )


@pytest.fixture
def last_writes(monkeypatch):
    """Capture the last DataFrame written to each table, keyed by table name."""
    writes, original_write = {}, StoredTable._write

    def spy_write(stored_table, df, *args):
        writes[stored_table.table.name] = df
        return original_write(stored_table, df, *args)

    monkeypatch.setattr(StoredTable, "_write", spy_write)
    return writes


def max_operator_output_rows(df):
    """Execute ``df`` and return the largest output row count of any operator, including scans."""
    df.collect()
    return max(get_plan_metrics(df, "numOutputRows"))


def test_batch_parses_config_payloads_once(spark, store, monkeypatch):
    plans = []

    def spy_materialize(df, *args, **options):
        plans.append(get_physical_plan(df))
        return materialize(df, *args, **options)

    monkeypatch.setattr(collector, "materialize", spy_materialize)
    responses = [
        payload(
            1, "config", make_config_body(("a_b", "a", "b", 10), ("a_c", "a", "c", 10))
        ),
        payload(2, "config", "{}"),
        payload(
            3, "orderbook", make_book_body((5, 2**62, 1), (5, 2**62, 1), (5, -3, 1))
        ),
        payload(
            4, "orderbook", make_book_body((5, -(2**63), 1), (5, -1, 1)), quote="c"
        ),
    ]
    apply_lines(store, land_and_read_payloads(spark, responses * 2))
    assert sum("StructField(assets" in plan for plan in plans) == 1
    assert_same_rows(store.read(BOOKS).select("rate", "qty"), [(5, 2**63 - 3)])
    rejects_df = store.read(REJECTS).select("payload_id", "stage", "body")
    assert_same_rows(rejects_df, [(2, "body", "{}"), (4, "level", responses[3][-1])])


def test_each_table_write_scans_only_its_own_payloads(spark, store, last_writes):
    responses = [
        CONFIG_PAYLOAD,
        payload(2, "orderbook", make_book_body((5, 1, 1))),
        payload(3, "candles", make_candle_body((NOON, 50))),
        payload(4, "orderbook", "{"),
        payload(5, "orderbook", make_book_body(), quote="unlisted"),
    ]
    apply_lines(store, land_and_read_payloads(spark, responses))
    for table in (BOOK_CLAIMS, BOOKS, CANDLES, REJECTS, PENDING_PAYLOADS):
        assert max_operator_output_rows(last_writes[table.name]) == 1, table.name


def test_batch_does_not_scan_levels_stored_earlier_that_day(spark, store, last_writes):
    deep_book_body = make_book_body(*((rate, 1, 1) for rate in range(50)))
    later_payload = payload(3, "orderbook", make_book_body((5, 1, 1)), NOON + HOUR)
    apply_lines(
        store,
        land_and_read_payloads(
            spark, [CONFIG_PAYLOAD, payload(2, "orderbook", deep_book_body)]
        ),
    )
    apply_lines(store, land_and_read_payloads(spark, [later_payload]))
    assert max_operator_output_rows(last_writes[BOOKS.name]) < 50
    apply_lines(store, land_and_read_payloads(spark, [later_payload]))
    assert store.read(BOOKS).count() == 51


def test_invalid_payloads_are_preserved_and_empty_batches_are_noops(spark, store):
    kinds = ["", "a/b=c", "__HIVE_DEFAULT_PARTITION__"]
    invalid_payloads = [payload(10 + i, kind, "{}") for i, kind in enumerate(kinds)]
    invalid_payloads += [
        payload(2, "orderbook", None),
        payload(3, "orderbook", make_book_body(), base=None),
    ]
    empty_payloads = [
        payload(4, "orderbook", make_book_body()),
        payload(5, "candles", make_candle_body()),
    ]
    store.create(*STORED_TABLES)
    for batch in ([], [CONFIG_PAYLOAD, *invalid_payloads, *empty_payloads] * 2, []):
        apply_lines(store, land_and_read_payloads(spark, batch))
    assert_same_rows(store.read(REJECTS).select(*PAYLOADS.columns), invalid_payloads)
    assert_same_rows(
        summarize_store_by_pair(store), [("x.example", "a", "b", 1, 10, 0, 0, 0, 0)]
    )


def write_order_book_tables(output_dir, books, responses):
    return write_tables(
        output_dir,
        collector_runs=[(1, NOON, "x.example")],
        exchanges=[(1, "x.example")],
        markets=[(1, 1, "a_b", "a", "b")],
        market_config=[],
        candles=[],
        books=books,
        payloads=responses,
    )


def test_collection_and_summary_share_single_books_scan(spark, tmp_path, last_writes):
    today_rows = [(1, NOON, "buy", rate, 1) for rate in range(50)]
    historical_rows = [(1, NOON - days * DAY, "buy", 5, 1) for days in range(1, 51)]
    responses = [
        payload(n, "orderbook", make_book_body((5, 7, 1)), NOON + n * HOUR)
        for n in (0, 1)
    ]
    summary_df = jobs.ingest_all(
        spark,
        write_order_book_tables(tmp_path, today_rows + historical_rows, responses),
    )
    assert max_operator_output_rows(summary_df) < 50
    assert max_operator_output_rows(last_writes[BOOKS.name]) < 50
    assert_same_rows(summary_df, [("x.example", 1, 0, 101, 0, 107, 0)])


@pytest.mark.parametrize("count", [0, 3])
def test_summary_matches_written_tables_for_edge_case_books(spark, tmp_path, count):
    books = [(1, NOON, "buy", 5, 2**62)] * 2 + [
        (1, None, None, None, None),
        (None, NOON, "", 5, 1),
    ]
    bodies = [
        make_book_body((5, 7, 1)),
        make_book_body((5, 2**62, 1), (5, 2**62, 1)),
        make_book_body(),
    ]
    responses = [
        payload(n, "orderbook", bodies[n], NOON + n * HOUR) for n in range(count)
    ]
    store_dir = write_order_book_tables(tmp_path, books, responses * 2)
    summary_df = jobs.ingest_all(spark, store_dir, store_dir)
    level_count, total_qty = (4, 2**64) if responses else (3, 2**63)
    for actual in (
        summary_df,
        collector.summarise_store_by_exchange(Store(spark, store_dir)),
    ):
        assert_same_rows(actual, [("x.example", 1, 0, level_count, 0, total_qty, 0)])


def test_payload_staging_respects_max_records_per_file(spark, store, monkeypatch):
    monkeypatch.setattr(collector, "_PAYLOADS_PER_FILE", 10)
    lines_df = land_and_read_payloads(
        spark, [payload(n, "orderbook", make_book_body()) for n in range(25)]
    )
    rows_per_file_df = (
        collector.parse_landed_lines(store, lines_df).groupBy(input_file_name()).count()
    )
    assert_same_rows(rows_per_file_df.select("count"), [(10,), (10,), (5,)])


def test_fitting_sum_is_exact_when_partial_sums_overflow(spark):
    max_long = 2**63 - 1
    groups = [
        [max_long, max_long, -max_long],
        [-max_long, -max_long, max_long, -1],
        [2**32 - 1] * 3,
        [-1, None],
        [None],
    ]
    rows = [(key, value) for key, values in enumerate(groups) for value in values]
    actual = (
        make_df(spark, "key int, qty bigint", rows)
        .groupBy("key")
        .agg(fitting_sum("qty"))
    )
    assert_same_rows(
        actual, [(key, sum(filter(None, values))) for key, values in enumerate(groups)]
    )

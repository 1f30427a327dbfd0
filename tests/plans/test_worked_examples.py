"""Test jobs against hand-calculated results. All API responses are synthetic."""

from datetime import date

import pytest

from tests.support import (
    NOON,
    assert_same_rows,
    at,
    make_book_body,
    make_candle,
    make_candle_body,
    make_config_body,
    payload,
    collect_rows,
    write_tables,
)
from tidemark.catalog import discover_jobs
from tidemark.functions.times import DAY, HOUR, MICROSECOND

MARKETS = [(1, 1, "a_x", "a", "x"), (2, 1, "b_x", "b", "x"), (3, 9, "c_x", "c", "x")]
MARKET_CONFIGS = [(market_id, 1, 1, 1, 1, 10, 1, NOON) for market_id in (1, 2)]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: discover_jobs()[job_name](
        spark, write_tables(tmp_path, **tables)
    )


def make_order_book(snapshot_ts, bid, ask, market_id=1):
    return [
        (market_id, snapshot_ts, "buy", bid, 1),
        (market_id, snapshot_ts, "sell", ask, 1),
    ]


def test_sort_jobs_return_rows_in_key_order(spark, awkward_dir):
    for job_name, sort_columns in (
        ("sort_by_time", ["time_open", "market_id"]),
        ("sort_by_rate", ["market_id", "snapshot_ts", "rate"]),
    ):
        keys = collect_rows(
            discover_jobs()[job_name](spark, awkward_dir).toArrow().select(sort_columns)
        )
        assert len(keys) > 100 and keys == sorted(keys)


def test_point_in_time_volumes_use_conversion_factor_as_of_fetch_time(run):
    def make_config_payload(payload_id, hours, factor):
        body = make_config_body(("a_b", "a", "b", 1), factor=factor)
        return payload(payload_id, "config", body, NOON + hours * HOUR)

    def make_candle_payload(payload_id, hours, *days_ago):
        body = make_candle_body(
            *((NOON - age * DAY, 1000 * payload_id) for age in days_ago)
        )
        return payload(payload_id, "candles", body, NOON + hours * HOUR)

    payloads = [
        make_candle_payload(1, 0, 3),
        make_config_payload(2, 1, 10),
        make_candle_payload(3, 2, 2, 1),
        make_config_payload(4, 3, 1000),
    ]
    result_df = run(
        "point_in_time_volumes", payloads=[*payloads, make_candle_payload(5, 3, 1)]
    )
    volumes_by_age = {3: (None, None), 2: (300.0, 0.7), 1: (5.0, 0.007)}
    expected = [(NOON - age * DAY, *volumes) for age, volumes in volumes_by_age.items()]
    assert_same_rows(result_df.select("time_open", "base_vol", "quote_vol"), expected)


def test_data_is_stale_when_over_48_hours_behind_latest_of_same_kind(run):
    cutoff = NOON - 48 * HOUR
    result_df = run(
        "data_freshness",
        markets=MARKETS,
        market_config=MARKET_CONFIGS,
        books=make_order_book(NOON, 1, 2)
        + make_order_book(cutoff, 1, 2, 2)
        + make_order_book(cutoff - MICROSECOND, 1, 2, 3),
        candles=[make_candle(2, NOON, fetched_at=NOON - 9 * DAY)],
    )
    assert_same_rows(
        result_df.select("market_id", "last_book", "stale"),
        [
            (1, NOON, "candles"),
            (2, cutoff, ""),
            (3, cutoff - MICROSECOND, "config,book,candles"),
        ],
    )


def test_spread_is_weighted_by_quote_duration_within_each_day(run):
    quotes = [(0, 99, 101), (3, 105, 100), (6, 95, 105), (38, 1, 2)]
    books = [
        row
        for hours, *rates in quotes
        for row in make_order_book(NOON + hours * HOUR, *rates)
    ]
    hour_micros = 3_600_000_000
    assert_same_rows(
        run("time_weighted_spread", books=books),
        [
            (
                1,
                date(2024, 3, 1),
                12 * hour_micros,
                9 * hour_micros,
                (3 * 200 + 6 * 1000) / 9,
            ),
            (1, date(2024, 3, 2), 24 * hour_micros, 24 * hour_micros, 1000.0),
            (1, date(2024, 3, 3), 2 * hour_micros, 2 * hour_micros, 1000.0),
        ],
    )


def test_reappearing_price_level_has_two_lifetimes(run):
    days = [NOON + i * DAY for i in range(4)]
    quantities = [(0, 2), (1, 3), (1, 3), (1, 4), (2, 0), (3, 1)]
    assert_same_rows(
        run(
            "level_lifetimes",
            books=[(1, days[day], "buy", 50, qty) for day, qty in quantities],
        ),
        [(1, "buy", 50, *days[:3], 2, 7), (1, "buy", 50, days[3], days[3], None, 1, 1)],
    )


def test_candle_quotes_include_open_time_and_exclude_close_time(run):
    quotes = [(-1, 1, 3), (0, 9, 11), (13, 15, 25), (14, 30, 20), (24, 39, 41)]
    books = [
        row
        for hours, *rates in quotes
        for row in make_order_book(NOON + hours * HOUR, *rates)
    ]
    candles = [
        make_candle(1, NOON),
        make_candle(1, NOON + 12 * HOUR, close=40),
        make_candle(2, NOON),
    ]
    assert_same_rows(
        run("candle_quotes", candles=candles, books=books),
        [
            (1, NOON, 2, 3500.0, 20.0, 10, 1),
            (1, NOON + 12 * HOUR, 2, 2750.0, 40.0, 40, 1),
        ],
    )


def test_complete_run_requires_valid_book_and_daily_candles_for_each_pair(run):
    two_pair_config = make_config_body(
        ("a_b", "a", "b", 1), ("again", "a", "b", 1), ("a_c", "a", "c", 1)
    )
    second_run_ts = NOON + HOUR
    payloads = [
        payload(1, "config", two_pair_config),
        payload(2, "orderbook", make_book_body()),
        payload(3, "orderbook", "{", quote="c"),
        payload(4, "candles", make_candle_body(), period="1h"),
        payload(5, "config", make_config_body(("a_b", "a", "b", 1)), second_run_ts),
        payload(6, "candles", make_candle_body(), second_run_ts),
        payload(7, "orderbook", make_book_body(), second_run_ts + DAY),
    ]
    assert_same_rows(
        run("run_completeness", payloads=payloads),
        [
            ("x.example", NOON, 2, 1, 0, False),
            ("x.example", second_run_ts, 1, 1, 1, True),
        ],
    )


def test_top_markets_are_ranked_within_weeks_starting_monday(run):
    sunday = at("2024-01-07")
    monday = at("2024-01-08")
    result_df = run(
        "top_markets",
        markets=MARKETS,
        market_config=MARKET_CONFIGS,
        candles=[
            make_candle(1, sunday),
            make_candle(1, monday),
            make_candle(2, monday, 50),
            make_candle(3, monday),
        ],
        asset_metrics=[
            ("a", sunday, 2, 0, 0),
            ("a", monday, 1, 0, 0),
            ("b", monday, 6, 0, 0),
        ],
    )
    assert_same_rows(
        result_df,
        [
            (date(2024, 1, 1), 1, 1, "a_x", 20.0, 1.0, None),
            (date(2024, 1, 8), 1, 2, "b_x", 30.0, 0.75, None),
            (date(2024, 1, 8), 2, 1, "a_x", 10.0, 0.25, 20.0),
        ],
    )


def test_market_overview_includes_markets_with_missing_data(run):
    close_by_age = {0: 0, 1: 3 * 10**8, 7: 5, 8: 2 * 10**8, 30: 9}
    result_df = run(
        "market_overview",
        exchanges=[(1, "x.example")],
        markets=MARKETS[::2],
        market_config=MARKET_CONFIGS,
        candles=[
            make_candle(1, NOON - age * DAY, close=close)
            for age, close in close_by_age.items()
        ],
        books=make_order_book(NOON, 99, 101)
        + make_order_book(NOON - DAY, 1, 2, 3)
        + make_order_book(NOON, 5, 5, 3),
        asset_metrics=[("a", NOON - 30 * DAY, 2.0, 0, 0)],
    )
    assert_same_rows(
        result_df,
        [
            (1, "x.example", "a_x", 30.0, 1.5, 20.0, 40.0, 80.0, NOON, 200.0),
            (3, None, "c_x", None, None, 0.0, 0.0, 0.0, NOON, None),
        ],
    )


def test_profile_compares_values_using_native_column_types(spark, tmp_path):
    dst_gap_ts = at("2024-03-10 02:30:00.5")
    rows = [
        (9, dst_gap_ts, "a", None, 2**63 - 1),
        (10, at("1969-12-31 23:59:59.25"), "B", None, 1),
    ]
    input_dir = write_tables(
        tmp_path, books=[*rows, (10, None, None, None, None)], exchanges=[]
    )
    earliest = "1969-12-31 23:59:59.250000"
    assert_same_rows(
        discover_jobs()["profile_store"](spark, input_dir, "books,exchanges"),
        [
            ("books", "market_id", 3, 0, 2, "9", "10", "10", 2),
            (
                "books",
                "snapshot_ts",
                3,
                1,
                2,
                earliest,
                "2024-03-10 02:30:00.500000",
                earliest,
                1,
            ),
            ("books", "side", 3, 1, 2, "B", "a", "B", 1),
            ("books", "rate", 3, 3, 0, None, None, None, 0),
            ("books", "qty", 3, 1, 2, "1", "9223372036854775807", "1", 1),
            ("exchanges", "exchange_id", 0, 0, 0, None, None, None, 0),
            ("exchanges", "name", 0, 0, 0, None, None, None, 0),
        ],
    )
    with pytest.raises(ValueError, match="unknown table"):
        discover_jobs()["profile_store"](spark, input_dir, ["trades"])


def test_schema_drift_reports_added_and_removed_fields(run):
    bodies = [
        '{"a": "gone", "a": [1, -0, 1.0, 1e2, 9223372036854775808], "b": null}',
        '{"\\u0061": [7, {"c": true}]}',
        '{"a": NaN}',
        "{} {}",
    ]
    payloads = [
        payload(n, "odd", body, NOON + n * HOUR) for n, body in enumerate(bodies)
    ]
    payloads.append(payload(9, "odd", "1", status=500))
    result_df = run("response_schema_drift", payloads=payloads * 2)
    assert_same_rows(
        result_df.select(
            "path", "json_type", "value_count", "share", "appeared", "vanished"
        ),
        [
            ("$", "object", 2, 1.0, False, False),
            ("$.a", "array", 2, 1.0, False, False),
            ("$.a[]", "integer", 3, 1.0, False, False),
            ("$.a[]", "number", 3, 0.5, False, True),
            ("$.a[]", "object", 1, 0.5, True, False),
            ("$.a[].c", "boolean", 1, 0.5, True, False),
            ("$.b", "null", 1, 0.5, False, True),
        ],
    )

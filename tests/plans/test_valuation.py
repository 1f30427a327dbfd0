from datetime import timedelta

import pytest

from tests.support import (
    assert_same_rows,
    at,
    make_candle,
    make_df,
    collect_rows,
    write_tables,
)
from tidemark.plans.valuation import jobs
from tidemark.plans.valuation.pricing import convert_value_usd
from tidemark.plans.valuation.refresh import DAILY_VOLUME, REPORT_CALENDAR, build_report
from tidemark.schemas import ASSET_METRICS, CANDLES
from tidemark.sources.store import Store

FIRST, SECOND = at("2018-01-01"), at("2018-01-02")


def convert_to_usd(spark, holdings, prices):
    holdings_df = make_df(spark, "held timestamp, coin string, amount double", holdings)
    metrics_df = make_df(
        spark, ASSET_METRICS, [(*price, None, None) for price in prices]
    )
    converted_df = convert_value_usd(holdings_df, metrics_df, "held", "coin", "amount")
    assert converted_df.columns == [*holdings_df.columns, "price_time", "amount_usd"]
    return [row.amount_usd for row in converted_df.orderBy("amount").collect()]


def test_rows_with_same_timestamp_are_converted_independently(spark):
    holdings = [
        (FIRST, "a.chain", 2.0),
        (FIRST, "b", 3.0),
        (FIRST, None, 4.0),
        (None, "b", 5.0),
    ]
    prices = [("a", FIRST, 100.0), ("b", FIRST, 7.0)]
    assert convert_to_usd(spark, holdings, prices) == [200.0, 21.0, None, None]


def test_day_without_relevant_prices_falls_back_to_previous_price(spark):
    prices = [("a", FIRST, 100.0), ("unrelated", SECOND, 5.0)]
    assert convert_to_usd(spark, [(FIRST, "a", 1.0), (SECOND, "a", 2.0)], prices) == [
        100.0,
        200.0,
    ]


def test_asset_missing_from_price_snapshot_does_not_fall_back(spark):
    holdings = [(FIRST, "a", 1.0), (SECOND, "a", 2.0), (SECOND, "b", 3.0)]
    prices = [("a", FIRST, 100.0), ("b", SECOND, 5.0)]
    assert convert_to_usd(spark, holdings, prices) == [100.0, None, 15.0]


def test_ignores_prices_before_first_input_day(spark):
    assert convert_to_usd(spark, [(SECOND, "a", 1.0)], [("a", FIRST, 100.0)]) == [None]


def test_uses_latest_intraday_price_as_of_each_row(spark):
    times = [FIRST + timedelta(seconds=n**2) for n in range(1, 400)]
    prices = [("a", time, float(n)) for n, time in enumerate(times)]
    holdings = [
        (time + timedelta(seconds=2), "a", 1.0 + n) for n, time in enumerate(times)
    ]
    assert convert_to_usd(spark, holdings, prices) == [
        n * (n + 1) for n in range(len(times))
    ]


def test_chained_conversions_preserve_all_columns(spark):
    schema = "_time timestamp, _root string, _price double, asset string, _slot double"
    df = make_df(
        spark, schema, [(FIRST, "a", 1.0, "a", 1.0), (SECOND, "a", 2.0, "b", 3.0)]
    )
    metrics_df = make_df(
        spark, ASSET_METRICS, [("a", FIRST, 10.0, 0, 0), ("b", SECOND, 7.0, 0, 0)]
    )
    converted_df = convert_value_usd(df, metrics_df, "_time", "_root", "_price")
    chained_df = convert_value_usd(
        converted_df, metrics_df, "_time", "asset", "_slot", into="fee"
    )
    assert chained_df.columns == [
        *df.columns,
        "price_time",
        "_price_usd",
        "_slot_price_time",
        "fee",
    ]
    assert sorted(collect_rows(chained_df))[1] == (
        SECOND,
        "a",
        2.0,
        "b",
        3.0,
        FIRST,
        20.0,
        SECOND,
        21.0,
    )


@pytest.mark.parametrize(
    "time",
    [
        "DATE '2018-01-01'",
        "TIMESTAMP_NTZ '2018-01-01 23:59:59'",
        "'2018-01-01 23:59:59'",
    ],
)
def test_naive_timestamps_are_utc_regardless_of_session_timezone(spark, time):
    df = spark.sql(f"SELECT {time} AS held, 'a' AS coin, 2 AS amount")
    metrics_df = make_df(
        spark, ASSET_METRICS, [("a", FIRST, 10.0, 0, 0), ("a", SECOND, 7.0, 0, 0)]
    )
    converted_df = convert_value_usd(df, metrics_df, "held", "coin", "amount")
    assert converted_df.dtypes[0] == df.dtypes[0]
    assert collect_rows(converted_df.select("price_time", "amount_usd")) == [
        (FIRST, 20.0)
    ]


def test_daily_report_is_sorted_by_day_and_market(spark, sample_dir):
    keys = collect_rows(
        jobs.daily_usd_volume(spark, sample_dir).select("day", "market")
    )
    assert keys == sorted(keys)


@pytest.fixture
def newcomer_dir(tmp_path):
    """Write input tables with a staged first candle for a new asset, ``b``.

    Loading it adds the January price of ``b`` to the price calendar; ``a`` has no price at that time.
    """
    days = [at("2023-12-01"), at("2024-01-01"), at("2024-02-01")]
    return write_tables(
        tmp_path,
        markets=[(1, 1, "a_x", "a", "x"), (2, 1, "b_x", "b", "x")],
        market_config=[
            (market_id, 1, 1, 1, 1, 10, 10, days[0]) for market_id in (1, 2)
        ],
        candles=[make_candle(1, day) for day in days],
        staged_candles=[(1, 1, *make_candle(2, days[2]))],
        asset_metrics=[
            (asset, days[i], 3.0, 0.0, 0.0) for asset, i in zip("abab", (0, 1, 2, 2))
        ],
    )


def assert_report_refreshed(report_df):
    expected = [("a_x", 30.0), ("a_x", 0.0), ("a_x", 30.0), ("b_x", 30.0)]
    assert (
        collect_rows(report_df.orderBy("day", "market").select("market", "usd_volume"))
        == expected
    )


def test_refresh_rewrites_only_affected_partitions(spark, newcomer_dir):
    report_df = jobs.refresh_daily_volume(spark, newcomer_dir, newcomer_dir)
    assert_report_refreshed(report_df)
    assert_same_rows(
        report_df.select("usd_before"), [(30.0,), (30.0,), (30.0,), (None,)]
    )
    files = Store(spark, newcomer_dir).read(DAILY_VOLUME).inputFiles()
    assert all(("00000001" in file) == ("2023-12" in file) for file in files)

    jobs.refresh_daily_volume(spark, newcomer_dir, newcomer_dir)
    assert set(Store(spark, newcomer_dir).read(DAILY_VOLUME).inputFiles()) == set(files)


def test_interrupted_refresh_can_be_retried(spark, newcomer_dir, crash_before):
    for table in (REPORT_CALENDAR, CANDLES):
        crash_before(table)
        with pytest.raises(OSError):
            jobs.refresh_daily_volume(spark, newcomer_dir, newcomer_dir)
    assert_report_refreshed(
        jobs.refresh_daily_volume(spark, newcomer_dir, newcomer_dir)
    )


def test_rebuild_drops_emptied_month_partition(spark, newcomer_dir):
    store = Store(spark, newcomer_dir)
    build_report(store, store.read(ASSET_METRICS))
    store[CANDLES].replace(make_df(spark, CANDLES, []), ["2023-12-01"])
    build_report(store, store.read(ASSET_METRICS))
    assert sorted(day.month for day, *_ in collect_rows(store.read(DAILY_VOLUME))) == [
        1,
        2,
    ]

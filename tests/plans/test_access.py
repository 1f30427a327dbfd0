import math
from datetime import date, datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from tests.support import (
    make_arrow_table,
    at,
    run_duckdb_query,
    get_physical_plan,
    collect_rows,
    write_tables,
)
from tidemark.plans.access import jobs
from tidemark.plans.ingest.jobs import load_metric_feed, vendor_metric_series
from tidemark.plans.steps.jobs import metric_pivot


def test_metric_table_sorts_rows_by_date_and_asset_columns_by_name(spark, tmp_path):
    prices = {"tazu": 700.0, "a.b": 13_000.0, "mirv": 100.0, "other": 1.0}
    rows = [
        (
            asset,
            at(f"2018-01-0{day}"),
            math.nan if price + day == 103 else price + day,
            None,
            None,
        )
        for day in (5, 3, 1, 2, 4)
        for asset, price in prices.items()
    ]
    non_utc_start = datetime(2018, 1, 3, 1, tzinfo=timezone(timedelta(hours=3)))
    input_dir = write_tables(tmp_path, asset_metrics=rows)
    metrics_df = jobs.metric_table(
        spark,
        input_dir,
        "price_usd",
        ["mirv", "a.b", "tazu"],
        non_utc_start,
        date(2018, 1, 4),
    )
    assert metrics_df.columns == ["date", "a.b", "mirv", "tazu"]
    assert collect_rows(metrics_df) == [
        (at("2018-01-02"), 13_002.0, 102.0, 702.0),
        (at("2018-01-03"), 13_003.0, None, 703.0),
        (at("2018-01-04"), 13_004.0, 104.0, 704.0),
    ]


def test_pivot_excludes_dates_of_unselected_assets(spark, tmp_path):
    rows = [
        ("a", at("2024-01-01"), 1.0, 2.0, 3.0),
        ("other", at("2024-01-02"), 1.0, 2.0, 3.0),
    ]
    pivot_df = metric_pivot(
        spark, write_tables(tmp_path, asset_metrics=rows), assets=["a"]
    )
    assert collect_rows(pivot_df) == [(at("2024-01-01"), 2.0)]


def test_new_metric_is_queryable_from_column_or_feed(spark, tmp_path):
    day = at("2024-01-01")
    timestamp_str = "2024-01-01T02:00:00+02:00"
    feed = [
        (1, "a", "Fees", timestamp_str, "7", day),
        (2, "a", "hash.rate", timestamp_str, "9", day),
    ]
    store_dir = write_tables(tmp_path, metric_feed=feed)
    wide_table = make_arrow_table(
        "asset string, time timestamp, hash.rate bigint", [("a", day, 5)]
    )
    pq.write_table(wide_table, tmp_path / "asset_metrics.parquet")

    def query_metric(metric, **options):
        return collect_rows(
            jobs.metric_table(spark, store_dir, metric, ["a"], **options)
        )

    with pytest.raises(ValueError, match="unknown metric"):
        query_metric("Fees")
    load_metric_feed(spark, store_dir, store_dir)
    vendor_metric_series(spark, store_dir, store_dir)
    assert query_metric("hash.rate") == [(day, 5.0)] and query_metric("Fees") == [
        (day, 7.0)
    ]
    assert (
        query_metric("hash.rate", from_series=True) == [(day, 9.0)]
        and query_metric("fees") == []
    )


def test_metric_table_raises_on_duplicate_asset_and_date(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, asset_metrics=[("velk", at("2024-01-01"), None, 1.0, 1.0)] * 2
    )
    with pytest.raises(SparkRuntimeException, match="several rows"):
        jobs.metric_table(spark, input_dir).collect()


def test_scan_without_options_returns_full_table(spark, sample_dir):
    actual = jobs.table_scan(spark, sample_dir, "market_config")
    assert sorted(collect_rows(actual)) == sorted(
        collect_rows(run_duckdb_query(sample_dir, "FROM market_config"))
    )


def test_scan_raises_on_unknown_table_or_column(spark, sample_dir):
    with pytest.raises(ValueError, match="unknown table"):
        jobs.table_scan(spark, sample_dir, "trades")
    with pytest.raises(AnalysisException):
        jobs.table_scan(spark, sample_dir, "books", ["price"])


def test_scan_applies_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(
        jobs.table_scan(spark, sample_dir, "books", ["qty"], "side = 'sell'")
    )
    assert "EqualTo(side,sell)" in plan
    assert "ReadSchema: struct<side:string,qty:bigint>" in plan


def test_sql_parameter_binding_prevents_injection(spark, sample_dir):
    statement = "SELECT count(*) FROM exchanges WHERE name = :name"
    result = jobs.sql_query(spark, sample_dir, statement, {"name": "x' OR '1' = '1"})
    assert collect_rows(result) == [(0,)]

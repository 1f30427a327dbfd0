"""Test that partition sizes stay bounded as order book history grows."""

import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from tests.support import (
    NOON,
    assert_same_rows,
    make_df,
    run_reference_sql,
    write_tables,
)
from tidemark.functions.times import DAY
from tidemark.operators import hot_keys
from tidemark.plans.books import history, jobs

ROWS_PER_TASK = 200


@pytest.fixture
def books_dir(tmp_path, monkeypatch):
    """Write order books with 12 times the target rows per task and return the directory."""
    monkeypatch.setattr(hot_keys, "PARTITION_ROWS", ROWS_PER_TASK)
    market_ids = range(100)
    books = [
        (market_id, NOON + day * DAY, side, rate, 1 + (market_id + day) % 3)
        for market_id in market_ids
        for day in range(6)
        for side in ("buy", "sell")
        for rate in (5, 10 + day)
    ]
    return write_tables(
        tmp_path / "books",
        books=books + books[::50],
        markets=[
            (market_id, 1, f"m{market_id}", f"a{market_id}", "b")
            for market_id in market_ids
        ],
        market_config=[(market_id, 1, 1, 1, 1, 1, 1, NOON) for market_id in market_ids],
    )


def max_partition_size(df, partition_expr):
    return df.withColumn("part", partition_expr).toPandas()["part"].value_counts().max()


def assert_correct_with_bounded_partitions(spark, input_dir, job):
    actual = job(spark, input_dir)
    assert_same_rows(actual, run_reference_sql(input_dir, job.__name__))
    assert max_partition_size(actual, spark_partition_id()) <= 2 * ROWS_PER_TASK


def test_hot_key_is_deduplicated_across_multiple_partitions(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "PARTITION_ROWS", ROWS_PER_TASK)
    rows = [(1, value) for value in range(1000)] + [(2, 1), (2, None), (None, 1)]
    actual = hot_keys.deduplicate_rows(
        make_df(spark, "key int, value int", rows * 2), ["key"], limit=10
    )
    assert_same_rows(actual, rows)
    assert max_partition_size(actual, spark_partition_id()) <= ROWS_PER_TASK


def test_level_changes_has_bounded_partitions(spark, books_dir):
    assert_correct_with_bounded_partitions(spark, books_dir, jobs.level_changes)


def test_compact_books_writes_bounded_files(spark, books_dir, store):
    runs_df = jobs.compact_books(spark, books_dir, store.folder.path)
    assert_same_rows(runs_df, run_reference_sql(books_dir, "compact_books"))
    assert (
        max_partition_size(store.read(history.RUN_LEVELS), input_file_name())
        <= 2 * ROWS_PER_TASK
    )


def test_slippage_has_bounded_partitions(spark, books_dir):
    assert_correct_with_bounded_partitions(spark, books_dir, jobs.slippage)


def test_consolidated_book_has_bounded_partitions(spark, books_dir):
    assert_correct_with_bounded_partitions(spark, books_dir, jobs.consolidated_book)


def test_level_lifetimes_has_bounded_partitions(spark, books_dir):
    assert_correct_with_bounded_partitions(spark, books_dir, jobs.level_lifetimes)

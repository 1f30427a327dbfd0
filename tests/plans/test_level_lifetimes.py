"""Test that level lifetimes are computed per snapshot chunk, reshuffling only incomplete ones."""

from random import Random

import pytest

from tests.support import (
    NOON,
    assert_same_rows,
    make_df,
    get_plan_metrics,
    run_reference_sql,
    write_tables,
)
from tidemark.functions.times import DAY, HOUR
from tidemark.operators import series
from tidemark.plans.books import history, jobs, levels
from tidemark.schemas import BOOKS
from tidemark.scratch import materialize


@pytest.fixture
def short_stretches(monkeypatch):
    monkeypatch.setattr(levels, "STRETCH_SNAPSHOTS", 3)
    monkeypatch.setattr(levels, "LANE_ROWS", 7)


def test_completed_lifetimes_are_not_reshuffled(spark, monkeypatch):
    captured_dfs = []

    def spy_materialize(df, **options):
        captured_dfs.append(df)
        return materialize(df, **options)

    monkeypatch.setattr(series, "materialize", spy_materialize)
    books = [(1, NOON + rate % 10 * DAY, "buy", rate, 1) for rate in range(1, 501)]
    captured_dfs.append(history.level_lifetimes(make_df(spark, BOOKS, books)))
    assert [len(df.collect()) for df in captured_dfs][-1] == len(books)
    shuffled_records = sum(
        sum(get_plan_metrics(df, "shuffleRecordsWritten")) for df in captured_dfs
    )
    assert shuffled_records < 2.5 * len(books)


def test_lifetimes_are_correct_across_chunks_buckets_and_range_partitions(
    spark, tmp_path, short_stretches
):
    session, rng = spark.newSession(), Random(5)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    books = [
        (market_id, NOON + hours * HOUR, side, rate, rng.randrange(5))
        for market_id, snapshot_count in enumerate((1, 12, 120))
        for hours in rng.sample(range(700), snapshot_count)
        for side in ("buy", "sell", "Buy")
        for rate in range(rng.randrange(2, 7))
        for _ in range(2)
    ]
    input_dir = write_tables(tmp_path, books=books)
    assert_same_rows(
        jobs.level_lifetimes(session, input_dir),
        run_reference_sql(input_dir, "level_lifetimes"),
    )


def test_lifetimes_handle_nulls_duplicates_and_empty_snapshots(spark, short_stretches):
    days = [NOON + day * DAY for day in range(7)]
    books = [(1, days[day], "buy", 5, 2**62) for day in (0, 1, 2, 3, 4, 6)] * 2
    books += [(1, days[3], "buy", 5, 2**62 + 1), (1, days[5], None, None, None)]
    books += [
        (1, None, "buy", 5, 1),
        (None, days[0], "buy", 5, 1),
        (2, None, "buy", 5, 1),
    ]
    expected = [
        (1, "buy", 5, days[0], days[4], days[5], 5, 2**63 + 1),
        (1, "buy", 5, days[6], days[6], None, 1, 2**62),
    ]
    assert_same_rows(history.level_lifetimes(make_df(spark, BOOKS, books)), expected)
    assert history.level_lifetimes(make_df(spark, BOOKS, [])).isEmpty()

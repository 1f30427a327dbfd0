from bisect import bisect_left, bisect_right

from tests.support import (
    NOON,
    assert_same_rows,
    run_duckdb_query,
    group_by_key,
    collect_records,
    collect_rows,
    run_reference_sql,
    write_tables,
)
from tidemark.functions.times import HOUR
from tidemark.plans.books import depth, history, jobs, quotes
from tidemark.schemas import BOOKS, MARKET_CONFIG
from tidemark.sources.store import read_tables


def test_compacted_books_restore_every_snapshot(spark, awkward_dir, store):
    jobs.compact_books(spark, awkward_dir, store.folder.path)
    distinct_rows = run_duckdb_query(awkward_dir, "SELECT DISTINCT * FROM books")
    assert_same_rows(history.restore_books(store), distinct_rows)
    assert store.read(history.RUN_LEVELS).count() < distinct_rows.num_rows


def test_single_level_change_in_deep_book_starts_new_run(spark, tmp_path):
    deep_book = [("buy", rate, 5) for rate in range(300)]
    snapshots = [
        deep_book,
        deep_book[::-1] * 2,
        deep_book[1:],
        deep_book[1:],
        deep_book,
    ]
    rows = [
        (1, NOON + i * HOUR, *level)
        for i, levels in enumerate(snapshots)
        for level in levels
    ]
    runs_df = jobs.compact_books(spark, write_tables(tmp_path, books=rows)).orderBy(
        "first_ts"
    )
    assert collect_rows(runs_df.select("snapshots", "levels")) == [
        (2, 300),
        (2, 299),
        (1, 300),
    ]


def test_snapshots_split_across_partitions_match_reference(spark, awkward_dir):
    books_df, config_df = read_tables(spark, awkward_dir, BOOKS, MARKET_CONFIG)
    actual = depth.slippage(books_df, config_df, 25, task_rows=7)
    assert_same_rows(actual, run_reference_sql(awkward_dir, "slippage"))
    repartitioned_df = books_df.repartition(7)
    assert_same_rows(
        quotes.top_of_book(repartitioned_df),
        run_reference_sql(awkward_dir, "top_of_book"),
    )


def test_depth_curve_is_sorted_by_market_and_rate(spark, awkward_dir):
    sort_keys = collect_rows(
        jobs.depth_curve(spark, awkward_dir).select("market_id", "rate")
    )
    assert sort_keys == sorted(sort_keys)


def test_size_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    query = (
        "SELECT base, side, qty FROM books JOIN markets USING (market_id) WHERE qty > 0"
    )
    groups = group_by_key(
        collect_rows(run_duckdb_query(data_dir, query)), lambda row: row[:2]
    )
    actual = collect_records(jobs.approx_size_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in actual) == sorted(
        (*k, len(v)) for k, v in groups.items()
    )
    for row in actual:
        sizes = sorted(qty for *_, qty in groups[row.base, row.side])
        for quantile, size in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert size in sizes
            assert bisect_left(sizes, size) <= (quantile + 0.005) * len(sizes)
            assert bisect_right(sizes, size) >= (quantile - 0.005) * len(sizes)


def test_approx_distinct_levels_is_within_error_tolerance(spark, data_dir):
    query = """SELECT exchange_id, snapshot_ts::DATE, market_id, side, rate
               FROM books JOIN markets USING (market_id)"""
    groups = group_by_key(
        collect_rows(run_duckdb_query(data_dir, query)), lambda row: row[:2]
    )
    actual = collect_records(jobs.approx_distinct_levels(spark, data_dir))
    assert sorted(row[:3] for row in actual) == sorted(
        (*k, len(v)) for k, v in groups.items()
    )
    for row in actual:
        for estimate, window_days in ((row.levels_day, 1), (row.levels_7d, 7)):
            distinct_levels = {
                level[2:]
                for (exchange_id, day), daily_levels in groups.items()
                if exchange_id == row.exchange_id
                and 0 <= (row.day - day).days < window_days
                for level in daily_levels
            }
            assert abs(estimate - len(distinct_levels)) <= max(
                2, 0.05 * len(distinct_levels)
            )

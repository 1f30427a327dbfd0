from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    at,
    make_candle,
    make_df,
    get_physical_plan,
    write_tables,
)
from tidemark.schemas import CANDLES, EXCHANGES
from tidemark.sources.files import Folder
from tidemark.sources.store import Store

JANUARY = make_candle(1, at("2024-01-31 23:00"))
FEBRUARY = make_candle(1, at("2024-02-01"))
UPDATED_CANDLE = make_candle(1, at("2024-02-01"), volume=999)


def snapshot_files(directory):
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def test_read_raises_until_table_is_created(store):
    with pytest.raises(FileNotFoundError):
        store.read(CANDLES)
    store.create(CANDLES)
    assert store.read(CANDLES).dtypes == list(CANDLES.columns.items())


def test_replace_overwrites_only_affected_partitions(spark, store):
    table = store[CANDLES]
    table.append(make_df(spark, CANDLES, [JANUARY, FEBRUARY]))
    before_df = table.read()
    table.replace(make_df(spark, CANDLES, [UPDATED_CANDLE]))
    assert_same_rows(table.read(), [JANUARY, UPDATED_CANDLE])
    assert_same_rows(table.read(["2024-01-01"]), [JANUARY])
    assert_same_rows(before_df, [JANUARY, FEBRUARY])


def test_replace_with_empty_df_truncates_partition_or_table(spark, store):
    store[CANDLES].append(make_df(spark, CANDLES, [JANUARY, FEBRUARY]))
    store[CANDLES].replace(make_df(spark, CANDLES, []), ["2024-01-01"])
    assert_same_rows(store.read(CANDLES), [FEBRUARY])

    store[EXCHANGES].append(make_df(spark, EXCHANGES, [(1, "x.example")]))
    store[EXCHANGES].replace(make_df(spark, EXCHANGES, []))
    assert_same_rows(store.read(EXCHANGES), [])


def test_uncommitted_write_is_not_visible_and_can_be_retried(
    spark, store, crash_before
):
    table = store[CANDLES]
    table.append(make_df(spark, CANDLES, [FEBRUARY]))
    crash_before(CANDLES)
    with pytest.raises(OSError):
        table.replace(make_df(spark, CANDLES, [UPDATED_CANDLE]))
    assert_same_rows(table.read(), [FEBRUARY])
    table.replace(make_df(spark, CANDLES, [UPDATED_CANDLE]))
    assert_same_rows(table.read(), [UPDATED_CANDLE])


def test_branch_writes_do_not_modify_origin(spark, tmp_path):
    export_dir = write_tables(tmp_path / "export", candles=[JANUARY, FEBRUARY])
    original_files = snapshot_files(export_dir)
    branch = Store(spark, export_dir).branch(str(tmp_path / "branch"))
    branch[CANDLES].replace(make_df(spark, CANDLES, [UPDATED_CANDLE]))
    assert_same_rows(branch.read(CANDLES), [JANUARY, UPDATED_CANDLE])
    assert snapshot_files(export_dir) == original_files


def test_branch_persists_its_origin(spark, tmp_path):
    export_dir = write_tables(tmp_path / "export", candles=[JANUARY])
    branch = Store(spark, export_dir).branch(str(tmp_path / "branch"))
    branch[CANDLES].append(make_df(spark, CANDLES, [FEBRUARY]))
    assert_same_rows(
        Store(spark, str(tmp_path / "branch")).read(CANDLES), [JANUARY, FEBRUARY]
    )
    with pytest.raises(ValueError, match="branch of"):
        Store(spark, str(tmp_path / "other")).branch(str(tmp_path / "branch"))


def test_export_can_be_updated_in_place(spark, tmp_path):
    export_dir = write_tables(tmp_path, candles=[JANUARY, FEBRUARY])
    Store(spark, export_dir).branch(f"{export_dir}/")[CANDLES].replace(
        make_df(spark, CANDLES, [UPDATED_CANDLE])
    )
    assert_same_rows(Store(spark, export_dir).read(CANDLES), [JANUARY, UPDATED_CANDLE])


def test_compaction_preserves_rows_and_reports_superseded_paths(spark, store):
    table = store[CANDLES]
    rows = [JANUARY, FEBRUARY, make_candle(2, at("2024-02-02"))]
    for row in rows:
        table.append(make_df(spark, CANDLES, [row]))
    table.compact()
    assert_same_rows(table.read(), rows)
    superseded_dirs = [Path(path).name for path in table.superseded_paths()]
    assert superseded_dirs == ["00000002-append", "00000003-append"]
    assert not any(
        name in file for name in superseded_dirs for file in table.read().inputFiles()
    )


def test_upserts_are_merged_on_read_until_compaction(spark, tmp_path):
    store = Store(
        spark, write_tables(tmp_path / "export", candles=[JANUARY, FEBRUARY])
    ).branch()
    new_candle = make_candle(2, at("2024-02-03"))
    table = store[CANDLES]
    table.update(
        make_df(
            spark, CANDLES, [make_candle(1, at("2024-02-01"), volume=5), new_candle]
        )
    )
    table.update(make_df(spark, CANDLES, [UPDATED_CANDLE]))
    assert_same_rows(table.read(), [JANUARY, UPDATED_CANDLE, new_candle])
    assert_same_rows(
        table.read_days([new_candle[1].date(), JANUARY[1].date()]),
        [JANUARY, new_candle],
    )

    (table_spec,) = store.written_tables()
    store[table_spec].compact()
    assert_same_rows(table.read(), [JANUARY, UPDATED_CANDLE, new_candle])
    assert (
        "Join" not in get_physical_plan(table.read())
        and len(table.superseded_paths()) == 2
    )


def test_read_does_not_list_directories_of_earlier_writes(spark, store, monkeypatch):
    for market_id in range(3):
        store[CANDLES].append(
            make_df(spark, CANDLES, [make_candle(market_id, at("2024-02-01"))])
        )
    listed_dirs, original_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda *args: listed_dirs.append(args[1]) or original_names(*args),
    )
    assert store.read(CANDLES).count() == 3 and set(listed_dirs) == {"candles"}


def test_both_partition_bounds_are_pushed_down_to_export_scan(spark, tmp_path):
    table = Store(spark, write_tables(tmp_path, candles=[JANUARY, FEBRUARY]))[CANDLES]
    scan = (
        table.read(["2024-01-01"])
        ._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
        .head()
    )
    pushed_filters = scan.metadata().apply("PushedFilters")
    assert (
        "GreaterThanOrEqual(time_open" in pushed_filters
        and "LessThan(time_open" in pushed_filters
    )


def test_plain_parquet_directory_raises_instead_of_reading_as_empty(spark, store):
    make_df(spark, CANDLES, [JANUARY]).write.parquet(f"{store.folder.path}/candles")
    with pytest.raises(ValueError, match="candles.parquet"):
        store.read(CANDLES)

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, at, make_candle, make_df, collect_rows
from tidemark.operators.merge import insert_if_absent, remove_rows, upsert
from tidemark.operators.numbering import with_consecutive_ids
from tidemark.schemas import CANDLES, Table

NOTES_TABLE = Table("notes", {"key": "string", "text": "string"}, key=("key",))
BATCH_COLUMN_MAPPING = {"k": "key", "t": "text"}


@pytest.fixture
def notes(spark, store):
    store[NOTES_TABLE].append(make_df(spark, NOTES_TABLE, [("k1", "a"), ("k0", "z")]))
    return store[NOTES_TABLE]


@pytest.fixture
def batch(spark):
    rows = [(3, "k2", "d"), (1, "k1", "b"), (2, "k2", "c"), (2, "k2", "c")]
    return make_df(spark, "place int, k string, t string", rows)


def test_insert_if_absent_keeps_existing_rows_and_first_row_per_key(notes, batch):
    inserted_df = insert_if_absent(
        notes, batch, mapping=BATCH_COLUMN_MAPPING, order=["place"]
    )
    replay_df = insert_if_absent(
        notes, batch, mapping=BATCH_COLUMN_MAPPING, order=["place"]
    )
    assert (collect_rows(inserted_df), collect_rows(replay_df)) == ([("k2", "c")], [])
    assert_same_rows(notes.read(), [("k0", "z"), ("k1", "a"), ("k2", "c")])


def test_upsert_keeps_last_row_per_key(notes, batch):
    for _ in range(2):
        upsert(notes, batch, mapping=BATCH_COLUMN_MAPPING, order=["place"])
        assert_same_rows(notes.read(), [("k0", "z"), ("k1", "b"), ("k2", "d")])


@pytest.mark.parametrize("write", [insert_if_absent, upsert])
def test_raises_on_missing_input_column(notes, batch, write):
    with pytest.raises(ValueError, match="absent"):
        write(notes, batch, mapping={"k": "key", "absent": "text"})


def test_upsert_ignores_older_versions(spark, store):
    newer, older = (
        make_candle(1, at("2024-01-01"), d, fetched_at=at(f"2024-01-0{d}"))
        for d in (3, 2)
    )
    for row in (newer, older):
        upsert(store[CANDLES], make_df(spark, CANDLES, [row]), version=["fetched_at"])
    assert_same_rows(store.read(CANDLES), [newer])


def test_upsert_writes_only_changed_rows_and_replay_is_noop(spark, store):
    def get_file_row_counts():
        store_dir = Path(store.folder.path)
        row_counts = {
            file: pq.read_metadata(file).num_rows
            for file in store_dir.rglob("*.parquet")
        }
        return row_counts | dict.fromkeys(store_dir.rglob("_COMPLETE"), 0)

    candles = [
        make_candle(market, at(f"2024-01-{day}"))
        for market in range(50)
        for day in (10, 20)
    ]
    store[CANDLES].append(make_df(spark, CANDLES, candles))
    updated_candle = make_candle(0, at("2024-01-10"), volume=1)
    upsert(store[CANDLES], make_df(spark, CANDLES, [updated_candle, candles[7]]))
    counts_before_replay = get_file_row_counts()
    assert sum(counts_before_replay.values()) == len(candles) + 1

    upsert(store[CANDLES], make_df(spark, CANDLES, [updated_candle, candles[7]]))
    assert get_file_row_counts() == counts_before_replay
    assert_same_rows(store.read(CANDLES), [updated_candle, *candles[1:]])


def test_upsert_with_custom_key_matches_across_partitions(spark, store):
    store[CANDLES].append(make_df(spark, CANDLES, [make_candle(1, at("2024-01-01"))]))
    updated_candle = make_candle(1, at("2024-02-01"))
    upsert(store[CANDLES], make_df(spark, CANDLES, [updated_candle]), key=["market_id"])
    assert_same_rows(store.read(CANDLES), [updated_candle])


def test_removes_rows_by_key(spark, notes):
    remove_rows(notes, make_df(spark, NOTES_TABLE, [("k1", "other"), ("k9", "none")]))
    assert_same_rows(notes.read(), [("k0", "z")])


def test_ids_continue_without_gaps_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(500).selectExpr("(id * 7919) % 500 AS arrival")
    existing_ids_df = make_df(session, "number bigint", [(3,), (41,)])
    numbered_df = with_consecutive_ids(df, ["arrival"], "number", existing_ids_df)
    assert_same_rows(numbered_df, [(arrival, 42 + arrival) for arrival in range(500)])

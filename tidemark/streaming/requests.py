"""Streaming queries that monitor the collector's requests. Response bodies are not used."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.times import shift_timestamp, time_bucket, utc_day
from tidemark.operators.merge import insert_if_absent, upsert
from tidemark.operators.series import (
    SeriesSpec,
    collapse_runs,
    split_into_even_chunks,
    with_running_aggregates,
)
from tidemark.plans.responses.flatten import PAIR_KEY
from tidemark.schemas import Table
from tidemark.scratch import materialize
from tidemark.sources.bodies import CANDLE_LISTS, ORDERBOOK
from tidemark.sources.responses import deduplicate_payloads, is_failed_request
from tidemark.sources.store import Store, StoredTable
from tidemark.streaming.runner import start_append_query, start_update_query

# Maximum gap within a session, and maximum age of a book paired with a candle response.
SESSION_GAP = timedelta(minutes=10)
BOOK_MAX_AGE = timedelta(minutes=10)

FAILURE_RATES = Table(
    "failure_rates",
    {
        "exchange": "string",
        "kind": "string",
        "window_start": "timestamp",
        "requests": "bigint",
        "failures": "bigint",
        "unanswered": "bigint",
        "failure_rate": "double",
    },
    key=("exchange", "kind", "window_start"),
    partition=("window_start", "day"),
)

_SESSION_COLUMNS = {
    "exchange": "string",
    "started_at": "timestamp",
    "ended_at": "timestamp",
    "requests": "bigint",
    "failures": "bigint",
}
REQUEST_SLOTS = Table(
    "request_slots",
    {**_SESSION_COLUMNS, "slot": "timestamp"},
    key=("exchange", "slot"),
    partition=("slot", "day"),
)
SESSIONS = Table(
    "collection_sessions",
    _SESSION_COLUMNS,
    key=("exchange", "started_at"),
    partition=("ended_at", "day"),
)

_FETCH_COLUMNS = {
    "payload_id": "bigint",
    **dict.fromkeys(PAIR_KEY, "string"),
    "fetched_at": "timestamp",
}
FETCHES = Table(
    "fetches",
    {**_FETCH_COLUMNS, "is_book": "boolean"},
    key=("payload_id",),
    partition=("fetched_at", "day"),
)
BOOK_CANDLE_PAIRS = Table(
    "book_candle_pairs",
    {**_FETCH_COLUMNS, "book_payload_id": "bigint", "book_fetched_at": "timestamp"},
    key=("payload_id",),
    partition=("fetched_at", "day"),
)


def start_failure_rates(
    payloads: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain failure rates per exchange and kind in one-hour windows sliding every 15 minutes."""
    window = F.window("fetched_at", "1 hour", "15 minutes")
    rates = (
        _get_distinct_requests(payloads)
        .groupBy("exchange", "kind", window["start"].alias("window_start"))
        .agg(
            count("*").alias("requests"),
            count_if(is_failed_request()).alias("failures"),
            count_if(isnull("status")).alias("unanswered"),
        )
        .withColumn("failure_rate", col("failures") / col("requests"))
    )
    upsert_batch = partial(upsert, store[FAILURE_RATES])
    return start_update_query(rates, store, "failure_rates", upsert_batch, interval)


def start_sessions(
    payloads: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Sessionize each exchange's requests. A late request can merge two sessions.

    Spark's session windows would either drop late requests or emit all sessions in every batch.
    Instead, requests are pre-aggregated into tumbling windows (slots) of ``SESSION_GAP``, so each
    slot belongs to one session. Only sessions from the earliest affected one onward are rebuilt.
    """
    window = F.window("fetched_at", f"{SESSION_GAP.total_seconds():.0f} seconds")
    slots = (
        _get_distinct_requests(payloads)
        .groupBy("exchange", window["start"].alias("slot"))
        .agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            count("*").alias("requests"),
            count_if(is_failed_request()).alias("failures"),
        )
    )
    return start_update_query(
        slots, store, "sessions", partial(update_sessions, store), interval
    )


def update_sessions(store: Store, changed: DataFrame) -> None:
    """Upsert ``changed`` slots and rebuild each exchange's sessions from the first one affected."""
    slots_table = store[REQUEST_SLOTS]
    sessions_table = store[SESSIONS]
    upsert(slots_table, changed)

    earliest_affected = shift_timestamp(F.min("started_at"), -SESSION_GAP)
    cutoffs = changed.groupBy("exchange").agg(earliest_affected.alias("since"))
    periods = _get_periods_since(sessions_table, cutoffs)
    recent_sessions = sessions_table.read(periods).join(cutoffs, "exchange", "left")
    is_affected = expr("coalesce(ended_at >= since, false)")
    rebuild_starts = (
        cutoffs.union(
            recent_sessions.filter(is_affected).select("exchange", "started_at")
        )
        .groupBy("exchange")
        .agg(F.min("since").alias("since"))
    )
    recent_slots = slots_table.read(
        _get_periods_since(slots_table, rebuild_starts)
    ).join(rebuild_starts, "exchange")
    rebuilt_sessions = collapse_runs(
        recent_slots.filter("ended_at >= since"),
        SeriesSpec(["exchange"], ["started_at"], utc_day("started_at")),
        continues=lambda previous: col("started_at")
        <= shift_timestamp(previous("ended_at"), SESSION_GAP),
        merges={"ended_at": F.max, "requests": F.sum, "failures": F.sum},
    )
    sessions_table.replace(
        recent_sessions.filter(~is_affected)
        .drop("since")
        .unionByName(rebuilt_sessions),
        periods,
    )


def start_book_candle_pairs(
    books: DataFrame, candles: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """As-of join each candle response to its market's latest book within ``BOOK_MAX_AGE``.

    ``books`` and ``candles`` are payload streams and may be the same stream. A stream-stream join
    can't retract a pair when a closer match arrives late, so fetches are persisted in a table.
    """
    fetches = _get_successful_fetches(books, ORDERBOOK).union(
        _get_successful_fetches(candles, CANDLE_LISTS)
    )
    process_batch = partial(update_pairs, store)
    return start_append_query(
        fetches, store, "book_candle_pairs", process_batch, interval
    )


def update_pairs(store: Store, fetches: DataFrame) -> None:
    """Insert new ``fetches`` and recompute the book-candle pairs in the affected time slots."""
    fetches_table = store[FETCHES]
    insert_if_absent(fetches_table, fetches)

    shifted_times = [
        shift_timestamp("fetched_at", offset * BOOK_MAX_AGE) for offset in (-2, 0, 2)
    ]
    periods = fetches_table.periods_of(
        fetches.select(explode(array(*shifted_times)).alias("fetched_at"))
    )
    slot_key = [*PAIR_KEY, "slot"]
    affected_slots = _assign_time_slots(fetches).select(*slot_key).distinct()
    candidates = _assign_time_slots(fetches_table.read(periods)).join(
        affected_slots, slot_key, "left_semi"
    )
    # Sort books before candles on ties, so a candle can match a book with the same timestamp.
    candidates = candidates.withColumn("is_candle", ~col("is_book"))
    candidates, series = split_into_even_chunks(
        candidates, slot_key, ["fetched_at", "is_candle", "payload_id"]
    )
    book = when(col("is_book"), struct("fetched_at", "payload_id"))
    is_recent = col("book.fetched_at") >= shift_timestamp("fetched_at", -BOOK_MAX_AGE)
    pairs = (
        with_running_aggregates(candidates, series, maxima={"book": book})
        .filter("is_candle")
        .withColumn("book", when(is_recent, col("book")))
        .selectExpr(
            *_FETCH_COLUMNS,
            "book.payload_id AS book_payload_id",
            "book.fetched_at AS book_fetched_at",
        )
    )
    upsert(store[BOOK_CANDLE_PAIRS], materialize(pairs))


def _get_distinct_requests(payloads: DataFrame) -> DataFrame:
    return deduplicate_payloads(
        payloads.select("payload_id", "exchange", "kind", "fetched_at", "status")
    )


def _get_periods_since(table: StoredTable, df: DataFrame) -> list[str]:
    """Return the daily partitions of ``table`` from the earliest ``since`` date in ``df`` onward."""
    (first_day,) = df.agg(utc_day(F.min("since")).cast("string")).first()
    return [
        period
        for period in table.written_periods()
        if first_day and period >= first_day
    ]


def _get_successful_fetches(payloads: DataFrame, kind: str) -> DataFrame:
    successful_df = payloads.filter((col("kind") == kind) & ~is_failed_request())
    return successful_df.select(
        *_FETCH_COLUMNS, lit(kind == ORDERBOOK).alias("is_book")
    ).dropna()


def _assign_time_slots(fetches: DataFrame) -> DataFrame:
    """Assign each fetch a ``slot``, copying books into the next slot, where they can still match."""
    first_slot = time_bucket("fetched_at", BOOK_MAX_AGE)
    last_slot = first_slot + col("is_book").cast("int")
    return fetches.withColumn("slot", explode(sequence(first_slot, last_slot)))

"""Write routed responses to the order book and candle fact tables."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    expr,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from tidemark.functions.amounts import widen_to_decimal, exact_sum, fitting_sum
from tidemark.functions.times import utc_day
from tidemark.operators.merge import insert_if_absent, upsert
from tidemark.operators.picking import first_per_key
from tidemark.plans.ingest.archive import ARCHIVED_BOOKS
from tidemark.plans.ingest.routing import reject_responses
from tidemark.plans.responses.flatten import aggregate_price_levels, explode_candles
from tidemark.schemas import BOOKS, CANDLE_VERSION_COLUMNS, CANDLES, SNAPSHOT_KEY, Table
from tidemark.scratch import materialize
from tidemark.sources.bodies import CANDLE_LISTS, DAILY, ORDERBOOK
from tidemark.sources.responses import filter_accepted
from tidemark.sources.store import Store

OVERSIZED_LEVEL = "level"

# Complete books in which a level's total overflows the books table, with exact quantities.
OVERSIZED_BOOKS = Table(
    "oversized_books",
    {**BOOKS.columns, "qty": "decimal(38,0)"},
    key=(*SNAPSHOT_KEY, "rate"),
)


class BookBatchSummary(NamedTuple):
    """Fetch days and time range of a batch of resolved books, and whether any is oversized."""

    days: list[date]
    first_micros: int
    last_micros: int
    any_oversized: bool


def is_resolved() -> Column:
    """Return whether a routed response is valid and its exchange and any market are registered."""
    return isnull("stage") | (col("stage") == OVERSIZED_LEVEL)


def get_resolved_books(responses: DataFrame) -> DataFrame:
    """Return the valid books with a known market. Oversized ones still occupy a snapshot key."""
    return responses.filter(is_resolved() & (col("kind") == ORDERBOOK))


def summarise_book_batch(responses: DataFrame) -> BookBatchSummary | None:
    """Compute in one pass the statistics needed to write the resolved books; None if empty."""
    fetched_micros = unix_micros("fetched_at")
    stats = get_resolved_books(responses).agg(
        collect_set(utc_day("fetched_at")),
        F.min(fetched_micros),
        F.max(fetched_micros),
        bool_or(col("stage").eqNullSafe(OVERSIZED_LEVEL)),
    )
    summary = BookBatchSummary(*stats.first())
    return summary if summary.days else None


def append_books(
    store: Store,
    responses: DataFrame,
    outline: BookBatchSummary | None = None,
    snapshots: DataFrame | None = None,
) -> DataFrame:
    """Append each book as a snapshot at its fetch time, and return the new levels.

    Books are deduplicated by market and timestamp, keeping the first request, and snapshots that
    are already stored are skipped. This makes replays idempotent. Oversized books are written to
    ``OVERSIZED_BOOKS`` instead.

    Args:
        outline: A precomputed summary of ``responses`` or of a superset of them.
        snapshots: The snapshots in the books table for the days in ``outline``, if already read.
    """
    target, outline = store[BOOKS], outline or summarise_book_batch(responses)
    if outline is None:
        return target.read([])
    books = get_resolved_books(responses).withColumnRenamed("fetched_at", "snapshot_ts")
    periods = target.periods_of_days(outline.days)
    current = target.read(periods) if snapshots is None else snapshots
    existing_keys = current.select(*SNAPSHOT_KEY).union(
        store[ARCHIVED_BOOKS].read(periods).select(*SNAPSHOT_KEY)
    )
    # The bounds are pushed down to the Parquet reader, so a batch skips the day's earlier files.
    bounds = (
        timestamp_micros(lit(micros))
        for micros in (outline.first_micros, outline.last_micros)
    )
    existing_keys = existing_keys.filter(col("snapshot_ts").between(*bounds)).distinct()
    new_books = first_per_key(books, SNAPSHOT_KEY, ["payload_id"]).join(
        existing_keys, SNAPSHOT_KEY, "left_anti"
    )
    if outline.any_oversized:
        oversized = new_books.filter(col("stage") == OVERSIZED_LEVEL)
        insert_if_absent(
            store[OVERSIZED_BOOKS], aggregate_price_levels(oversized, SNAPSHOT_KEY)
        )
    return target.append(
        aggregate_price_levels(
            filter_accepted(new_books, ORDERBOOK), SNAPSHOT_KEY, fitting_sum
        ),
        periods,
    )


def append_and_total_books(store: Store, responses: DataFrame) -> DataFrame:
    """Like :func:`append_books`, but return each market's :func:`level_totals` after the append.

    One scan of the stored levels yields both their totals and the existing snapshot keys. It
    aggregates per snapshot only for the days of the new books, and per market for the rest.
    """
    summary = summarise_book_batch(responses)
    if summary is None:
        return level_totals(read_exact_levels(store), "market_id")
    ts_on_batch_days = when(
        utc_day("snapshot_ts").isin(summary.days), col("snapshot_ts")
    )
    existing = store.read(BOOKS).withColumn("snapshot_ts", ts_on_batch_days)
    existing = materialize(level_totals(existing, *SNAPSHOT_KEY))
    appended = append_books(
        store, responses, summary, existing.filter("snapshot_ts IS NOT NULL")
    )
    remaining_levels = read_exact_levels(store, appended).selectExpr(
        "market_id", "1L AS book_rows", "qty"
    )
    return (
        existing.drop("snapshot_ts")
        .unionByName(remaining_levels)
        .groupBy("market_id")
        .agg(F.sum("book_rows").alias("book_rows"), exact_sum("qty").alias("qty"))
    )


def level_totals(levels: DataFrame, *keys: str) -> DataFrame:
    """Return the level count as ``book_rows`` and the exact total ``qty``, grouped by ``keys``."""
    return levels.groupBy(*keys).agg(
        count("*").alias("book_rows"), exact_sum("qty").alias("qty")
    )


def read_exact_levels(store: Store, levels: DataFrame | None = None) -> DataFrame:
    """Union ``levels`` (by default the whole books table) with the oversized books' levels."""
    levels = store.read(BOOKS) if levels is None else levels
    return levels.withColumn("qty", widen_to_decimal("qty")).union(
        store[OVERSIZED_BOOKS].read()
    )


def reject_oversized_books(responses: DataFrame) -> DataFrame:
    """Reject each book with a level that overflows the table, as a partial book would mislead."""
    reason = "a level's total exceeds 64 bits"
    return reject_responses(responses, _has_oversized_level(), OVERSIZED_LEVEL, reason)


def merge_candles(store: Store, responses: DataFrame, period: str = DAILY) -> None:
    """Upsert the latest version of each candle. The table supports only one ``period``."""
    entries = explode_candles(
        filter_accepted(responses, CANDLE_LISTS).filter(col("period") == period)
    )
    versions = entries.selectExpr(
        *CANDLES.columns, "payload_id AS source_payload", "pos"
    )
    upsert(
        store[CANDLES],
        materialize(versions),
        version=CANDLE_VERSION_COLUMNS,
        order=["pos"],
    )


def _has_oversized_level() -> Column:
    # The per-level overflow check runs only for books whose absolute quantities sum to nearly 2^63.
    # For most books the largest quantity rules that out, which is much cheaper than summing.
    return expr("""
        CASE WHEN array_size(orderbook.orders) * greatest(
            double(array_max(orderbook.orders.qty)), -double(array_min(orderbook.orders.qty))
        ) > 9e18
        AND aggregate(orderbook.orders.qty, 0D, (total, q) -> total + abs(nvl(q, 0D))) > 9e18
        THEN exists(array_distinct(orderbook.orders.rate), level -> try_cast(aggregate(
            filter(orderbook.orders, o -> o.rate = level).qty,
            CAST(0 AS decimal(38, 0)),
            (total, q) -> total + nvl(q, 0)) AS bigint) IS NULL)
        ELSE false END""")

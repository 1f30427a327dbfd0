"""Streaming queries over order book rows. A snapshot may be split across micro-batches."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.amounts import widen_to_decimal
from tidemark.functions.times import shift_timestamp
from tidemark.operators.hot_keys import join_aggregate
from tidemark.operators.merge import insert_if_absent, upsert
from tidemark.operators.picking import last_per_key
from tidemark.operators.series import with_lag_lead
from tidemark.plans.books.levels import (
    IS_QUOTED,
    aggregate_best_rates,
    side_rates,
    snapshot_series,
    with_mid,
)
from tidemark.schemas import BOOKS, SNAPSHOT_KEY, Table
from tidemark.scratch import materialize
from tidemark.sources.store import Store
from tidemark.streaming.runner import start_append_query, start_update_query

_QUOTE_COLUMNS = {
    "market_id": "bigint",
    "snapshot_ts": "timestamp",
    "bid": "bigint",
    "ask": "bigint",
}

LATEST_QUOTES = Table("latest_quotes", _QUOTE_COLUMNS, key=("market_id",))

PRICE_JUMPS = Table(
    "price_jumps",
    {
        "market_id": "bigint",
        "snapshot_ts": "timestamp",
        "previous_ts": "timestamp",
        "mid": "double",
        "previous_mid": "double",
        "change": "double",
    },
    key=tuple(SNAPSHOT_KEY),
    partition=("snapshot_ts", "month"),
)

# Alert state: the open snapshots, plus each market's latest closed snapshot that has a mid rate.
RECENT_QUOTES = Table("price_jump_state", _QUOTE_COLUMNS, key=tuple(SNAPSHOT_KEY))

# Book rows that arrived, or were redelivered, after their snapshot had been evaluated.
LATE_LEVELS = Table(
    "price_jump_late_levels", BOOKS.columns, tuple(BOOKS.columns), BOOKS.partition
)


def start_latest_quotes(
    books: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest best bid and ask for each market. Rows may arrive out of order."""
    # Both structs compare by timestamp first, so neither side is taken from an older snapshot.
    latest_quotes = (
        side_rates(books)
        .groupBy("market_id")
        .agg(
            expr("max(struct(snapshot_ts, bid)) AS buy"),
            expr("max(struct(snapshot_ts, -ask AS negated_ask)) AS sell"),
        )
        .selectExpr(
            "market_id", "buy.snapshot_ts", "buy.bid", "-sell.negated_ask AS ask"
        )
    )
    upsert_batch = partial(upsert, store[LATEST_QUOTES])
    return start_update_query(
        latest_quotes, store, "latest_quotes", upsert_batch, interval
    )


class PriceJumpAlerts:
    """Generate alerts for mid rates that move by more than ``percent`` between quoted snapshots.

    Alerts can't be retracted, so a snapshot is evaluated only after it closes, which is when its
    market's latest event time is more than ``grace`` past it. This is tracked per market because
    markets may lag behind each other. Rows that arrive after their snapshot has closed raise no
    alert and are written to ``LATE_LEVELS``.
    """

    def __init__(self, store: Store, percent: int = 5, grace: timedelta = timedelta(0)):
        self.store = store
        self.percent = percent
        self.grace = grace

    def start(self, books: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the alert query on a stream of book rows."""
        return start_append_query(
            books, self.store, "price_jumps", self.apply, interval
        )

    def apply(self, books: DataFrame) -> None:
        """Process one micro-batch and write alerts for the snapshots it closes."""
        state_table = self.store[RECENT_QUOTES]
        state_df = state_table.read()
        levels = self._with_closed(books, state_df)
        late_levels = materialize(levels.filter("closed"))
        if not late_levels.isEmpty():
            insert_if_absent(self.store[LATE_LEVELS], late_levels)
        quotes = materialize(
            aggregate_best_rates(
                state_df.unionByName(side_rates(levels.filter("NOT closed")))
            )
        )

        quotes = self._with_closed(quotes, quotes)
        closed_quotes = quotes.filter("closed").filter(IS_QUOTED)
        self._write_alerts(closed_quotes)
        latest_closed = last_per_key(closed_quotes, ["market_id"], ["snapshot_ts"])
        state_table.replace(quotes.filter("NOT closed").unionByName(latest_closed))

    def finish(self) -> None:
        """Evaluate the remaining open snapshots. Call this once the input has ended."""
        self._write_alerts(self.store[RECENT_QUOTES].read().filter(IS_QUOTED))

    def _with_closed(self, df: DataFrame, seen_df: DataFrame) -> DataFrame:
        """Add a ``closed`` flag for snapshots older than their market's cutoff in ``seen_df``."""
        cutoff = shift_timestamp(F.max("snapshot_ts"), -self.grace).alias("frontier")
        df = join_aggregate(
            df, seen_df.groupBy("market_id").agg(cutoff), ["market_id"], "left"
        )
        return df.selectExpr(
            "* EXCEPT (frontier)", "(snapshot_ts < frontier) IS TRUE AS closed"
        )

    def _write_alerts(self, quotes: DataFrame) -> None:
        lagged_df = with_lag_lead(
            *snapshot_series(
                with_mid(quotes).withColumn(
                    "both", widen_to_decimal("bid") + widen_to_decimal("ask")
                )
            ),
            previous={
                "previous_ts": "snapshot_ts",
                "previous_mid": "mid",
                "both_before": "both",
            },
        )
        abs_change = F.abs(col("both") - col("both_before"))
        jumps = lagged_df.filter(abs_change * 100 > col("both_before") * self.percent)
        alerts = jumps.withColumn("change", expr("mid / previous_mid - 1"))
        insert_if_absent(
            self.store[PRICE_JUMPS], materialize(alerts.select(*PRICE_JUMPS.columns))
        )

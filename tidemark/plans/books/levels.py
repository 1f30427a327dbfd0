"""Shared helpers for extracting valid rows, price levels and best quotes from snapshots.

The books table has no primary key. Identical rows are duplicates and count once, while distinct
rows at the same rate belong to one price level.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, expr, rank

from tidemark.functions.amounts import exact_sum
from tidemark.functions.times import utc_day
from tidemark.operators.hot_keys import PARTITION_ROWS, deduplicate_rows
from tidemark.operators.series import SeriesSpec, split_into_even_chunks, with_lag_lead
from tidemark.schemas import SNAPSHOT_KEY

LEVEL_KEY = [*SNAPSHOT_KEY, "side", "rate"]

IS_VALID_LEVEL = "side IN ('buy', 'sell') AND rate > 0 AND qty > 0"
IS_QUOTED = "bid < ask"

# Target snapshots per time segment (stretch). Sparse days are merged so few fall on a boundary.
STRETCH_SNAPSHOTS = 200

# Target rows per hash bucket (lane), small enough for hash partitioning to balance the tasks.
LANE_ROWS = PARTITION_ROWS // 100


def snapshot_series(snapshots: DataFrame) -> tuple[DataFrame, SeriesSpec]:
    """Build each market's time series from one row per snapshot, chunked evenly despite bursts."""
    return split_into_even_chunks(snapshots, ["market_id"], ["snapshot_ts"])


def outwards() -> Column:
    """Return a sort key that orders a side's rates from best to worst."""
    return expr("if(side = 'buy', -rate, rate)")


def mask_columns_unless(condition: str) -> list[str]:
    """Return SQL for the book columns, nulling all but the snapshot key unless ``condition``."""
    masked_cols = [
        f"if({condition}, {name}, NULL) AS {name}" for name in ("side", "rate", "qty")
    ]
    return [*SNAPSHOT_KEY, *masked_cols]


def get_valid_rows(books: DataFrame) -> DataFrame:
    """Return the deduplicated tradable rows. ``books`` should be cheap to rescan."""
    return deduplicate_rows(books.filter(IS_VALID_LEVEL), SNAPSHOT_KEY)


def join_snapshots(df: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Shuffle hash join to a one-row-per-snapshot table, so only that side is held in memory."""
    return df.join(snapshots.hint("shuffle_hash"), SNAPSHOT_KEY)


def aggregate_price_levels(books: DataFrame) -> DataFrame:
    """Return the exact total ``qty`` per snapshot, side and rate."""
    return get_valid_rows(books).groupBy(*LEVEL_KEY).agg(exact_sum("qty").alias("qty"))


def build_snapshot_timeline(books: DataFrame, in_stretches: bool = False) -> DataFrame:
    """Return all snapshots, even those with no valid rows, with the next timestamp as ``next_ts``.

    Args:
        in_stretches: Whether to split each market's history into segments of one dense day or
            several sparse ones. Adds ``stretch`` (the segment's start time), ``lanes`` (its hash
            bucket count) and ``at_border`` (whether an adjacent snapshot is in another segment).
    """
    lead_cols = {"next_ts": "snapshot_ts"}
    if not in_stretches:
        snapshots = books.select(*SNAPSHOT_KEY).distinct()
        return with_lag_lead(*snapshot_series(snapshots), following=lead_cols)
    lag_lead_cols = {"earlier": "stretch"}, {"later": "stretch", **lead_cols}
    return with_lag_lead(*_build_chunked_timeline(books), *lag_lead_cols).selectExpr(
        *SNAPSHOT_KEY,
        "next_ts",
        "stretch",
        "lanes",
        "coalesce(earlier != stretch OR later != stretch, false) AS at_border",
    )


def side_rates(books: DataFrame) -> DataFrame:
    """Return each row's snapshot key and, if the row is valid, its rate as ``bid`` or ``ask``."""
    return books.selectExpr(
        *SNAPSHOT_KEY,
        f"if({IS_VALID_LEVEL} AND side = 'buy', rate, NULL) AS bid",
        f"if({IS_VALID_LEVEL} AND side = 'sell', rate, NULL) AS ask",
    )


def aggregate_best_rates(rates: DataFrame) -> DataFrame:
    """Return the highest ``bid`` and lowest ``ask`` per snapshot."""
    return rates.groupBy(*SNAPSHOT_KEY).agg(
        F.max("bid").alias("bid"), F.min("ask").alias("ask")
    )


def with_mid(quotes: DataFrame) -> DataFrame:
    """Add ``mid`` and ``spread_bps``; null if a side is missing or the book is crossed."""
    mid = expr(f"if({IS_QUOTED}, bid / 2 + ask / 2, NULL)")
    return quotes.withColumn("mid", mid).withColumn(
        "spread_bps", expr("(ask - bid) / mid * 1e4")
    )


def best_quotes(books: DataFrame) -> DataFrame:
    """Return every snapshot's ``bid``, ``ask``, ``mid`` and ``spread_bps``."""
    return with_mid(aggregate_best_rates(side_rates(books)))


def quoted_snapshots(books: DataFrame) -> DataFrame:
    """Return the best quotes of two-sided, uncrossed snapshots."""
    return best_quotes(books).filter(IS_QUOTED)


def _build_chunked_timeline(books: DataFrame) -> tuple[DataFrame, SeriesSpec]:
    row_counts, spec = snapshot_series(books.groupBy(*SNAPSHOT_KEY).count())
    chunk_key = ["market_id", spec.piece]
    day_rank = rank().over(
        Window.partitionBy(*chunk_key).orderBy(utc_day("snapshot_ts"))
    )
    segment_window = Window.partitionBy(*chunk_key, "nth")
    segment_cols = {
        "stretch": F.min("snapshot_ts").over(segment_window),
        "lanes": ceil(F.sum("count").over(segment_window) / LANE_ROWS),
    }
    snapshots = (
        row_counts.repartition(spec.tasks, *chunk_key)
        .withColumn("nth", ceil(day_rank / STRETCH_SNAPSHOTS))
        .withColumns(segment_cols)
        .drop("nth", "count")
    )
    return snapshots, spec

"""Retention for the books table: for old days, archive all but each market's last snapshot."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lit

from tidemark.functions.amounts import exact_sum
from tidemark.functions.times import utc_day
from tidemark.schemas import BOOKS, SNAPSHOT_KEY
from tidemark.scratch import materialize
from tidemark.sources.store import Store

ARCHIVED_BOOKS = replace(BOOKS, name="archived_books")


def archive_old_books(store: Store, retention_days: int) -> None:
    """Archive intraday snapshots outside the ``retention_days`` ending on the latest stored day.

    Only days with snapshots to archive are rewritten. The archive is written first and skips rows
    it already has, so a run interrupted between the two writes can safely be retried.
    """
    live = store[BOOKS]
    archive = store[ARCHIVED_BOOKS]
    closing_snapshots = materialize(
        store.read(BOOKS)
        .groupBy("market_id", utc_day("snapshot_ts").alias("day"))
        .agg(
            F.min("snapshot_ts").alias("first_ts"),
            F.max("snapshot_ts").alias("snapshot_ts"),
        )
    )
    has_intraday = dict(
        closing_snapshots.groupBy("day")
        .agg(expr("bool_or(first_ts < snapshot_ts)"))
        .collect()
    )
    days_to_archive = [
        day
        for day in has_intraday
        if has_intraday[day] and max(has_intraday) - day >= timedelta(retention_days)
    ]
    if partitions := live.periods_of_days(days_to_archive):
        live_rows = live.read(partitions)
        to_archive = live_rows.join(closing_snapshots, SNAPSHOT_KEY, "left_anti")
        archived = archive.read(partitions)
        archive.append(
            to_archive if archived.isEmpty() else to_archive.exceptAll(archived),
            partitions,
        )
        live.replace(
            live_rows.join(closing_snapshots, SNAPSHOT_KEY, "left_semi"), partitions
        )


def summarise_storage_by_day(store: Store) -> DataFrame:
    """Summarise stored rows by market, day and storage tier (``place``: live or archive)."""
    live = store.read(BOOKS).withColumn("place", lit("live"))
    archived = store[ARCHIVED_BOOKS].read().withColumn("place", lit("archive"))
    return (
        live.union(archived)
        .groupBy("market_id", utc_day("snapshot_ts").alias("day"), "place")
        .agg(
            count_distinct("snapshot_ts").alias("snapshots"),
            count("*").alias("row_count"),
            exact_sum("qty").alias("total_qty"),
            F.min("snapshot_ts").alias("first_ts"),
            F.max("snapshot_ts").alias("last_ts"),
        )
    )

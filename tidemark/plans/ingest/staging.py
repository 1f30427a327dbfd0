"""Backfill tables from staged rows that were decoded elsewhere.

Every column of a stored table is required. Inserts and appends skip only the incomplete rows,
while an upsert rejects their whole batch, so that a batch is never partially applied.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    when,
)

from tidemark.functions.labels import null_column_names
from tidemark.functions.times import parse_utc_timestamp
from tidemark.operators.columns import any_null, map_columns
from tidemark.operators.hot_keys import join_aggregate
from tidemark.operators.merge import insert_if_absent, upsert
from tidemark.schemas import BOOKS, CANDLES, STAGED_LEVELS, Table
from tidemark.session import run_concurrently
from tidemark.sources.store import Store, StoredTable

SKIPPED_LEVELS = Table("skipped_levels", {**STAGED_LEVELS.columns, "reason": "string"})

# Metadata columns of a staged row: its position in the write order and the batch it belongs to.
_STAGING_COLUMNS = {"row_id": "bigint", "batch_id": "bigint"}


def validated_table(table: Table) -> Table:
    """Return the definition of the table that holds complete staged rows for ``table``."""
    return Table(
        f"{table.name}_checked", {**_STAGING_COLUMNS, **table.columns}, key=("row_id",)
    )


def quarantine_table(table: Table) -> Table:
    """Return the definition of the table that holds rejected rows for ``table``, with reasons."""
    columns = {**_STAGING_COLUMNS, **table.columns, "reason": "string"}
    return Table(f"{table.name}_quarantined", columns, key=("row_id",))


def filter_complete_rows(staged: DataFrame, table: Table) -> DataFrame:
    """Return the staged rows with no null in any column of ``table``."""
    return staged.filter(~any_null(table.columns))


def candle_versions(staged: DataFrame) -> DataFrame:
    """Project complete staged candles to the table schema, with ``row_id`` as ``source_row``."""
    return filter_complete_rows(staged, CANDLES).selectExpr(
        *CANDLES.columns, "row_id AS source_row"
    )


def quarantine_incomplete_rows(target: StoredTable, staged: DataFrame) -> None:
    """Quarantine the staged rows with a null in any column of ``target``, without duplicates."""
    table = target.table
    reason = concat(lit("null in "), array_join(null_column_names(table.columns), ", "))
    incomplete = staged.filter(any_null(table.columns)).withColumn("reason", reason)
    insert_if_absent(target.store[quarantine_table(table)], incomplete)


def insert_staged(
    target: StoredTable,
    staged: DataFrame,
    key: Sequence[str] | None = None,
    mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Insert the first complete row for each new key, and return the inserted rows.

    ``mapping`` maps input column names to target column names; by default they are the same.
    """
    rows = filter_complete_rows(
        _map_to_table_schema(staged, target.table, mapping), target.table
    )
    return insert_if_absent(target, rows, key=key, order=["row_id"])


def upsert_staged(
    target: StoredTable,
    staged: DataFrame,
    key: Sequence[str] | None = None,
    mapping: Mapping[str, str] | None = None,
) -> None:
    """Upsert the batches without nulls, keeping the last row per key, and quarantine the rest.

    ``mapping`` maps input column names to target column names; by default they are the same.
    """
    store, table = target.store, target.table
    rows = _map_to_table_schema(staged, table, mapping)
    invalid_batches = rows.filter(any_null(table.columns)).select("batch_id").distinct()
    accepted = join_aggregate(rows, invalid_batches, ["batch_id"], "left_anti")
    rejected = join_aggregate(rows, invalid_batches, ["batch_id"], "left_semi")
    rejected = rejected.withColumn("reason", lit("its batch holds a null"))
    run_concurrently(
        store.spark,
        lambda: upsert(target, accepted, key=key, order=["row_id"]),
        lambda: insert_if_absent(store[quarantine_table(table)], rejected),
    )


def validate_batches(target: StoredTable, staged: DataFrame) -> DataFrame:
    """Write complete and incomplete rows to separate tables, and report nulls per batch."""
    store, table = target.store, target.table
    run_concurrently(
        store.spark,
        lambda: insert_if_absent(
            store[validated_table(table)], filter_complete_rows(staged, table)
        ),
        lambda: quarantine_incomplete_rows(target, staged),
    )
    columns = sorted(table.columns)
    null_flags = staged.select(
        *_STAGING_COLUMNS, *(isnull(name).alias(name) for name in columns)
    ).distinct()
    return (
        null_flags.groupBy("batch_id")
        .agg(
            count("*").alias("row_count"),
            count_if(greatest(*columns)).alias("bad_rows"),
            concat_ws(",", *(when(bool_or(name), name) for name in columns)).alias(
                "null_columns"
            ),
        )
        .withColumn("replace_allowed", col("bad_rows") == 0)
    )


def append_staged_levels(store: Store, staged: DataFrame) -> DataFrame:
    """Parse the UTC snapshot times, append and return valid levels, and quarantine the rest.

    The books table has no key, so duplicate rows are all appended and reruns are not idempotent.
    """
    null_columns = array_join(null_column_names(STAGED_LEVELS.columns), ", ")
    reason = when(
        any_null(STAGED_LEVELS.columns), concat(lit("null in "), null_columns)
    )
    levels = staged.withColumn("snapshot_ts", parse_utc_timestamp("snapshot_text"))
    skipped = levels.filter(any_null(BOOKS.columns))
    appended, _ = run_concurrently(
        store.spark,
        lambda: store[BOOKS].append(filter_complete_rows(levels, BOOKS)),
        lambda: store[SKIPPED_LEVELS].append(
            skipped.withColumn("reason", reason.otherwise("invalid time"))
        ),
    )
    return appended


def _map_to_table_schema(
    staged: DataFrame, table: Table, mapping: Mapping[str, str] | None
) -> DataFrame:
    mapping = mapping or {name: name for name in table.columns}
    return map_columns(
        staged,
        mapping,
        keep=[name for name in _STAGING_COLUMNS if name in staged.columns],
    )

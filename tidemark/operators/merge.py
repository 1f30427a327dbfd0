"""Insert, upsert and delete rows of a stored table by key.

Each operation is a single atomic, idempotent write. Inserts and upserts read only the days covered
by the incoming rows and write only the rows that change. The incoming rows are evaluated more than
once, so materialize them first if they are expensive to compute.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from tidemark.operators.columns import map_columns
from tidemark.operators.picking import first_per_key, last_per_key
from tidemark.sources.store import StoredTable


def insert_if_absent(
    target: StoredTable,
    rows: DataFrame,
    *,
    key: Sequence[str] | None = None,
    mapping: Mapping[str, str] | None = None,
    order: Sequence[str] = (),
) -> DataFrame:
    """Insert the rows whose key is not yet in ``target``, and return them.

    Args:
        key: Target columns that identify a row. Defaults to the table's primary key.
        mapping: Maps input column names to target column names, if they differ.
        order: Input columns to sort by when deduplicating. The first row per key is kept.
    """
    key = list(key or target.table.key)
    rows = map_columns(rows, mapping, keep=order) if mapping else rows
    existing_df, periods = _read_overlapping_periods(target, rows, key)
    if not periods:
        return target.read(periods)
    deduplicated_df = first_per_key(rows, key, order or key)
    return target.append(deduplicated_df.join(existing_df, key, "left_anti"), periods)


def upsert(
    target: StoredTable,
    rows: DataFrame,
    *,
    key: Sequence[str] | None = None,
    mapping: Mapping[str, str] | None = None,
    version: Sequence[str] = (),
    order: Sequence[str] = (),
) -> None:
    """Insert rows, fully replacing any existing row with the same key unless it is newer.

    Args:
        key: Target columns that identify a row. Defaults to the table's primary key. Any other key
            requires rewriting the affected periods.
        mapping: Maps input column names to target column names, if they differ.
        version: Target columns, compared in order, that determine which row is newer. A null on
            either side is a tie, and if all columns tie, the incoming row wins.
        order: Input columns that break ties between incoming rows with the same key and version.
            The last row is kept.
    """
    key = list(key or target.table.key)
    rows = map_columns(rows, mapping, keep=order) if mapping else rows
    changes_df, periods = find_changes(target, rows, key, version, order)
    if not periods:
        return
    if key == list(target.table.key):
        target.update(changes_df, periods)
    else:
        unchanged_df = target.read(periods, lineage=True).join(
            changes_df, key, "left_anti"
        )
        target.replace(unchanged_df.unionByName(changes_df), periods)


def find_changes(
    target: StoredTable,
    rows: DataFrame,
    key: Sequence[str],
    version: Sequence[str] = (),
    order: Sequence[str] = (),
) -> tuple[DataFrame, list[str]]:
    """Return the rows that :func:`upsert` would write and the periods they may affect."""
    key = list(key)
    existing_df, periods = _read_overlapping_periods(target, rows, key)
    if not periods:
        return target.read(periods, lineage=True), periods
    order_cols = [name for name in (*version, *order) if name in rows.columns]
    incoming_df = target.conform(last_per_key(rows, key, order_cols or key))
    if not target.store.has(target.table):
        return incoming_df, periods
    row_struct = struct(*(f"`{name}`" for name in incoming_df.columns))
    # For a small batch, the keys are broadcast here, which avoids shuffling the existing rows.
    matched_df = existing_df.join(rows, key, "left_semi").select(
        *key, row_struct.alias("_stored")
    )
    is_newer_exprs = [
        f"if(_stored.{name} = {name}, NULL, _stored.{name} < {name})"
        for name in version
    ]
    should_write = coalesce(
        *map(expr, is_newer_exprs), lit(True)
    ) & ~row_struct.eqNullSafe(col("_stored"))
    return (
        incoming_df.join(matched_df, key, "left")
        .filter(should_write)
        .select(*incoming_df.columns),
        periods,
    )


def remove_rows(target: StoredTable, rows: DataFrame) -> None:
    """Delete the existing rows whose keys appear in ``rows`` by rewriting the affected periods."""
    periods = target.periods_of(rows)
    if periods:
        existing_df = target.read(periods, lineage=True)
        target.replace(
            existing_df.join(rows, list(target.table.key), "left_anti"), periods
        )


def _read_overlapping_periods(
    target: StoredTable, rows: DataFrame, key: list[str]
) -> tuple[DataFrame, list[str]]:
    """Return the existing rows that could share a key with ``rows``, and the periods of both."""
    table = target.table
    if table.partition and table.partition[0] in key:
        days = target.days_of(rows)
        return target.read_days(days, lineage=True), target.periods_of_days(days)
    if table.partition and key != list(table.key):
        matched_df = target.read().join(rows, key, "left_semi")
        rows = matched_df.unionByName(rows, allowMissingColumns=True)
    periods = target.periods_of(rows)
    return target.read(periods, lineage=True), periods

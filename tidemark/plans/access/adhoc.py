"""Ad hoc scans and SQL queries over the five stored tables."""

from collections.abc import Mapping, Sequence
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame

from tidemark.schemas import STORED_TABLES
from tidemark.sources.store import Store

# Held until a statement is resolved, so that no other thread rebinds the views to another store.
_TEMP_VIEW_LOCK = Lock()

# Activity summary per exchange, overall and from the :since parameter onwards.
EXCHANGE_ACTIVITY_SQL = """
WITH trading AS (
    SELECT market_id, max(time_open) AS last_traded
    FROM candles WHERE base_volume > 0 GROUP BY market_id
), captured AS (
    SELECT market_id, count(DISTINCT snapshot_ts) AS snapshots, max(snapshot_ts) AS last_snapshot
    FROM books GROUP BY market_id
)
SELECT e.name AS exchange,
       count(m.market_id) AS market_count,
       count(c.market_id) AS configured,
       count(t.last_traded) AS traded,
       count_if(t.last_traded >= :since) AS traded_since,
       coalesce(sum(s.snapshots), 0) AS snapshots,
       max(s.last_snapshot) AS last_snapshot
FROM markets m
LEFT JOIN market_config c ON c.market_id = m.market_id
LEFT JOIN trading t ON t.market_id = m.market_id
LEFT JOIN captured s ON s.market_id = m.market_id
RIGHT JOIN exchanges e ON e.exchange_id = m.exchange_id
GROUP BY e.name
"""


def scan_table(
    store: Store,
    name: str,
    columns: Sequence[str] | None = None,
    predicate: str | None = None,
) -> DataFrame:
    """Read a stored table, filtered by a SQL ``predicate`` that may use unselected columns."""
    tables = {table.name: table for table in STORED_TABLES}
    if name not in tables:
        raise ValueError(f"unknown table {name!r}; choose from {', '.join(tables)}")
    df = store.read(tables[name])
    if predicate is not None:
        df = df.filter(predicate)
    return df if columns is None else df.select(*columns)


def run_sql(
    store: Store, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Register the five tables as temporary views and run Spark SQL with ``:named`` parameters."""
    with _TEMP_VIEW_LOCK:
        for table in STORED_TABLES:
            store.read(table).createOrReplaceTempView(table.name)
        return store.spark.sql(statement, args=dict(parameters or {}))

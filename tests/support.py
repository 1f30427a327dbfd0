"""Helpers for building test data and comparing results."""

import json
import math
from collections import defaultdict, namedtuple
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tidemark import schemas
from tidemark.catalog import get_reference_sql
from tidemark.sources.bodies import CANDLE_FIELDS

INPUT_TABLES = {
    table.name: table
    for table in vars(schemas).values()
    if isinstance(table, schemas.Table)
}

NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(columns, rows):
    """Build an Arrow table. ``columns`` is a ``Table`` or DDL like ``"id bigint, name string"``."""
    if isinstance(columns, str):
        columns = dict(column.split() for column in columns.split(","))
    else:
        columns = columns.columns
    schema = pa.schema(
        (name, _ARROW_TYPES[data_type]) for name, data_type in columns.items()
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def make_df(spark, columns, rows):
    return spark.createDataFrame(make_arrow_table(columns, rows))


def write_tables(data_dir, **tables):
    Path(data_dir).mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(INPUT_TABLES[name], rows), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def run_duckdb_query(data_dir, query):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return connection.sql(query).to_arrow_table()


def run_reference_sql(data_dir, name):
    return run_duckdb_query(data_dir, get_reference_sql(name))


def collect_rows(result):
    """Collect a DataFrame or Arrow table into a list of tuples, with timestamps in UTC."""
    if isinstance(result, list):
        return result
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        (
            column.cast(_ARROW_TYPES["timestamp"])
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"found {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_plan_metrics(df, metric_name):
    """Return a metric's values across all plan operators. ``df`` must already be collected."""
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    values = []
    while nodes:
        node = nodes.pop()
        if node.metrics().contains(metric_name):
            values.append(node.metrics().apply(metric_name).value())
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return values


def collect_records(result):
    """Collect a DataFrame or Arrow table into a list of named tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    record_type = namedtuple("Record", table.column_names)
    return [record_type(*row) for row in collect_rows(table)]


def group_by_key(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def make_candle(market_id, time_open, volume=100, close=10, fetched_at=NOON):
    time_close = time_open + timedelta(days=1)
    return (
        market_id,
        time_open,
        time_close,
        volume,
        7,
        close,
        close,
        close,
        close,
        fetched_at,
    )


def payload(
    payload_id,
    kind,
    body,
    fetched_at=NOON,
    status=200,
    exchange="x.example",
    **overrides,
):
    defaults = {} if kind == "config" else {"base": "a", "quote": "b"}
    defaults |= {"period": "24h"} if kind == "candles" else {}
    pair_and_period = [
        (defaults | overrides).get(name) for name in ("base", "quote", "period")
    ]
    return payload_id, exchange, kind, *pair_and_period, fetched_at, status, body


def make_config_body(*markets, factor=100):
    """Build a config response body from ``(name, base, quote, lot size)`` tuples."""
    symbols = sorted({symbol for market in markets for symbol in market[1:3]})
    unit_info = {"conventional": {"conversionFactor": factor}}
    assets = [
        {"id": id_, "symbol": name, "unitinfo": unit_info}
        for id_, name in enumerate(symbols)
    ]
    market_entries = [
        {"name": name, "base": symbols.index(base), "quote": symbols.index(quote)}
        | {"epochlen": 10, "lotsize": lot_size, "parcelSize": 1, "ratestep": 5}
        for name, base, quote, lot_size in markets
    ]
    return json.dumps({"assets": assets, "markets": market_entries})


def make_book_body(*orders):
    """Build an order book response body from ``(rate, qty, side)`` tuples."""
    return json.dumps(
        {"orders": [dict(zip(("rate", "qty", "side"), order)) for order in orders]}
    )


def make_candle_body(*candles, hours=24):
    """Build a candles response body from ``(start, base volume)`` pairs."""
    candles_ms = [
        (round(start.timestamp() * 1000), volume) for start, volume in candles
    ]
    rows = [
        (ms, ms + hours * 3_600_000, volume, 7, 12, 9, 10, 11)
        for ms, volume in candles_ms
    ]
    return json.dumps(
        {name: [row[i] for row in rows] for i, name in enumerate(CANDLE_FIELDS)}
    )


def _sort_key(row):
    exact_values = [
        (i, v) for i, v in enumerate(row) if not isinstance(v, float | None)
    ]
    return exact_values, [
        (i, f"{v:.6e}") for i, v in enumerate(row) if isinstance(v, float)
    ]


def _is_close(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12) or (
            a != a and b != b
        )
    return a == b

"""Schemas of the tables that the library reads and writes.

Amounts are integers in atoms (an asset's smallest denomination); dividing by the asset's conversion
factor gives units. A rate is the number of quote atoms paid for 10^8 base atoms. Timestamps are
instants; days, weeks and months are in UTC.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    Attributes:
        columns: Mapping of column name to Spark type.
        key: The primary key columns; empty if duplicate rows are allowed.
        partition: The time column to partition by, and the partition granularity.
        sort: The sort order within each file, if different from the key.
        lineage: Optional columns that record a row's source. Merges use them as deterministic
            tie-breakers, independent of arrival order; reads exclude them by default.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    partition: tuple[str, Literal["day", "month"]] | None = None
    sort: tuple[str, ...] = ()
    lineage: Mapping[str, str] = field(default_factory=dict)

    @property
    def stored_columns(self) -> dict[str, str]:
        return {**self.columns, **self.lineage}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


# The five stored tables.

EXCHANGES = Table(
    "exchanges", {"exchange_id": "bigint", "name": "string"}, key=("name",)
)

MARKETS = Table(
    "markets",
    {
        "market_id": "bigint",
        "exchange_id": "bigint",
        "name": "string",
        "base": "string",
        "quote": "string",
    },
    key=("exchange_id", "name", "base", "quote"),
)

TRADING_RULES = (
    "epoch_len",
    "lot_size",
    "parcel_size",
    "rate_step",
    "base_factor",
    "quote_factor",
)

MARKET_CONFIG = Table(
    "market_config",
    {
        "market_id": "bigint",
        **dict.fromkeys(TRADING_RULES, "bigint"),
        "last_updated": "timestamp",
    },
    key=("market_id",),
    lineage={"source_id": "bigint", "source_pos": "int"},
)

BOOKS = Table(
    "books",
    {
        "market_id": "bigint",
        "snapshot_ts": "timestamp",
        "side": "string",
        "rate": "bigint",
        "qty": "bigint",
    },
    partition=("snapshot_ts", "day"),
    sort=("market_id", "snapshot_ts", "rate"),
)

# The columns that identify one full order book snapshot.
SNAPSHOT_KEY = ["market_id", "snapshot_ts"]

CANDLE_VALUE_COLUMNS = ("base_volume", "quote_volume", "high", "low", "open", "close")

CANDLES = Table(
    "candles",
    {
        "market_id": "bigint",
        "time_open": "timestamp",
        "time_close": "timestamp",
        **dict.fromkeys(CANDLE_VALUE_COLUMNS, "bigint"),
        "fetched_at": "timestamp",
    },
    key=("market_id", "time_open"),
    partition=("time_open", "month"),
    sort=("time_open", "market_id"),
    lineage={"source_payload": "bigint", "source_row": "bigint"},
)

# The columns that order the versions of a candle. Responses and staged rows have separate ID
# sequences, so an ID only breaks ties within its own source type.
CANDLE_VERSION_COLUMNS = ("fetched_at", *CANDLES.lineage)

STORED_TABLES = (EXCHANGES, MARKETS, MARKET_CONFIG, BOOKS, CANDLES)

# Input tables from the collector, backfills and the price vendor.

PAYLOADS = Table(
    "payloads",
    {
        "payload_id": "bigint",
        "exchange": "string",
        "kind": "string",
        "base": "string",
        "quote": "string",
        "period": "string",
        "fetched_at": "timestamp",
        "status": "int",
        "body": "string",
    },
)

COLLECTOR_RUNS = Table(
    "collector_runs",
    {"run_id": "bigint", "started_at": "timestamp", "exchange_list": "string"},
)

STAGED_CANDLES = Table(
    "staged_candles", {"row_id": "bigint", "batch_id": "bigint", **CANDLES.columns}
)

STAGED_LEVELS = Table(
    "staged_levels",
    {
        "market_id": "bigint",
        "snapshot_text": "string",
        "side": "string",
        "rate": "bigint",
        "qty": "bigint",
    },
)

METRICS = ("price_usd", "supply", "tx_count")

ASSET_METRICS = Table(
    "asset_metrics",
    {"asset": "string", "time": "timestamp", **dict.fromkeys(METRICS, "double")},
    key=("asset", "time"),
)

METRIC_FEED = Table(
    "metric_feed",
    {
        "feed_id": "bigint",
        "asset": "string",
        "metric": "string",
        "time_text": "string",
        "value_text": "string",
        "received_at": "timestamp",
    },
)

"""Schemas and validation rules for the three kinds of response body."""

from dataclasses import dataclass

CONFIG = "config"
ORDERBOOK = "orderbook"
CANDLE_LISTS = "candles"

# The candle periods from the exchange API that the jobs use.
DAILY = "24h"
HOURLY = "1h"

# Maps the API's trading rule fields to column names.
RULE_FIELDS = {
    "epochlen": "epoch_len",
    "lotsize": "lot_size",
    "parcelSize": "parcel_size",
    "ratestep": "rate_step",
}

# Maps the API's parallel candle arrays to column names.
CANDLE_FIELDS = {
    "startStamps": "time_open",
    "endStamps": "time_close",
    "matchVolumes": "base_volume",
    "quoteVolumes": "quote_volume",
    "highRates": "high",
    "lowRates": "low",
    "startRates": "open",
    "endRates": "close",
}

TIMESTAMP_FIELDS = ("startStamps", "endStamps")
MAX_TIMESTAMP_MS = 9 * 10**12


@dataclass(frozen=True)
class BodySpec:
    """Parsing and validation rules for one kind of response body.

    Attributes:
        schema: The Spark type of the body. Other keys are ignored. Strings are read as variants,
            because a string field would also accept a number or an object.
        faults: Mapping of rejection reason to a SQL condition that marks a response as invalid.
            Conditions are evaluated in order and can reference the envelope columns and the
            parsed body, which is in a column named after the kind.
        required_keys: The keys to report by name if missing, in order. ``[]`` denotes the first
            element of an array.
        may_be_empty: An array whose element keys are not required when it is empty.
    """

    schema: str
    faults: dict[str, str]
    required_keys: tuple[str, ...]
    may_be_empty: str | None = None

    @property
    def checked_schema(self) -> str:
        """The schema of a validated body, with variants replaced by strings."""
        return self.schema.replace("variant", "string")


_CONFIG_SPEC = BodySpec(
    schema="""struct<
        assets: array<struct<
            id: bigint, symbol: variant,
            unitinfo: struct<conventional: struct<conversionFactor: bigint>>>>,
        markets: array<struct<
            name: variant, base: bigint, quote: bigint,
            epochlen: bigint, lotsize: bigint, parcelSize: bigint, ratestep: bigint>>>""",
    faults={
        "no assets are listed": "coalesce(array_size(config.assets), 0) = 0",
        "no markets are listed": "coalesce(array_size(config.markets), 0) = 0",
        "an asset lacks its id, symbol or conversion factor": """exists(config.assets, a ->
            a.id IS NULL OR a.unitinfo.conventional.conversionFactor IS NULL
            OR NOT schema_of_variant(a.symbol) <=> 'STRING')""",
        "a market lacks its name, an asset or a trading rule": """exists(config.markets, m ->
            m.base IS NULL OR m.quote IS NULL OR m.epochlen IS NULL OR m.lotsize IS NULL
            OR m.parcelSize IS NULL OR m.ratestep IS NULL
            OR NOT schema_of_variant(m.name) <=> 'STRING')""",
        "an asset id is listed twice": (
            "array_size(array_distinct(config.assets.id)) < array_size(config.assets)"
        ),
        "a market uses an unknown asset id": """array_size(array_except(
            concat(config.markets.base, config.markets.quote), config.assets.id)) > 0""",
    },
    required_keys=(
        "assets",
        "markets",
        "markets[].quote",
        "markets[].base",
        "assets[].unitinfo.conventional.conversionFactor",
    ),
)

_MISSING_PAIR_CHECK = {"the request names no pair": "base IS NULL OR quote IS NULL"}

_ORDERBOOK_SPEC = BodySpec(
    schema="struct<orders: array<struct<rate: bigint, qty: bigint, side: bigint>>>",
    faults={
        **_MISSING_PAIR_CHECK,
        "orders is not a list": "orderbook.orders IS NULL",
        "an order is null": "exists(orderbook.orders, o -> o IS NULL)",
        # Only the raw JSON distinguishes a missing key from a null, so reparse if a value is null.
        "the first order lacks a key": """CASE
            WHEN exists(slice(orderbook.orders, 1, 1), o ->
                o.rate IS NULL OR o.qty IS NULL OR o.side IS NULL)
            THEN array_size(array_except(array('rate', 'qty', 'side'),
                json_object_keys(get_json_object(body, '$.orders[0]')))) > 0 END""",
    },
    required_keys=("orders", "orders[].rate", "orders[].qty", "orders[].side"),
    may_be_empty="orders",
)

_CANDLE_ARRAYS_SQL = "array({})".format(
    ", ".join(f"candles.{name}" for name in CANDLE_FIELDS)
)
_TIMESTAMPS_SQL = "concat(candles.startStamps, candles.endStamps)"

_CANDLE_LISTS_SPEC = BodySpec(
    schema="struct<{}>".format(
        ", ".join(f"{name}: array<bigint>" for name in CANDLE_FIELDS)
    ),
    faults={
        **_MISSING_PAIR_CHECK,
        "a candle list is missing": f"exists({_CANDLE_ARRAYS_SQL}, items -> items IS NULL)",
        "the candle lists differ in length": (
            f"exists({_CANDLE_ARRAYS_SQL}, items -> array_size(items) != array_size(candles.startStamps))"
        ),
        "a candle value is null": f"exists({_CANDLE_ARRAYS_SQL}, items -> exists(items, v -> v IS NULL))",
        "a time stamp is out of range": (
            f"array_min({_TIMESTAMPS_SQL}) < 0 OR array_max({_TIMESTAMPS_SQL}) > {MAX_TIMESTAMP_MS}"
        ),
    },
    required_keys=TIMESTAMP_FIELDS,
)

BODY_SPECS = {
    CONFIG: _CONFIG_SPEC,
    ORDERBOOK: _ORDERBOOK_SPEC,
    CANDLE_LISTS: _CANDLE_LISTS_SPEC,
}

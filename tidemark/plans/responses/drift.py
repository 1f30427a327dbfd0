"""Detect schema drift in responses, which parsing with a declared schema would hide.

Spark's JSON types do not preserve how a number was written, so bodies are parsed in Python in the
task that reads them. That task outputs only a short list of paths per payload.
"""

import json
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, inline, isnotnull, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from tidemark.operators.hot_keys import join_aggregate
from tidemark.scratch import materialize
from tidemark.sources.responses import deduplicate_payloads, is_failed_request

_ROOT_PATH = "$"
_FIELD_COUNTS_TYPE = pa.list_(
    pa.struct({"path": pa.string(), "json_type": pa.string(), "values": pa.int64()})
)
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
    int: "integer",
    float: "number",
}


def schema_drift(payloads: DataFrame) -> DataFrame:
    """Profile each ``path`` and ``json_type`` in the valid JSON bodies, per exchange and kind.

    Paths look like ``$.orders[].rate``. An integer fits in 64 bits and has no point or exponent.
    Each row has the value count, the number and ``share`` of payloads containing the field, and
    whether the field ``appeared`` after the first payload or ``vanished`` before the last.
    """

    @arrow_udf(from_arrow_type(_FIELD_COUNTS_TYPE))
    def count_fields_udf(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [_count_fields(body.as_py()) for body in bodies], _FIELD_COUNTS_TYPE
        )

    group_keys = ["exchange", "kind"]
    successful = payloads.where(~is_failed_request() & isnotnull("body"))
    parsed = successful.withColumn("fields", count_fields_udf(make_valid_utf8("body")))
    field_stats = materialize(
        deduplicate_payloads(
            parsed.select("payload_id", *group_keys, "fetched_at", "fields")
        )
        .select(*group_keys, "fetched_at", inline("fields"))
        .groupBy(*group_keys, "path", "json_type")
        .agg(
            F.sum("values").alias("value_count"),
            F.count("*").alias("payload_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    totals = (
        field_stats.where(col("path") == _ROOT_PATH)
        .groupBy(*group_keys)
        .agg(
            F.sum("payload_count").alias("payloads"),
            F.min("first_seen").alias("first_payload"),
            F.max("last_seen").alias("last_payload"),
        )
    )
    return join_aggregate(field_stats, totals, group_keys).selectExpr(
        *group_keys,
        "path",
        "json_type",
        "value_count",
        "payload_count",
        "payload_count / payloads AS share",
        "first_seen",
        "last_seen",
        "first_payload < first_seen AS appeared",
        "last_payload > last_seen AS vanished",
    )


def _count_fields(body: str) -> list[tuple[str, str, int]]:
    """Count a body's values by path and type, or return an empty list if it is not valid JSON."""
    try:
        stack = [
            (
                _ROOT_PATH,
                json.loads(body, parse_int=_parse_int, parse_constant=_reject_constant),
            )
        ]
    except (ValueError, RecursionError):
        return []
    counts = Counter()
    while stack:
        path, value = stack.pop()
        counts[path, _JSON_TYPES[type(value)]] += 1
        if isinstance(value, dict):
            stack += (
                (f"{path}.{_sanitize_key(key)}", member)
                for key, member in value.items()
            )
        elif isinstance(value, list):
            stack += ((f"{path}[]", element) for element in value)
    return [(*field, count) for field, count in counts.items()]


def _parse_int(digits: str) -> int | float:
    fits_int64 = len(digits) <= 20 and -(2**63) <= int(digits) < 2**63
    return int(digits) if fits_int64 else float(digits)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _sanitize_key(key: str) -> str:
    """Replace unpaired surrogates, which JSON escapes can produce but UTF-8 cannot encode."""
    return key if key.isascii() else key.encode(errors="replace").decode()

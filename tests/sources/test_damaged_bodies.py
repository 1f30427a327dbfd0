"""Fuzz response validation with corrupted synthetic bodies against a pure-Python reference."""

import json
from random import Random

from tests.support import (
    NOON,
    make_book_body,
    make_candle_body,
    make_config_body,
    make_df,
    payload,
    collect_rows,
)
from tidemark.schemas import PAYLOADS
from tidemark.sources.bodies import CANDLE_FIELDS, MAX_TIMESTAMP_MS, RULE_FIELDS
from tidemark.sources.responses import decode

EXTRA_FIELD_PREFIX = '{"note": ["é\\n", {"a": -1.5e3}, true, null], '
BODIES = {
    "config": EXTRA_FIELD_PREFIX
    + make_config_body(("a_b", "a", "b", 10), ("b_a", "b", "a", 20))[1:],
    "orderbook": EXTRA_FIELD_PREFIX + make_book_body((100, None, 1), (101, 5, 2))[1:],
    "candles": EXTRA_FIELD_PREFIX + make_candle_body((NOON, 5), (NOON, 6))[1:],
}
JSON_FRAGMENTS = [
    "",
    *"{}[],:\"'\\ \t\n\f\0-+.e019x/",
    "null",
    "true",
    "NaN",
    "[]",
    "{}",
    '""',
    " ",
]


def corrupt_body(rng, body):
    start = rng.randrange(len(body) + 1)
    return (
        body[:start]
        + rng.choice(JSON_FRAGMENTS)
        + body[start + rng.choice((0, 1, 1, 2, 3)) :]
    )


def is_whole(value):
    return type(value) is int and -(2**63) <= value < 2**63


def config_is_sound(body):
    assets, markets = body["assets"], body["markets"]
    asset_ids = [asset["id"] for asset in assets]
    referenced_ids = [market[side] for market in markets for side in ("base", "quote")]
    numbers = [
        asset["unitinfo"]["conventional"]["conversionFactor"] for asset in assets
    ]
    numbers += [market[field] for market in markets for field in RULE_FIELDS]
    strings = [asset["symbol"] for asset in assets] + [
        market["name"] for market in markets
    ]
    types_valid = all(map(is_whole, asset_ids + referenced_ids + numbers)) and all(
        type(s) is str for s in strings
    )
    return (
        types_valid
        and referenced_ids
        and len(set(asset_ids)) == len(asset_ids)
        and set(referenced_ids) <= set(asset_ids)
    )


def book_is_sound(body):
    orders = body["orders"]
    required_keys = {"rate", "qty", "side"}
    values = [order.get(key) for order in orders for key in required_keys]
    types_valid = type(orders) is list and all(
        value is None or is_whole(value) for value in values
    )
    return types_valid and (not orders or required_keys <= orders[0].keys())


def candles_are_sound(body):
    arrays = [body[field] for field in CANDLE_FIELDS]
    types_valid = all(
        type(items) is list and all(map(is_whole, items)) for items in arrays
    )
    in_range = all(
        0 <= timestamp <= MAX_TIMESTAMP_MS for timestamp in arrays[0] + arrays[1]
    )
    return types_valid and in_range and len({len(items) for items in arrays}) == 1


def expected_failure_stage(kind, raw_body):
    try:
        body = json.loads(raw_body, parse_constant=int)
    except ValueError:
        return "response"
    validators = {
        "config": config_is_sound,
        "orderbook": book_is_sound,
        "candles": candles_are_sound,
    }
    try:
        return None if validators[kind](body) else "body"
    except (KeyError, TypeError, AttributeError):
        return "body"


def test_validation_of_corrupted_bodies_matches_python_reference(spark):
    rng = Random(11)
    cases = [
        (kind, corrupt_body(rng, body))
        for kind, body in BODIES.items()
        for _ in range(4000)
    ]
    payloads_df = make_df(
        spark, PAYLOADS, [payload(i, *case) for i, case in enumerate(cases)]
    )
    results = collect_rows(decode(payloads_df).select("kind", "body", "stage"))
    assert {stage for *_, stage in results} == {None, "response", "body"}
    assert [row for row in results if row[2] != expected_failure_stage(*row[:2])] == []

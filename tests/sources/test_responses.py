"""Test response decoding and validation. All bodies, valid or invalid, are synthetic."""

from tests.support import (
    NOON,
    make_book_body,
    make_candle_body,
    make_config_body,
    make_df,
    payload,
    get_physical_plan,
    collect_rows,
)
from tidemark.plans.responses.screening import find_first_missing_keys
from tidemark.schemas import PAYLOADS
from tidemark.sources.responses import (
    RESPONSE_KINDS,
    decode,
    read_responses,
    get_valid_responses,
)

CONFIG_BODY = make_config_body(("a_b", "a", "b", 10))
CANDLES_BODY = make_candle_body((NOON, 5))

VALID_CASES = [
    ("config", CONFIG_BODY),
    ("config", CONFIG_BODY.replace('"assets"', '"notice": [1.5, {}], "assets"')),
    ("orderbook", make_book_body()),
    ("orderbook", make_book_body((None, None, None), (5,))),
    ("orderbook", f" {make_book_body((2**63 - 1, -(2**63), 7))}\n"),
    ("candles", CANDLES_BODY),
    ("candles", make_candle_body()),
]

INVALID_CASES = [
    ("config", make_config_body()),
    ("config", f"[{CONFIG_BODY}]"),
    ("config", CONFIG_BODY.replace('"symbol": "a"', '"symbol": 5')),
    ("config", CONFIG_BODY.replace('"name": "a_b"', '"name": {"a": "b"}')),
    ("config", CONFIG_BODY.replace('"name": "a_b"', '"name": null')),
    ("config", CONFIG_BODY.replace('"id": 1', '"id": 0')),
    ("config", CONFIG_BODY.replace('"quote": 1', '"quote": 2')),
    ("config", CONFIG_BODY.replace('"lotsize": 10', '"lotsize": 10.0')),
    ("config", CONFIG_BODY.replace("parcelSize", "parcelsize")),
    ("orderbook", '{"orders": null}'),
    ("orderbook", '{"orders": {"rate": 1, "qty": 1, "side": 1}}'),
    ("orderbook", '{"orders": [{"rate": 1, "qty": 1, "side": 1}, null]}'),
    ("orderbook", make_book_body((1, 1))),
    ("orderbook", make_book_body((1, 1, 1), ("1", 1, 1))),
    ("orderbook", make_book_body((1, 2**63, 1))),
    ("orderbook", make_book_body((1, 1, True))),
    ("candles", CANDLES_BODY.replace("[5]", "[5, 6]")),
    ("candles", CANDLES_BODY.replace("[5]", "[null]")),
    ("candles", CANDLES_BODY.replace("[5]", "5")),
    ("candles", CANDLES_BODY.replace("lowRates", "low")),
    ("candles", CANDLES_BODY.replace('"startStamps": [', '"startStamps": [-')),
    ("candles", CANDLES_BODY.replace('"endStamps": [', '"endStamps": [9')),
]


def make_payloads_df(spark, cases):
    return make_df(
        spark, PAYLOADS, [payload(i, *case) for i, case in enumerate(cases)] * 2
    )


def test_accepts_only_bodies_that_pass_all_validation_rules(spark):
    payloads_df = make_payloads_df(spark, VALID_CASES + INVALID_CASES)
    results_with_duplicates = collect_rows(
        decode(payloads_df).orderBy("payload_id").select("stage", "reason")
    )
    results = results_with_duplicates[::2]
    assert results == results_with_duplicates[1::2]
    assert results[: len(VALID_CASES)] == [(None, None)] * len(VALID_CASES)
    assert [stage for stage, reason in results if reason] == ["body"] * len(
        INVALID_CASES
    )

    valid_ids = [
        collect_rows(get_valid_responses(payloads_df, kind).select("payload_id"))
        for kind in RESPONSE_KINDS
    ]
    assert sorted(sum(valid_ids, [])) == [(i,) for i in range(len(VALID_CASES))]


def test_payload_is_rejected_at_first_failing_stage(spark):
    cases = [
        (payload(1, "config", CONFIG_BODY, status=404), ("response", "response error")),
        (payload(2, "orderbook", None, status=None), ("response", "response error")),
        (payload(3, "ticker", "{"), ("response", "response error")),
        (payload(4, "candles", "null"), ("response", "no data returned")),
        (payload(5, "Config", CONFIG_BODY), ("kind", "unknown kind")),
        (
            payload(6, "candles", CANDLES_BODY, quote=None),
            ("body", "the request names no pair"),
        ),
        (payload(7, "config", "{}"), ("body", "assets key not found")),
    ]
    decoded_df = decode(make_df(spark, PAYLOADS, [row for row, _ in cases])).orderBy(
        "payload_id"
    )
    assert collect_rows(decoded_df.select("stage", "reason")) == [
        expected for _, expected in cases
    ]


def test_pathological_bodies_are_rejected_without_failing_job(spark):
    bodies = ["[" * depth + "]" * depth for depth in (900, 50_000)]
    bodies += ["9" * 5000, '{"' + "k" * 100_000 + '": 1}', '"\\ud800"']
    decoded_df = decode(
        make_payloads_df(
            spark, [(kind, body) for kind in RESPONSE_KINDS for body in bodies]
        )
    )
    assert decoded_df.filter("reason IS NOT NULL").count() == 2 * len(
        RESPONSE_KINDS
    ) * len(bodies)


def test_required_keys_are_checked_in_order(spark):
    asset = '{"unitinfo": {"conventional": ""}}'
    market = '"markets": {"quote": "", "base": ""}'
    cases = [
        ("config", "{}", "assets"),
        ("config", '{"assets": ""}', "markets"),
        ("config", '{"assets": {}, "markets": {}}', "quote"),
        ("config", '{"assets": {}, "markets": [{"quote": 1}, {"base": 1}]}', "base"),
        ("config", f'{{"assets": [{asset}], {market}}}', "conversionFactor"),
        ("config", '{"assets": null, "markets": "{\\"quote\\": 1}"}', "quote"),
        ("config", f"[{CONFIG_BODY}, 1]", None),
        ("orderbook", "[]", "orders"),
        ("orderbook", '{"book": {"orders": []}}', "orders"),
        ("orderbook", '{"orders": []}', None),
        ("orderbook", '{"orders": "[]"}', "rate"),
        ("orderbook", '{"orders": [[]]}', "rate"),
        ("orderbook", '{"orders": null}', "rate"),
        ("orderbook", '{"orders": [{"rate": null, "qty": "x", "Side": 1}]}', "side"),
        ("candles", '{"startStamps": 1, "startStamps": 2}', "endStamps"),
        ("candles", "7", "startStamps"),
    ]
    result_df = find_first_missing_keys(
        make_payloads_df(spark, [case[:2] for case in cases])
    )
    reasons = [reason for _, _, reason in sorted(collect_rows(result_df))]
    assert reasons == [key and f"{key} key not found" for *_, key in cases]


def test_body_is_parsed_once_and_kind_filter_is_pushed_down(spark, sample_dir):
    plan = get_physical_plan(read_responses(spark, sample_dir, "orderbook"))
    assert plan.count("from_json") == 1
    assert "EqualTo(kind,orderbook)" in plan


def test_raw_body_is_not_shuffled(spark, sample_dir):
    plan = get_physical_plan(read_responses(spark, sample_dir, "candles"))
    post_shuffle_plan, _ = plan.split("Exchange")
    assert "body" not in post_shuffle_plan
    assert "Exchange" not in get_physical_plan(
        decode(make_df(spark, PAYLOADS, [payload(1, "x", "")]))
    )

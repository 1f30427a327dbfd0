from datetime import date

import pytest
from pyspark.sql.functions import lit

from tests.support import at, make_df, collect_rows
from tidemark.functions import amounts, documents, labels, times


def assert_expression_results(spark, data_type, expression, expected):
    df = make_df(spark, f"value {data_type}", [(value,) for value in expected])
    assert dict(collect_rows(df.select("value", expression("value")))) == expected


@pytest.mark.parametrize(
    ("cut", "expected"),
    [
        (times.utc_day, [date(2024, 3, 3), date(2024, 3, 4), date(1969, 12, 31)]),
        (times.utc_week, [date(2024, 2, 26), date(2024, 3, 4), date(1969, 12, 29)]),
        (times.utc_month, [date(2024, 3, 1), date(2024, 3, 1), date(1969, 12, 1)]),
        (
            times.utc_hour,
            [at("2024-03-03 23:00"), at("2024-03-04"), at("1969-12-31 23:00")],
        ),
    ],
)
def test_truncates_timestamps_in_utc(spark, cut, expected):
    timestamps = map(
        at, ["2024-03-03 23:59:59.999999", "2024-03-04", "1969-12-31 23:59:59.999999"]
    )
    assert_expression_results(spark, "timestamp", cut, dict(zip(timestamps, expected)))


def test_parses_utc_timestamps_with_optional_fractional_seconds(spark):
    valid = {
        "2024-01-01 00:00:00": at("2024-01-01"),
        " 2024-01-01 00:00:00.123456 ": at("2024-01-01 00:00:00.123456"),
    }
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01",
        "2024-01-01 00:00:00\n",
    ]
    assert_expression_results(
        spark,
        "string",
        times.parse_utc_timestamp,
        valid | dict.fromkeys([*invalid, "", None]),
    )


def test_converts_zoned_timestamps_to_utc(spark):
    expected = {
        "2024-01-01T05:30:00+05:30": at("2024-01-01"),
        "2023-12-31T19:00:00-05:00": at("2024-01-01"),
        "2024-01-01T23:00:00+23:00": at("2024-01-01"),
        "2023-12-31T23:30:00-00:30": at("2024-01-01"),
        "2024-01-01T00:00:00.999999999Z": at("2024-01-01 00:00:00.999999"),
        "2024-01-01T00:00:00+24:00": None,
        "2024-01-01T00:00:00": None,
    }
    assert_expression_results(spark, "string", times.parse_zoned_timestamp, expected)


def test_parses_only_finite_decimal_numbers(spark):
    valid = {" -2e3 ": -2000.0, "+.5": 0.5, "7.": 7.0}
    invalid = ["1,000", "NaN", "Infinity", "1e999", "1d", "0x10", "", None]
    assert_expression_results(
        spark, "string", amounts.parse_finite_number, valid | dict.fromkeys(invalid)
    )


def test_converts_atoms_to_units_unless_factor_is_zero_or_null(spark):
    expected = {10**8: 2.5, 10**6: 250.0, 0: None, None: None}
    assert_expression_results(
        spark,
        "bigint",
        lambda factor: amounts.atoms_to_units(lit(250_000_000), factor),
        expected,
    )


def test_magnitude_band_is_monotonic(spark):
    values = [-(2**63), -(2**63) + 1, -5, -1, 0, 1, 2, 2**53, 2**53 + 1, 2**63 - 1]
    df = make_df(spark, "value bigint", [(value,) for value in values])
    bands = collect_rows(df.orderBy("value").select(amounts.magnitude_band("value")))
    assert bands == sorted(bands)


def test_root_symbol_is_prefix_before_first_dot(spark):
    expected = {"pegu.tazu": "pegu", "velk": "velk", "a.b.c": "a", ".x": "", None: None}
    assert_expression_results(spark, "string", labels.root_symbol, expected)


def test_side_label_defaults_to_sell(spark):
    assert_expression_results(
        spark,
        "bigint",
        labels.side_label,
        {1: "buy", 2: "sell", 0: "sell", None: "sell"},
    )


def test_json_validation_requires_exactly_one_standard_value(spark):
    # The malformed inputs are synthetic test data.
    valid = ["{}", " [1] \n", '""', "0", "false", '{"a":1,"a":2}', "1e999", '"null"']
    malformed = [
        "",
        " ",
        "{",
        "{}x",
        "{}{}",
        "{}]",
        "1,2",
        "{'a':1}",
        "NaN",
        "[1,]",
        "01",
        '"a\nb"',
    ]
    injections = ['1,null],"closed":true} x', '1,null],"other":[1', '1],"items":[1']
    expected = dict.fromkeys(valid, True) | dict.fromkeys(
        [*malformed, *injections, None]
    )
    assert_expression_results(
        spark, "string", documents.holds_json_value, expected | {" null ": False}
    )

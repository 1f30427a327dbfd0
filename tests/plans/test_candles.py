from itertools import accumulate, pairwise

from tests.support import (
    assert_same_rows,
    at,
    make_candle,
    run_duckdb_query,
    group_by_key,
    collect_rows,
    write_tables,
)
from tidemark.functions.times import DAY
from tidemark.plans.candles import jobs
from tidemark.plans.quality.jobs import candle_audit

START = at("2024-01-01")


def reference_ema(values, alpha):
    return list(
        accumulate(map(float, values), lambda ema, x: alpha * x + (1 - alpha) * ema)
    )


def test_trend_indicators_match_reference_implementation(spark, data_dir):
    query = (
        "SELECT market_id, time_open, close FROM candles WHERE close > 0 ORDER BY ALL"
    )
    actual_by_key = {
        row[:2]: row[2:] for row in collect_rows(jobs.trend_indicators(spark, data_dir))
    }
    for rows in group_by_key(
        collect_rows(run_duckdb_query(data_dir, query)), lambda row: row[0]
    ).values():
        closes = [close for *_, close in rows]
        fast_ema, slow_ema = reference_ema(closes, 2 / 13), reference_ema(
            closes, 2 / 27
        )
        macd = [a - b for a, b in zip(fast_ema, slow_ema)]
        gains = reference_ema([max(b - a, 0) for a, b in pairwise(closes)], 1 / 14)
        losses = reference_ema([max(a - b, 0) for a, b in pairwise(closes)], 1 / 14)
        rsi = [None] + [
            100 * a / (a + b) if a + b else None for a, b in zip(gains, losses)
        ]
        for row, *expected in zip(
            rows, fast_ema, slow_ema, rsi, macd, reference_ema(macd, 2 / 10)
        ):
            ema_12, ema_26, *macd_values, actual_rsi = actual_by_key.pop(row[:2])
            assert_same_rows([(ema_12, ema_26, actual_rsi)], [tuple(expected[:3])])
            for actual_value, expected_value in zip(macd_values, expected[3:]):
                assert abs(actual_value - expected_value) <= 1e-9 * max(
                    row[2], abs(expected_value)
                )
    assert not actual_by_key


def test_max_drawdown_uses_earliest_peak_and_trough(spark, tmp_path):
    falling = [
        make_candle(1, START + i * DAY, close=c)
        for i, c in enumerate([8, 8, 4, 0, 4, 8, 6, 20])
    ]
    rising = [make_candle(2, START + i * DAY, close=c) for i, c in enumerate([1, 1, 2])]
    actual = jobs.max_drawdown(spark, write_tables(tmp_path, candles=falling + rising))
    expected = [
        (1, 0.5, START, START + 2 * DAY, START + 5 * DAY),
        (2, 0.0, None, None, None),
    ]
    assert_same_rows(actual, expected)


def test_average_rate_audit_is_exact_at_tolerance_boundaries(spark, tmp_path):
    base_volume, rate = 10**18, 10**8
    quote_volumes = [99 * 10**16 - 1, 99 * 10**16, 101 * 10**16, 101 * 10**16 + 1]
    rows = [
        (i, START, START + DAY, base_volume, q, *[rate] * 4, START)
        for i, q in enumerate(quote_volumes)
    ]
    actual = candle_audit(spark, write_tables(tmp_path, candles=rows))
    assert_same_rows(actual, [(0, START, "average"), (3, START, "average")])

"""Generate a small synthetic test dataset dominated by edge cases.

Values have low cardinality, so ties, duplicates and exact boundary values are common. Amounts reach
the int64 limits, candles and prices are not always aligned to midnight, and foreign keys are often
orphaned.
"""

import math
from datetime import timedelta
from random import Random

from tests.support import at, make_book_body, make_candle_body, make_config_body
from tidemark.functions.times import DAY, HOUR, MICROSECOND

INT64_MAX = 2**63 - 1
FIRST_DAY = at("2023-12-01")
RECENT_DAY = at("2024-02-25")
EXCHANGES = ["amberquay.example", " amberquay.example", "büro.example", "idle.example"]
SYMBOLS = [
    "velk",
    "orun",
    "pegu.tazu",
    "pegu",
    "tazu",
    "VELK",
    "mirv.a.b",
    "ünq",
    ".x",
    "dark",
]


def generate_edge_case_tables(seed):
    rng = Random(seed)
    markets = _generate_markets(rng)
    market_ids = [market[0] for market in markets] + [900, 901]
    candles = _generate_candles(rng, market_ids[:-4] + market_ids[-2:])
    return {
        "exchanges": list(zip((1, 2, 7, 9), EXCHANGES)),
        "markets": markets,
        "market_config": _generate_market_config(
            rng, market_ids[:5] + market_ids[7:-1]
        ),
        "books": _add_duplicates(
            rng, _generate_order_books(rng, market_ids[:-3] + market_ids[-1:])
        ),
        "candles": candles,
        "payloads": _add_duplicates(rng, _generate_payloads(rng, markets)),
        "collector_runs": _generate_collector_runs(rng),
        "staged_candles": _add_duplicates(
            rng, _generate_staged_candles(rng, candles, market_ids)
        ),
        "staged_levels": _add_duplicates(rng, _generate_staged_levels(rng)),
        "asset_metrics": _generate_asset_metrics(rng),
        "metric_feed": _add_duplicates(rng, _generate_metric_feed(rng)),
    }


def _inject_outlier(rng, default, *outliers, chance=0.08):
    return rng.choice(outliers) if rng.random() < chance else default


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _generate_markets(rng):
    keys = [(exchange, "velk_orun", "velk", "orun") for exchange in (1, 2, 7)]
    keys += [(1, "renamed", "velk", "orun"), (1, "itself", "tazu", "tazu")]
    for _ in range(34):
        base, quote = rng.sample(SYMBOLS[: rng.choice((4, 10))], 2)
        name = _inject_outlier(rng, f"{base}_{quote}", "velk_orun", "")
        keys.append((rng.choice((1, 1, 2, 7, 50)), name, base, quote))
    keys += [(2, "late_orun", "late", "orun"), (2, "never_orun", "never", "orun")]
    return [(3 * index + 1, *key) for index, key in enumerate(dict.fromkeys(keys))]


def _generate_market_config(rng, market_ids):
    def random_size(*choices):
        return _inject_outlier(rng, rng.choice(choices), 0, -10, INT64_MAX, chance=0.12)

    update_times = [RECENT_DAY + hours * HOUR for hours in (-5, 0, 12, 500)]
    return [
        (
            id_,
            10,
            random_size(1, 2, 10),
            1,
            random_size(1, 5),
            random_size(100, 1000),
            random_size(100),
            rng.choice(update_times),
        )
        for id_ in market_ids
    ]


def _generate_order_books(rng, market_ids):
    rows = []
    for market_id in market_ids:
        snapshot_time, levels = RECENT_DAY, []
        tick_size = _inject_outlier(rng, 10**6, 1, INT64_MAX // 120, chance=0.2)
        for _ in range(150 if market_id == 1 else rng.choice((1, 8, 25))):
            if not levels or rng.random() < 0.7:
                mid_price = rng.choice((95, 100, 100, 105, 110))
                levels = [
                    _generate_book_level(rng, mid_price, tick_size)
                    for _ in range(rng.choice((1, 6, 9, 9)))
                ]
            rows += [(market_id, snapshot_time, *level) for level in levels]
            poll_interval = rng.choice((HOUR / 3, HOUR))
            snapshot_time += _inject_outlier(
                rng, poll_interval, MICROSECOND, DAY, 3 * DAY, chance=0.15
            )
    return rows


def _generate_book_level(rng, mid_price, tick_size):
    side, direction = rng.choice((("buy", -1), ("sell", 1)))
    rate = (
        mid_price
        + direction * _inject_outlier(rng, rng.randint(1, 3), 0, -2, chance=0.04)
    ) * tick_size
    qty = _inject_outlier(
        rng, rng.choice((5, 10, 20, 25, 200)), 0, -5, INT64_MAX, 2**53 + 1
    )
    side = _inject_outlier(rng, side, "BUY", "", chance=0.03)
    return side, _inject_outlier(rng, rate, 0, -1, rate + 1), qty


def _generate_candles(rng, market_ids):
    rows = []
    for index, market_id in enumerate(market_ids):
        count, interval = (
            (900, HOUR) if index == 0 else (rng.choice((1, 12, 50, 100)), DAY)
        )
        start_time = (
            FIRST_DAY + rng.choice((0, 0, 20)) * DAY + _inject_outlier(rng, 0, 5) * HOUR
        )
        close = 1000
        for _ in range(100 if index == 3 else count):
            close = close if index == 3 else max(100, close + 100 * rng.randint(-2, 2))
            values = _generate_candle_values(
                rng, start_time, interval, close, extreme=index % 4 == 1
            )
            rows.append((market_id, start_time, *values))
            start_time += _inject_outlier(
                rng,
                interval,
                MICROSECOND,
                interval / 2,
                2 * interval,
                31 * interval,
                chance=0.04,
            )
    return rows


def _generate_candle_values(rng, start_time, interval, close, extreme):
    limit = INT64_MAX if extreme else 0
    volume = _inject_outlier(
        rng, rng.choice((100, 200, 300)), 0, -7, 1600, 1601, limit, chance=0.15
    )
    return (
        start_time
        + _inject_outlier(
            rng, interval, 0 * interval, -interval, 3 * interval, 80_000 * DAY
        ),
        volume,
        _inject_outlier(rng, rng.choice((1, 50, 60)), 0, -1, limit),
        _inject_outlier(rng, close + rng.choice((0, 50, 10**8)), 0, limit),
        _inject_outlier(rng, close - rng.choice((0, 50)), -limit, limit),
        _inject_outlier(rng, close, 0),
        _inject_outlier(rng, close, 0, -3, limit, chance=0.04),
        RECENT_DAY + rng.choice((0, 1, 200)) * HOUR,
    )


def _generate_staged_candles(rng, candles, market_ids):
    keys = [candle[:2] for candle in rng.sample(candles, 30)]
    keys += [(id_, FIRST_DAY + rng.choice((-3, 10, 95)) * DAY) for id_ in market_ids]
    rows = []
    for row_id in range(300):
        market_id, start_time = rng.choice(keys)
        values = (
            market_id,
            start_time,
            *_generate_candle_values(rng, start_time, DAY, 1000, True),
        )
        batch_id = _inject_outlier(rng, row_id // 4, 0)
        rows.append(
            (
                row_id,
                batch_id,
                *(_inject_outlier(rng, v, None, chance=0.01) for v in values),
            )
        )
    return rows


def _generate_payloads(rng, markets):
    listings = [market[2:] for market in markets[2:8]]
    listings += [("new", "velk", "orun"), ("n", "ünq", "n")]
    rows = []
    for payload_id in range(700):
        kind = _inject_outlier(
            rng, rng.choice(("orderbook", "candles")), "config", chance=0.1
        )
        period = _inject_outlier(rng, "24h", "1h", "1h", "24H", None, chance=0.4)
        _, base, quote = rng.choice(listings)
        body = _generate_response_body(rng, kind, period, listings)
        minutes = rng.choice((0, 700, 1400, 4300)) + 10 * rng.randrange(6)
        rows.append(
            (
                payload_id,
                _inject_outlier(
                    rng,
                    EXCHANGES[0],
                    *EXCHANGES[1:3],
                    "new.example",
                    "stray",
                    chance=0.5,
                ),
                _inject_outlier(rng, kind, "Config", "ticker", chance=0.02),
                (
                    None
                    if kind == "config"
                    else _inject_outlier(rng, base, None, "nothing", chance=0.04)
                ),
                None if kind == "config" else quote,
                period if kind == "candles" else None,
                RECENT_DAY
                + timedelta(minutes=minutes)
                + _inject_outlier(rng, 0, -1, 1) * MICROSECOND,
                _inject_outlier(
                    rng, rng.choice((200, 399)), None, 400, 503, chance=0.25
                ),
                _inject_outlier(
                    rng, body, None, "", "null", "[]", "{}", *_malformed_variants(body)
                ),
            )
        )
    return rows


def _malformed_variants(body):
    return body[:-1], body + "x", f"[{body}]"


def _generate_response_body(rng, kind, period, listings):
    count = rng.randrange(5)
    if kind == "config":
        market_configs = [
            (*rng.choice(listings), rng.choice((1, 1, 2))) for _ in range(count + 1)
        ]
        return make_config_body(
            *market_configs, factor=_inject_outlier(rng, 100, 0, 1000, chance=0.2)
        )
    if kind == "orderbook":
        field_choices = (range(98, 102), (1, 2, 2, 5, -1, 2**53 + 1), (0, 1, 2))
        orders = [
            [rng.choice(values) for values in field_choices] for _ in range(2 * count)
        ]
        invalid_values = (None, None, None, "1", 1.0, INT64_MAX + 1)
        return make_book_body(
            *(
                [_inject_outlier(rng, v, *invalid_values, chance=0.03) for v in o]
                for o in orders
            )
        )
    hours = 1 if period == "1h" else _inject_outlier(rng, 24, 0, 72)
    start_times = [RECENT_DAY + rng.randrange(-4, 12) * 12 * HOUR for _ in range(count)]
    volumes = [
        _inject_outlier(rng, rng.choice((5, 5, 10)), INT64_MAX, None)
        for _ in start_times
    ]
    return make_candle_body(*zip(start_times, volumes), hours=hours)


def _generate_collector_runs(rng):
    names = [*EXCHANGES, "new.example", "NEW.example", "", " ", "x,"]
    exchange_lists = [
        ",".join(rng.choices(names, k=rng.randrange(4))) for _ in range(12)
    ] + [None]
    return [
        (50 - i, RECENT_DAY + rng.randrange(3) * DAY, text)
        for i, text in enumerate(exchange_lists)
    ]


def _generate_staged_levels(rng):
    raw_timestamps = [
        "2024-02-29 23:59:59",
        " 2024-02-10 00:00:00.5  ",
        "1969-12-31 23:59:59.999999",
        "2023-02-29 00:00:00",
        "2024-02-10 24:00:00",
        "2024-02-10 10:00:60",
        "2024-02-10",
        "",
        "2024-02-10T10:00:00",
        "2024-02-10 10:00:00.1234567",
        "2024-02-10 10:00:00.",
        None,
        "2024-2-10 10:00:00",
        "2024-02-10 10:00:00Z",
        "2024-03-10 02:30:00",
    ]
    rows = [
        (1, rng.choice(raw_timestamps), "buy", rng.choice((0, INT64_MAX)), 5)
        for _ in range(80)
    ]
    return [
        tuple(_inject_outlier(rng, value, None, chance=0.04) for value in row)
        for row in rows
    ]


def _generate_asset_metrics(rng):
    def random_metric():
        outliers = (None, math.nan, 0.0, -1.0)
        return _inject_outlier(
            rng, rng.choice((0.5, 2.0, 40.0)), *outliers, chance=0.15
        )

    metrics_by_key = {("ünq", RECENT_DAY): (math.inf, 1.0, 1.0)}
    for day in range(-6, 95):
        for asset in ("velk", "orun", "pegu", "tazu", "", "late", "unused"):
            is_missing = (
                day % 9 == 4
                or (asset == "orun" and 30 < day < 45)
                or rng.random() < 0.1
            )
            if asset in ("late", "unused") or not is_missing:
                for hour in _inject_outlier(rng, [0], [5], [0, 12], chance=0.05):
                    metrics_by_key[asset, FIRST_DAY + day * DAY + hour * HOUR] = (
                        random_metric(),
                        random_metric(),
                        random_metric(),
                    )
    return [(*key, *values) for key, values in metrics_by_key.items()]


def _generate_metric_feed(rng):
    raw_timestamps = [
        "2024-01-01T00:00:00Z",
        "2024-01-01T05:30:00+05:30",
        " 2023-12-31T19:00:00-05:00 ",
        "2024-01-01T00:00:00.000000999Z",
        "2024-06-01T00:00:00.1234567Z",
        "2024-01-02T00:00:00Z",
        "2024-01-01T00:00:00",
        "2024-02-30T00:00:00Z",
        "2024-01-01 00:00:00Z",
        None,
    ]
    raw_values = [
        "1.5",
        " -2e3 ",
        "+.5",
        "7.",
        "0",
        "1,000",
        "NaN",
        "inf",
        "1e999",
        "1d",
        "0x10",
        None,
    ]
    return [
        (
            feed_id,
            _inject_outlier(rng, rng.choice(("velk", "orun", "VELK")), None, ""),
            _inject_outlier(
                rng, rng.choice(("price_usd", "supply", "tx_count")), None, "Supply"
            ),
            rng.choice(raw_timestamps),
            rng.choice(raw_values),
            RECENT_DAY + rng.randrange(3) * HOUR,
        )
        for feed_id in range(300)
    ]

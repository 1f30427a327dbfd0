import math
from collections import Counter, defaultdict
from statistics import geometric_mean

import pytest

from tests.brute_force import pagerank_scores
from tests.support import (
    assert_same_rows,
    at,
    group_by_key,
    collect_records,
    run_reference_sql,
)
from tidemark.plans.networks import jobs


def load_current_trades(data_dir, keep=1.0):
    """Return the latest offers as ``{exchange_id: [(source, target, multiplier, market_id)]}``."""
    offers = sorted(
        collect_records(run_reference_sql(data_dir, "hourly_offers")),
        key=lambda row: row.snapshot_ts,
    )
    trades = defaultdict(list)
    for offer in {offer.market_id: offer for offer in offers}.values():
        trades[offer.exchange_id] += [
            (offer.base, offer.quote, offer.bid / 1e8 * keep, offer.market_id),
            (offer.quote, offer.base, 1e8 / offer.ask * keep, offer.market_id),
        ]
    return trades


def follow_route(trades, symbol, route):
    product = 1.0
    for market_id in map(int, route.split(",")):
        multiplier, symbol = max(
            (t[2], t[1]) for t in trades if (t[0], t[3]) == (symbol, market_id)
        )
        product *= multiplier
    return symbol, product


def test_best_conversion_routes_match_exhaustive_search(spark, data_dir):
    trades_by_exchange = load_current_trades(data_dir)
    best_multipliers = defaultdict(float)
    for exchange_id, trades in trades_by_exchange.items():
        walks = [("orun", 1.0)]
        for _ in range(4):
            walks = [
                (source, multiplier * product)
                for start, product in walks
                for source, target, multiplier, _ in trades
                if target == start and source != "orun"
            ]
            for symbol, product in walks:
                best_multipliers[exchange_id, symbol] = max(
                    best_multipliers[exchange_id, symbol], product
                )

    result = collect_records(jobs.best_conversion_routes(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in result],
        [(*key, value) for key, value in best_multipliers.items()],
    )
    for row in result:
        conversion = follow_route(
            trades_by_exchange[row.exchange_id], row.symbol, row.route
        )
        assert conversion == ("orun", pytest.approx(row.multiplier))


def test_arbitrage_cycle_detection_matches_bellman_ford(spark, data_dir):
    trades_by_exchange = load_current_trades(data_dir, keep=0.999)
    result = collect_records(jobs.arbitrage_cycles(spark, data_dir))
    assert sorted(row.exchange_id for row in result) == sorted(trades_by_exchange)
    for row in result:
        trades = trades_by_exchange[row.exchange_id]
        log_gains = defaultdict(float)
        for _ in trades:
            for src, dst, multiplier, _ in trades:
                log_gains[dst] = max(
                    log_gains[dst], log_gains[src] + math.log(multiplier)
                )
        assert row.has_cycle == any(
            log_gains[src] + math.log(m) > log_gains[dst] for src, dst, m, _ in trades
        )
        if row.has_cycle:
            end_symbol, product = follow_route(trades, row.start_symbol, row.route)
            assert end_symbol == row.start_symbol and product > 1
        else:
            assert row.start_symbol is None and row.route is None


def test_usd_prices_propagate_breadth_first(spark, data_dir):
    vendor_prices = {
        row[:2]: row.price_usd
        for row in collect_records(run_reference_sql(data_dir, "usable_prices"))
    }
    graphs = defaultdict(list)
    for row in collect_records(run_reference_sql(data_dir, "scaled_candles")):
        amounts = (
            row.base_volume,
            row.quote_volume,
            row.base_factor or 0,
            row.quote_factor or 0,
        )
        if min(amounts) > 0 and row.base_root != row.quote_root:
            rate = row.quote_vol / row.base_vol
            graphs[row.exchange_id, row.time_open.date()] += [
                (row.quote_root, row.base_root, rate),
                (row.base_root, row.quote_root, 1 / rate),
            ]

    expected = []
    for (exchange_id, day), edges in graphs.items():
        assets = {edge[0] for edge in edges}
        priced = {
            a: (0, vendor_prices[a, at(str(day))])
            for a in assets
            if (a, at(str(day))) in vendor_prices
        }
        for hops in range(1, len(assets)):
            implied_prices = [
                (dst, priced[src][1] * m)
                for src, dst, m in edges
                if src in priced and dst not in priced
            ]
            for asset, prices in group_by_key(
                implied_prices, lambda pair: pair[0]
            ).items():
                priced[asset] = (hops, geometric_mean(price for _, price in prices))
        expected += [
            (exchange_id, day, asset, *priced.get(asset, (None, None)))
            for asset in assets
        ]
    assert_same_rows(jobs.propagate_usd_prices(spark, data_dir), expected)


def test_asset_centrality_matches_reference_pagerank(spark, data_dir):
    graphs = defaultdict(Counter)
    for row in collect_records(run_reference_sql(data_dir, "scaled_candles")):
        if row.base_volume > 0 and row.base_asset != row.quote_asset:
            graphs[row.exchange_id][row.base_asset, row.quote_asset] += 1
    expected = [
        (exchange_id, *row)
        for exchange_id, graph in graphs.items()
        for row in pagerank_scores(graph, 0.85)
    ]
    assert_same_rows(jobs.asset_centrality(spark, data_dir), expected)

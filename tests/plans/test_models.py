import math
from itertools import pairwise, product

import numpy as np
import pytest

from tests.brute_force import neighbour_recall, build_returns_matrix, returns_by_market
from tests.support import (
    assert_same_rows,
    at,
    make_candle,
    run_duckdb_query,
    group_by_key,
    collect_records,
    collect_rows,
    run_reference_sql,
    write_tables,
)
from tidemark.functions.times import DAY
from tidemark.plans.models import jobs
from tidemark.plans.models.comovement import RETURN_PATTERNS
from tidemark.plans.models.evaluation import MODEL_QUALITY
from tidemark.plans.models.volume_forecast import backtest_volume_forecast
from tidemark.schemas import CANDLES, MARKET_CONFIG
from tidemark.sources.store import read_tables

START = at("2023-09-01")


def read_model_quality(store):
    return {
        (row.predictor, row.measure): row.value
        for row in collect_records(store.read(MODEL_QUALITY))
    }


def roc_area(scores, labels):
    positives = scores[labels][:, None]
    negatives = scores[~labels]
    return np.mean((positives > negatives) + (positives == negatives) / 2)


def test_volume_forecast_covers_test_period_and_beats_baseline(spark, data_dir, store):
    result = collect_records(jobs.forecast_volume(spark, data_dir, store.folder.path))
    query = """
        SELECT market_id, time_open, ln(1 + base_volume / lot_size) AS actual,
               lag(actual) OVER (PARTITION BY market_id ORDER BY time_open) AS baseline
        FROM candles JOIN market_config USING (market_id) WHERE base_volume >= 0 AND lot_size > 0
        QUALIFY baseline IS NOT NULL AND time_open >= '2024-02-01'"""
    assert_same_rows([row[:4] for row in result], run_duckdb_query(data_dir, query))

    actual, *predictions = np.array([row[2:] for row in result]).T
    baseline_rmse, forecast_rmse = (
        np.sqrt(np.mean((values - actual) ** 2)) for values in predictions
    )
    assert forecast_rmse <= 0.9 * baseline_rmse
    expected_metrics = {
        ("forecast", "rmse"): forecast_rmse,
        ("baseline", "rmse"): baseline_rmse,
    }
    assert read_model_quality(store) == pytest.approx(expected_metrics)


def test_volume_forecast_has_no_lookahead_bias(spark, sample_dir):
    candles_df, config_df = read_tables(spark, sample_dir, CANDLES, MARKET_CONFIG)
    cutoff = at("2024-02-10")
    is_before_cutoff = (candles_df.time_open < cutoff).cast("int")
    masked_df = candles_df.withColumn(
        "base_volume", candles_df.base_volume * is_before_cutoff
    )
    forecasts = [
        backtest_volume_forecast(df, config_df, at("2024-02-01")).predictions.drop(
            "actual"
        )
        for df in (candles_df, masked_df)
    ]
    assert_same_rows(*(df.filter(df.time_open <= cutoff) for df in forecasts))


def test_direction_model_scores_every_mid_price_move_in_test_period(spark, data_dir):
    quotes = [
        row
        for row in collect_records(run_reference_sql(data_dir, "top_of_book"))
        if row.state == "quoted"
    ]
    expected = [
        (
            *quote[:2],
            next_quote.bid + next_quote.ask > quote.bid + quote.ask,
            float(quote.bid_qty / (quote.bid_qty + quote.ask_qty)),
        )
        for quote, next_quote in pairwise(sorted(quotes))
        if quote.market_id == next_quote.market_id
        and quote.snapshot_ts >= at("2024-02-27")
        and next_quote.bid + next_quote.ask != quote.bid + quote.ask
    ]
    result = collect_records(jobs.predict_mid_direction(spark, data_dir))
    assert_same_rows([row[:4] for row in result], expected)
    assert all(0 <= row.p_up <= 1 for row in result)


def test_direction_model_generalizes_out_of_sample(spark, sample_dir, store):
    result = jobs.predict_mid_direction(spark, sample_dir, store.folder.path).toArrow()
    went_up, imbalance, p_up = (
        result[name].to_numpy() for name in ("went_up", "imbalance", "p_up")
    )
    assert np.mean((p_up - went_up) ** 2) < 0.25
    assert roc_area(p_up, went_up) >= roc_area(imbalance, went_up) - 0.05

    metrics = read_model_quality(store)
    assert metrics["p_up", "brier_score"] == pytest.approx(
        np.mean((p_up - went_up) ** 2)
    )
    assert metrics["imbalance", "roc_area"] == pytest.approx(
        roc_area(imbalance, went_up), abs=1e-3
    )


def test_cluster_inertia_is_close_to_best_kmeans_restart(spark, data_dir):
    result = collect_records(jobs.cluster_markets(spark, data_dir))
    query = """
        SELECT market_id, avg(ln(1 + base_volume / lot_size)),
               stddev_pop(ln(1 + base_volume / lot_size)), avg(ln(high / low))
        FROM candles JOIN market_config USING (market_id)
        WHERE base_volume > 0 AND low BETWEEN 1 AND high AND lot_size > 0
        GROUP BY market_id HAVING count(*) >= 10"""
    assert_same_rows([row[:4] for row in result], run_duckdb_query(data_dir, query))

    features = np.array([row[1:4] for row in result])
    points = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_centroids(labels):
        return np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )

    labels = np.array([row.cluster for row in result])
    distances = np.linalg.norm(points - compute_centroids(labels)[labels], axis=1)
    assert set(labels) == {0, 1, 2, 3}
    assert [row.distance for row in result] == pytest.approx(distances, abs=1e-9)

    for seed in range(100):
        centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        for _ in range(20):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = compute_centroids(squared_distances.argmin(axis=1))
        assert (distances**2).sum() <= 1.25 * squared_distances.min(axis=1).sum()


def test_outliers_among_identical_markets_get_separate_clusters(spark, tmp_path):
    volumes = [100] * 60 + [200, 400, 10**9]
    input_dir = write_tables(
        tmp_path,
        candles=[
            make_candle(i, START + d * DAY, v)
            for i, v in enumerate(volumes)
            for d in range(10)
        ],
        market_config=[(i, 1, 3, 1, 1, 1, 1, START) for i in range(len(volumes))],
    )
    result = collect_records(jobs.cluster_markets(spark, input_dir))
    assert {row.cluster for row in result} == {0, 1, 2, 3}
    assert max(row.distance for row in result) < 1e-9


def test_similar_markets_match_exact_nearest_neighbours(spark, data_dir):
    active_returns = {
        m: s for m, s in returns_by_market(data_dir, 30).items() if any(s.values())
    }
    result = collect_rows(jobs.similar_markets(spark, data_dir))
    assert (
        neighbour_recall(
            list(active_returns), build_returns_matrix(active_returns), result, 5
        )
        == 1
    )


def test_return_factors_match_principal_components(spark, data_dir, store):
    returns = returns_by_market(data_dir, 30)
    matrix = build_returns_matrix(returns)
    centred = matrix - matrix.mean(axis=0)
    result = sorted(
        collect_rows(jobs.return_factors(spark, data_dir, store.folder.path))
    )
    component_rows = sorted(collect_rows(store.read(RETURN_PATTERNS)))
    components = np.array([value for *_, value in component_rows]).reshape(3, -1)

    assert [row[:2] for row in result] == [
        (m, len(series)) for m, series in returns.items()
    ]
    assert [row[2] for row in result] == pytest.approx((centred**2).sum(axis=1))
    scores = np.array([row[3:] for row in result])
    assert components @ components.T == pytest.approx(np.eye(3), abs=1e-9)
    assert scores == pytest.approx(centred @ components.T, abs=1e-9)
    assert (scores**2).sum(axis=0) == pytest.approx(np.linalg.svd(centred)[1][:3] ** 2)


def test_single_market_has_no_factor_exposure_or_neighbours(spark, tmp_path):
    rows = [make_candle(1, START + day * DAY, close=10 + day % 3) for day in range(40)]
    input_dir = write_tables(tmp_path, candles=rows)
    assert_same_rows(
        jobs.return_factors(spark, input_dir), [(1, 39, 0.0, 0.0, 0.0, 0.0)]
    )
    assert_same_rows(jobs.similar_markets(spark, input_dir), [])


def reference_garch(squared_returns, alpha, beta):
    long_run_variance = variance = sum(squared_returns) / len(squared_returns)
    log_likelihood = 0.0
    for squared_return in squared_returns:
        log_likelihood -= (math.log(variance) + squared_return / variance) / 2
        variance = (
            (1 - alpha - beta) * long_run_variance
            + alpha * squared_return
            + beta * variance
        )
    return long_run_variance, alpha, beta, log_likelihood, math.sqrt(variance)


def test_garch_fit_is_at_least_as_good_as_grid_search(spark, data_dir):
    active_returns = {
        m: s for m, s in returns_by_market(data_dir, 60).items() if any(s.values())
    }
    result = collect_records(jobs.volatility_models(spark, data_dir))
    assert result and sorted(row.market_id for row in result) == list(active_returns)
    grid = [(a / 20, b / 20) for a, b in product(range(20), repeat=2) if a + b < 20]
    for row in result:
        squared_returns = [value**2 for value in active_returns[row.market_id].values()]
        assert min(row.alpha, row.beta) >= 0 and row.alpha + row.beta <= 0.99
        assert row[1:] == pytest.approx(
            (
                len(squared_returns),
                *reference_garch(squared_returns, row.alpha, row.beta),
            )
        )
        assert (
            row.log_likelihood
            >= max(reference_garch(squared_returns, *params)[3] for params in grid)
            - 1e-6
        )


def test_detects_injected_change_points_without_splitting_stable_markets(
    spark, tmp_path
):
    rng = np.random.default_rng(8)

    def simulate_candles(market_id, volume_levels, volatilities):
        volumes = np.repeat(volume_levels, 60) * rng.lognormal(sigma=0.5, size=180)
        closes = 1e8 * np.exp(
            np.cumsum(np.repeat(volatilities, 60) * rng.normal(size=180))
        )
        volumes[33] *= 1000
        daily_values = enumerate(zip(map(int, volumes), map(int, closes)))
        return [
            make_candle(market_id, START + day * DAY, *values)
            for day, values in daily_values
        ]

    rows = simulate_candles(1, [1e4, 1e5, 2e4], [0.02] * 3) + simulate_candles(
        2, [1e4] * 3, [0.01, 0.01, 0.08]
    )
    rows += [
        row
        for stable_id in range(3, 23)
        for row in simulate_candles(stable_id, [1e4] * 3, [0.02] * 3)
    ]
    rows += [make_candle(23, START, volume=0, close=0)]
    result = sorted(
        collect_records(
            jobs.regime_changes(spark, write_tables(tmp_path, candles=rows))
        )
    )

    regimes = group_by_key(result, lambda row: row.market_id)
    change_points = {
        m: [(r.first_day - START.date()).days for r in rs[1:]]
        for m, rs in regimes.items()
    }
    assert (
        change_points.pop(1) == pytest.approx([60, 120], abs=4)
        and regimes[1][2].volume_ratio < 0.4
    )
    assert (
        change_points.pop(2) == pytest.approx([120], abs=4)
        and regimes[2][1].volatility_ratio > 4
    )
    assert change_points == dict.fromkeys(range(3, 24), [])
    assert sum(row.days for row in result) == len(rows)


def test_flags_inflated_volume_but_not_organic_volume_of_any_size(spark, tmp_path):
    rng = np.random.default_rng(9)
    inflated_ids = {0, 1}
    large_market_id = 2
    ids_without_books = {1, 3}
    candles, books = [], []
    for market_id in range(40):
        size = 1e9 if market_id == large_market_id else 1e6 * rng.lognormal()
        for day, price_range in enumerate(rng.lognormal(-3.5, 0.5, 60)):
            organic_volume = size * price_range * rng.lognormal(sigma=0.4)
            volume = int(
                1e8 * rng.uniform(0.95, 1.05)
                if market_id in inflated_ids
                else organic_volume
            )
            time_open = START + day * DAY
            rates = (int(1e6 * (1 + price_range)), *[10**6] * 3)
            candles.append(
                (
                    market_id,
                    time_open,
                    time_open + DAY,
                    volume,
                    volume,
                    *rates,
                    time_open,
                )
            )
        if market_id not in ids_without_books:
            books.append(
                (market_id, START, "buy", 10**6, int(size * rng.uniform(0.5, 2)))
            )
    input_dir = write_tables(
        tmp_path,
        candles=candles,
        books=books,
        markets=[(i, i, "a_b", "a", "b") for i in range(40)],
        market_config=[(i, 1, 1, 1, 1, 100, 100, START) for i in range(40)],
        asset_metrics=[("a", START, 2.0, None, None)],
    )
    result = collect_records(jobs.inflated_volume_scores(spark, input_dir))
    assert len(result) == 40 and all(0 <= row.score <= 1 for row in result)
    assert {row.market_id for row in result if row.suspect} == inflated_ids
    assert all(
        row.discounted_usd_volume < row.usd_volume / 4 for row in result if row.suspect
    )


def test_scores_every_traded_market_with_its_total_volume(spark, data_dir):
    by_market = group_by_key(
        collect_records(run_reference_sql(data_dir, "valued_candles")),
        lambda row: row.market_id,
    )
    expected = [
        (market_id, math.fsum(row.base_vol_usd or 0.0 for row in rows))
        for market_id, rows in by_market.items()
        if rows[0].market is not None and any(row.base_volume > 0 for row in rows)
    ]
    result = collect_records(jobs.inflated_volume_scores(spark, data_dir))
    assert_same_rows(
        [(row.market_id, row.usd_volume or 0.0) for row in result], expected
    )
    assert all(0 <= row.score <= 1 for row in result)


@pytest.mark.parametrize("examples", [0, 1, 4])
def test_models_handle_small_training_sets_and_record_row_count(
    spark, tmp_path, store, examples
):
    days = [START + day * DAY for day in range(8)]
    levels = (("buy", 100, 9), ("sell", 102, 1))
    input_dir = write_tables(
        tmp_path / "input",
        candles=[make_candle(1, day, 10**i) for i, day in enumerate(days)],
        market_config=[(1, 1, 1, 1, 1, 1, 1, START)],
        books=[
            (1, d, side, r + n, q + n)
            for n, d in enumerate(days)
            for side, r, q in levels
        ],
    )
    split_time = days[examples + 1]
    forecasts = collect_records(
        jobs.forecast_volume(spark, input_dir, store.folder.path, split_time)
    )
    predictions = collect_records(
        jobs.predict_mid_direction(spark, input_dir, store.folder.path, split_time)
    )
    assert forecasts and all(math.isfinite(row.forecast) for row in forecasts)
    assert predictions and all(0.5 <= row.p_up < 1 for row in predictions)
    assert examples < 2 or all(row.p_up > 0.5 for row in predictions)
    assert {
        row.training_rows for row in collect_records(store.read(MODEL_QUALITY))
    } == {examples}

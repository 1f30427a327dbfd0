"""Forecast each market's next daily volume, on a log scale in lots.

Volume fluctuates around a slowly drifting level and has weekly seasonality. A single linear model
for all markets learns the weights of fast and slow moving averages, plus day-of-week effects.
"""

from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from tidemark.functions.times import utc_day
from tidemark.operators.series import with_running_aggregates
from tidemark.operators.smoothing import with_ema
from tidemark.plans.candles.bars import candle_series
from tidemark.plans.models.evaluation import Backtest
from tidemark.scratch import materialize

_SMOOTHING_WEIGHTS = {"level": 0.2, "fast": 0.5, "slow": 0.05}

# The L2 penalty is _RIDGE + _PRIOR_ROWS / training rows, to limit overfitting on small samples.
_RIDGE, _PRIOR_ROWS = 0.01, 10


def backtest_volume_forecast(
    candles: DataFrame, config: DataFrame, split: datetime
) -> Backtest:
    """Train on candles before ``split`` and forecast each later one from its market's history.

    ``baseline`` is the naive forecast: the previous candle's value.
    """
    history = materialize(_with_history_features(candles, config))
    features = _build_features()
    examples = history.withColumns(features)
    train_df = examples.filter(col("time_open") < split)
    train_count = train_df.count()
    correction = (
        _fit_correction(train_df, train_count, list(features))
        if train_count
        else lit(0.0)
    )
    forecast = col("level") + correction
    predictions = examples.filter(col("time_open") >= split).select(
        "market_id", "time_open", "actual", "baseline", forecast.alias("forecast")
    )
    rmse_exprs = [
        expr(f"sqrt(avg(pow({p} - actual, 2))) AS {p}")
        for p in ("forecast", "baseline")
    ]
    metrics = predictions.agg(*rmse_exprs).unpivot([], None, "predictor", "value")
    metrics = metrics.withColumn("measure", lit("rmse"))
    return Backtest("volume_forecast", train_count, predictions, metrics)


def _with_history_features(candles: DataFrame, config: DataFrame) -> DataFrame:
    """Return each candle except a market's first, with its ``actual`` value and lagged averages."""
    targets = (
        candles.filter("base_volume >= 0")
        .join(config.filter("lot_size > 0"), "market_id")
        .selectExpr("market_id", "time_open", "log1p(base_volume / lot_size) AS actual")
    )
    running_stats = with_running_aggregates(
        targets,
        candle_series(),
        sums={"count": lit(1), "total": "actual"},
        maxima={"previous": struct("time_open", "actual")},
        inclusive=False,
    )
    lagged = running_stats.filter("count > 0").selectExpr(
        *targets.columns,
        "count - 1 AS position",
        "previous.actual AS baseline",
        "total / count AS mean",
    )
    ema_specs = {
        name: (col("baseline"), weight) for name, weight in _SMOOTHING_WEIGHTS.items()
    }
    return with_ema(lagged, ["market_id"], "position", ema_specs)


def _build_features() -> dict[str, Column]:
    """Return weekday indicators and offsets from the level, both independent of market size."""
    averages = ("baseline", "fast", "slow", "mean")
    weekday = F.weekday(utc_day("time_open"))
    return {
        **{f"{name}_gap": expr(f"{name} - level") for name in averages},
        **{f"weekday_{day}": (weekday == day).cast("double") for day in range(1, 7)},
    }


def _fit_correction(
    train_df: DataFrame, train_count: int, features: list[str]
) -> Column:
    """Fit a ridge regression on ``actual - level`` and return its prediction as an expression."""
    labelled = train_df.withColumn("label", expr("actual - level"))
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(
        labelled
    )
    model = LinearRegression(
        solver="normal", regParam=_RIDGE + _PRIOR_ROWS / train_count
    ).fit(assembled)
    terms = (
        col(name) * float(weight) for name, weight in zip(features, model.coefficients)
    )
    return sum(terms, lit(model.intercept))

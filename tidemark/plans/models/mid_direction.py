"""Predict the direction of the next mid rate move from order book imbalance."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, floor, lit

from tidemark.operators.series import with_lag_lead
from tidemark.plans.books.levels import (
    get_valid_rows,
    quoted_snapshots,
    snapshot_series,
)
from tidemark.plans.models.evaluation import Backtest
from tidemark.schemas import SNAPSHOT_KEY
from tidemark.scratch import materialize

# Both are 0 for a balanced book. The model has no intercept, so it doesn't learn a past trend.
_FEATURES = {"top_pressure": "imbalance - 0.5", "deep_pressure": "book_imbalance - 0.5"}

# The L2 penalty is _RIDGE + _PRIOR_ROWS / training rows. The second term keeps the coefficients
# finite and small when the training set is tiny or contains only one class.
_RIDGE, _PRIOR_ROWS = 0.01, 1

# Number of histogram bins used to approximate ROC AUC.
_SCORE_BINS = 10_000


def backtest_mid_direction(books: DataFrame, split: datetime) -> Backtest:
    """Train on moves completed before ``split`` and predict ``p_up`` for later snapshots."""
    examples = materialize(_build_examples(books)).selectExpr(
        "*", *(f"{formula} AS {name}" for name, formula in _FEATURES.items())
    )
    train_df = examples.filter(col("next_ts") < split)
    train_count = train_df.count()
    log_odds = _fit_log_odds(train_df, train_count) if train_count else lit(0.0)
    predictions = examples.filter(col("snapshot_ts") >= split).select(
        *SNAPSHOT_KEY, "went_up", "imbalance", (1 / (1 + exp(-log_odds))).alias("p_up")
    )
    return Backtest(
        "mid_direction", train_count, predictions, _evaluate_predictions(predictions)
    )


def _build_examples(books: DataFrame) -> DataFrame:
    """Return quoted snapshots followed by a mid move, with labels and buy-side quantity shares."""
    lead_columns = {"next_ts": "snapshot_ts", "next_bid": "bid", "next_ask": "ask"}
    # Compare the bid and ask changes instead of summing rates, which could overflow.
    mid_moves = (
        with_lag_lead(*snapshot_series(quoted_snapshots(books)), following=lead_columns)
        .filter("next_bid - bid != ask - next_ask")
        .withColumn("went_up", expr("next_bid - bid > ask - next_ask"))
    )
    return (
        get_valid_rows(books)
        .join(mid_moves, SNAPSHOT_KEY)
        .withColumn("qty", col("qty").cast("double"))
        .withColumn("top_qty", expr("if(rate = if(side = 'buy', bid, ask), qty, 0)"))
        .groupBy(*SNAPSHOT_KEY, "next_ts", "went_up")
        .agg(
            expr(
                "sum(top_qty) FILTER (WHERE side = 'buy') / sum(top_qty) AS imbalance"
            ),
            expr("sum(qty) FILTER (WHERE side = 'buy') / sum(qty) AS book_imbalance"),
        )
    )


def _fit_log_odds(train_df: DataFrame, train_count: int) -> Column:
    """Fit a logistic regression and return an expression for the log odds of an upward move."""
    labelled = train_df.withColumn("label", col("went_up").cast("double"))
    assembled = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(labelled)
    reg_param = _RIDGE + _PRIOR_ROWS / train_count
    regression = LogisticRegression(
        family="binomial", fitIntercept=False, regParam=reg_param
    )
    model = regression.fit(assembled)
    terms = (
        col(name) * float(weight) for name, weight in zip(_FEATURES, model.coefficients)
    )
    return sum(terms, lit(0.0))


def _evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the Brier score and ROC AUC of the model and of the raw imbalance baseline."""
    bins = (
        predictions.unpivot("went_up", ["p_up", "imbalance"], "predictor", "score")
        .groupBy("predictor", floor(col("score") * _SCORE_BINS).alias("bin"))
        .agg(
            expr("sum(double(went_up)) AS ups"),
            expr("sum(double(NOT went_up)) AS downs"),
            expr("sum(pow(score - double(went_up), 2)) AS error"),
        )
    )
    cumulative_downs = F.sum("downs").over(
        Window.partitionBy("predictor").orderBy("bin")
    )
    return (
        bins.withColumn("downs_below", cumulative_downs - col("downs") / 2)
        .groupBy("predictor")
        .agg(
            expr("sum(error) / sum(ups + downs) AS brier_score"),
            expr(
                "try_divide(sum(ups * downs_below), sum(ups) * sum(downs)) AS roc_area"
            ),
        )
        .unpivot("predictor", None, "measure", "value")
    )

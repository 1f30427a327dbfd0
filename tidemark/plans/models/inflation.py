"""Score markets for signs of inflated reported volume.

Genuine volume is backed by order book depth, varies from day to day, rises when the price moves,
and is comparable to that of other markets in the same asset. Each of these four signals is
standardised across all markets and weighted by its sample size, so a high score requires several
anomalous signals. A high score warrants investigation but is not proof.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    lit,
    ln,
    percentile_approx,
    when,
)

from tidemark.functions.labels import root_symbol
from tidemark.plans.books.levels import get_valid_rows
from tidemark.schemas import SNAPSHOT_KEY
from tidemark.scratch import materialize

# Signal name -> (SQL expression where higher is more suspicious, SQL expression for the sample
# size, sample size at which the signal gets half of its full weight).
_INFLATION_SIGNALS = {
    "thin_book": ("ln(turnover)", "candles", 3),
    "too_even": ("-ln(unevenness + 0.01)", "candles - 1", 5),
    "deaf_to_price": ("-price_response", "ranged_candles - 2", 20),
    "above_peers": ("ln(peer_multiple)", "least(peers - 1, candles)", 3),
}

# A signal starts contributing at a robust z-score of 1 and saturates at 2.5.
_DOUBT_FROM, _DOUBT_FULL = 1.0, 2.5

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

SUSPECT_THRESHOLD = 0.6


def inflated_volume_scores(valued_candles: DataFrame, books: DataFrame) -> DataFrame:
    """Score each stored market with any trading volume from 0 (plausible) to 1 (inflated).

    Besides ``score`` and ``suspect``, each row has the underlying metrics: ``turnover`` (typical
    daily volume divided by book depth), ``unevenness`` (standard deviation of log volume),
    ``price_response`` (correlation of log volume with the price range) and ``peer_multiple``
    (typical USD volume divided by that of the base asset's median market). The sample sizes are
    ``candles`` (candles with volume), ``ranged_candles`` (those with a valid price range) and
    ``peers`` (priced markets in the asset). ``usd_volume`` is the market's total USD volume, and
    ``discounted_usd_volume`` is ``usd_volume * (1 - score)``.
    """
    trading_stats = materialize(_compute_trading_stats(valued_candles))
    market_metrics = materialize(
        trading_stats.join(_book_depth(books), "market_id", "left")
        .join(_peer_volume(trading_stats), "asset", "left")
        .selectExpr(
            "market_id",
            "market",
            "usd_volume",
            "typical_volume / depth AS turnover",
            "unevenness",
            "price_response",
            "typical_usd / peer_usd AS peer_multiple",
            "candles",
            "ranged_candles",
            "peers",
        )
    )
    return market_metrics.withColumn("score", _score(market_metrics)).withColumns(
        {
            "suspect": col("score") >= SUSPECT_THRESHOLD,
            "discounted_usd_volume": expr("usd_volume * (1 - score)"),
        }
    )


def _compute_trading_stats(valued_candles: DataFrame) -> DataFrame:
    correlation = expr(
        "try_divide(covar_pop(size, swing), stddev_pop(size) * stddev_pop(swing))"
    )
    log_range = expr(
        "CASE WHEN base_volume > 0 AND low BETWEEN 1 AND high THEN ln(high / low) END"
    )
    log_volume = when(log_range.isNotNull(), ln("base_volume"))
    return (
        valued_candles.filter("market IS NOT NULL")
        .withColumns({"size": log_volume, "swing": log_range})
        .groupBy("market_id", "market", root_symbol("base_asset").alias("asset"))
        .agg(
            expr("count_if(base_volume > 0) AS candles"),
            F.count("swing").alias("ranged_candles"),
            F.sum("base_vol_usd").alias("usd_volume"),
            expr("exp(avg(ln(base_volume))) AS typical_volume"),
            expr("exp(avg(ln(base_vol_usd))) AS typical_usd"),
            expr("stddev_pop(ln(base_volume)) AS unevenness"),
            correlation.alias("price_response"),
        )
        .filter("candles > 0")
    )


def _book_depth(books: DataFrame) -> DataFrame:
    """Return each market's typical resting quantity, as a geometric mean to dampen outliers."""
    snapshots = (
        get_valid_rows(books)
        .groupBy(*SNAPSHOT_KEY)
        .agg(expr("sum(double(qty)) AS qty"))
    )
    return snapshots.groupBy("market_id").agg(expr("exp(avg(ln(qty))) AS depth"))


def _peer_volume(trading_stats: DataFrame) -> DataFrame:
    return trading_stats.groupBy("asset").agg(
        percentile_approx("typical_usd", 0.5).alias("peer_usd"),
        F.count("typical_usd").alias("peers"),
    )


def _score(market_metrics: DataFrame) -> Column:
    """Return the weighted mean score of the available signals. One alone gives at most 0.5."""
    signals = [expr(formula) for formula, _, _ in _INFLATION_SIGNALS.values()]
    all_quartiles = market_metrics.agg(
        *(percentile_approx(s, [0.25, 0.5, 0.75]) for s in signals)
    ).first()
    weighted_sum = lit(0.0)
    total_weight = lit(0.0)
    for signal, quartiles, (_, count_sql, half_weight_count) in zip(
        signals, all_quartiles, _INFLATION_SIGNALS.values()
    ):
        q1, median, q3 = quartiles or (0, 0, 0)
        if q3 > q1:
            z_score = (signal - median) * _NORMAL_IQR / (q3 - q1)
            scaled = (z_score - _DOUBT_FROM) / (_DOUBT_FULL - _DOUBT_FROM)
            count = greatest(when(signal.isNotNull(), expr(count_sql)), lit(0))
            weighted_sum += (
                count
                / (count + half_weight_count)
                * least(greatest(scaled, lit(0.0)), lit(1.0))
            )
            total_weight += count / (count + half_weight_count)
    return weighted_sum / greatest(total_weight, lit(2))

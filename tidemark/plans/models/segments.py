"""Cluster markets by trading volume, volume variability and price range."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, expr, stddev_pop

from tidemark.scratch import materialize
from tidemark.session import run_concurrently

_FEATURES = ("activity", "unevenness", "price_range")

# k-means converges to a local optimum, so keep the best of several restarts.
_NUM_RESTARTS = 8
_MAX_ITERATIONS = 15

# A feature with a standard deviation at or below this is constant up to rounding error.
_SPREAD_EPSILON = 1e-12


def trading_profiles(
    candles: DataFrame, config: DataFrame, min_candles: int
) -> DataFrame:
    """Return each market's mean and stddev of log volume in lots, and its mean log price range."""
    log_lots = expr("log1p(base_volume / lot_size)")
    return (
        candles.filter("base_volume > 0 AND low > 0 AND low <= high")
        .join(config.filter("lot_size > 0"), "market_id")
        .groupBy("market_id")
        .agg(
            avg(log_lots).alias("activity"),
            stddev_pop(log_lots).alias("unevenness"),
            expr("avg(ln(high / low)) AS price_range"),
            count("*").alias("candles"),
        )
        .filter(col("candles") >= min_candles)
        .drop("candles")
    )


def cluster_markets(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add each market's ``cluster`` and its ``distance`` from the cluster centroid.

    Features are standardised first so that they are weighted equally.
    """
    profiles = materialize(profiles)
    scaled = _standardised_features(profiles)
    if not scaled:
        return profiles.selectExpr("*", "0 AS cluster", "0D AS distance")
    assembler = VectorAssembler(inputCols=list(scaled), outputCol="features")
    points = assembler.transform(profiles.withColumns(scaled))
    estimators = [
        KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=_MAX_ITERATIONS,
            tol=0.01,
            predictionCol="cluster",
        )
        for seed in range(_NUM_RESTARTS)
    ]
    models = run_concurrently(
        profiles.sparkSession, *(partial(kmeans.fit, points) for kmeans in estimators)
    )
    clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
        points
    )

    centroids = clustered.groupBy("cluster").agg(
        *(avg(name).alias(f"mean_{name}") for name in scaled)
    )
    squared_distance = " + ".join(f"pow({name} - mean_{name}, 2)" for name in scaled)
    return clustered.join(centroids, "cluster").selectExpr(
        *profiles.columns, "cluster", f"sqrt({squared_distance}) AS distance"
    )


def _standardised_features(profiles: DataFrame) -> dict[str, Column]:
    """Return the non-constant features, scaled to zero mean and unit variance."""
    moments = [array(avg(name), stddev_pop(name)) for name in _FEATURES]
    return {
        f"scaled_{name}": (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(_FEATURES, profiles.agg(*moments).first())
        if stddev is not None and stddev > _SPREAD_EPSILON
    }

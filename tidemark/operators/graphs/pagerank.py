"""Weighted PageRank on undirected graphs.

Uses Chebyshev acceleration, which also takes the previous iteration's scores into account. On
undirected graphs it needs a third as many iterations as plain power iteration.
"""

from collections.abc import Iterator, Sequence
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tidemark.operators.hot_keys import join_aggregate
from tidemark.scratch import RollingCheckpoint, materialize

_CHECKPOINT_INTERVAL = 6


def pagerank(
    edges_df: DataFrame,
    keys: Sequence[str],
    damping: float = 0.85,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Return each ``node`` with its degree (``neighbours``) and its PageRank ``score``.

    Scores sum to 1 per graph. ``edges_df`` must contain every edge once in each direction, with a
    positive ``weight``. Iteration stops when no score's relative change exceeds ``tolerance``.
    """
    keys, node_keys = list(keys), [*keys, "node"]
    edges_df = materialize(edges_df.withColumnRenamed("source", "node"))
    nodes_df = edges_df.groupBy(*node_keys).agg(
        count("*").alias("neighbours"), F.sum("weight").alias("total")
    )
    nodes_df = materialize(
        join_aggregate(
            nodes_df, _prevent_broadcast(nodes_df.groupBy(*keys).count()), keys
        )
    )
    # A self-loop carries each node's teleport term and previous score, so an iteration reads the
    # scores only once and several iterations fit into one query plan.
    transitions_df = edges_df.join(_prevent_broadcast(nodes_df), node_keys)
    transitions_df = transitions_df.selectExpr(
        *node_keys, "target", "weight / total AS share"
    )
    self_loops_df = nodes_df.selectExpr(
        *node_keys, "node AS target", f"{1 - damping}D / count AS fixed"
    )
    links_df = materialize(
        transitions_df.unionByName(self_loops_df, allowMissingColumns=True)
    )

    scores_df = nodes_df.selectExpr(
        *node_keys, "1 / count AS score", "1 / count AS previous"
    )
    checkpoint = RollingCheckpoint()
    step_weights = _acceleration_weights(damping)
    while weight_batch := list(islice(step_weights, _CHECKPOINT_INTERVAL)):
        for step_weight in weight_batch:
            scores_df = _update_scores(links_df, scores_df, keys, damping, step_weight)
        scores_df = checkpoint.save(scores_df)
        if scores_df.filter(f"abs(score - previous) > {tolerance}D * score").isEmpty():
            break
    return nodes_df.join(_prevent_broadcast(scores_df), node_keys).select(
        *node_keys, "neighbours", "score"
    )


def _prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join so that joins with ``df`` stay on the executors.

    Edges compress so well that Spark would underestimate their size and collect them to the driver
    for a broadcast join, once per query plan.
    """
    return df.hint("shuffle_hash")


def _acceleration_weights(damping: float) -> Iterator[float]:
    """Yield the Chebyshev weight of each iteration until only rounding error remains."""
    yield 1.0
    step_weight, error = 2.0, damping
    while error > 1e-20:
        step_weight = 1 / (1 - damping**2 * step_weight / 4)
        error *= damping * step_weight / 2
        yield step_weight


def _update_scores(
    links_df: DataFrame,
    scores_df: DataFrame,
    keys: list[str],
    damping: float,
    step_weight: float,
) -> DataFrame:
    power_step = f"sum(fixed) + {damping}D * sum(share * score)"
    self_loop_filter = "FILTER (WHERE fixed IS NOT NULL)"
    return (
        join_aggregate(links_df, _prevent_broadcast(scores_df), [*keys, "node"])
        .groupBy(*keys, col("target").alias("node"))
        .agg(
            expr(
                f"{step_weight}D * ({power_step}) + {1 - step_weight}D * sum(previous) {self_loop_filter} AS score"
            ),
            expr(f"sum(score) {self_loop_filter} AS previous"),
        )
    )

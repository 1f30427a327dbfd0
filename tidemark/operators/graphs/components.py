"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into a neighbour chosen by a newly seeded hash. This shrinks any
graph by a constant factor, so even long chains converge in a few iterations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tidemark.operators.hot_keys import join_aggregate
from tidemark.scratch import RollingCheckpoint, materialize


def connected_components(edges_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each ``node`` with its ``component`` (the smallest node ID) and ``component_size``.

    Edges are treated as undirected.
    """
    keys, checkpoint = list(keys), RollingCheckpoint()
    bidirectional_expr = "stack(2, source, target, target, source) AS (source, target)"
    remaining_df = checkpoint.save(
        edges_df.selectExpr(*keys, bidirectional_expr).distinct()
    )
    leader_dfs = []
    while not leader_dfs or not remaining_df.isEmpty():
        leader_dfs.append(_choose_leaders(remaining_df, keys, seed=len(leader_dfs)))
        remaining_df = checkpoint.save(
            _contract_edges(remaining_df, leader_dfs[-1], keys)
        )

    labels_df = leader_dfs.pop()
    for leaders_df in reversed(leader_dfs):
        final_labels_df = labels_df.selectExpr(
            *keys, "node AS leader", "leader AS final"
        )
        labels_df = leaders_df.join(
            final_labels_df, [*keys, "leader"], "left"
        ).selectExpr(*keys, "node", "coalesce(final, leader) AS leader")
    labels_df = checkpoint.save(labels_df)
    components_df = labels_df.groupBy(*keys, "leader").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return join_aggregate(labels_df, components_df, [*keys, "leader"]).drop("leader")


def _choose_leaders(edges_df: DataFrame, keys: list[str], seed: int) -> DataFrame:
    """Assign each ``node`` the ``leader`` with the lowest hash among itself and its neighbours."""
    source_expr, target_expr = (
        f"struct(xxhash64({endpoint}, {seed}) AS draw, {endpoint} AS node)"
        for endpoint in ("source", "target")
    )
    leader = expr(f"min(least({source_expr}, {target_expr})).node AS leader")
    return materialize(edges_df.groupBy(*keys, col("source").alias("node")).agg(leader))


def _contract_edges(
    edges_df: DataFrame, leaders_df: DataFrame, keys: list[str]
) -> DataFrame:
    for endpoint in ("source", "target"):
        edges_df = edges_df.join(
            leaders_df.withColumnRenamed("node", endpoint), [*keys, endpoint]
        )
        edges_df = edges_df.drop(endpoint).withColumnRenamed("leader", endpoint)
    return edges_df.filter("source != target").distinct()

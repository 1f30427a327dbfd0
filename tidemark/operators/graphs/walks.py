"""Route search and cycle detection on graphs whose edges have a positive ``multiplier``."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, bool_or, col, desc, expr, lit, size

from tidemark.operators.hot_keys import join_aggregate
from tidemark.operators.picking import top_per_key
from tidemark.scratch import materialize


def find_best_routes(
    edges_df: DataFrame, keys: Sequence[str], destination: str, max_hops: int
) -> DataFrame:
    """Find the ``route`` from each ``source`` to ``destination`` with the largest ``product``.

    A walk has at most ``max_hops`` edges and ends when it first reaches the destination. The route
    lists the ``label`` of each edge. Each iteration extends only the best walk per node.
    """
    source_keys = [*keys, "source"]
    edges_df = materialize(edges_df.filter(col("source") != destination))
    direct_df = edges_df.filter(col("target") == destination).selectExpr(
        *source_keys, "multiplier AS product", "array(label) AS route"
    )
    best_df = _select_best_walks(direct_df, source_keys, "product")
    for _ in range(max_hops - 1):
        suffixes_df = best_df.withColumnRenamed("source", "target")
        extended_df = join_aggregate(
            edges_df, suffixes_df, [*keys, "target"]
        ).selectExpr(
            *source_keys,
            "multiplier * product AS product",
            "array_prepend(route, label) AS route",
        )
        best_df = _select_best_walks(
            direct_df.union(extended_df), source_keys, "product"
        )
    return best_df


def find_profitable_cycles(edges_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``node`` and ``route`` of one cycle per graph with a product above 1, if any.

    Runs Bellman-Ford on log multipliers, starting from all nodes at once. It stops when no node's
    gain improves or when a best path closes a cycle, which must then be profitable. Each node
    stores its full best path, so a cycle is detected in the iteration that closes it. ``edges_df``
    is read in every iteration.
    """
    node_keys = [*keys, "node"]
    log_edges_df = edges_df.selectExpr(
        *keys, "source AS node", "target", "ln(multiplier) AS step", "label"
    )
    # The zero-length slices create empty arrays with the correct element types.
    paths_df = log_edges_df.selectExpr(
        *node_keys,
        "0D AS gain",
        "slice(array(node), 1, 0) AS visited",
        "slice(array(label), 1, 0) AS route",
    ).distinct()
    paths_df = paths_df.withColumn("improved", lit(True))
    has_cycle = expr("array_contains(visited, node)")
    cycle_dfs = []
    while True:
        extended_df = paths_df.filter("improved").join(log_edges_df, node_keys)
        extended_df = extended_df.selectExpr(
            *keys,
            "target AS node",
            "gain + step AS gain",
            "array_append(visited, node) AS visited",
            "array_append(route, label) AS route",
            "true AS improved",
        )
        previous_df = paths_df.withColumn("improved", lit(False))
        state_df = materialize(
            _select_best_walks(
                previous_df.union(extended_df), node_keys, "gain", "improved"
            )
        )
        cycle_dfs.append(state_df.filter(has_cycle))
        active_graphs_df = (
            state_df.filter("improved")
            .groupBy(*keys)
            .agg(bool_or(has_cycle).alias("done"))
        )
        active_graphs_df = active_graphs_df.filter("NOT done")
        if active_graphs_df.isEmpty():
            break
        paths_df = join_aggregate(state_df, active_graphs_df, keys, "left_semi")
    return _select_best_walks(
        reduce(DataFrame.union, cycle_dfs), keys, "gain"
    ).selectExpr(
        *keys,
        "node",
        "slice(route, array_position(visited, node), size(route)) AS route",
    )


def _select_best_walks(
    walks_df: DataFrame, keys: Sequence[str], score_col: str, *tie_breakers: str
) -> DataFrame:
    order = [desc(score_col), *map(asc, tie_breakers), size("route"), asc("route")]
    return top_per_key(walks_df, keys, order, 1).drop("place")

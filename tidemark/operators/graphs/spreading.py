"""Propagate known values along edges to nodes with missing values."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tidemark.scratch import materialize


def propagate_values(edges_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Propagate values by breadth-first search, applying each edge's positive ``multiplier``.

    Every edge must have a reverse edge. ``known`` holds the source node's positive value, if any.
    Returns each ``node`` with its ``hops`` from the nearest known node and, as ``value``, the
    geometric mean of the values reaching it in that many hops. Both are null for unreachable nodes.
    """
    edges_df = materialize(edges_df)
    node_keys = [*keys, "node"]
    nodes_df = materialize(
        edges_df.selectExpr(*keys, "source AS node", "known AS value").distinct()
    )
    frontiers = [
        nodes_df.filter("value IS NOT NULL").selectExpr(
            *node_keys, "0 AS hops", "value"
        )
    ]
    out_edges_df = edges_df.withColumnRenamed("target", "node")
    out_edges_df = materialize(out_edges_df.join(frontiers[0], node_keys, "left_anti"))
    while not frontiers[-1].isEmpty():
        messages_df = out_edges_df.join(
            frontiers[-1].withColumnRenamed("node", "source"), [*keys, "source"]
        )
        # Edges are bidirectional, so a hop can only revisit nodes in the last two frontiers.
        for visited_df in frontiers[1:][-2:]:
            messages_df = messages_df.join(visited_df, node_keys, "left_anti")
        hops = lit(len(frontiers)).alias("hops")
        geometric_mean = expr("exp(avg(ln(value) + ln(multiplier))) AS value")
        frontiers.append(
            materialize(messages_df.groupBy(*node_keys).agg(hops, geometric_mean))
        )
    return nodes_df.drop("value").join(
        reduce(DataFrame.union, frontiers), node_keys, "left"
    )

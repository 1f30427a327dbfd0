"""Triangle enumeration that avoids generating all neighbour pairs of high-degree nodes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least

from tidemark.operators.hot_keys import join_aggregate
from tidemark.scratch import materialize


def triangle_products(edges_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each 3-cycle ``a``, ``b``, ``c`` (``a`` smallest) with its multipliers' ``product``.

    Every edge must have a reverse edge. Among parallel edges, the largest ``multiplier`` is used.
    Each triangle is enumerated only from its lowest-degree node (Schank and Wagner, 2005), which
    bounds the work at O(m^1.5) for m edges.
    """
    keys = list(keys)
    oriented_df = materialize(
        _orient_by_degree(_to_undirected_edges(edges_df, keys), keys)
    )

    def alias_edges(src: str, dst: str) -> DataFrame:
        return oriented_df.selectExpr(
            *keys,
            f"low AS {src}",
            f"high AS {dst}",
            f"up AS {src}{dst}",
            f"down AS {dst}{src}",
        )

    wedges_df = alias_edges("u", "v").join(alias_edges("v", "w"), [*keys, "v"])
    triangles_df = wedges_df.join(alias_edges("u", "w"), [*keys, "u", "w"])
    cycles_df = triangles_df.selectExpr(
        *keys,
        """stack(2, array(u, v, w, u, v), uv * vw * wu,
                    array(u, w, v, u, w), uw * wv * vu) AS (walk, product)""",
    )
    canonical_walk = expr("slice(walk, array_position(walk, array_min(walk)), 3)")
    return cycles_df.withColumn("walk", canonical_walk).selectExpr(
        *keys, "walk[0] AS a", "walk[1] AS b", "walk[2] AS c", "product"
    )


def _to_undirected_edges(edges_df: DataFrame, keys: list[str]) -> DataFrame:
    """Return one row per pair of adjacent nodes, with the largest multiplier in each direction.

    ``up`` is the multiplier from ``low`` to ``high``, and ``down`` is the reverse.
    """
    endpoints = [
        least("source", "target").alias("low"),
        greatest("source", "target").alias("high"),
    ]
    return materialize(
        edges_df.filter("source != target")
        .groupBy(*keys, *endpoints)
        .agg(
            expr("max(multiplier) FILTER (WHERE source < target) AS up"),
            expr("max(multiplier) FILTER (WHERE source > target) AS down"),
        )
    )


def _orient_by_degree(edges_df: DataFrame, keys: list[str]) -> DataFrame:
    """Orient each edge so that the degree of ``high`` is at least that of ``low``.

    Edges to leaf nodes are dropped because they can't be part of a triangle.
    """
    degrees_df = (
        edges_df.selectExpr(*keys, "explode(array(low, high)) AS node")
        .groupBy(*keys, "node")
        .count()
        .filter("count > 1")
    )
    for endpoint in ("low", "high"):
        endpoint_degrees_df = degrees_df.withColumnsRenamed(
            {"node": endpoint, "count": f"{endpoint}_degree"}
        )
        edges_df = join_aggregate(edges_df, endpoint_degrees_df, [*keys, endpoint])
    swaps = (("low", "high"), ("high", "low"), ("up", "down"), ("down", "up"))
    return edges_df.selectExpr(
        *keys,
        *(
            f"if(low_degree <= high_degree, {name}, {swapped}) AS {name}"
            for name, swapped in swaps
        ),
    )

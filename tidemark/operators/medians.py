"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tidemark.functions.amounts import magnitude_band
from tidemark.operators.hot_keys import (
    TASK_ROWS,
    dispatch_by_group_size,
    join_aggregate,
)


def lower_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    output_col: str,
    weight: Column | None = None,
    max_task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Compute the weighted lower median of ``value`` per key, as ``output_col``.

    This is the smallest value whose cumulative weight reaches half of the total. Values must be
    integers and weights positive; ``weight`` defaults to 1 per row. Groups with more than
    ``max_task_rows`` rows are never fully sorted: a histogram locates the narrow bucket containing
    the median, and only that bucket's distinct values are sorted.
    """

    def find_group_median_row(weighted_df: DataFrame, order_col: str) -> DataFrame:
        initial_cols = {
            "total": F.sum("weight").over(Window.partitionBy(*keys)),
            "below": lit(0),
        }
        return _select_median_row(
            weighted_df.withColumns(initial_cols), keys, order_col
        )

    def compute_by_sorting(weighted_df: DataFrame) -> DataFrame:
        return find_group_median_row(weighted_df, output_col).select(*keys, output_col)

    def compute_by_histogram(weighted_df: DataFrame) -> DataFrame:
        bucketed_df = weighted_df.withColumn("band", magnitude_band(output_col))
        histogram_df = bucketed_df.groupBy(*keys, "band").agg(
            F.sum("weight").alias("weight")
        )
        median_bucket_df = find_group_median_row(histogram_df, "band").drop("weight")
        candidates_df = (
            join_aggregate(bucketed_df, median_bucket_df, [*keys, "band"])
            .groupBy(*keys, "total", "below", output_col)
            .agg(F.sum("weight").alias("weight"))
        )
        return _select_median_row(candidates_df, keys, output_col).select(
            *keys, output_col
        )

    weight = lit(1) if weight is None else weight
    values_df = df.select(*keys, col(value).alias(output_col), weight.alias("weight"))
    return dispatch_by_group_size(
        values_df, keys, max_task_rows, compute_by_sorting, compute_by_histogram
    )


def _select_median_row(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Select the row where the cumulative weight, offset by ``below``, reaches half of ``total``."""
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    weight_below = (
        col("below") + F.sum("weight").over(cumulative_window) - col("weight")
    )
    return df.withColumn("below", weight_below).filter(
        "2 * below < total AND 2 * (below + weight) >= total"
    )

"""Exponential smoothing expressed as window sums, so that no task processes an entire series.

With ``d = 1 - w``, the recurrence ``y[i] = w x[i] + d y[i-1]`` has the closed form
``y[i] = d^i * sum(w x[j] / d^j for j <= i)``. The powers would overflow over a long series, so
it is split into blocks, each seeded with the decayed carryover from the preceding blocks.
"""

import math
import sys
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from tidemark.functions.amounts import floor_divide

# Upper bound on powers of 1 / d within a block; low enough to scale 64-bit values without overflow.
_MAX_SCALE = 1e200


def with_ema(
    df: DataFrame,
    keys: Sequence[str],
    index_column: str,
    averages: Mapping[str, tuple[Column, float]],
    starts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Add exponential moving averages, each seeded with its first value.

    Args:
        index_column: A column with a zero-based, gap-free row index per key.
        averages: Maps each output column to the value to smooth and its smoothing factor (the
            weight of the latest value, between 0 and 1).
        starts: The index of each average's first value, if not 0. Earlier rows get null.
    """
    starts = starts or {}
    decays = {name: 1 - alpha for name, (_, alpha) in averages.items()}
    block_size = int(math.log(_MAX_SCALE) / -math.log(min(decays.values())))
    index = col(index_column)
    offset = index % block_size

    def scale_value(name: str, value: Column, alpha: float) -> Column:
        start_index = starts.get(name, 0)
        weighted = when(index == start_index, value).when(
            index > start_index, value * alpha
        )
        return weighted / F.pow(decays[name], offset)

    blocks = df.withColumns(
        {
            "_block": floor_divide(index, block_size),
            **{name: scale_value(name, *average) for name, average in averages.items()},
        }
    )
    across_blocks = Window.partitionBy(*keys).orderBy("_block")
    # One extra row per block holds the carryover. Its null index sorts it first.
    carryover = (
        blocks.groupBy(*keys, "_block")
        .agg(*(F.sum(name).alias(name) for name in averages))
        .withColumns(
            {
                name: _decayed_carryover(name, d**block_size, across_blocks)
                for name, d in decays.items()
            }
        )
        .filter("_block > 0")
    )
    within_block = Window.partitionBy(*keys, "_block").orderBy(index_column)
    cumulative = within_block.rowsBetween(Window.unboundedPreceding, 0)
    return (
        blocks.unionByName(carryover, allowMissingColumns=True)
        .withColumns(
            {n: F.sum(n).over(cumulative) * F.pow(d, offset) for n, d in decays.items()}
        )
        .filter(isnotnull(index_column))
        .drop("_block")
    )


def double_smoothed_ema(
    first_ema: Column, first_alpha: float, second_ema: Column, second_alpha: float
) -> Column:
    """Return ``first_ema`` smoothed again with ``second_alpha``, without a second pass.

    ``second_ema`` is the same input smoothed with ``second_alpha`` alone. By partial fractions, two
    chained EMAs are a linear combination of the individual ones. The smoothing factors must differ.
    """
    coefficient = second_alpha * (1 - first_alpha) / (second_alpha - first_alpha)
    return second_ema + (first_ema - second_ema) * coefficient


def _decayed_carryover(
    total_column: str, block_decay: float, window: WindowSpec
) -> Column:
    """Return the decayed sum of earlier block totals, looking back until the decay underflows."""
    max_lag = math.ceil(math.log(sys.float_info.min) / math.log(block_decay)) + 1
    carryover = lit(0.0)
    for lag in range(max_lag, 0, -1):
        carryover = (
            carryover + F.lag(total_column, lag, 0.0).over(window)
        ) * block_decay
    return carryover

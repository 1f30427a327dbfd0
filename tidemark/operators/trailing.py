"""Rolling statistics over a trailing time window.

Time is split into blocks of one window span. Each row is also copied into the next block as
history, at the offset (``_place``) where it expires from the window. A row's window then consists
of the block's original rows before its offset plus the copies after it, so blocks are independent.

A block that is too large for one task is split into chunks by offset. A row from another chunk is
either in all of a chunk's windows or in none. The rows that are in all of them form the chunk's
*core*, which is replaced by a compact summary.
"""

from collections.abc import Iterable, Iterator, Sequence
from datetime import timedelta
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pandas.api.indexers import BaseIndexer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lead,
    lit,
    pmod,
    rank,
    row_number,
    struct,
    timestamp_micros,
    unix_micros,
    var_pop,
    zeroifnull,
)

from tidemark.functions.amounts import magnitude_band
from tidemark.functions.times import to_micros, time_bucket
from tidemark.operators.hot_keys import TASK_ROWS, find_oversized_groups
from tidemark.operators.temporal import lookup_interval
from tidemark.scratch import materialize


def with_trailing_moments(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    span: timedelta,
    values: Sequence[str],
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Add ``<value>_count``, ``<value>_mean`` and ``<value>_stddev`` over ``(time - span, time]``.

    A sliding frame would be recomputed for every row, whereas two expanding frames take one pass
    each. Their moments are merged following Chan, Golub and LeVeque (1979), which avoids the
    cancellation error of subtracting sums.
    """
    chunks, is_split = _split_into_chunks(df, keys, time, span, task_rows)
    chunk_keys = [*keys, "_block", "_piece"]
    forward_window = Window.partitionBy(*chunk_keys).orderBy("_place", "_own")
    backward_window = Window.partitionBy(*chunk_keys).orderBy(
        desc("_place"), desc("_own")
    )
    chunks = chunks.withColumns(
        {
            f"_head_{v}": _moments(expr(f"if(_own, {v}, NULL)"), forward_window)
            for v in values
        }
        | {
            f"_tail_{v}": _moments(expr(f"if(_own, NULL, {v})"), backward_window)
            for v in values
        }
    )
    moments = chunks.where("_own").withColumns(
        {f"_all_{v}": expr(_merged(f"_head_{v}", f"_tail_{v}")) for v in values}
    )
    if is_split:
        summaries = _summarise_chunks(
            chunks, keys, [], *(_moments(col(v)).alias(v) for v in values)
        )
        core = _propagate_summaries(summaries).groupBy(*chunk_keys)
        core = core.agg(*(collect_list(v).alias(f"_core_{v}") for v in values))
        merge_sql = (
            "aggregate(nvl(_core_{0}, array()), _all_{0}, (a, b) -> "
            + _merged("a", "b")
            + ")"
        )
        moments = moments.join(core, chunk_keys, "left").withColumns(
            {f"_all_{v}": expr(merge_sql.format(v)) for v in values}
        )
    statistics = (
        "_all_{0}.n AS {0}_count",
        "if(_all_{0}.n > 0, _all_{0}.mean, NULL) AS {0}_mean",
        "if(_all_{0}.n > 1, sqrt(_all_{0}.squares / (_all_{0}.n - 1)), NULL) AS {0}_stddev",
    )
    return moments.selectExpr(
        *df.columns, *(s.format(v) for v in values for s in statistics)
    )


def trailing_lower_median(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    span: timedelta,
    value: str,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Compute the count (``history``) and lower ``median`` of values in ``[time - span, time)``.

    Also returns the keys, time and integer value of each row; rows with an empty window are
    dropped. Spark sorts the chunks and a skip list computes the rolling median, so the cost is not
    quadratic in the window size.
    """
    df = df.select(*keys, time, value)
    chunks, is_split = _split_into_chunks(df, keys, time, span, task_rows)
    # Relative to the start of the block, a copy's event time is one span before its offset.
    relative_time = expr(f"_place - if(_own, 0, {to_micros(span)})")
    chunks = chunks.withColumns(
        {"_instant": relative_time, "_left_out": lit(0).cast("bigint")}
    )
    if is_split:
        # Place core values just before the block starts, which is inside every row's window.
        core = _core_median_candidates(chunks, keys, value).selectExpr(
            "*", "-1 _instant", "false _own"
        )
        chunks = chunks.unionByName(core, allowMissingColumns=True)
    window = Window.partitionBy(*keys, "_block", "_piece").orderBy("_instant")
    expired_count = F.count("*").over(
        window.rangeBetween(Window.unboundedPreceding, -to_micros(span) - 1)
    )
    with_bounds = chunks.select(
        *df.columns,
        "_own",
        "_left_out",
        (row_number().over(window) - 1).alias("_row"),
        expired_count.alias("_first"),
        (rank().over(window) - 1).alias("_stop"),
    )
    output_schema = df.selectExpr(
        "*", "bigint(NULL) AS history", f"{value} AS median"
    ).schema
    return with_bounds.mapInArrow(
        partial(_compute_sliding_medians, value=value, kept=df.columns), output_schema
    )


class _PrecomputedWindowIndexer(BaseIndexer):
    """A pandas window indexer that returns precomputed bounds."""

    def get_window_bounds(self, num_values, min_periods, center, closed, step):
        return self.first, self.stop


def _compute_sliding_medians(
    batches: Iterable[pa.RecordBatch], value: str, kept: list[str]
) -> Iterator[pa.RecordBatch]:
    """Compute each row's median over rows ``[_first, _stop)`` of its chunk."""
    for table in _rebatch_by_chunk(batches):
        chunk_start = np.arange(len(table)) - table["_row"].to_numpy()
        first, stop = (
            chunk_start + table[bound].to_numpy() for bound in ("_first", "_stop")
        )
        # Use ranks because floating point can't represent all of the values exactly.
        distinct_values, ranks = np.unique(table[value].to_numpy(), return_inverse=True)
        windows = pd.Series(ranks).rolling(
            _PrecomputedWindowIndexer(first=first, stop=stop), min_periods=1
        )
        median = distinct_values[
            windows.quantile(0.5, "lower").fillna(0).to_numpy(np.int64)
        ]
        trimmed_count = (
            pd.Series(table["_left_out"].to_numpy())
            .groupby(chunk_start)
            .transform("max")
        )
        window_size = stop - first + trimmed_count.to_numpy()
        result = pa.table(
            [*table.select(kept), window_size, median], [*kept, "history", "median"]
        )
        yield from result.filter(
            table["_own"].to_numpy() & (window_size > 0)
        ).to_batches()


def _rebatch_by_chunk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup record batches into tables that split only at chunk boundaries."""
    buffer = []
    for batch in batches:
        chunk_starts = np.flatnonzero(batch["_row"].to_numpy() == 0)
        if len(chunk_starts):
            if buffer or chunk_starts[-1]:
                yield pa.Table.from_batches([*buffer, batch[: chunk_starts[-1]]])
            buffer, batch = [], batch[chunk_starts[-1] :]
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _split_into_chunks(
    df: DataFrame, keys: Sequence[str], time: str, span: timedelta, task_rows: int
) -> tuple[DataFrame, bool]:
    """Return each row and its copy with block, offset and chunk, and whether any block was split.

    A block of more than ``task_rows`` rows is split into ``_pieces`` chunks of that average size.
    Split points are hash-sampled from the offsets, so bursts are split as well as uniform data.
    """
    blocks = df.withColumn("_own", expr("explode(array(true, false))")).withColumns(
        {
            "_block": time_bucket(time, span) + expr("if(_own, 0, 1)"),
            "_place": pmod(unix_micros(time), lit(to_micros(span))),
        }
    )
    block_keys = [*keys, "_block"]
    oversized = find_oversized_groups(blocks, block_keys, task_rows)
    if oversized is None:
        return blocks.selectExpr("*", "0 AS _piece"), False
    sampled = blocks.where(f"pmod(xxhash64(_place), {task_rows}) = 0").join(
        oversized, block_keys, "left_semi"
    )
    chunk_starts = (
        sampled.select(*block_keys, "_place")
        .union(oversized.select(*block_keys, lit(0)))
        .distinct()
    )
    offset_window = Window.partitionBy(*block_keys).orderBy("_place")
    chunk_bounds = chunk_starts.select(
        *block_keys,
        timestamp_micros("_place").alias("_from"),
        timestamp_micros(lead("_place", 1, to_micros(span)).over(offset_window)).alias(
            "_to"
        ),
        (row_number().over(offset_window) - 1).alias("_piece"),
        F.count("*").over(Window.partitionBy(*block_keys)).alias("_pieces"),
    )
    offset = timestamp_micros("_place")
    matched = lookup_interval(
        blocks,
        materialize(chunk_bounds),
        block_keys,
        offset,
        "_from",
        "_to",
        "_in",
        span,
    )
    chunk_columns = {"_piece": zeroifnull("_in._piece"), "_pieces": col("_in._pieces")}
    return materialize(matched.withColumns(chunk_columns).drop("_in")), True


def _summarise_chunks(
    chunks: DataFrame, keys: Sequence[str], group_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    split_blocks = chunks.where("_pieces > 1")
    return split_blocks.groupBy(
        *keys, "_block", "_piece", "_pieces", "_own", *group_by
    ).agg(*aggregates)


def _propagate_summaries(summaries: DataFrame) -> DataFrame:
    """Replicate each summary to every chunk whose core includes it."""
    target_chunks = "if(_own, sequence(_piece, _pieces - 1), sequence(0, _piece))"
    return summaries.withColumn(
        "_piece", expr(f"explode(array_remove({target_chunks}, _piece))")
    )


def _core_counts(counts: DataFrame, group_by: list[str]) -> DataFrame:
    """Convert per-chunk counts ``_n`` to core counts: earlier original rows plus later copies."""
    all_chunks = counts.select(*group_by, "_pieces").distinct()
    all_chunks = all_chunks.withColumn(
        "_piece", expr("explode(sequence(0, _pieces - 1))")
    )
    earlier, later = (
        Window.partitionBy(*group_by)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
        for order in (asc("_piece"), desc("_piece"))
    )
    core_count = sum(
        map(zeroifnull, [F.sum("_rows").over(earlier), F.sum("_copies").over(later)])
    )
    return (
        counts.unionByName(all_chunks, allowMissingColumns=True)
        .groupBy(*group_by, "_piece")
        .agg(
            expr("sum(if(_own, _n, 0)) AS _rows"),
            expr("sum(if(_own, 0, _n)) AS _copies"),
        )
        .select(*group_by, "_piece", core_count.alias("_n"))
    )


def _core_median_candidates(
    chunks: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Return the middle values of each chunk's core, with the number trimmed as ``_left_out``.

    A chunk of n rows can shift the median at most n / 2 ranks from the middle of its core, so
    trimming equally many values beyond that range from both ends leaves every median unchanged.
    """
    block_keys = [*keys, "_block"]
    chunk_keys = [*block_keys, "_piece"]
    banded = chunks.withColumn("_band", magnitude_band(value))
    row_count = F.count("*").alias("_n")
    total_count = F.sum("_n").alias("_n")
    retained_count = expr(
        "least(_below + _n, _total - _trim) - greatest(_below, _trim)"
    )

    chunk_window = Window.partitionBy(*chunk_keys)
    middle_bands = (
        _core_counts(
            _summarise_chunks(banded, keys, ["_band"], row_count),
            [*block_keys, "_band"],
        )
        .withColumn("_total", F.sum("_n").over(chunk_window))
        .withColumn(
            "_below", F.sum("_n").over(chunk_window.orderBy("_band")) - col("_n")
        )
        .join(chunks.where("_pieces > 1").groupBy(*chunk_keys).count(), chunk_keys)
        .withColumn("_trim", expr("greatest((_total - count) div 2 - 1, 0)"))
        .where(retained_count > 0)
        .drop("_n")
    )
    band_window = Window.partitionBy(*chunk_keys, "_band").orderBy(value)
    return (
        _summarise_chunks(banded, keys, ["_band", value], row_count)
        .withColumnRenamed("_piece", "_from")
        .join(middle_bands, [*block_keys, "_band"])
        .where("if(_own, _from < _piece, _from > _piece)")
        .groupBy(*chunk_keys, "_band", "_total", "_trim", "_below", value)
        .agg(total_count)
        .withColumn("_below", col("_below") + F.sum("_n").over(band_window) - col("_n"))
        .select(
            *chunk_keys,
            explode(array_repeat(value, retained_count.cast("int"))).alias(value),
            expr("2 * _trim AS _left_out"),
        )
    )


def _moments(value: Column, window: WindowSpec | None = None) -> Column:
    """Return count, mean and sum of squared deviations, per group or cumulative over ``window``."""
    aggregates = F.count(value), avg(value), var_pop(value)
    if window is not None:
        aggregates = [
            agg.over(window.rowsBetween(Window.unboundedPreceding, 0))
            for agg in aggregates
        ]
    count, mean, variance = (coalesce(agg, lit(0)) for agg in aggregates)
    return struct(
        count.alias("n"), mean.alias("mean"), (variance * count).alias("squares")
    )


def _merged(a: str, b: str) -> str:
    """Return a SQL expression that merges the moment structs ``a`` and ``b``."""
    count = f"greatest({a}.n + {b}.n, 1)"
    correction = f"pow({a}.mean - {b}.mean, 2) * {a}.n * {b}.n / {count}"
    return f"""struct(
        {a}.n + {b}.n AS n,
        ({a}.mean * {a}.n + {b}.mean * {b}.n) / {count} AS mean,
        {a}.squares + {b}.squares + {correction} AS squares)"""

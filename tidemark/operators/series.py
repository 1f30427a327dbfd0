"""Window operations that stay parallel under key skew.

A window partitioned by a key sorts all rows of that key in one task. These operators split each
key's rows into consecutive *chunks*, process the chunks in parallel, and send only a row or two
per chunk to a single task to combine them. The results equal those of the plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    spark_partition_id,
    when,
)

from tidemark.functions import ColumnOrName, as_column
from tidemark.functions.times import HOUR, time_bucket
from tidemark.operators.hot_keys import estimate_task_count
from tidemark.scratch import materialize

_CHUNK = "_piece"
_FIRST_IN_CHUNK = "_first_in_piece"
_LAST_IN_CHUNK = "_last_in_piece"
_STARTS_RUN = "_starts_run"
_RUN = "_run"

ColumnMapping = Mapping[str, ColumnOrName]
RunPredicate = Callable[[Callable[[str], Column]], Column]


@dataclass(frozen=True)
class SeriesSpec:
    """Specifies how rows are grouped into ordered series and split into chunks.

    Attributes:
        keys: The columns that identify a series.
        order: Non-null columns that sort a series in ascending order, without ties.
        piece: The chunk id expression, which must be non-decreasing along ``order``.
        tasks: The number of partitions to spread the chunks over; by default Spark decides.
    """

    keys: Sequence[str]
    order: Sequence[str]
    piece: Column
    tasks: int | None = None

    @classmethod
    def by_time(
        cls, keys: Sequence[str], time: str, *tie_breakers: str, width: timedelta = HOUR
    ) -> SeriesSpec:
        """Create a spec ordered by ``time`` and chunked into time buckets of ``width``."""
        return cls(keys, [time, *tie_breakers], time_bucket(time, width))


def split_into_even_chunks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, SeriesSpec]:
    """Split rows into chunks of at most about one shuffle partition; return them with their spec.

    Time buckets are free to compute, but a burst within one bucket lands in a single task. This
    range-partitions the rows instead, and materializes them because each evaluation would sample
    different bounds. The added chunk column is dropped by the operator that receives the spec.
    """
    partitioned = df.repartitionByRange(*keys, *order).withColumn(
        _CHUNK, spark_partition_id()
    )
    chunks = materialize(partitioned)
    return chunks, SeriesSpec(keys, order, col(_CHUNK), estimate_task_count(chunks))


def with_lag_lead(
    df: DataFrame,
    series: SeriesSpec,
    previous: ColumnMapping | None = None,
    following: ColumnMapping | None = None,
) -> DataFrame:
    """Add ``lag`` columns for ``previous`` and ``lead`` columns for ``following``."""
    offset_exprs = {
        **{
            name: (lag(value), _FIRST_IN_CHUNK)
            for name, value in (previous or {}).items()
        },
        **{
            name: (lead(value), _LAST_IN_CHUNK)
            for name, value in (following or {}).items()
        },
    }
    window = _chunk_window(series)
    local_values = {name: expr.over(window) for name, (expr, _) in offset_exprs.items()}
    corrected_values = {
        name: when(col(boundary_flag), local_values[name]).otherwise(col(name))
        for name, (_, boundary_flag) in offset_exprs.items()
    }
    chunks = _repartition_by_chunk(
        df.withColumn(_CHUNK, series.piece), series
    ).withColumns(local_values)
    return (
        _group_boundary_rows(chunks, series)
        .withColumns(corrected_values)
        .drop(_CHUNK, _FIRST_IN_CHUNK, _LAST_IN_CHUNK)
    )


def with_running_aggregates(
    df: DataFrame,
    series: SeriesSpec,
    sums: ColumnMapping | None = None,
    maxima: ColumnMapping | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Add running sums and maxima, including the current row if ``inclusive`` is set.

    To forward-fill a value, take the maximum of a struct whose first field is the order column.
    """
    sums, maxima = sums or {}, maxima or {}
    aggregates = {
        **{name: F.sum(name) for name in sums},
        **{name: F.max(name) for name in maxima},
    }

    def accumulate(window: WindowSpec, frame_end: int) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return {name: agg.over(frame) for name, agg in aggregates.items()}

    inputs = {name: as_column(value) for name, value in {**sums, **maxima}.items()}
    chunks = df.withColumns({_CHUNK: series.piece, **inputs})
    # One extra row per chunk aggregates all earlier chunks. Its null order columns sort it first.
    carryover = (
        chunks.groupBy(*series.keys, _CHUNK)
        .agg(*(agg.alias(name) for name, agg in aggregates.items()))
        .withColumns(accumulate(Window.partitionBy(*series.keys).orderBy(_CHUNK), -1))
    )
    return (
        _repartition_by_chunk(
            chunks.unionByName(carryover, allowMissingColumns=True), series
        )
        .withColumns(accumulate(_chunk_window(series), 0 if inclusive else -1))
        .filter(isnotnull(series.order[0]))
        .drop(_CHUNK)
    )


def collapse_runs(
    df: DataFrame,
    series: SeriesSpec,
    continues: RunPredicate,
    merges: Mapping[str, Callable[[str], Column]],
    dealt_by: Sequence[str] = (),
    at_border: str | None = None,
) -> DataFrame:
    """Merge each maximal run of consecutive rows into one row (gaps and islands).

    Each output row has the keys, the order columns of the run's first row, and the columns of
    ``merges``.

    Args:
        continues: Given a function that returns a column of the previous row, returns whether the
            current row continues that run. It must be valid for both merged and single rows.
        merges: Maps each column to an aggregate that can be applied in stages, such as ``F.sum``.
        dealt_by: Additional columns that the input is already partitioned by. They must be
            constant within each chunk of a series, and listing them avoids a shuffle.
        at_border: A non-null boolean column that is true for every row whose run could extend into
            an earlier or later chunk. Only runs with such a row are then shuffled for the
            cross-chunk merge; the others are materialized and returned unchanged.
    """
    aggregates = [
        *(max_by(name, _STARTS_RUN).alias(name) for name in series.order),
        *(merge(name).alias(name) for name, merge in merges.items()),
    ]

    def collapse(
        chunks: DataFrame, spec: SeriesSpec, can_merge: Column, *extra_aggs: Column
    ) -> DataFrame:
        window = _chunk_window(spec)
        continues_run = can_merge & continues(lambda name: lag(name).over(window))
        run_id = F.sum(_STARTS_RUN).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        numbered = chunks.withColumn(
            _STARTS_RUN, when(continues_run, 0).otherwise(1)
        ).withColumn(_RUN, run_id)
        return (
            numbered.groupBy(*spec.keys, _CHUNK, _RUN)
            .agg(*aggregates, *extra_aggs)
            .drop(_RUN)
        )

    def collapse_within_chunks(*extra_aggs: Column) -> DataFrame:
        partitioned_spec = replace(series, keys=[*series.keys, *dealt_by])
        chunks = df.withColumn(_CHUNK, series.piece)
        return collapse(chunks, partitioned_spec, lit(True), *extra_aggs).drop(
            *dealt_by
        )

    def merge_across_chunks(runs: DataFrame, spec: SeriesSpec) -> DataFrame:
        return collapse(
            _group_boundary_rows(runs, spec), spec, col(_FIRST_IN_CHUNK)
        ).drop(_CHUNK)

    if at_border is None:
        return merge_across_chunks(collapse_within_chunks(), series)
    runs = materialize(
        collapse_within_chunks(bool_or(at_border).alias(at_border)),
        split_by=[at_border],
    )
    interior_runs = runs.filter(~col(at_border))
    boundary_runs = runs.filter(col(at_border))
    boundary_spec = replace(series, tasks=estimate_task_count(boundary_runs))
    merged_runs = merge_across_chunks(
        _repartition_by_chunk(boundary_runs, boundary_spec), boundary_spec
    )
    return merged_runs.unionByName(interior_runs.drop(_CHUNK, at_border))


def _chunk_window(series: SeriesSpec) -> WindowSpec:
    return Window.partitionBy(*series.keys, _CHUNK).orderBy(*series.order)


def _repartition_by_chunk(chunks: DataFrame, series: SeriesSpec) -> DataFrame:
    return (
        chunks.repartition(series.tasks, *series.keys, _CHUNK)
        if series.tasks
        else chunks
    )


def _group_boundary_rows(chunks: DataFrame, series: SeriesSpec) -> DataFrame:
    """Flag the first and last row of every chunk, and move them to one extra chunk per series.

    In that chunk, each original chunk's first row directly follows the previous chunk's last row.
    """
    window = _chunk_window(series)
    order_column = series.order[0]
    adjacent_values = {
        _FIRST_IN_CHUNK: lag(order_column),
        _LAST_IN_CHUNK: lead(order_column),
    }
    flagged = chunks.withColumns(
        {
            flag: isnull(adjacent.over(window))
            for flag, adjacent in adjacent_values.items()
        }
    ).withColumn(
        _CHUNK, F.expr(f"if({_FIRST_IN_CHUNK} OR {_LAST_IN_CHUNK}, NULL, {_CHUNK})")
    )
    return _repartition_by_chunk(flagged, series)

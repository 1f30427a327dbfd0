"""Interval and as-of joins, expressed as equi-joins on time slots.

The point side is never sorted or windowed: each point joins on the slot that contains it. Every
interval is indexed by slots of about its own length, so a point gets only a few false candidates,
however dense the intervals are. Slot widths are ``slot`` times powers of 64; set ``slot`` close to
the typical interval length so that most points need a single lookup.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    least,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)

from tidemark.functions.amounts import floor_divide
from tidemark.functions.times import (
    DAY,
    MICROSECOND,
    to_micros,
    micros_between,
    shift_timestamp,
)
from tidemark.operators.columns import temp_column_name
from tidemark.operators.hot_keys import join_aggregate
from tidemark.operators.series import SeriesSpec, with_lag_lead
from tidemark.scratch import materialize

_SLOTS_PER_CHUNK = 32
_WIDTH_STEP = 64
_SLOTS_PER_INTERVAL = 4


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time: str,
    start: str,
    end: str,
    slot: timedelta = DAY,
) -> DataFrame:
    """Join each point to every interval with the same keys where ``start <= time < end``."""
    sized_intervals = _with_slot_width(intervals, start, end, slot, wider=4)
    widths = sized_intervals.groupBy(*keys).agg(collect_set("_width").alias("_width"))
    probes = join_aggregate(points, widths, keys).withColumn(
        "_width", explode("_width")
    )
    return (
        probes.withColumn("_slot", _slot_index(col(time), col("_width")))
        .join(_explode_slots(sized_intervals, start, end), [*keys, "_width", "_slot"])
        .filter((col(start) <= col(time)) & (col(time) < col(end)))
        .drop("_width", "_slot")
    )


def lookup_interval(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time: Column,
    start: str,
    end: str,
    output_column: str,
    slot: timedelta = DAY,
) -> DataFrame:
    """Add the interval containing each point as the struct ``output_column``, or null if none does.

    Intervals are matched on ``keys`` and must not overlap within a key. They are scanned once more
    for each slot width in use.
    """
    sized_intervals = _with_slot_width(intervals, start, end, slot, wider=0)
    widths = [
        width for (width,) in sized_intervals.select("_width").distinct().collect()
    ] or [to_micros(slot)]
    match_columns = [temp_column_name() for _ in widths]
    for name, width in zip(match_columns, widths):
        exploded = _explode_slots(
            sized_intervals.filter(col("_width") == width), start, end
        )
        interval = col(name)
        conditions = [
            *(col(key) == interval[key] for key in keys),
            _slot_index(time, lit(width)) == interval["_slot"],
            (interval[start] <= time) & (time < interval[end]),
        ]
        points = points.join(
            exploded.select(struct("*").alias(name)), conditions, "left"
        )
    return points.withColumn(output_column, coalesce(*match_columns)).drop(
        *match_columns
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    tolerance: timedelta | None = None,
    slot: timedelta = DAY,
) -> DataFrame:
    """Join each left row to the latest right row at or before its time.

    Every left row is returned exactly once, with nulls if no right row with the same ``keys``
    exists at most ``tolerance`` earlier. ``right`` must have one row per key and time.
    """
    series = SeriesSpec.by_time(keys, right_time, width=slot * _SLOTS_PER_CHUNK)
    versions = materialize(
        with_lag_lead(right, series, following={"_until": right_time})
    )
    time = col(left_time)
    latest_column = temp_column_name()
    match_column = temp_column_name()
    if tolerance is None:
        # A key's latest row never expires, so clamp later lookup times to that row's timestamp.
        latest_times = versions.filter("_until IS NULL").select(
            *keys, col(right_time).alias(latest_column)
        )
        left = left.join(latest_times, list(keys), "left")
        time = when(time.isNotNull(), least(time, latest_column))
        valid_until = coalesce("_until", shift_timestamp(right_time, slot))
    else:
        valid_until = least(
            "_until", shift_timestamp(right_time, tolerance + MICROSECOND)
        )
    versions = versions.withColumn("_until", valid_until)
    matched = lookup_interval(
        left, versions, keys, time, right_time, "_until", match_column, slot
    )
    right_columns = {
        name: col(match_column)[name] for name in right.drop(*keys).columns
    }
    return matched.withColumns(right_columns).drop(latest_column, match_column)


def _with_slot_width(
    intervals: DataFrame, start: str, end: str, slot: timedelta, wider: int
) -> DataFrame:
    """Drop empty intervals and add the smallest ``_width`` that covers each one in a few slots."""
    widths = [to_micros(slot) * _WIDTH_STEP**wider]
    while widths[0] > 1:
        widths.insert(0, max(widths[0] // _WIDTH_STEP, 1))
    min_width = micros_between(start, end) / _SLOTS_PER_INTERVAL
    width = coalesce(
        *(when(min_width <= width, width) for width in widths), lit(widths[-1])
    )
    return intervals.filter(col(start) < col(end)).withColumn(
        "_width", width.cast("bigint")
    )


def _explode_slots(intervals: DataFrame, start: str, end: str) -> DataFrame:
    first, last = (
        _slot_index(time, col("_width"))
        for time in (col(start), shift_timestamp(end, -MICROSECOND))
    )
    return intervals.withColumn("_slot", explode(sequence(first, last)))


def _slot_index(time: Column, width: Column) -> Column:
    return floor_divide(unix_micros(time), width)

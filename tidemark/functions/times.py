"""UTC calendar arithmetic and strict timestamp parsing.

All functions operate on microseconds since the epoch, so results are independent of the session
time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    expr,
    lit,
    regexp_extract,
    right,
    rtrim,
    timestamp_diff,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
    when,
)

from tidemark.functions import ColumnOrName, as_column
from tidemark.functions.amounts import floor_divide

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIME_PATTERN = rf"{_HOUR_MINUTE_PATTERN}:[0-5]\d"
_NAIVE_TIMESTAMP_PATTERN = rf"\A *({_DATE_PATTERN} {_TIME_PATTERN}(?:\.\d{{1,6}})?) *\z"
_ZONED_TIMESTAMP_PATTERN = rf"\A *({_DATE_PATTERN}T{_TIME_PATTERN}(?:\.\d{{1,9}})?)(?:Z|[+-]{_HOUR_MINUTE_PATTERN}) *\z"


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // MICROSECOND


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def shift_timestamp(time: ColumnOrName, duration: timedelta) -> Column:
    """Add ``duration`` to ``time``."""
    return timestamp_micros(unix_micros(time) + to_micros(duration))


def time_bucket(time: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size ``width`` that contains ``time``."""
    return floor_divide(unix_micros(time), to_micros(width))


def time_bucket_start(bucket: ColumnOrName, width: timedelta) -> Column:
    """Return the start timestamp for a bucket index from :func:`time_bucket`."""
    return timestamp_micros(as_column(bucket).cast("bigint") * to_micros(width))


def utc_hour(time: ColumnOrName) -> Column:
    """Truncate ``time`` to the start of its UTC hour."""
    return time_bucket_start(time_bucket(time, HOUR), HOUR)


def utc_day(time: ColumnOrName) -> Column:
    """Return the UTC date of ``time``."""
    return date_from_unix_date(time_bucket(time, DAY).cast("int"))


def utc_week(time: ColumnOrName) -> Column:
    """Return the Monday that starts the UTC week of ``time``."""
    return trunc(utc_day(time), "week")


def utc_month(time: ColumnOrName) -> Column:
    """Return the first day of the UTC month of ``time``."""
    return trunc(utc_day(time), "month")


def utc_midnight(day: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC at the start of ``day``."""
    return time_bucket_start(unix_date(day), DAY)


def to_timestamp_utc(time: ColumnOrName, data_type: str) -> Column:
    """Convert a value of Spark type ``data_type`` to a timestamp, treating naive values as UTC."""
    time = as_column(time)
    if data_type == "date":
        return utc_midnight(time)
    if data_type == "timestamp_ntz":
        epoch = expr("TIMESTAMP_NTZ '1970-01-01'")
        return timestamp_micros(timestamp_diff("microsecond", epoch, time))
    if data_type == "string":
        return coalesce(parse_utc_timestamp(time), parse_zoned_timestamp(time))
    return time


def parse_utc_timestamp(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.ffffff]`` as UTC. Other formats and invalid dates give null."""
    return _parse_local_time_as_utc(text, _NAIVE_TIMESTAMP_PATTERN)


def parse_zoned_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp ending in ``Z`` or an offset. Other formats give null."""
    # Apply the offset separately, because a cast rejects offsets beyond 18 hours.
    zone = right(rtrim(text), lit(len("+00:00")))
    offset = (
        when(zone.endswith("Z"), "00:00")
        .otherwise(zone)
        .try_cast("interval hour to minute")
    )
    return _parse_local_time_as_utc(text, _ZONED_TIMESTAMP_PATTERN) - offset


def _parse_local_time_as_utc(text: ColumnOrName, pattern: str) -> Column:
    return concat(regexp_extract(text, pattern, 1), lit("Z")).try_cast("timestamp")

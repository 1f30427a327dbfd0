"""Two strategies for joining USD prices to a DataFrame.

*Calendar pricing*, used by the volume reports: each row is matched to the latest vendor price
timestamp at or before its own, then to its asset's price at exactly that timestamp. A day with no
prices falls back to an earlier timestamp, but an asset missing at that timestamp gets a null price.

*Last known price*: each row is as-of joined to its own asset's latest valid price, independently
of other assets and rows.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)

from tidemark.functions.amounts import is_valid_price, nan_to_null
from tidemark.functions.labels import root_symbol
from tidemark.functions.times import (
    DAY,
    MICROSECOND,
    to_timestamp_utc,
    utc_midnight,
    shift_timestamp,
    utc_day,
)
from tidemark.operators.columns import temp_column_name
from tidemark.operators.series import SeriesSpec, with_lag_lead
from tidemark.operators.temporal import asof_join, lookup_interval
from tidemark.scratch import materialize


def get_asset_time_ranges(df: DataFrame, time_col: str, asset_col: str) -> DataFrame:
    """Return the ``first_time`` and ``last_time`` of each root ``asset``, including null."""
    timestamp = _to_timestamp(df, time_col)
    return df.groupBy(root_symbol(asset_col).alias("asset")).agg(
        F.min(timestamp).alias("first_time"), F.max(timestamp).alias("last_time")
    )


def build_price_calendar(
    df: DataFrame, metrics: DataFrame, time_col: str, asset_col: str
) -> DataFrame:
    """Return each distinct ``price_time`` of the assets in ``df``, from the earliest row's day on.

    Each is valid until ``next_time``. The last interval spans at least a day and extends past the
    latest row.
    """
    asset_ranges = materialize(get_asset_time_ranges(df, time_col, asset_col))
    bounds = asset_ranges.agg(
        unix_micros(F.min("first_time")), unix_micros(F.max("last_time"))
    )
    min_time, max_time = (
        timestamp_micros(lit(micros).cast("bigint")) for micros in bounds.first()
    )
    price_times = (
        metrics.filter(col("time").between(utc_midnight(utc_day(min_time)), max_time))
        .join(asset_ranges, "asset", "left_semi")
        .select(col("time").alias("price_time"))
        .distinct()
    )
    series = SeriesSpec.by_time([], "price_time", width=DAY)
    intervals = with_lag_lead(
        price_times, series, following={"next_time": "price_time"}
    )
    default_end = greatest(
        shift_timestamp(max_time, MICROSECOND), shift_timestamp("price_time", DAY)
    )
    return materialize(
        intervals.withColumn("next_time", coalesce("next_time", default_end))
    )


def with_price_time(
    df: DataFrame, calendar: DataFrame, time_col: str, output_col: str = "price_time"
) -> DataFrame:
    """Add ``output_col``, the latest calendar price time at or before each row's timestamp."""
    interval_col = temp_column_name()
    timestamp = _to_timestamp(df, time_col)
    joined = lookup_interval(
        df, calendar, [], timestamp, "price_time", "next_time", interval_col
    )
    return joined.withColumn(output_col, col(interval_col)["price_time"]).drop(
        interval_col
    )


def with_calendar_price(
    df: DataFrame,
    metrics: DataFrame,
    time_col: str,
    asset_col: str,
    calendar: DataFrame | None = None,
    output_col: str = "price_usd",
    price_time: str = "price_time",
) -> DataFrame:
    """Add ``price_time`` and ``output_col``, the price of the row's asset at exactly that time.

    The calendar depends on all rows. To price a subset of a table, pass the full table's calendar.
    """
    if calendar is None:
        calendar = build_price_calendar(df, metrics, time_col, asset_col)
    asset_key, time_key, price_col = (temp_column_name() for _ in range(3))
    prices = metrics.select("asset", "time", nan_to_null("price_usd")).toDF(
        asset_key, time_key, price_col
    )
    join_condition = (root_symbol(asset_col) == col(asset_key)) & (
        col(price_time) == col(time_key)
    )
    priced = with_price_time(df, calendar, time_col, price_time).join(
        prices, join_condition, "left"
    )
    return priced.withColumn(output_col, col(price_col)).drop(
        asset_key, time_key, price_col
    )


def convert_value_usd(
    df: DataFrame,
    metrics: DataFrame,
    time_col: str,
    asset_col: str,
    value: str,
    calendar: DataFrame | None = None,
    into: str | None = None,
    price_time: str | None = None,
) -> DataFrame:
    """Add the USD value and its price timestamp to any DataFrame, using calendar pricing.

    ``time_col``, ``asset_col`` and ``value`` name the input columns. Dates and timezone-naive
    timestamps are treated as UTC. All rows and columns are preserved. ``into`` names the USD column
    and defaults to ``<value>_usd``. The timestamp column defaults to ``price_time``, or to
    ``<value>_price_time`` if ``df`` already has a ``price_time`` column.
    """
    has_price_time = "price_time" in map(str.lower, df.columns)
    price_time = price_time or (
        f"{value}_price_time" if has_price_time else "price_time"
    )
    price_col = temp_column_name()
    priced = with_calendar_price(
        df, metrics, time_col, asset_col, calendar, price_col, price_time
    )
    usd_value = nan_to_null(col(value) * col(price_col))
    return priced.withColumn(into or f"{value}_usd", usd_value).drop(price_col)


def convert_legs_to_usd(
    df: DataFrame,
    metrics: DataFrame,
    time_col: str,
    legs: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Convert several columns to USD, each with its own price calendar.

    ``legs`` maps each leg name to its asset and value columns. Each leg adds ``<leg>_price_time``
    and ``<value>_usd``.
    """
    result = df
    for leg, (asset_col, value_col) in legs.items():
        calendar = build_price_calendar(df, metrics, time_col, asset_col)
        result = convert_value_usd(
            result,
            metrics,
            time_col,
            asset_col,
            value_col,
            calendar,
            price_time=f"{leg}_price_time",
        )
    return result


def usable_prices(metrics: DataFrame) -> DataFrame:
    """Return ``asset``, ``price_time`` and ``price_usd`` for all positive, finite prices."""
    valid_prices = metrics.filter(is_valid_price("price_usd"))
    return valid_prices.selectExpr("asset", "time AS price_time", "price_usd")


def get_midnight_prices(metrics: DataFrame) -> DataFrame:
    """Return ``asset``, ``day`` and ``price_usd`` for valid prices timestamped at midnight UTC."""
    prices = usable_prices(metrics).withColumn("day", utc_day("price_time"))
    return prices.filter(col("price_time") == utc_midnight("day")).drop("price_time")


def with_last_known_price(
    df: DataFrame,
    metrics: DataFrame,
    time_col: str,
    asset_col: str,
    max_age: timedelta | None = None,
) -> DataFrame:
    """Add ``price_time`` and ``price_usd`` by as-of joining each asset's latest valid price."""
    prices = usable_prices(metrics).withColumnRenamed("asset", "_root")
    keyed_df = df.withColumn("_root", root_symbol(asset_col))
    return asof_join(keyed_df, prices, ["_root"], time_col, "price_time", max_age).drop(
        "_root"
    )


def _to_timestamp(df: DataFrame, time_col: str) -> Column:
    ((_, dtype),) = df.select(time_col).dtypes
    return to_timestamp_utc(time_col, dtype)

"""Daily vendor metrics in long and wide format."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, raise_error, when

from tidemark.functions.amounts import nan_to_null
from tidemark.functions.times import DAY
from tidemark.schemas import ASSET_METRICS, Table
from tidemark.sources.store import Store

# Long format (one value per row), so adding a metric needs no schema change.
METRIC_SERIES = Table(
    "metric_series",
    {
        "metric": "string",
        "asset": "string",
        "time": "timestamp",
        "value": "double",
        "source": "string",
    },
    key=("metric", "asset", "time"),
    lineage={"fed": "boolean", "received_at": "timestamp", "feed_id": "bigint"},
)


def read_metric(store: Store, metric: str, from_series: bool = False) -> DataFrame:
    """Read a metric by name as rows of ``asset``, ``date`` and ``value``.

    Uses the matching column of the daily metrics table. If there is none, or ``from_series`` is
    set, reads from ``METRIC_SERIES``, which also contains values ingested from the feed.
    """
    table = (
        ASSET_METRICS
        if metric in ASSET_METRICS.columns
        else store.widened(ASSET_METRICS)
    )
    if metric in table.columns and not from_series:
        df = store.read(table)
        value = nan_to_null(col(f"`{metric}`").try_cast("double"))
    elif store.has(METRIC_SERIES):
        df = store.read(METRIC_SERIES).filter(col("metric") == metric)
        value = col("value")
    else:
        raise ValueError(
            f"unknown metric {metric!r}: no series has been loaded from the feed"
        )
    return df.select("asset", col("time").alias("date"), value.alias("value"))


def filter_metric(
    long_df: DataFrame, assets: Iterable[str], start: date | str, end: date | str
) -> DataFrame:
    """Filter the output of :func:`read_metric` by asset and date range.

    ``start`` and ``end`` are dates, datetimes or ISO strings; both UTC days are included in full.
    """
    return long_df.filter(
        col("asset").isin(*assets)
        & (col("date") >= _day_start(start))
        & (col("date") < _day_start(end) + DAY)
    )


def pivot_metric(long_df: DataFrame, assets: Iterable[str]) -> DataFrame:
    """Pivot to one row per ``date``, sorted, with one column per asset in alphabetical order.

    Dates with no rows for the requested assets are omitted. The query fails if an asset has
    duplicate rows for a date.
    """
    assets = sorted(set(assets))

    def pivot_column(asset: str) -> Column:
        is_asset = col("asset") == asset
        duplicate_error = raise_error(f"{asset} has several rows for one date")
        value = F.max(when(is_asset, col("value")))
        return (
            when(count_if(is_asset) > 1, duplicate_error).otherwise(value).alias(asset)
        )

    filtered_df = long_df.filter(col("asset").isin(assets))
    return filtered_df.groupBy("date").agg(*map(pivot_column, assets)).orderBy("date")


def _day_start(value: date | str) -> datetime:
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if isinstance(value, datetime) and value.tzinfo is not None:
        value = value.astimezone(UTC)
    return datetime.combine(value, time(), UTC)

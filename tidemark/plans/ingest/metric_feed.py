"""Merge the price vendor's feed, which has one string value per row, into the daily metrics."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, max_by, struct, when

from tidemark.functions.amounts import nan_to_null, parse_finite_number
from tidemark.functions.labels import first_matching_label
from tidemark.functions.times import parse_zoned_timestamp
from tidemark.operators.columns import with_column_once
from tidemark.operators.merge import insert_if_absent, upsert
from tidemark.plans.access.metrics import METRIC_SERIES
from tidemark.schemas import ASSET_METRICS, METRIC_FEED, METRICS, Table
from tidemark.session import run_concurrently
from tidemark.sources.store import Store

UNUSABLE_FEED_ROWS = Table(
    "unusable_feed_rows", {**METRIC_FEED.columns, "reason": "string"}, key=("feed_id",)
)
UNUSABLE_SERIES_ROWS = replace(UNUSABLE_FEED_ROWS, name="unusable_series_rows")


def parse_feed(feed: DataFrame, metrics: Sequence[str] | None = None) -> DataFrame:
    """Parse each row's UTC ``time`` and ``value``, and add a rejection ``reason`` if it is invalid.

    Any metric name is accepted, unless ``metrics`` provides an allowlist.
    """
    is_known = isnotnull("metric") if metrics is None else col("metric").isin(*metrics)
    parsed = with_column_once(feed, "time", parse_zoned_timestamp("time_text"))
    parsed = with_column_once(parsed, "value", parse_finite_number("value_text"))
    rejection_rules = {
        "no asset": isnull("asset"),
        "unknown metric": ~is_known.eqNullSafe(True),
        "invalid time": isnull("time"),
        "invalid value": isnull("value"),
    }
    return parsed.withColumn("reason", first_matching_label(rejection_rules))


def load_feed(store: Store, feed: DataFrame) -> None:
    """Update the metrics with the latest valid feed values, and quarantine invalid rows."""
    parsed = parse_feed(feed, METRICS)
    target = store[store.widened(ASSET_METRICS)]
    run_concurrently(
        store.spark,
        lambda: target.replace(
            _merge_latest_values(target.read(), parsed.filter("reason IS NULL"))
        ),
        lambda: insert_if_absent(
            store[UNUSABLE_FEED_ROWS], parsed.filter("reason IS NOT NULL")
        ),
    )


def load_series(store: Store, feed: DataFrame) -> None:
    """Upsert every stored metric column and every feed metric into ``METRIC_SERIES``.

    Feed values take precedence over stored ones, and the most recently received one is kept.
    """
    parsed = parse_feed(feed)
    feed_values = parsed.filter("reason IS NULL").selectExpr(
        "*", "'feed' AS source", "true AS fed"
    )
    wide_metrics = store.read(store.widened(ASSET_METRICS))
    metric_names = wide_metrics.drop(*ASSET_METRICS.key).columns
    value_columns = [
        nan_to_null(col(f"`{name}`").try_cast("double")).alias(name)
        for name in metric_names
    ]
    stored_values = wide_metrics.unpivot(
        list(ASSET_METRICS.key), value_columns, "metric", "value"
    ).dropna()
    stored_values = stored_values.selectExpr("*", "'stored' AS source", "false AS fed")
    values = feed_values.unionByName(stored_values, allowMissingColumns=True)
    run_concurrently(
        store.spark,
        lambda: upsert(
            store[METRIC_SERIES], values, version=list(METRIC_SERIES.lineage)
        ),
        lambda: insert_if_absent(
            store[UNUSABLE_SERIES_ROWS], parsed.filter("reason IS NOT NULL")
        ),
    )


def _merge_latest_values(existing: DataFrame, valid_rows: DataFrame) -> DataFrame:
    key = list(ASSET_METRICS.key)
    arrival_order = struct("received_at", "feed_id")
    latest_values = [
        max_by("value", when(col("metric") == metric, arrival_order)).alias(
            f"new_{metric}"
        )
        for metric in METRICS
    ]
    merged_columns = {
        metric: coalesce(f"new_{metric}", nan_to_null(metric)) for metric in METRICS
    }
    return existing.join(
        valid_rows.groupBy(*key).agg(*latest_values), key, "full"
    ).withColumns(merged_columns)

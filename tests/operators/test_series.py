"""Compare the chunked series operators with pure Python results across different chunk sizes."""

from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, spark_partition_id

from tests.support import assert_same_rows, make_df, group_by_key, collect_rows
from tidemark.operators.hot_keys import dispatch_by_group_size, join_aggregate
from tidemark.operators.medians import lower_median
from tidemark.operators.series import (
    SeriesSpec,
    collapse_runs,
    split_into_even_chunks,
    with_lag_lead,
    with_running_aggregates,
)
from tidemark.operators.smoothing import with_ema

SERIES_SCHEMA = "key string, step bigint, value bigint"
RNG = Random(3)
ROWS = [
    (key, step, RNG.choice((1, 1, 1, 5)))
    for key, count in (("hot", 300), ("pair", 2), ("lone", 1), (None, 20))
    for step in sorted(RNG.sample(range(-200, 400), count))
]
SEQUENCES = list(group_by_key(ROWS, lambda row: row[0]).values())


@pytest.fixture(params=[1, 17, 10_000])
def series(spark, request):
    return SeriesSpec(["key"], ["step"], floor(col("step") / request.param))


def test_lag_and_lead(spark, series):
    actual = with_lag_lead(
        make_df(spark, SERIES_SCHEMA, ROWS), series, {"a": "step"}, {"b": "step"}
    )
    expected = []
    for rows in SEQUENCES:
        steps = [None, *(step for _, step, _ in rows), None]
        expected += [(*row, steps[i], steps[i + 2]) for i, row in enumerate(rows)]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_sums_and_maxima(spark, series, inclusive):
    df = make_df(spark, SERIES_SCHEMA, ROWS)
    actual = with_running_aggregates(
        df, series, {"total": "value"}, {"top": "value"}, inclusive
    )
    expected = []
    for rows in SEQUENCES:
        values = [value for *_, value in rows]
        running = list(zip(accumulate(values), accumulate(values, max)))
        running = running if inclusive else [(None, None), *running]
        expected += [(*row, *aggregates) for row, aggregates in zip(rows, running)]
    assert_same_rows(actual, expected)


def test_collapses_runs_of_equal_values(spark, series):
    actual = collapse_runs(
        make_df(spark, SERIES_SCHEMA, ROWS).withColumn("length", lit(1)),
        series,
        continues=lambda previous: previous("value") == col("value"),
        merges={"value": F.max, "length": F.sum},
    )
    runs = [list(run) for _, run in groupby(ROWS, lambda row: (row[0], row[2]))]
    assert_same_rows(actual, [(*run[0], len(run)) for run in runs])


def test_single_key_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(40_000).selectExpr(
        "id < 0 AS key", "timestamp_seconds(id * 20) AS at"
    )
    series = SeriesSpec.by_time(["key"], "at")
    for result in (
        with_lag_lead(df, series, previous={"seen": "at"}),
        with_running_aggregates(df, series, maxima={"seen": "at"}),
    ):
        partition_counts = collect_rows(
            result.groupBy(spark_partition_id()).agg(F.count("seen"))
        )
        assert max(count for _, count in partition_counts) < 40_000 / 4


def test_even_chunks_split_subsecond_burst(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    key_expr = (
        "CASE WHEN id < 100 THEN NULL WHEN id < 39900 THEN 'hot' ELSE 'late' END AS key"
    )
    df = session.range(40_000).selectExpr("id", key_expr, "timestamp_micros(id) AS at")
    df, series = split_into_even_chunks(df, ["key"], ["at"])
    assert (
        max(count for _, count in collect_rows(df.groupBy(series.piece).count()))
        < 40_000 / 4
    )

    id_ranges = [range(100), range(100, 39_900), range(39_900, 40_000)]
    lagged_df = with_lag_lead(df, series, previous={"before": "id"})
    expected = [
        (row_id, row_id - 1 if row_id > ids[0] else None)
        for ids in id_ranges
        for row_id in ids
    ]
    assert_same_rows(lagged_df.drop("key", "at"), expected)
    numbered_df = with_running_aggregates(df, series, sums={"place": lit(1)})
    expected = [
        (row_id, row_number)
        for ids in id_ranges
        for row_number, row_id in enumerate(ids, 1)
    ]
    assert_same_rows(numbered_df.drop("key", "at"), expected)


def test_ema_across_multiple_blocks(spark):
    values = [1e18] * 3 + [0.0] * 2500 + [RNG.random() for _ in range(1500)]
    ema_specs = {"slow": (col("value"), 0.01), "fast": (col("value"), 0.6)}
    df = make_df(spark, "position bigint, value double", list(enumerate(values)))
    actual = with_ema(df, [], "position", ema_specs, starts={"fast": 1})

    slow_ema = accumulate(values, lambda ema, value: 0.01 * value + 0.99 * ema)
    fast_ema = [
        None,
        *accumulate(values[1:], lambda ema, value: 0.6 * value + 0.4 * ema),
    ]
    assert_same_rows(actual, list(zip(range(len(values)), values, slow_ema, fast_ema)))


@pytest.mark.parametrize("task_rows", [0, 4, 100])
def test_weighted_medians_are_exact(spark, task_rows):
    choices = [-4, 0, 3, 1000, 1001, 2**62, 2**62 + 1, 2**62 + 2]
    rows = [
        (str(i % 40), RNG.choice((1, 2, 3)), RNG.choice(choices)) for i in range(170)
    ]
    expected = []
    for key, group in group_by_key(rows, lambda row: row[0]).items():
        values = sorted(value for _, weight, value in group for _ in range(weight))
        expected.append((key, values[(len(values) - 1) // 2]))
    df = make_df(spark, "key string, times bigint, value bigint", rows)
    actual = lower_median(df, ["key"], "value", "median", col("times"), task_rows)
    assert_same_rows(actual, expected)


def test_dispatch_routes_each_group_to_exactly_one_handler(spark):
    rows = [row for row in ROWS if row[0]]
    actual = dispatch_by_group_size(
        make_df(spark, SERIES_SCHEMA, rows),
        ["key"],
        2,
        ordinary=lambda small_df: small_df.withColumn("split", lit(False)),
        oversized=lambda large_df: large_df.withColumn("split", lit(True)),
    )
    assert_same_rows(actual, [(*row, row[0] == "hot") for row in rows])


def test_join_aggregate_splits_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = session.range(40_000, numPartitions=8).selectExpr(
        "if(id % 50 = 0, id, 1) AS key", "id"
    )
    joined_df = join_aggregate(df, df.groupBy("key").count(), ["key"])
    partition_ids = (
        joined_df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    assert max(map(partition_ids.count, set(partition_ids))) < 40_000 / 4

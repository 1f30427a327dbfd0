import statistics
from random import Random

import pytest

from tests.support import assert_same_rows, at, make_df
from tidemark.functions.times import DAY, HOUR, MICROSECOND
from tidemark.operators.temporal import asof_join, interval_join
from tidemark.operators.trailing import trailing_lower_median, with_trailing_moments

RNG = Random(5)
TIMESTAMPS = [
    at("1969-12-20") + 6 * i * HOUR + micros * MICROSECOND
    for i in range(80)
    for micros in (0, 1)
]
POINTS = [
    (key, time) for key in ("a", "b", "unknown", None) for time in (*TIMESTAMPS, None)
]

SPAN = 3 * DAY
READING_SCHEMA = "key string, time timestamp, value bigint"
READINGS = [
    (key, time, RNG.choice(values))
    for key, count, values in (
        ("busy", 140, range(-3, 50)),
        ("huge", 30, range(2**62, 2**62 + 5)),
        ("lone", 1, [4]),
    )
    for time in RNG.sample(TIMESTAMPS, count)
]


@pytest.mark.parametrize("tolerance", [None, 0 * DAY, 2 * DAY])
def test_asof_join_matches_latest_row_at_or_before_time(spark, tolerance):
    quotes = [
        (key, time) for key in "ab" for time in RNG.sample(TIMESTAMPS[10:120], 12)
    ]

    def get_latest_quote_time(key, time):
        candidates = [
            ts for quote_key, ts in quotes if quote_key == key and time and ts <= time
        ]
        within_tolerance = [
            ts for ts in candidates if tolerance is None or time - ts <= tolerance
        ]
        return max(within_tolerance, default=None)

    left_df = make_df(spark, "key string, time timestamp", POINTS * 2)
    right_df = make_df(spark, "key string, quoted timestamp", quotes)
    actual = asof_join(left_df, right_df, ["key"], "time", "quoted", tolerance)
    assert_same_rows(
        actual, [(*point, get_latest_quote_time(*point)) for point in POINTS * 2]
    )


def test_interval_join_includes_start_and_excludes_end(spark):
    intervals = [("a", number, *RNG.choices(TIMESTAMPS, k=2)) for number in range(20)]
    intervals += [
        ("b", 20, at("0001-01-01"), at("9999-01-01")),
        ("b", 21, *[TIMESTAMPS[4]] * 2),
    ]
    points_df = make_df(spark, "key string, time timestamp", POINTS)
    intervals_df = make_df(
        spark, "key string, number int, start timestamp, end timestamp", intervals
    )
    actual = interval_join(points_df, intervals_df, ["key"], "time", "start", "end")
    expected = [
        (key, time, number)
        for key, time in POINTS
        for interval_key, number, start, end in intervals
        if key == interval_key and time and start <= time < end
    ]
    assert_same_rows(actual.select("key", "time", "number"), expected)


def test_interval_join_is_not_quadratic_within_a_dense_day(spark):
    # A nested-loop join on this input would need 90 billion comparisons.
    base_df = spark.range(300_000).selectExpr(
        "'a' AS key", "id", "id * 250000 AS micros"
    )
    points_df = base_df.selectExpr(
        "key", "id AS point", "timestamp_micros(micros + 7) AS time"
    )
    intervals_df = base_df.selectExpr(
        "key",
        "id",
        "timestamp_micros(micros) AS start",
        "timestamp_micros(micros + 250000) AS end",
    )
    actual = interval_join(points_df, intervals_df, ["key"], "time", "start", "end")
    assert (
        tuple(actual.selectExpr("count(*)", "count_if(id = point)").first())
        == (300_000,) * 2
    )


@pytest.mark.parametrize("task_rows", [6, 1000])
def test_trailing_moments(spark, task_rows):
    readings = [row for row in READINGS if row[0] != "huge"]
    expected = []
    for key, time, value in readings:
        window = [v for k, ts, v in readings if k == key and time - SPAN < ts <= time]
        stddev = statistics.stdev(window) if len(window) > 1 else None
        expected.append(
            (key, time, value, len(window), statistics.fmean(window), stddev)
        )
    df = make_df(spark, READING_SCHEMA, readings)
    actual = with_trailing_moments(df, ["key"], "time", SPAN, ["value"], task_rows)
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    ("task_rows", "batch_rows"), [(999, 3), (999, 20), (999, 500), (5, 9)]
)
def test_trailing_median_is_independent_of_task_and_batch_size(
    spark, task_rows, batch_rows
):
    spark = spark.newSession()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    expected = []
    for key, time, value in READINGS:
        window = [v for k, ts, v in READINGS if k == key and time - SPAN <= ts < time]
        if window:
            expected.append(
                (key, time, value, len(window), statistics.median_low(window))
            )
    df = make_df(spark, READING_SCHEMA, READINGS)
    actual = trailing_lower_median(df, ["key"], "time", SPAN, "value", task_rows)
    assert_same_rows(actual, expected)

"""Change tracking and compaction across consecutive order book snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    expr,
    max_by,
    pmod,
    xxhash64,
)

from tidemark.functions.amounts import exact_sum
from tidemark.operators.hot_keys import deduplicate_rows, estimate_task_count
from tidemark.operators.series import (
    SeriesSpec,
    collapse_runs,
    with_lag_lead,
    with_running_aggregates,
)
from tidemark.plans.books.levels import (
    LEVEL_KEY,
    join_snapshots,
    get_valid_rows,
    snapshot_series,
    build_snapshot_timeline,
)
from tidemark.schemas import BOOKS, SNAPSHOT_KEY, Table
from tidemark.scratch import materialize
from tidemark.session import run_concurrently
from tidemark.sources.store import Store

_RUN_COLUMNS = {"market_id": "bigint", "first_ts": "timestamp"}

# Run-length encoded books: the levels of each run of identical snapshots, and its timestamps.
RUN_LEVELS = Table(
    "book_run_levels",
    {**_RUN_COLUMNS, "side": "string", "rate": "bigint", "qty": "bigint"},
    sort=(*_RUN_COLUMNS, "rate"),
)
RUN_TIMES = Table(
    "book_run_times",
    {**_RUN_COLUMNS, "snapshot_ts": "timestamp"},
    key=tuple(SNAPSHOT_KEY),
)


def level_changes(books: DataFrame) -> DataFrame:
    """Return the levels each snapshot adds, resizes or removes; a market's first adds them all."""
    return (
        _carry_to_next_snapshot(_valid_rows_with_next_ts(books))
        .repartition(estimate_task_count(books), *LEVEL_KEY)
        .groupBy(*LEVEL_KEY)
        .agg(
            exact_sum(expr("if(carried, qty, 0)")).alias("qty_before"),
            exact_sum(expr("if(carried, 0, qty)")).alias("qty_after"),
        )
        .filter("qty_before != qty_after")
        .selectExpr(
            "*",
            """CASE WHEN qty_before = 0 THEN 'added' WHEN qty_after = 0 THEN 'removed'
                    ELSE 'resized' END AS change""",
        )
    )


def level_lifetimes(books: DataFrame) -> DataFrame:
    """Return one row per run of consecutive snapshots in which a price level is present."""
    level_key = ["market_id", "side", "rate"]
    segment_cols = ["stretch", "lane", "at_border"]
    # Observations are wider than stored rows and are assigned in whole hash buckets (lanes), so
    # use more partitions with fewer rows each.
    num_partitions = estimate_task_count(books) * 3 // 2
    observations = (
        _valid_rows_with_next_ts(books, in_stretches=True)
        .withColumn("lane", pmod(xxhash64("side", "rate"), "lanes"))
        # One shuffle serves both the level aggregation and run detection within a time segment.
        # A snapshot's rows stay contiguous in each bucket, so repeated timestamps compress well.
        .repartition(num_partitions, "market_id", "stretch", "lane")
        .groupBy(*level_key, *segment_cols, "snapshot_ts", "next_ts")
        .agg(exact_sum("qty").alias("max_qty"))
        .selectExpr(
            *level_key,
            *segment_cols,
            "max_qty",
            "snapshot_ts AS first_seen",
            "snapshot_ts AS last_seen",
            "next_ts AS gone_at",
            "1L AS snapshots",
        )
    )
    return collapse_runs(
        observations,
        SeriesSpec(level_key, ["first_seen"], col("stretch"), num_partitions),
        continues=lambda previous: previous("gone_at") == col("first_seen"),
        merges={
            "last_seen": F.max,
            "gone_at": lambda name: max_by(name, "last_seen"),
            "snapshots": F.sum,
            "max_qty": F.max,
        },
        dealt_by=["lane"],
        at_border="at_border",
    )


def compact_books(books: DataFrame, store: Store) -> None:
    """Write the levels of each run of identical snapshots once, plus every snapshot's timestamp."""
    flagged = materialize(_flag_run_starts(books))
    run_times = with_running_aggregates(
        *snapshot_series(flagged),
        maxima={"first_ts": expr("if(starts_run, snapshot_ts, NULL)")},
    )
    run_levels = join_snapshots(
        deduplicate_rows(books, SNAPSHOT_KEY), flagged.filter("starts_run")
    )
    run_concurrently(
        store.spark,
        lambda: store[RUN_TIMES].replace(run_times),
        lambda: store[RUN_LEVELS].replace(
            run_levels.withColumnRenamed("snapshot_ts", "first_ts")
        ),
    )


def restore_books(store: Store) -> DataFrame:
    """Reconstruct every snapshot from the compacted books, without duplicate rows."""
    return (
        store.read(RUN_TIMES)
        .join(store.read(RUN_LEVELS), list(_RUN_COLUMNS))
        .select(*BOOKS.columns)
    )


def summarise_compacted_runs(store: Store) -> DataFrame:
    """Return the time range, snapshot count and level count of each compacted run."""
    run_ranges = store.read(RUN_TIMES).groupBy(*_RUN_COLUMNS)
    run_ranges = run_ranges.agg(
        F.max("snapshot_ts").alias("last_ts"), count("*").alias("snapshots")
    )
    level_counts = (
        store.read(RUN_LEVELS).groupBy(*_RUN_COLUMNS).agg(count("*").alias("levels"))
    )
    return run_ranges.join(level_counts, list(_RUN_COLUMNS))


def _flag_run_starts(books: DataFrame) -> DataFrame:
    """Return every snapshot with ``starts_run`` set if its rows differ from the previous one's.

    A fingerprint that is unaffected by duplicate rows detects most changes. Adjacent snapshots with
    the same fingerprint are compared row by row, so a hash collision cannot hide a change.
    """
    row_hash = xxhash64("side", "rate", "qty")
    fingerprints = books.groupBy(*SNAPSHOT_KEY).agg(
        array(F.min(row_hash), F.max(row_hash)).alias("print")
    )
    lag_lead_cols = {"earlier": "print"}, {"later": "print", "next_ts": "snapshot_ts"}
    snapshots = materialize(
        with_lag_lead(*snapshot_series(fingerprints), *lag_lead_cols).selectExpr(
            *SNAPSHOT_KEY,
            "if(print = earlier, snapshot_ts, NULL) AS own_ts",
            "if(print = later, next_ts, NULL) AS next_ts",
        )
    )
    candidate_rows = join_snapshots(
        books, snapshots.filter("coalesce(own_ts, next_ts) IS NOT NULL")
    )
    comparisons = (
        _carry_to_next_snapshot(candidate_rows.withColumn("snapshot_ts", col("own_ts")))
        .repartition(estimate_task_count(books), *BOOKS.columns)
        .groupBy(*BOOKS.columns)
        .agg(expr("min(carried) = max(carried) AS on_one_side"))
        .groupBy(*SNAPSHOT_KEY)
        .agg(bool_or("on_one_side").alias("differs"))
    )
    return snapshots.join(comparisons, SNAPSHOT_KEY, "left").selectExpr(
        *SNAPSHOT_KEY, "coalesce(differs, true) AS starts_run"
    )


def _valid_rows_with_next_ts(books: DataFrame, in_stretches: bool = False) -> DataFrame:
    return join_snapshots(
        get_valid_rows(books), build_snapshot_timeline(books, in_stretches)
    )


def _carry_to_next_snapshot(df: DataFrame) -> DataFrame:
    """Emit each row at its own snapshot and again, flagged as ``carried``, at the next one.

    Consecutive snapshots can then be compared with a group-by, without sorting a market's rows.
    """
    return df.selectExpr(
        "market_id",
        "side",
        "rate",
        "qty",
        "stack(2, snapshot_ts, false, next_ts, true) AS (snapshot_ts, carried)",
    ).filter("snapshot_ts IS NOT NULL")

"""Helpers for starting streaming queries and replaying tables through them."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx
from pyspark.sql.streaming import StreamingQuery

from tidemark.schemas import Table, to_ddl
from tidemark.scratch import materialize, scratch_scope
from tidemark.session import STATE_STORE_DEFAULTS, apply_defaults
from tidemark.sources.store import Store

REPLAY_BATCHES = 3


def stream_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream with the schema of ``table``."""
    return spark.readStream.schema(to_ddl(table.columns)).parquet(folder)


def start_append_query(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch of new rows, resuming from checkpoint ``name``.

    The query triggers every ``interval``, such as ``"1 minute"``. Without an interval, it
    processes all available data and stops.
    """
    return _start_query(stream, "append", store, name, process_batch, interval)


def start_update_query(
    aggregation: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Like :func:`start_append_query`, but process the aggregate rows updated by each batch."""

    def materialize_and_process(batch_df: DataFrame) -> None:
        # Without materializing, every action on the batch would reload and recommit the state store.
        process_batch(materialize(batch_df, store.spark))

    apply_defaults(aggregation.sparkSession, STATE_STORE_DEFAULTS)
    return _start_query(
        aggregation, "update", store, name, materialize_and_process, interval
    )


def land_parquet(rows: DataFrame, folder: str) -> None:
    """Append ``rows`` as Parquet to a directory that :func:`stream_table` reads."""
    rows.write.mode("append").parquet(folder)


def replay(
    rows: DataFrame,
    order_column: Column,
    folder: str,
    start_query: Callable[[str], StreamingQuery],
    num_batches: int = REPLAY_BATCHES,
    land: Callable[[DataFrame, str], object] = land_parquet,
) -> None:
    """Replay a table through a streaming query as scheduled runs would, for backfills or testing.

    ``rows`` is split on the numeric ``order_column`` into ``num_batches`` roughly equal batches.
    After each batch is written to ``folder``, ``start_query`` is called with that folder, and its
    query resumes from the checkpoint, catches up and stops.
    """
    quantiles = [(i + 1) / num_batches for i in range(num_batches)]
    boundaries = (
        rows.agg(percentile_approx(order_column, quantiles)).first()[0] or []
    )[:-1]
    for low, high in pairwise([None, *boundaries, None]):
        batch_df = rows if low is None else rows.filter(order_column > low)
        land(
            batch_df if high is None else batch_df.filter(order_column <= high), folder
        )
        start_query(folder).awaitTermination()


def _start_query(
    stream: DataFrame,
    output_mode: str,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame], None],
    interval: str | None,
) -> StreamingQuery:
    def run_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope():
            process_batch(batch_df)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(run_batch)
        .option("checkpointLocation", f"{store.folder.path}/_progress/{name}")
        .trigger(**trigger)
        .start()
    )

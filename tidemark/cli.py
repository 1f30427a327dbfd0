"""Collect exchange market data into a store, and run reports on it."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, lit

from tidemark import catalog
from tidemark.plans.access.adhoc import run_sql
from tidemark.plans.ingest.collector import collect
from tidemark.session import build_session
from tidemark.sources.landing import stream_lines
from tidemark.sources.store import Store
from tidemark.streaming.ingest import start_ingest


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv``, or the command line by default, and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tidemark").setLevel(logging.INFO)
    options.command(options)


def _list_jobs(_: argparse.Namespace) -> None:
    """List the available jobs."""
    for name, job in catalog.discover_jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    """Run a job on the tables in a directory."""
    job = catalog.discover_jobs()[options.job]
    _write_or_show(job(build_session(), options.store, **dict(options.set)), options)


def _run_sql(options: argparse.Namespace) -> None:
    """Run Spark SQL over the five stored tables."""
    store = Store(build_session(), options.store)
    _write_or_show(run_sql(store, options.statement, dict(options.set)), options)


def _ingest_batch(options: argparse.Namespace) -> None:
    """Ingest the responses in a landing directory into a store."""
    spark = build_session()
    settings_df = None
    if options.exchanges is not None:
        run_columns = {
            "started_at": current_timestamp(),
            "exchange_list": lit(options.exchanges),
        }
        settings_df = spark.range(1).toDF("run_id").withColumns(run_columns)
    collect(settings_df, options.landing, Store(spark, options.store))


def _ingest_incremental(options: argparse.Namespace) -> None:
    """Incrementally ingest the responses that have landed since the last run."""
    spark = build_session()
    lines_df = stream_lines(spark, options.landing, options.bytes_per_batch)
    start_ingest(
        lines_df, Store(spark, options.store), options.every
    ).awaitTermination()


def _compact_store(options: argparse.Namespace) -> None:
    """Compact every table's small files and updates, and list the superseded directories."""
    store = Store(build_session(), options.store)
    for table in store.written_tables():
        store[table].compact()
        for path in store[table].superseded_paths():
            print(path)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.save(options.output, options.format, header=True)
    else:
        df.show(options.show, truncate=False)


def _parse_parameter(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tidemark", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(command=handler)
        return command_parser

    add_command("list", _list_jobs)
    run_parser = add_command("run", _run_job)
    sql_parser = add_command("sql", _run_sql)
    batch_parser = add_command("collect", _ingest_batch)
    stream_parser = add_command("follow", _ingest_incremental)
    for subparser in (
        run_parser,
        sql_parser,
        batch_parser,
        stream_parser,
        add_command("compact", _compact_store),
    ):
        subparser.add_argument(
            "--store", required=True, help="the folder that holds the tables"
        )

    run_parser.add_argument(
        "job",
        choices=catalog.discover_jobs(),
        metavar="job",
        help="a name from the list",
    )
    sql_parser.add_argument("statement")
    for subparser in (run_parser, sql_parser):
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            type=_parse_parameter,
            metavar="NAME=VALUE",
            help="a parameter, as JSON or plain text",
        )
        subparser.add_argument("--output", help="write the result to this new folder")
        subparser.add_argument(
            "--format", default="parquet", help="the format of the output"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )

    for subparser in (batch_parser, stream_parser):
        subparser.add_argument(
            "--landing", required=True, help="the folder of JSON-lines files"
        )
    batch_parser.add_argument(
        "--exchanges", help="comma-separated names; by default all that answered"
    )
    stream_parser.add_argument(
        "--every", help='keep running and look this often, such as "1 minute"'
    )
    stream_parser.add_argument(
        "--bytes-per-batch", type=int, help="take a backlog in parts of this size"
    )
    return parser

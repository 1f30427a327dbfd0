"""Parquet tables with atomic writes.

Parquet has no transactions, so overwriting a directory loses data if the job fails partway. This
store never overwrites. Each write is an ordinary Spark write to a new numbered directory, which
readers ignore until it has a commit marker::

    candles.parquet                                          an existing export, if there is one
    candles/00000001-append/_period=2024-02-01/part-...      appends rows to February
    candles/00000002-update/_period=2024-02-01/part-...      upserts rows by key
    candles/00000003-replace/_period=2024-02-01/part-...     replaces the February partition

Each write also saves a manifest of the table's active directories, so a read needs only the latest
manifest. A table supports a single writer and any number of concurrent readers. A DataFrame is a
snapshot of the table at the time it was read.
"""

from __future__ import annotations

import json
import logging
import re
from collections import Counter
from collections.abc import Collection, Iterable
from dataclasses import asdict, replace
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, expr, lit, trunc

from tidemark.functions.times import DAY, utc_day
from tidemark.operators.picking import last_per_key
from tidemark.schemas import Table, to_ddl
from tidemark.scratch import new_scratch_path
from tidemark.session import apply_defaults
from tidemark.sources.files import Folder

logger = logging.getLogger(__name__)

_PERIOD_COLUMN = "_period"
_UNPARTITIONED_PERIOD = "all"
_COMPLETE = "_COMPLETE"
_MANIFEST_FILE = "_CONTENTS"
_ORIGIN_FILE = "_ORIGIN"
_WRITE_NAME_PATTERN = re.compile(r"\d{8}-(append|update|replace)")

# Each task writes one file per period. Above this many periods, rebalance before writing.
_FILES_PER_TASK = 8

# An update compacts any period that spans more writes than this, to keep reads fast.
_WRITES_PER_PERIOD = 100


class Store:
    """A collection of tables under one root directory."""

    def __init__(self, spark: SparkSession, location: str):
        apply_defaults(spark)
        self.spark = spark
        self.folder = Folder(spark, location)
        origin = self.folder.read_note(_ORIGIN_FILE)
        self.origin = Store(spark, origin) if origin else None

    @classmethod
    def at(cls, spark: SparkSession, location: str | None) -> Store:
        """Open the store at ``location``, or a new one in scratch space if it is None."""
        if location is None:
            location = new_scratch_path(spark, "store")
            logger.info("writing tables to %s", location)
        return cls(spark, location)

    def branch(self, location: str | None = None) -> Store:
        """Return a zero-copy branch of this store that writes to ``location``.

        The branch reads any data it hasn't replaced from this store, so this store should not be
        modified while the branch is in use. Returns this store if ``location`` is its own.
        """
        branch = Store.at(self.spark, location)
        origin_uri = self.folder.address()
        if branch.folder.address() == origin_uri:
            return self
        if branch.origin is None and not branch.folder.names():
            branch.folder.write_note(_ORIGIN_FILE, origin_uri)
            branch.origin = self
        if branch.origin is None or branch.origin.folder.address() != origin_uri:
            raise ValueError(
                f"{location} is neither empty nor a branch of {origin_uri}"
            )
        return branch

    def has(self, table: Table) -> bool:
        """Return whether ``table`` or an export of it exists in this store or its origin."""
        exists_locally = self.folder.has(f"{table.name}.parquet") or self.folder.has(
            table.name
        )
        return exists_locally or (self.origin is not None and self.origin.has(table))

    def create(self, *tables: Table) -> None:
        """Create any missing ``tables``, leaving existing ones unchanged."""
        for table in tables:
            self.folder.make(table.name)

    def read(self, table: Table) -> DataFrame:
        """Read all rows of ``table``, which must exist."""
        if not self.has(table):
            raise FileNotFoundError(f"no table {table.name} in {self.folder.path}")
        return self[table].read()

    def widened(self, table: Table) -> Table:
        """Return ``table`` with its schema extended by any extra columns in its files."""
        files = self[table].read().inputFiles()
        file_dtypes = (
            self.spark.read.parquet(*files, mergeSchema=True).dtypes if files else []
        )
        extra_columns = {
            name: dtype
            for name, dtype in file_dtypes
            if name not in table.stored_columns
        }
        return replace(table, columns={**table.columns, **extra_columns})

    def written_tables(self) -> list[Table]:
        """Return the definition of each table written to this store, from its latest manifest."""
        folder = self.folder
        manifests = (
            _read_latest_metadata(folder, name, folder.names(name))
            for name in folder.names()
        )
        return [Table(**manifest["table"]) for manifest in manifests if manifest]

    def __getitem__(self, table: Table) -> StoredTable:
        return StoredTable(self, table)


def read_tables(spark: SparkSession, location: str, *tables: Table) -> list[DataFrame]:
    """Read several tables from the store at ``location``."""
    store = Store(spark, location)
    return [store.read(table) for table in tables]


class StoredTable:
    """A table in a store. A *period* is a time partition named by its start, e.g. ``2024-02-01``."""

    def __init__(self, store: Store, table: Table):
        self.store = store
        self.table = table

    def read(
        self, periods: Collection[str] | None = None, lineage: bool = False
    ) -> DataFrame:
        """Read the current rows, optionally only for ``periods``. Empty if never written."""
        if periods is None and self.table.partition is None:
            periods = [_UNPARTITIONED_PERIOD]
        segments = [
            segment
            for segment in self._parts()
            if periods is None or segment.period in periods
        ]
        update_segments = [
            segment for segment in segments if segment.write.endswith("update")
        ]
        updated_periods = {segment.period for segment in update_segments}
        df = self._before_updates(segments, periods, leaving_out=updated_periods)
        if update_segments:
            key = list(self.table.key)
            updates_df = self._scan(map(self._path, update_segments))
            unchanged_df = self._before_updates(segments, updated_periods).join(
                updates_df, key, "left_anti"
            )
            if len(update_segments) > len(updated_periods):
                updates_df = updates_df.withColumn("_file", col("_metadata.file_path"))
                updates_df = last_per_key(updates_df, key, ["_file"]).drop("_file")
            df = df.unionByName(unchanged_df).unionByName(updates_df)
        return df if lineage else df.drop(*self.table.lineage)

    def read_days(self, days: Collection[date], lineage: bool = False) -> DataFrame:
        """Read the current rows for ``days``, using predicate pushdown within longer periods."""
        df = self.read(self.periods_of_days(days), lineage)
        return df.filter(self._falls_in([str(day) for day in days], "day"))

    def days_of(self, df: DataFrame) -> list[date]:
        """Return the distinct days in ``df``, sorted. The table must be partitioned."""
        return sorted(day for (day,) in df.select(self._day).distinct().collect())

    def periods_of(self, df: DataFrame) -> list[str]:
        """Return the distinct periods in ``df``, at most one per calendar day."""
        return (
            self.periods_of_days(self.days_of(df))
            if self.table.partition
            else [_UNPARTITIONED_PERIOD]
        )

    def periods_of_days(self, days: Iterable[date]) -> list[str]:
        """Return the periods that contain ``days``."""
        _, granularity = self.table.partition
        return sorted(
            {str(day if granularity == "day" else day.replace(day=1)) for day in days}
        )

    def written_periods(self) -> list[str]:
        """Return the periods that have been written to in this store."""
        return sorted({segment.period for segment in self._parts()})

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast ``df`` to the stored schema, filling missing lineage columns with null."""
        missing_lineage = set(self.table.lineage) - set(df.columns)
        columns = [
            f"CAST({'NULL' if name in missing_lineage else f'`{name}`'} AS {dtype}) AS `{name}`"
            for name, dtype in self.table.stored_columns.items()
        ]
        return df.selectExpr(*columns)

    def append(self, df: DataFrame, periods: Collection[str] = ()) -> DataFrame:
        """Atomically append ``df`` and return the rows as written.

        Passing the ``periods`` that ``df`` covers, if known, can avoid a shuffle.
        """
        segments = self._write(df, "append", periods)
        return self._scan(map(self._path, segments)).drop(*self.table.lineage)

    def update(self, df: DataFrame, periods: Collection[str] = ()) -> None:
        """Atomically upsert ``df`` by key.

        Only the incoming rows are written (merge-on-read). Keys must be unique and non-null, and
        a key must not move between periods.
        """
        self._write(df, "update", periods)
        self.compact(_WRITES_PER_PERIOD)

    def replace(self, df: DataFrame, periods: Collection[str] = ()) -> None:
        """Atomically replace the periods present in ``df``, plus ``periods``, with ``df``.

        An unpartitioned table is replaced entirely.
        """
        self._write(
            df, "replace", periods if self.table.partition else [_UNPARTITIONED_PERIOD]
        )

    def compact(self, max_writes: int = 1) -> None:
        """Rewrite each period that spans more than ``max_writes`` writes. An export counts as one."""
        segments = self._parts()
        write_counts = Counter(segment.period for segment in segments)
        first_writes = {segment.period: segment.write for segment in reversed(segments)}
        write_counts.update(
            period for period, write in first_writes.items() if write.endswith("update")
        )
        if periods := [
            period for period, count in write_counts.items() if count > max_writes
        ]:
            self.replace(self.read(periods, lineage=True), periods)

    def superseded_paths(self) -> list[str]:
        """List directories that new reads don't use. Safe to delete once earlier reads finish."""
        active_segments = set(self._parts())
        unused_paths = []
        latest_write = max((segment.write for segment in active_segments), default="")
        for write in (write for write in self._writes() if write < latest_write):
            segments = self._parts_in(write)
            if active_segments.isdisjoint(segments):
                unused_paths.append(
                    f"{self.store.folder.path}/{self.table.name}/{write}"
                )
            else:
                unused_paths += [
                    self._path(segment)
                    for segment in segments
                    if segment not in active_segments
                ]
        return unused_paths

    def _write(
        self, df: DataFrame, mode: str, periods: Collection[str]
    ) -> list[_PartitionSegment]:
        folder = self.store.folder
        version = (
            max((int(name.partition("-")[0]) for name in self._writes()), default=0) + 1
        )
        write_name = f"{version:08d}-{mode}"
        write_dir = f"{self.table.name}/{write_name}"
        df = self.conform(df).withColumn(_PERIOD_COLUMN, self._period)
        if self.table.partition and not 0 < len(periods) <= _FILES_PER_TASK:
            # Unlike repartition, rebalance splits a skewed period across multiple tasks.
            df = df.hint("rebalance", _PERIOD_COLUMN)
        df = df.sortWithinPartitions(
            _PERIOD_COLUMN, *(self.table.sort or self.table.key)
        )
        df.write.partitionBy(_PERIOD_COLUMN).parquet(f"{folder.path}/{write_dir}")

        # A period that ends up empty still needs a directory to supersede its earlier segments.
        for period in periods if mode == "replace" else ():
            folder.make(f"{write_dir}/{_PERIOD_COLUMN}={period}")
        new_segments = self._parts_in(write_name)
        if not new_segments:
            return []
        replaced_periods = {
            segment.period for segment in new_segments if mode == "replace"
        }
        segments = [
            segment
            for segment in self._parts()
            if segment.period not in replaced_periods
        ] + new_segments
        manifest = {"table": asdict(self.table), "parts": segments}
        folder.write_note(f"{write_dir}/{_MANIFEST_FILE}", json.dumps(manifest))
        folder.write_note(f"{write_dir}/{_COMPLETE}")
        return new_segments

    def _writes(self) -> list[str]:
        """List the names of all writes, committed or not, oldest first."""
        names = [
            name
            for name in self.store.folder.names(self.table.name)
            if name[0] not in "_."
        ]
        if not all(map(_WRITE_NAME_PATTERN.fullmatch, names)):
            path = f"{self.store.folder.path}/{self.table.name}"
            raise ValueError(
                f"{path} holds other files; name it {path}.parquet if it is an export"
            )
        return names

    def _parts(self) -> list[_PartitionSegment]:
        """List the table's active segments in this store, oldest first."""
        manifest = _read_latest_metadata(
            self.store.folder, self.table.name, self._writes()
        )
        return (
            [_PartitionSegment(*entry) for entry in manifest["parts"]]
            if manifest
            else []
        )

    def _parts_in(self, write_name: str) -> list[_PartitionSegment]:
        names = self.store.folder.names(f"{self.table.name}/{write_name}")
        split_names = (name.partition("=") for name in names)
        return [
            _PartitionSegment(write_name, period)
            for column, _, period in split_names
            if column == _PERIOD_COLUMN
        ]

    def _path(self, segment: _PartitionSegment) -> str:
        return f"{self.store.folder.path}/{self.table.name}/{segment.write}/{_PERIOD_COLUMN}={segment.period}"

    def _before_updates(
        self,
        segments: list[_PartitionSegment],
        periods: Collection[str] | None,
        leaving_out: Collection[str] = (),
    ) -> DataFrame:
        """Read the base rows (inherited, append and replace) for ``periods``, or all if None."""
        base_segments = [
            segment
            for segment in segments
            if (periods is None or segment.period in periods)
            and segment.period not in leaving_out
            and not segment.write.endswith("update")
        ]
        excluded = {
            *leaving_out,
            *(
                segment.period
                for segment in base_segments
                if segment.write.endswith("replace")
            ),
        }
        df = self._inherited(None if periods is None else set(periods) - excluded)
        if df is None:
            return self._scan(map(self._path, base_segments))
        if periods is None and excluded:
            df = df.filter(~self._falls_in(excluded))
        return (
            df.unionByName(self._scan(map(self._path, base_segments)))
            if base_segments
            else df
        )

    def _inherited(self, periods: Collection[str] | None) -> DataFrame | None:
        """Read the rows inherited from the origin store or an export, if any."""
        if periods is not None and not periods:
            return None
        if (origin := self.store.origin) is not None:
            return (
                origin[self.table].read(periods, True)
                if origin.has(self.table)
                else None
            )
        export_name = f"{self.table.name}.parquet"
        if not self.store.folder.has(export_name):
            return None
        df = self._scan([f"{self.store.folder.path}/{export_name}"])
        is_full_scan = periods is None or self.table.partition is None
        return df if is_full_scan else df.filter(self._falls_in(periods))

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        spark = self.store.spark
        columns = self.table.stored_columns
        if paths := list(paths):
            return spark.read.schema(to_ddl(columns)).parquet(*paths)
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
        )
        return spark.sql(f"SELECT {null_columns} LIMIT 0")

    def _falls_in(
        self, start_dates: Collection[str], granularity: str | None = None
    ) -> Column:
        """Build a filter for the periods, or ``granularity`` intervals, at ``start_dates``."""
        if not start_dates:
            return lit(False)
        column = self.table.partition[0]
        granularity = granularity or self.table.partition[1]
        last_start = date.fromisoformat(max(start_dates))
        end = (
            last_start + DAY
            if granularity == "day"
            else (last_start + 31 * DAY).replace(day=1)
        )
        template = (
            "DATE '{}'"
            if self.table.columns[column] == "date"
            else "TIMESTAMP '{} 00:00:00Z'"
        )
        # The range filter is pushed down to the Parquet reader; the exact membership test can't be.
        range_filter = f"{column} >= {template.format(min(start_dates))} AND {column} < {template.format(end)}"
        interval_start = self._day if granularity == "day" else self._period
        dates_sql = "array({})".format(
            ", ".join(f"DATE '{day}'" for day in start_dates)
        )
        return expr(range_filter) & array_contains(expr(dates_sql), interval_start)

    @cached_property
    def _day(self) -> Column:
        column, _ = self.table.partition
        return col(column) if self.table.columns[column] == "date" else utc_day(column)

    @cached_property
    def _period(self) -> Column:
        if self.table.partition is None:
            return lit(_UNPARTITIONED_PERIOD)
        _, granularity = self.table.partition
        return self._day if granularity == "day" else trunc(self._day, granularity)


class _PartitionSegment(NamedTuple):
    """The data that a single write produced for a single period."""

    write: str
    period: str


def _read_latest_metadata(
    folder: Folder, table: str, write_names: list[str]
) -> dict | None:
    for name in filter(_WRITE_NAME_PATTERN.fullmatch, reversed(write_names)):
        if folder.has(f"{table}/{name}/{_COMPLETE}"):
            return json.loads(folder.read_note(f"{table}/{name}/{_MANIFEST_FILE}"))
    return None

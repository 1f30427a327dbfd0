"""Landing zone I/O: one JSON line per response, with the request metadata and the raw body."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from tidemark.operators.columns import with_column_once
from tidemark.operators.merge import insert_if_absent
from tidemark.schemas import PAYLOADS, Table, to_ddl
from tidemark.scratch import create_temp_dir
from tidemark.sources.store import Store

UNREADABLE_LINES = Table(
    "unreadable_lines", {"file": "string", "line": "string"}, key=("file", "line")
)

# Without these columns a record can't be deduplicated or routed.
_REQUIRED_COLUMNS = ("payload_id", "exchange", "kind", "fetched_at")


def land_payloads(payloads: DataFrame, folder: str | None = None) -> str:
    """Append ``payloads`` to a landing directory (temporary by default) and return its path."""
    folder = folder or create_temp_dir(payloads.sparkSession)
    payloads.select(*PAYLOADS.columns).write.mode("append").options(
        timeZone="UTC", timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    ).json(folder)
    return folder


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read every ``line`` in the landing directory, with its source ``file``."""
    return _with_file_path(spark.read.text(folder, recursiveFileLookup=True))


def stream_lines(
    spark: SparkSession, folder: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from files as they arrive, with the same schema as :func:`read_lines`."""
    reader = spark.readStream
    if bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return _with_file_path(reader.text(folder, recursiveFileLookup=True))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into *envelopes*: payload columns, plus ``file`` and ``line`` if malformed."""
    envelope = from_json(
        "line",
        to_ddl({**PAYLOADS.columns, "corrupt": "string"}),
        {"columnNameOfCorruptRecord": "corrupt", "timeZone": "UTC"},
    )
    parsed = with_column_once(lines.filter("line != ''"), "envelope", envelope)
    has_required_fields = " AND ".join(
        f"envelope.{name} IS NOT NULL" for name in _REQUIRED_COLUMNS
    )
    is_valid = f"envelope.corrupt IS NULL AND {has_required_fields}"
    quarantine_exprs = [
        f"if({is_valid}, NULL, {name}) AS {name}" for name in UNREADABLE_LINES.columns
    ]
    return parsed.selectExpr("envelope.*", *quarantine_exprs).drop("corrupt")


def filter_readable(envelopes: DataFrame) -> DataFrame:
    """Return the successfully parsed envelopes, preserving any derived columns."""
    return envelopes.filter("line IS NULL").drop(*UNREADABLE_LINES.columns)


def quarantine_unreadable_lines(store: Store, envelopes: DataFrame) -> None:
    """Insert malformed lines into the quarantine table, skipping duplicates."""
    unreadable = envelopes.filter("line IS NOT NULL").select(*UNREADABLE_LINES.columns)
    if not unreadable.isEmpty():
        insert_if_absent(store[UNREADABLE_LINES], unreadable)


def _with_file_path(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr("_metadata.file_path AS file", "value AS line")

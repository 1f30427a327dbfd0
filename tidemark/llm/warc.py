"""Parse web archives (WARC, ISO 28500) into a DataFrame with one row per record.

Each row has the record's ``record_id``, ``warc_type``, ``target_uri``, ``date`` and ``profile``.
If the content block is an HTTP response, the row also has its ``status``, its ``headers`` in order
and its raw body in ``payload``. Otherwise the whole block is the payload, the status is null and
the headers are empty.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

DAMAGED = "damaged"

_HEADER = pa.struct({"name": pa.string(), "value": pa.string()})
_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "warc_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.timestamp("us", "UTC"),
        "profile": pa.string(),
        "status": pa.int32(),
        "headers": pa.list_(_HEADER),
        "payload": pa.binary(),
    }
)
RECORD_SCHEMA = from_arrow_schema(_SCHEMA)

_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})\b[^\r\n]*")
_BLANK_LINE = re.compile(rb"\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\n[ \t]+")
_BATCH_BYTES = 8 << 20


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of all ``.warc`` and ``.warc.gz`` files at ``path``.

    A task holds one raw file (up to 2 GB) in memory and decompresses it incrementally.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    return parse_archives(files_df)


def parse_archives(archives_df: DataFrame, content_col: str = "content") -> DataFrame:
    """Parse a binary column whose values each hold any number of plain or gzipped WARC records.

    Null and empty values yield no records, duplicates are not removed, and other columns are
    ignored. Missing headers and malformed dates become null. A corrupt value yields the records
    parsed before the error, followed by one row whose ``warc_type`` is ``damaged``.
    """
    content_df = archives_df.select(col(content_col).cast("binary").alias("content"))
    return content_df.mapInArrow(_parse_batches, RECORD_SCHEMA)


def _parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for batch in batches:
        for content in batch["content"].drop_null():
            for record in _iter_records(content.as_py()):
                records.append(record)
                buffered_bytes += 1024 + len(record.get("payload", b""))
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _SCHEMA)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _SCHEMA)


def _iter_records(content: bytes) -> Iterator[dict]:
    stream = io.BytesIO(content)
    stream = gzip.open(stream) if content.startswith(b"\x1f\x8b") else stream
    try:
        for version_line in filter(bytes.strip, stream):
            if not version_line.startswith(b"WARC/"):
                raise ValueError("not the start of a record")
            yield _parse_record(stream)
    except (ValueError, EOFError, OSError, zlib.error):
        yield {"warc_type": DAMAGED}


def _parse_record(stream: BinaryIO) -> dict:
    header_lines = []
    while (line := stream.readline()).strip():
        header_lines.append(line)
    fields = {
        name.lower(): value for name, value in _parse_headers(b"".join(header_lines))
    }
    length = int(fields.get("content-length", ""))
    if not 0 <= length < 2**31 or len(block := stream.read(length)) < length:
        raise ValueError("the block is cut off")
    record = {
        "record_id": fields.get("warc-record-id"),
        "warc_type": fields.get("warc-type", "").lower() or None,
        "target_uri": fields.get("warc-target-uri"),
        "date": _parse_timestamp(fields.get("warc-date", "")),
        "profile": fields.get("warc-profile"),
    }
    if not (status_match := _STATUS_LINE.match(block)):
        return {**record, "headers": [], "payload": block}
    blank_line = _BLANK_LINE.search(block)
    body_start = blank_line.end() if blank_line else len(block)
    headers = _parse_headers(block[status_match.end() : body_start])
    return {
        **record,
        "status": int(status_match[1]),
        "headers": headers,
        "payload": block[body_start:],
    }


def _parse_headers(raw_headers: bytes) -> list[tuple[str, str]]:
    unfolded = _HEADER_CONTINUATION.sub(
        " ", raw_headers.decode(errors="replace").replace("\r\n", "\n")
    )
    lines = (line.partition(":") for line in unfolded.split("\n"))
    return [(name.strip(), value.strip()) for name, colon, value in lines if colon]


def _parse_timestamp(text: str) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(text)
        return (
            timestamp.astimezone(UTC)
            if timestamp.tzinfo
            else timestamp.replace(tzinfo=UTC)
        )
    except (ValueError, OverflowError):
        return None

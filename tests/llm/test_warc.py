"""Tests for WARC parsing and URL canonicalization, using synthetic valid and corrupt records."""

import gzip

from pyspark.sql.functions import col

from tests.llm.texts import add_conflicting_columns
from tests.support import NOON, make_df, collect_records, collect_rows
from tidemark.llm.urls import canonical_url
from tidemark.llm.warc import parse_archives, read_archives

BODY = b"\xff\x00\r\n\r\nWARC/1.1\r\n" * 100_000
RESPONSE = b"HTTP/1.1 200 OK\r\nA: 1\r\na:  two\r\n\tlines\r\nno colon\r\n\r\n" + BODY


def make_warc_record(warc_type, block, date="2024-03-01T13:00:00+01:00"):
    header = f"WARC/1.1\r\nwarc-type: {warc_type}\r\nWARC-Date: {date}\r\nWARC-Record-ID: <urn:1>\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_plain_and_gzipped_files_yield_same_records(spark, tmp_path):
    records = [
        make_warc_record("warcinfo", b"a: b"),
        make_warc_record("Response", RESPONSE),
    ]
    records.append(make_warc_record("revisit", b"", date="?"))
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "notes.txt").write_text("not an archive")
    headers = [{"name": "A", "value": "1"}, {"name": "a", "value": "two lines"}]
    assert collect_rows(read_archives(spark, str(tmp_path))) == 2 * [
        ("<urn:1>", "warcinfo", None, NOON, None, None, [], b"a: b"),
        ("<urn:1>", "response", None, NOON, None, 200, headers, BODY),
        ("<urn:1>", "revisit", None, None, None, None, [], b""),
    ]


def test_reports_corruption_after_valid_records(spark):
    valid_record = make_warc_record("request", b"GET /")
    contents = [
        None,
        b"",
        valid_record + valid_record[:-9],
        b"junk",
        gzip.compress(valid_record)[:30],
        b"WARC/1.0\r\n\r\n",
    ]
    df = add_conflicting_columns(
        spark.createDataFrame([(c,) for c in contents], "content binary"), "date"
    )
    warc_types = [row.warc_type for row in collect_records(parse_archives(df))]
    assert warc_types == ["request", *["damaged"] * 4]
    assert collect_rows(parse_archives(df.limit(0))) == []


def test_canonicalizes_urls(spark):
    cases = {
        " <HTTP://user@X.Example.:80> ": "http://x.example/",
        "https://x.example:443/a/./b/../%7eC%2f%c3%a9#top": "https://x.example/a/~C%2F%C3%A9",
        "https://x.example:80/é x/..": "https://x.example:80/",
        "http://x.example/../é?b=2&utm_source=f&a=9&&a=1": "http://x.example/%C3%A9?a=9&a=1&b=2",
        "http://[::1]:8080//a/?": "http://[::1]:8080//a/",
        **dict.fromkeys(
            [None, "", "/relative", "dns:x.example", "http://x.example:port/"]
        ),
    }
    urls_df = make_df(spark, "url string", [(url,) for url in cases])
    assert dict(collect_rows(urls_df.select("url", canonical_url(col("url"))))) == cases

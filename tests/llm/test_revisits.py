"""Tests for WARC revisit resolution, using synthetic captures."""

from random import Random

from tests.llm.texts import add_conflicting_columns
from tests.support import NOON, assert_same_rows, collect_records, collect_rows
from tidemark.functions.times import HOUR
from tidemark.llm.revisits import resolve_revisits
from tidemark.llm.warc import RECORD_SCHEMA

NOT_MODIFIED_PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"
TAG = ("ETag", '"1"')
WEAK_TAG = ("etag", 'W/"1"')
OTHER_TAG = ("ETag", '"2"')
MONDAY = ("Last-Modified", "Monday")
TUESDAY = ("Last-Modified", "Tuesday")


def make_capture(record_id, page, hour, status, *headers, kind=None, profile=None):
    kind = kind or ("revisit" if status == 304 else "response")
    date = None if hour is None else NOON + hour * HOUR
    url = page and f"http://x.example/{page}"
    return (
        record_id,
        kind,
        url,
        date,
        profile,
        status,
        list(headers) or None,
        f"<{record_id}>".encode(),
    )


def resolve_captures(spark, captures, **kwargs):
    df = add_conflicting_columns(
        spark.createDataFrame(captures, RECORD_SCHEMA), "url", "full", "outcome"
    )
    return resolve_revisits(df, **kwargs)


def test_cache_validators_determine_outcome(spark):
    cases = [
        ([TAG, MONDAY], [TAG, TUESDAY], "resolved"),
        ([TAG], [WEAK_TAG], "resolved"),
        ([WEAK_TAG], [WEAK_TAG], "resolved"),
        ([TAG, MONDAY], [MONDAY], "resolved"),
        ([WEAK_TAG], [TAG], "validator_mismatch"),
        ([TAG, MONDAY], [OTHER_TAG, MONDAY], "validator_mismatch"),
        ([MONDAY], [TAG, TUESDAY], "validator_mismatch"),
        ([TAG], [MONDAY, (None, None), ("ETag", None)], "unverified"),
        ([], [], "unverified"),
    ]
    captures = []
    for i, (original_headers, revisit_headers, _) in enumerate(cases):
        captures.append(make_capture("old", f"p{i}", 0, 200, *original_headers))
        captures.append(make_capture(str(i), f"./p{i}#top", 1, 304, *revisit_headers))
    expected = [(str(i), outcome) for i, (*_, outcome) in enumerate(cases)]
    actual = collect_records(resolve_captures(spark, captures))
    assert_same_rows([(row.record_id, row.outcome) for row in actual], expected)
    assert all(
        row.payload == (b"<old>" if row.outcome == "resolved" else None)
        for row in actual
    )
    lenient_df = resolve_captures(spark, captures, require_validator=False).select(
        "record_id", "outcome"
    )
    assert_same_rows(
        lenient_df, [(n, o.replace("unverified", "resolved")) for n, o in expected]
    )


def test_only_allowed_headers_are_updated(spark):
    original_headers = [
        ("Content-Length", "5"),
        ("Set-Cookie", "a"),
        ("Set-Cookie", "b"),
        ("Hop", "1"),
        TAG,
    ]
    revisit_headers = [
        ("content-length", "0"),
        ("SET-COOKIE", "c"),
        ("Connection", "close , HOP"),
        TAG,
    ]
    revisit_headers += [("Hop", "2"), ("Content-Encoding", "br"), ("Expires", "soon")]
    captures = [
        make_capture("old", "p", 0, 200, *original_headers),
        make_capture("new", "p", 1, 304, *revisit_headers),
    ]
    (row,) = collect_records(resolve_captures(spark, captures))
    expected = [
        ("Content-Length", "5"),
        ("Hop", "1"),
        ("SET-COOKIE", "c"),
        TAG,
        ("Expires", "soon"),
    ]
    assert [tuple(header.values()) for header in row.headers] == expected
    assert (row.status, row.date, row.original_date) == (200, NOON + HOUR, NOON)


def test_identifies_revisits_and_eligible_originals(spark):
    captures = [
        make_capture(None, "p", 0, 200, TAG),
        make_capture("part", "p", 1, 206, TAG),
        make_capture("undated", "p", None, 200, TAG),
        make_capture("nowhere", None, 0, 200, TAG),
        make_capture(
            "same body",
            "p",
            2,
            200,
            TAG,
            kind="revisit",
            profile="identical-payload-digest",
        ),
        make_capture("plain 304", "p", 3, 304, TAG, kind="response"),
        make_capture(
            "empty block", "p", 3, None, kind="revisit", profile=NOT_MODIFIED_PROFILE
        ),
        make_capture("no date", "p", None, 304, TAG),
        make_capture("no url", None, 3, 304, TAG),
        (None,) * len(RECORD_SCHEMA),
    ]
    assert dict(
        collect_rows(resolve_captures(spark, captures).select("record_id", "outcome"))
    ) == {
        "plain 304": "resolved",
        "empty block": "unverified",
        "no date": "no_original",
        "no url": "no_original",
    }
    assert collect_rows(resolve_captures(spark, [])) == []


def test_finds_latest_prior_response_across_partitions_of_skewed_url(spark):
    session, rng = spark.newSession(), Random(8)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    pages = ["hot"] * 20 + list("abcxyz")
    responses = [(rng.choice(pages[17:]), rng.randrange(9), f"r{i}") for i in range(20)]
    revisits = [(rng.choice(pages), rng.randrange(40), f"v{i}") for i in range(400)]
    responses, revisits = responses + responses[:5], revisits + revisits[:5]
    expected = []
    for page, hour, record_id in revisits:
        prior_responses = [
            response
            for response in responses
            if response[0] == page and response[1] < hour
        ]
        expected.append((record_id, max(prior_responses, default=[None])[-1]))
    captures = [
        make_capture(record_id, page, hour, 200, TAG)
        for page, hour, record_id in responses
    ]
    captures += [
        make_capture(record_id, page, hour, 304, TAG)
        for page, hour, record_id in revisits
    ]
    assert_same_rows(
        resolve_captures(session, captures).select("record_id", "original_id"), expected
    )

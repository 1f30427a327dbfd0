"""Reconstruct full responses from the "not modified" records of a web archive.

When a server answers a crawler with 304, the archive stores a revisit record without a body. The
page is reconstructed from the latest earlier full response for that URL, with its headers updated
as an HTTP cache would update them (RFC 9111, sections 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    get,
    last,
    lit,
    lower,
    md5,
    monotonically_increasing_id,
    spark_partition_id,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tidemark.llm.columns import bind_once
from tidemark.llm.urls import canonical_url
from tidemark.scratch import RollingCheckpoint

# A 304 doesn't update hop-by-hop headers or headers that describe the stored payload.
PROTECTED_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)

_IS_FULL_RESPONSE = "warc_type = 'response' AND status IN (200, 203)"
_IS_NOT_MODIFIED = """
    warc_type = 'revisit' AND profile LIKE '%/server-not-modified'
    OR warc_type IN ('revisit', 'response') AND status = 304"""


def resolve_revisits(records: DataFrame, require_validator: bool = True) -> DataFrame:
    """Return one row per not-modified record in ``records``, which must have the ``warc`` schema.

    Each row has the record's ``record_id``, ``target_uri``, canonical ``url`` and ``date``; the
    ``original_id`` and ``original_date`` of the latest strictly earlier full response for that URL;
    and an ``outcome``:

    - ``resolved``: the ETags match or, if either is missing, the Last-Modified values match;
    - ``validator_mismatch``: the validators differ, so the referenced version wasn't archived;
    - ``unverified``: no validator in common; ``resolved`` instead if ``require_validator`` is false;
    - ``no_original``: there is no such response, or the URL or date is null or malformed.

    Resolved rows have the original's ``status`` and ``payload`` and the merged ``headers``; these
    are null in other rows. Ties on date are broken by highest record id, then by content digest.
    Duplicate revisits produce duplicate rows, while duplicate responses have no effect. Null
    headers are treated as empty, and payloads pass through unchanged even if null, empty or very
    large. Other columns are ignored, and empty input gives empty output.
    """
    headers = coalesce(col("headers"), array())
    captures = RollingCheckpoint().save(
        records.filter(f"{_IS_FULL_RESPONSE} OR {_IS_NOT_MODIFIED}").select(
            monotonically_increasing_id().alias("serial"),
            expr(f"({_IS_FULL_RESPONSE}) IS TRUE AS full"),
            canonical_url(col("target_uri")).alias("url"),
            F.filter(headers, lambda header: header["name"].isNotNull()).alias(
                "headers"
            ),
            xxhash64("status", "headers", "payload").alias("digest"),
            *("record_id", "target_uri", "date", "status", "payload"),
        )
    )
    originals = captures.filter("full").selectExpr(
        "serial AS original",
        "record_id AS original_id",
        "date AS original_date",
        "headers AS stored",
        "status",
        "payload",
    )
    revisits = captures.filter("NOT full").drop("status", "payload")
    # Unmatched revisits use their own serial as the join key to avoid skew on null.
    matched = revisits.join(_asof_join_originals(captures), "serial", "left")
    matched = matched.withColumn("original", coalesce("original", "serial"))
    matched = matched.join(originals, "original", "left")

    is_match = _validators_match(col("stored"), col("headers"))
    is_match = is_match if require_validator else coalesce(is_match, lit(True))
    validated = matched.withColumn("agrees", is_match)
    outcome = """CASE WHEN stored IS NULL THEN 'no_original' WHEN agrees THEN 'resolved'
                      WHEN NOT agrees THEN 'validator_mismatch' ELSE 'unverified' END"""
    response_columns = {
        "status": col("status"),
        "headers": _merge_headers(col("stored"), col("headers")),
        "payload": col("payload"),
    }
    is_resolved = col("outcome") == "resolved"
    return validated.withColumn("outcome", expr(outcome)).select(
        *(
            "record_id",
            "target_uri",
            "url",
            "date",
            "original_id",
            "original_date",
            "outcome",
        ),
        *(
            when(is_resolved, value).alias(name)
            for name, value in response_columns.items()
        ),
    )


def _asof_join_originals(captures: DataFrame) -> DataFrame:
    """Map each revisit's ``serial`` to the serial of its ``original`` with an as-of join.

    Captures are range-partitioned evenly, so a frequently crawled URL spans many tasks. A revisit
    is matched within its own partition first, falling back to the last response of earlier ones.
    """
    sort_columns = ["key", "date", "full", "record_id", "digest", "serial"]
    events = captures.dropna(subset=["url", "date"]).withColumn(
        "key", unhex(md5("url"))
    )
    events = events.select(*sort_columns).repartitionByRange(*sort_columns)
    checkpoint = RollingCheckpoint()
    events = checkpoint.save(events.withColumn("range", spark_partition_id()))

    response = when(col("full"), struct(*sort_columns))
    # One fixed-size row per partition, so a global window and a broadcast are both safe.
    last_per_partition = events.groupBy("range").agg(F.max(response).alias("last"))
    previous = F.max("last").over(
        Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = last_per_partition.select(
        "range", previous["key"].alias("key"), previous["serial"].alias("carried")
    )

    window = Window.partitionBy("range", "key").orderBy(*sort_columns[1:])
    window = window.rowsBetween(Window.unboundedPreceding, 0)
    local_original = last(when(col("full"), col("serial")), ignorenulls=True).over(
        window
    )
    revisits = events.withColumn("nearby", local_original).filter("NOT full")
    revisits = revisits.join(broadcast(carryover), ["range", "key"], "left")
    return checkpoint.save(
        revisits.select("serial", coalesce("nearby", "carried").alias("original"))
    )


def _get_header_values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: lower(header["name"]) == name)["value"]


def _validators_match(stored: Column, incoming: Column) -> Column:
    """Compare ETags, falling back to Last-Modified.

    A strong ETag must equal the stored one exactly; a weak one also matches its strong form.
    """
    stored_etag, incoming_etag = (
        get(_get_header_values(headers, "etag"), 0) for headers in (stored, incoming)
    )
    stored_time, incoming_time = (
        get(_get_header_values(headers, "last-modified"), 0)
        for headers in (stored, incoming)
    )
    etags_match = incoming_etag.isin(stored_etag, concat(lit("W/"), stored_etag))
    return coalesce(etags_match, stored_time == incoming_time)


def _merge_headers(stored: Column, incoming: Column) -> Column:
    """Upsert the permitted incoming headers, placing them after the remaining stored headers."""
    hop_by_hop = split(
        lower(array_join(_get_header_values(incoming, "connection"), ",")), r"\s*,\s*"
    )
    updates = _drop_headers(incoming, concat(lit(list(PROTECTED_HEADERS)), hop_by_hop))
    updated_names = transform(updates, lambda header: lower(header["name"]))
    return concat(_drop_headers(stored, updated_names), updates)


def _drop_headers(headers: Column, names: Column) -> Column:
    def exclude_names(names: Column) -> Column:
        return F.filter(
            headers, lambda header: ~array_contains(names, lower(header["name"]))
        )

    return bind_once(names, exclude_names)

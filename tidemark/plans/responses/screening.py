"""Initial checks on landed responses, run before any kind-specific validation rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length

from tidemark.operators.columns import with_column_once
from tidemark.scratch import materialize
from tidemark.sources.landing import (
    UNREADABLE_LINES,
    filter_readable,
    quarantine_unreadable_lines,
)
from tidemark.sources.responses import (
    RESPONSE_KINDS,
    OK,
    deduplicate_payloads,
    outcome,
    with_missing_key,
)
from tidemark.sources.store import Store


def classify_payloads(envelopes: DataFrame, store: Store) -> DataFrame:
    """Return the deduplicated landed requests, each with its body size and outcome.

    Lines are parsed only once, and unreadable ones are quarantined in ``store``.
    """
    classified = envelopes.select(
        "payload_id",
        "exchange",
        "kind",
        "fetched_at",
        "status",
        octet_length("body").cast("bigint").alias("body_bytes"),
        outcome().alias("outcome"),
        *UNREADABLE_LINES.columns,
    )
    classified = materialize(classified)
    quarantine_unreadable_lines(store, classified)
    return deduplicate_payloads(filter_readable(classified))


def find_first_missing_keys(payloads: DataFrame) -> DataFrame:
    """Return each successful response of a known kind, with its first missing required key."""
    known_payloads = payloads.filter(col("kind").isin(*RESPONSE_KINDS))
    successful = with_column_once(known_payloads, "outcome", outcome()).filter(
        col("outcome") == OK
    )
    checked = with_missing_key(successful, lit(True))
    return deduplicate_payloads(
        checked.selectExpr("payload_id", "kind", "missing_key AS reason")
    )

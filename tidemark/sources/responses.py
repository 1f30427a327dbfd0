"""Decoding and validation of landed payloads.

A *response* is a payload with its parsed body in a column named after its kind. Valid bodies are
parsed exactly once; only invalid ones are reparsed to determine the rejection reason. The column
expressions involved are large, so each is built once and cached.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    expr,
    isnotnull,
    isnull,
    lit,
    nullif,
    try_parse_json,
    when,
)

from tidemark.functions.documents import (
    holds_json_value,
    is_empty_array,
    get_variant_path,
    parse_json_strict,
)
from tidemark.functions.labels import first_matching_label
from tidemark.operators.columns import with_column_once
from tidemark.schemas import PAYLOADS
from tidemark.sources.bodies import BODY_SPECS
from tidemark.sources.store import Store

OK = "ok"
RESPONSE_ERROR = "response error"
NO_DATA = "no data returned"

RESPONSE_KINDS = tuple(BODY_SPECS)


def is_failed_request() -> Column:
    """Return whether a payload's request got no response or an HTTP error."""
    return expr("status IS NULL OR status >= 400")


@cache
def outcome() -> Column:
    """Classify a payload as ``OK``, ``NO_DATA`` or ``RESPONSE_ERROR``, ignoring kind and schema."""
    outcome_map = create_map(lit(True), lit(OK), lit(False), lit(NO_DATA))
    has_data = when(~is_failed_request(), holds_json_value("body"))
    return coalesce(outcome_map[has_data], lit(RESPONSE_ERROR))


def deduplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Deduplicate payloads by ``payload_id``."""
    return payloads.dropDuplicates(["payload_id"])


def get_valid_responses(payloads: DataFrame, kind: str) -> DataFrame:
    """Return the deduplicated valid responses of one kind, without shuffling raw bodies."""
    successful = payloads.filter((col("kind") == kind) & ~is_failed_request())
    valid_df = _with_parsed_body(successful, kind).filter(
        isnull(_first_validation_error(kind))
    )
    return deduplicate_payloads(_cast_validated_bodies(valid_df, [kind]).drop("body"))


def read_responses(spark: SparkSession, location: str, kind: str) -> DataFrame:
    """Read the valid responses of one kind from the ``payloads`` table at ``location``."""
    return get_valid_responses(Store(spark, location).read(PAYLOADS), kind)


def decode(payloads: DataFrame, kinds: Sequence[str] = RESPONSE_KINDS) -> DataFrame:
    """Decode every payload, including duplicates, and add its rejection ``stage`` and ``reason``.

    Both are null for a valid response. The stages are ``response`` (no data), ``kind`` (not one
    of ``kinds``) and ``body`` (the data fails validation for its kind). No shuffle is required.
    """
    responses = payloads
    for kind in kinds:
        responses = _with_parsed_body(responses, kind)
    is_known_kind = col("kind").isin(*kinds)
    kind_errors = [
        when(col("kind") == kind, _first_validation_error(kind)) for kind in kinds
    ]
    validation_error = coalesce(when(~is_known_kind, "unknown kind"), *kind_errors)
    responses = with_column_once(responses, "fault", validation_error)
    responses = with_column_once(
        responses, "outcome", when(isnotnull("fault"), outcome())
    )

    has_data = col("outcome") == OK
    stage = first_matching_label(
        {"response": ~has_data, "kind": ~is_known_kind, "body": has_data}
    )
    reason = coalesce(nullif("outcome", lit(OK)), "missing_key", "fault")
    return (
        with_missing_key(_cast_validated_bodies(responses, kinds), has_data, kinds)
        .withColumns({"stage": stage, "reason": reason})
        .drop("fault", "outcome", "missing_key")
    )


def filter_accepted(responses: DataFrame, kind: str) -> DataFrame:
    """Return the decoded responses of one kind that were not rejected at any stage."""
    return responses.filter(isnull("stage") & (col("kind") == kind))


def with_missing_key(
    payloads: DataFrame, wanted: Column, kinds: Sequence[str] = RESPONSE_KINDS
) -> DataFrame:
    """Add ``missing_key``, an error message naming the first required key missing from the body.

    Only rows matching the ``wanted`` condition are checked. The check covers key presence only,
    and inspects only the first element of each array.
    """
    variant_df = with_column_once(
        payloads, "document", when(wanted, try_parse_json("body"))
    )
    missing_keys = [
        when(col("kind") == kind, _first_missing_key(kind)) for kind in kinds
    ]
    message = when(wanted, concat(coalesce(*missing_keys), lit(" key not found")))
    return variant_df.withColumn("missing_key", message).drop("document")


def _with_parsed_body(payloads: DataFrame, kind: str) -> DataFrame:
    return with_column_once(payloads, kind, _parse_body(kind))


@cache
def _parse_body(kind: str) -> Column:
    should_parse = (col("kind") == kind) & ~is_failed_request()
    return when(should_parse, parse_json_strict("body", BODY_SPECS[kind].schema))


def _cast_validated_bodies(responses: DataFrame, kinds: Sequence[str]) -> DataFrame:
    cast_exprs = {
        kind: col(kind).cast(BODY_SPECS[kind].checked_schema) for kind in kinds
    }
    return responses.withColumns(cast_exprs)


@cache
def _first_missing_key(kind: str) -> Column:
    spec, checks = BODY_SPECS[kind], {}
    for path in spec.required_keys:
        is_missing = isnull(get_variant_path("document", f"$[].{path}"))
        if path.startswith(f"{spec.may_be_empty}[]"):
            is_missing &= ~is_empty_array(
                get_variant_path("document", f"$[].{spec.may_be_empty}")
            )
        checks[path.rpartition(".")[2]] = is_missing
    return first_matching_label(checks)


@cache
def _first_validation_error(kind: str) -> Column:
    checks = {
        "a value has the wrong type": f"{kind} IS NULL",
        **BODY_SPECS[kind].faults,
    }
    return first_matching_label(
        {reason: expr(condition) for reason, condition in checks.items()}
    )

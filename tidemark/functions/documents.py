"""Strict JSON parsing.

Spark's JSON functions are permissive: they accept single quotes and NaN, ignore trailing content
after the first value, and read type mismatches as null. Such responses are malformed, so these
expressions reject them.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    map_keys,
    map_values,
    try_variant_get,
    when,
    xxhash64,
)

from tidemark.functions import ColumnOrName

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_json_strict(text: ColumnOrName, schema: str) -> Column:
    """Parse ``text``, returning null unless it is exactly one JSON value matching ``schema``."""
    return _parse_single_value(text, schema, lambda value: value)


def holds_json_value(text: ColumnOrName) -> Column:
    """Return true for a single JSON value, false for JSON ``null``, and null for invalid JSON."""
    return _parse_single_value(text, "string", isnotnull)


def get_variant_path(document: ColumnOrName, path: str) -> Column:
    """Extract the variant at ``path``. A missing path gives SQL null; JSON ``null`` is preserved.

    In the path, ``[]`` selects the first element of an array and is a no-op for other values.
    """
    prefix, *segments = path.split("[]")
    candidates = [prefix]
    for segment in segments:
        candidates = [
            parent + subscript + segment
            for parent in candidates
            for subscript in ("", "[0]")
        ]
    return coalesce(
        *(try_variant_get(document, candidate, "variant") for candidate in candidates)
    )


def is_empty_array(value: Column) -> Column:
    """Check whether a variant is an empty array."""
    return array_size(value.try_cast("array<variant>")).eqNullSafe(0)


def _parse_single_value(
    text: ColumnOrName, schema: str, transform: Callable[[Column], Column]
) -> Column:
    # Wrap the text in an envelope: {"frame": {"<hash>": [<text>], "<hash>": []}}.
    # Inside the array, trailing content causes a syntax error or extra elements. Both keys are
    # the hash of the text, so the text can't close or reopen the envelope undetected.
    text_hash = xxhash64(text).cast("string")
    prefix = [lit('{"frame":{"'), text_hash, lit('":[')]
    suffix = [lit('],"'), text_hash, lit('":[]}}')]
    envelope_schema = f"frame map<string, array<{schema}>>, corrupt string"
    parsed = from_json(
        concat(*prefix, text, *suffix), envelope_schema, _STRICT_JSON_OPTIONS
    )

    def unwrap(document: Column) -> Column:
        envelope = document["frame"]
        items = get(map_values(envelope), 0)
        is_intact = isnull(document["corrupt"]) & (
            map_keys(envelope) == array(text_hash, text_hash)
        )
        return when(is_intact & (array_size(items) == 1), transform(get(items, 0)))

    # Bind the document to a lambda argument so it is parsed once, not on every field access.
    return get(F.transform(array(parsed), unwrap), 0)

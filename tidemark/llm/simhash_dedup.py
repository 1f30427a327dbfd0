"""Near-duplicate detection by exact comparison of 64-bit SimHash fingerprints.

Identical fingerprints are deduplicated first, ``hamming_tiles`` builds edges between the distinct
ones, and the connected components form the groups. This shuffles only fingerprints and ids.

No edge is missed, at the cost of a comparison count that is superlinear in the number of distinct
fingerprints. Beyond a few hundred million, see ``fingerprints`` for an index.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, isnull, nvl, struct
from xxhash import xxh64_intdigest

from tidemark.llm.batches import (
    sizes_to_bounds,
    make_batched_udf,
    split_words,
    to_buffer,
    expand_segments,
)
from tidemark.llm.columns import join_lookup, row_key, sanitize_text
from tidemark.llm.hamming_tiles import build_hamming_edges
from tidemark.llm.votes import compute_simhash
from tidemark.operators.columns import temp_column_name
from tidemark.operators.graphs.components import connected_components
from tidemark.operators.hot_keys import join_aggregate
from tidemark.operators.picking import top_per_key
from tidemark.scratch import materialize

_SEED = 42
_SLICE_BYTES = 1 << 19


def simhash(text: str, shingle_words: int = 4) -> Column:
    """Return the fingerprint of each full text as a signed 64-bit integer, or 0 if it has no words.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in more than half of the shingles' XXH64 hashes, counting duplicates. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    return make_batched_udf(fingerprint_fn, "bigint", _SLICE_BYTES)(sanitize_text(text))


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, ignoring other columns.

    Documents are connected if their fingerprints are within Hamming distance ``radius``. Each
    component is labeled with its smallest non-null id, or null if all its ids are null. Null texts
    and texts without words share the fingerprint 0. Texts are never truncated, duplicate rows are
    preserved, and empty input gives empty output.
    """
    fingerprints = _materialize_fingerprints(documents, id_column, text, shingle_words)
    component_ids = _select_representatives(fingerprints, radius).selectExpr(
        "fingerprint", "leader.doc_id AS component_id"
    )
    return join_lookup(
        fingerprints.select("doc_id", "fingerprint"),
        [col("fingerprint")],
        component_ids,
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``group_near_duplicates``.

    The row with the smallest id is kept, nulls last. Ties on both id and text are broken arbitrarily.
    """
    representatives = _select_representatives(
        _materialize_fingerprints(documents, id_column, text, shingle_words), radius
    )
    key = {temp_column_name(): value for value in row_key(id_column, text).values()}
    keys_to_keep = (
        representatives.filter("leader <=> first")
        .select("leader.id_key", "leader.text_key")
        .toDF(*key)
    )
    rank_column = temp_column_name()
    deduplicated = top_per_key(
        documents.withColumns(key), list(key), [asc(id_column)], 1, rank_column
    )
    return deduplicated.join(keys_to_keep, list(key), "left_semi").drop(
        *key, rank_column
    )


def _materialize_fingerprints(
    documents: DataFrame, id_column: str, text: str, shingle_words: int
) -> DataFrame:
    columns = {"doc_id": col(id_column), "fingerprint": simhash(text, shingle_words)}
    columns |= row_key(id_column, text)
    return materialize(
        documents.select(*(value.alias(name) for name, value in columns.items()))
    )


def _select_representatives(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return each distinct ``fingerprint``, its ``first`` row and its group's first (``leader``)."""
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "id_key", "text_key")
    first_rows = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(build_hamming_edges(first_rows, radius), keys=[])
    members = materialize(
        components.selectExpr("node AS fingerprint", "component").join(
            first_rows, "fingerprint"
        )
    )
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    assignments = join_aggregate(members, representatives, ["component"]).select(
        "fingerprint", "leader"
    )
    return first_rows.join(assignments, "fingerprint", "left").withColumn(
        "leader", nvl("leader", "first")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(pc.ascii_lower(texts))
    word_buffer, word_starts = to_buffer(
        pc.binary_join_element_wise(words.values, b"", b" ")
    )
    word_counts = np.diff(words.bounds)
    shingle_counts = np.minimum(
        word_counts, np.maximum(word_counts - shingle_words + 1, 1)
    )
    text_idx, shingle_idx = expand_segments(shingle_counts)
    start = words.bounds[text_idx] + shingle_idx
    stop = np.minimum(start + shingle_words, words.bounds[text_idx + 1])
    spans = map(slice, word_starts[start].data, (word_starts[stop] - 1).data)
    hashes = map(
        xxh64_intdigest, map(word_buffer.tobytes().__getitem__, spans), repeat(_SEED)
    )
    fingerprints = compute_simhash(
        np.fromiter(hashes, np.uint64, len(start)), sizes_to_bounds(shingle_counts)
    )
    return pa.array(fingerprints.view(np.int64))

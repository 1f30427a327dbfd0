"""Weighted SimHash fingerprints and Hamming radius search.

Each fingerprint is split into more blocks than the radius, so two fingerprints within the radius
match exactly on some blocks. There is one hash table per combination of leading blocks, and only
fingerprints that share those blocks are compared (Manku, Jain and Das Sarma, 2007).
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    collect_list,
    conv,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tidemark.llm.batches import (
    sizes_to_bounds,
    distinct,
    make_batched_udf,
    split_words,
    expand_segments,
)
from tidemark.llm.columns import join_lookup, sanitize_text
from tidemark.llm.votes import compute_simhash
from tidemark.operators.hot_keys import join_aggregate
from tidemark.scratch import RollingCheckpoint, materialize

FINGERPRINT_BITS = 128

_HEX_DIGITS = FINGERPRINT_BITS // 4
_SLICE_BYTES = 1 << 19
_BUCKET_KEY = ["table", "key"]


def fingerprint(text_col: str, term_words: int = 5) -> Column:
    """Compute each text's SimHash as 32 hex digits; all zeros if the text is null or has no words.

    Terms are shingles of ``term_words`` lowercased words, or all words of a shorter text. Each term
    is weighted by ``1 + floor(log2(count))``, so a heavily repeated line cannot dominate. Tied bits
    are 0. A fingerprint depends only on its text, which is never truncated, so fingerprints are
    comparable across corpora.
    """
    compute_batch = partial(_compute_fingerprints, term_words=term_words)
    return make_batched_udf(compute_batch, "string", _SLICE_BYTES)(
        sanitize_text(text_col)
    )


def distance(left: Column | str, right: Column | str) -> Column:
    """Return the Hamming distance between two fingerprints, or null if either is null."""

    def parse_uint32(value: Column | str, start: int) -> Column:
        return conv(substring(value, start + 1, 8), 16, 10).cast("bigint")

    diff_bits = (
        parse_uint32(left, i).bitwiseXOR(parse_uint32(right, i))
        for i in range(0, _HEX_DIGITS, 8)
    )
    return sum(map(bit_count, diff_bits))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching bits: 1 for identical terms, about 0.5 for disjoint terms."""
    return 1 - distance(left, right) / FINGERPRINT_BITS


def search(
    queries: DataFrame,
    known: DataFrame,
    radius: int = 6,
    fingerprint_col: str = "fingerprint",
    leading_blocks: int = 2,
) -> DataFrame:
    """Match each fingerprint in ``queries`` to all those in ``known`` within ``radius`` bits.

    Returns distinct rows of ``query``, ``match`` and ``distance``. Null and malformed fingerprints
    never match, and other columns are ignored. To compare a corpus with itself, use
    ``add_near_duplicate_counts``, which avoids emitting every pair in a large group.
    """
    tables = _plan_hash_tables(radius, leading_blocks)
    query_df, index_df = (
        _explode_by_table(
            _filter_valid_fingerprints(df, fingerprint_col)
            .select(col(fingerprint_col).alias("digits"))
            .distinct(),
            tables,
        )
        for df in (queries, known)
    )
    candidates_df = (
        query_df.toDF("query", *_BUCKET_KEY)
        .join(index_df.toDF("match", *_BUCKET_KEY), _BUCKET_KEY)
        .drop(*_BUCKET_KEY)
    )
    distances_df = candidates_df.withColumn("distance", distance("query", "match"))
    return distances_df.filter(col("distance") <= radius).distinct()


def add_near_duplicate_counts(
    df: DataFrame,
    radius: int = 6,
    id_col: str = "doc_id",
    fingerprint_col: str = "fingerprint",
    leading_blocks: int = 2,
    tile_size: int = 1024,
) -> DataFrame:
    """Add each row's near-duplicate count and smallest near-duplicate id. Scans ``df`` twice.

    ``n_near`` counts the other rows within ``radius`` bits, including exact duplicates.
    ``first_near_id`` is the smallest non-null integer id among those rows and the row itself. Rows
    with a null or malformed fingerprint match nothing and get nulls. Existing columns with these
    names are replaced, all others are kept, and empty input gives empty output.

    Fingerprints are split into ``radius + leading_blocks`` blocks. More leading blocks mean more
    hash tables with longer keys; the default of 28 tables with 32-bit keys suits a few billion
    fingerprints. Fingerprints are deduplicated before lookup, and hot keys are split into tiles of
    about ``tile_size``.
    """
    tables = _plan_hash_tables(radius, leading_blocks)
    entries_df = materialize(
        _filter_valid_fingerprints(df, fingerprint_col)
        .groupBy(col(fingerprint_col).alias("digits"))
        .agg(count("*").alias("count"), F.min(id_col).cast("bigint").alias("id"))
    )
    compare = partial(
        _compare_tiles,
        masks=np.array(list(map(_build_block_mask, tables))),
        radius=radius,
    )
    neighbors_df = _build_tile_pairs(entries_df, tables, tile_size).mapInArrow(
        compare, entries_df.schema
    )
    agg_exprs = [
        (F.sum("count") - 1).alias("n_near"),
        F.min("id").alias("first_near_id"),
    ]
    return join_lookup(
        df,
        [col(fingerprint_col)],
        entries_df.union(neighbors_df).groupBy("digits").agg(*agg_exprs),
    )


def _plan_hash_tables(radius: int, leading_blocks: int) -> list[tuple]:
    """Return the leading blocks of each hash table, as arrays of hex digit positions."""
    if radius < 0 or leading_blocks < 1 or radius + leading_blocks > _HEX_DIGITS:
        raise ValueError(
            f"radius and leading_blocks must add up to between 1 and {_HEX_DIGITS}"
        )
    blocks = np.array_split(np.arange(_HEX_DIGITS), radius + leading_blocks)
    return list(combinations(blocks, leading_blocks))


def _filter_valid_fingerprints(df: DataFrame, fingerprint_col: str) -> DataFrame:
    return df.filter(col(fingerprint_col).rlike(rf"\A[0-9a-f]{{{_HEX_DIGITS}}}\z"))


def _explode_by_table(entries_df: DataFrame, tables: list[tuple]) -> DataFrame:
    """Emit one row per entry and ``table``, with the hash of its leading blocks as ``key``."""

    def hash_blocks(blocks: tuple) -> Column:
        return xxhash64(
            *(substring("digits", int(block[0]) + 1, len(block)) for block in blocks)
        )

    return entries_df.select(
        "*", posexplode(array(*map(hash_blocks, tables))).alias(*_BUCKET_KEY)
    )


def _build_tile_pairs(
    entries_df: DataFrame, tables: list[tuple], tile_size: int
) -> DataFrame:
    """Return every pair of tiles (``own``, ``other``) that share a bucket key in a ``table``."""
    exploded_df = _explode_by_table(entries_df, tables)
    checkpoint = RollingCheckpoint()
    bucket_sizes_df = checkpoint.save(
        exploded_df.groupBy(*_BUCKET_KEY)
        .agg(count("*").alias("size"))
        .filter("size > 1")
    )
    tile_index = pmod(xxhash64("digits"), ceil(col("size") / tile_size)).alias("part")
    tiles_df = checkpoint.save(
        exploded_df.join(bucket_sizes_df, _BUCKET_KEY)
        .groupBy(*_BUCKET_KEY, tile_index)
        .agg(
            collect_list(struct(*entries_df.columns)).alias("own"),
            F.max("size").alias("size"),
        )
    )
    all_tile_indices = explode(
        sequence(lit(0), ceil(col("size") / tile_size) - 1)
    ).alias("part")
    replicated_df = tiles_df.select(
        *_BUCKET_KEY, all_tile_indices, col("own").alias("other")
    )
    return join_aggregate(replicated_df, tiles_df, [*_BUCKET_KEY, "part"]).select(
        "table", "own", "other"
    )


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], masks: np.ndarray, radius: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate each ``own`` entry's neighbors, counting a pair only in its first shared table."""
    for batch in batches:
        own, other = batch["own"].flatten(), batch["other"].flatten()
        own_bits, other_bits = (
            _hex_to_uint64(side.field("digits").tolist()) for side in (own, other)
        )
        tile_idx, _ = expand_segments(batch["own"].value_lengths().to_numpy())
        other_bounds = sizes_to_bounds(batch["other"].value_lengths().to_numpy())
        candidate_counts = np.diff(other_bounds)[tile_idx]
        table_idx = batch["table"].to_numpy()[tile_idx]
        splits = np.flatnonzero(np.diff(np.cumsum(candidate_counts) >> 16)) + 1
        for own_idx in np.split(np.arange(len(own)), splits):
            segment_idx, offsets = expand_segments(candidate_counts[own_idx])
            left = own_idx[segment_idx]
            right = other_bounds[tile_idx[own_idx]][segment_idx] + offsets
            diff_bits = own_bits[left] ^ other_bits[right]
            distances = np.add(*np.bitwise_count(diff_bits).T)
            matches = np.flatnonzero((distances > 0) & (distances <= radius))
            shares_key = ~(diff_bits[matches, None] & masks).any(2)
            matches = matches[shares_key.argmax(1) == table_idx[left[matches]]]
            pairs = pa.Table.from_struct_array(other.take(right[matches]))
            pairs = pairs.set_column(
                0, "digits", own.field("digits").take(left[matches])
            )
            groups = pairs.group_by("digits", use_threads=False)
            totals = groups.aggregate([("count", "sum"), ("id", "min")])
            yield from totals.rename_columns(pairs.column_names).to_batches()


def _build_block_mask(blocks: tuple) -> np.ndarray:
    key_positions = np.concatenate(blocks)
    return _hex_to_uint64(
        ["f" if pos in key_positions else "0" for pos in range(_HEX_DIGITS)]
    )[0]


def _hex_to_uint64(digits: list[str]) -> np.ndarray:
    return np.frombuffer(bytes.fromhex("".join(digits)), np.uint64).reshape(
        -1, FINGERPRINT_BITS // 64
    )


def _compute_fingerprints(texts: pa.Array, term_words: int) -> pa.Array:
    text_idx, term_hashes = _hash_terms(texts, term_words)
    order = np.argsort(term_hashes)
    order = order[
        np.argsort(
            text_idx[order].astype(np.min_scalar_type(len(texts))), kind="stable"
        )
    ]
    term_hashes = term_hashes[order]
    is_run_start = np.ones(len(term_hashes), bool)
    is_run_start[1:] = (term_hashes[1:] != term_hashes[:-1]) | (
        text_idx[1:] != text_idx[:-1]
    )
    run_starts = np.flatnonzero(is_run_start)
    weights = np.frexp(np.diff(run_starts, append=len(term_hashes)))[1].astype(
        np.uint64
    )
    bounds = np.searchsorted(text_idx[run_starts], np.arange(len(texts) + 1))
    halves = [
        compute_simhash(
            _mix64(term_hashes[run_starts] + np.uint64(seed)), bounds, weights
        )
        for seed in (1, 2)
    ]
    return pa.array(
        [f"{high:016x}{low:016x}" for high, low in zip(*halves)], pa.string()
    )


def _hash_terms(texts: pa.Array, term_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every term, in input order."""
    words = split_words(pc.utf8_lower(texts))
    vocabulary, indices = distinct(words.values)
    unique_words = vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh64_intdigest, unique_words), np.uint64, len(unique_words)
    )[indices]
    word_counts = np.diff(words.bounds)
    text_idx, offsets = expand_segments(
        np.minimum(word_counts, np.maximum(word_counts - term_words + 1, 1))
    )
    starts = words.bounds[text_idx] + offsets
    text_lengths = word_counts[text_idx]
    term_hashes = np.zeros(len(starts), np.uint64)
    for i in range(term_words):
        term_hashes = _mix64(term_hashes) + word_hashes.take(
            starts + i, mode="clip"
        ) * (i < text_lengths)
    return text_idx, term_hashes


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer; each input bit flips about half of the output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))

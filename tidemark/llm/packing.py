"""Training sequences that need no padding and never cross document boundaries.

Each document is split by the binary decomposition of its length, e.g. 4,096 + 512 + 8 + 1 tokens.
Each piece becomes a sequence, and sequences of equal length form a bucket from which full batches
can be sampled (dataset decomposition; Pouransari et al., 2024). No shuffle is required.

Token ids are stored as little-endian uint32 binary, the layout that data loaders memory-map.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_union,
    bit_count,
    col,
    concat,
    floor,
    inline,
    least,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    substring,
    transform,
)
from tokenizers import Tokenizer

from tidemark.llm.batches import cache_per_worker, make_batched_udf
from tidemark.llm.chunks import ChunkCache, word_ends
from tidemark.llm.columns import bind_once, sanitize_text

ID_BYTES = 4

_PROBE_TEXT = "It's 12.5, or so;  why?\n\n Next\tline. "


def tokenize(
    df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    text: str = "text",
    output_column: str = "tokens",
    by_word: bool = True,
) -> DataFrame:
    """Add each full text's token ids, encoded with a ``tokenizers`` file and followed by ``end_id``.

    A null or empty text gives only ``end_id``. All rows are preserved, and ``output_column`` is
    replaced if it exists. With ``by_word``, each distinct word is tokenized once, which is much
    faster; disable it for tokenizers that mark the start of a text or merge across word boundaries.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    build_fn = partial(_build_chunk_tokenizer, by_word=by_word)
    if by_word:
        _check_words_are_independent(_load_tokenizer(definition))
    get_tokenizer = cache_per_worker(df.sparkSession, build_fn, definition)
    encode_udf = make_batched_udf(lambda texts: get_tokenizer().joined(texts), "binary")
    return df.withColumn(
        output_column, concat(encode_udf(sanitize_text(text)), lit(pack("<I", end_id)))
    )


def decompose(
    df: DataFrame,
    max_length: int = 4096,
    id_column: str = "doc_id",
    tokens: str = "tokens",
) -> DataFrame:
    """Split documents into sequences, one per row; ``max_length`` must be a power of two.

    Each document yields as many sequences of ``max_length`` as fit, then progressively shorter
    ones. Null or empty tokens yield no rows, as does empty input. Document ids are only passed
    through, so they may be null, and duplicate rows yield duplicate sequences. Other input columns
    are dropped. The output columns are:

    - ``doc_id`` and ``doc_tokens``: the document's id and token count;
    - ``start``, ``length`` and ``tokens``: the sequence's offset, length and token ids;
    - ``bucket``: the base-2 logarithm of the length;
    - ``sequence_id``: unique, but not consecutive.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    documents = df.select(
        col(id_column).alias("doc_id"),
        col(tokens).alias("tokens"),
        floor(length(tokens) / ID_BYTES).alias("doc_tokens"),
    )
    # Slice before exploding to avoid copying a long document once per sequence.
    sequences = bind_once(
        col("tokens"),
        partial(_slice_tokens, _power_of_two_spans(col("doc_tokens"), max_length)),
    )
    return documents.select("doc_id", "doc_tokens", inline(sequences)).withColumns(
        {
            "bucket": bit_count(col("length") - 1),
            "sequence_id": monotonically_increasing_id(),
        }
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write the output of ``decompose`` to a new Parquet directory, partitioned by ``bucket``."""
    sequences.write.partitionBy("bucket").parquet(path)


def _power_of_two_spans(num_tokens: Column, max_length: int) -> Column:
    """Split a length into spans, greedily taking the largest power of two up to ``max_length``."""
    full_starts = sequence(lit(0), num_tokens, lit(max_length))
    remainder_starts = [
        num_tokens - num_tokens % (1 << bits)
        for bits in range(max_length.bit_length() - 1, 0, -1)
    ]
    starts = array_remove(
        array_union(full_starts, array(*remainder_starts, num_tokens)), num_tokens
    )

    def make_span(start: Column) -> Column:
        bit_length = length(F.bin(least(num_tokens - start, lit(max_length))))
        return struct(
            start.alias("start"), F.pow(2, bit_length - 1).cast("long").alias("length")
        )

    return transform(starts, make_span)


def _slice_tokens(spans: Column, tokens: Column) -> Column:
    def with_tokens(span: Column) -> Column:
        start_byte = span["start"] * ID_BYTES + 1
        num_bytes = span["length"] * ID_BYTES
        return span.withField(
            "tokens", substring(tokens, start_byte.cast("int"), num_bytes.cast("int"))
        )

    return transform(spans, with_tokens)


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_chunks(tokenizer: Tokenizer, chunks: list[str]) -> Iterator[bytes]:
    for chunk in chunks:
        ids = tokenizer.encode(chunk, add_special_tokens=False).ids
        yield pack(f"<{len(ids)}I", *ids)


def _build_chunk_tokenizer(definition: str, by_word: bool) -> ChunkCache:
    find_boundaries = word_ends if by_word else lambda data: np.empty(0, int)
    return ChunkCache(
        find_boundaries,
        partial(_encode_chunks, _load_tokenizer(definition)),
        pa.binary(),
    )


def _check_words_are_independent(tokenizer: Tokenizer) -> None:
    word_cache = ChunkCache(word_ends, partial(_encode_chunks, tokenizer), pa.binary())
    if word_cache.joined(pa.array([_PROBE_TEXT])).tolist() != list(
        _encode_chunks(tokenizer, [_PROBE_TEXT])
    ):
        raise ValueError("this tokenizer looks beyond single words; pass by_word=False")

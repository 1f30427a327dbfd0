"""Linear-time byte-level BPE encoding, and decoding.

Rank-based merging produces the only tokenization of a string in which every adjacent token pair is
*compatible*, i.e. unchanged when re-encoded in isolation. The encoder therefore never runs merges
on the full text. It tries the longest token at each position and backtracks when none fits.

Bytes are represented as Latin-1 strings, one character per byte, as the Aho-Corasick automaton
requires. Neither encoding nor decoding triggers a shuffle.
"""

import base64
from array import array
from collections.abc import Callable, Mapping
from functools import lru_cache, partial
from itertools import pairwise
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tidemark.llm.batches import (
    sizes_to_bounds,
    cache_per_worker,
    make_batched_udf,
    to_buffer,
)
from tidemark.llm.chunks import ChunkCache, word_ends
from tidemark.llm.columns import sanitize_text

# Pre-tokenization pattern; each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Inclusive code point ranges of letters and numbers assigned after Unicode 16.0. tiktoken treats
# them as symbols, so we do too, even if the installed ``regex`` supports a newer Unicode version.
NEWER_UNICODE_RANGES = [
    (0x0558, 0x0558),
    (0x058B, 0x058C),
    (0x088F, 0x088F),
    (0x0C5C, 0x0C5C),
    (0x0CDC, 0x0CDC),
    (0x208F, 0x208F),
    (0x209D, 0x209F),
    (0xA7CE, 0xA7CF),
    (0xA7D2, 0xA7D2),
    (0xA7D4, 0xA7D4),
    (0xA7DD, 0xA7DD),
    (0xA7E2, 0xA7E2),
    (0xA7F1, 0xA7F1),
    (0xAB6C, 0xAB6D),
    (0x107BB, 0x107BF),
    (0x10940, 0x10959),
    (0x10EC5, 0x10EC7),
    (0x10ED9, 0x10EEE),
    (0x11B0A, 0x11B0A),
    (0x11DB0, 0x11DDB),
    (0x11DE0, 0x11DE9),
    (0x11DF1, 0x11DF1),
    (0x1246F, 0x1246F),
    (0x12475, 0x1247F),
    (0x12550, 0x12686),
    (0x16EA0, 0x16EB8),
    (0x16EBB, 0x16ED3),
    (0x16FF2, 0x16FF6),
    (0x187F8, 0x187FF),
    (0x18CD6, 0x18CDA),
    (0x18D09, 0x18D20),
    (0x18D80, 0x18DF2),
    (0x18E00, 0x19191),
    (0x191A0, 0x191D2),
    (0x1B123, 0x1B128),
    (0x1B168, 0x1B168),
    (0x1D6A6, 0x1D6A6),
    (0x1DF1F, 0x1DF24),
    (0x1DF2B, 0x1DF81),
    (0x1DF90, 0x1DF96),
    (0x1DFCD, 0x1DFFF),
    (0x1E6C0, 0x1E6DE),
    (0x1E6E0, 0x1E6E2),
    (0x1E6E4, 0x1E6E5),
    (0x1E6E7, 0x1E6ED),
    (0x1E6F0, 0x1E6F4),
    (0x1E6FE, 0x1E6FF),
    (0x2B73A, 0x2B73F),
    (0x2B81E, 0x2B81E),
    (0x2CEA2, 0x2CEAD),
    (0x323B0, 0x33479),
    (0x3D000, 0x3FC3F),
]

_PAIR_CACHE_SIZE = 1 << 18
_ROWS_PER_DECODE = 500


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-id mapping from a ``.tiktoken`` file."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    df: DataFrame,
    ranks: Mapping[bytes, int],
    text_col: str = "text",
    output_col: str = "ids",
) -> DataFrame:
    """Add an ``array<int>`` column of token ids; null or empty text yields an empty array.

    No special tokens are added, texts are not truncated, and ties merge the leftmost pair first.
    All rows are preserved, including duplicates, and empty input gives empty output. An existing
    ``output_col`` is replaced; other columns are kept. ``ranks`` must contain all 256 single bytes.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("the vocabulary must have a token for every single byte")
    get_encoder = cache_per_worker(df.sparkSession, _build_chunk_encoder, dict(ranks))

    def encode_batch(texts: pa.Array) -> pa.Array:
        data, bounds = to_buffer(get_encoder().joined(texts))
        return pa.ListArray.from_arrays(bounds // 4, data.view(np.int32))

    return df.withColumn(
        output_col,
        make_batched_udf(encode_batch, "array<int>")(sanitize_text(text_col)),
    )


def decode(
    df: DataFrame,
    ranks: Mapping[bytes, int],
    ids_col: str = "ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add a column of decoded bytes; null if the id array is null or has a null or unknown id.

    The result is binary because a slice of a text's ids may end mid-character. Rows and columns
    are preserved as in ``encode``.
    """
    get_decode_table = cache_per_worker(
        df.sparkSession, _build_decode_table, dict(ranks)
    )

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        starts = range(0, len(id_lists), _ROWS_PER_DECODE)
        slices = (id_lists.slice(start, _ROWS_PER_DECODE) for start in starts)
        decoded = pa.concat_arrays(
            [_decode_ids(id_slice, get_decode_table()) for id_slice in slices]
        )
        return pa.StructArray.from_arrays([id_lists, decoded], ["ids", "bytes"])

    # Pass the ids through the UDF; otherwise Spark would rerun an upstream encode for each column.
    ids_type = df.select(ids_col).schema[0].dataType.simpleString()
    result = arrow_udf(decode_batch, f"struct<ids: {ids_type}, bytes: binary>")(ids_col)
    return df.withColumns({ids_col: result["ids"], output_col: result["bytes"]})


class BacktrackingEncoder:
    """BPE encoder that uses backtracking to produce the same tokens as rank-based merging."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._split = _build_pretokenizer()
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._automaton = ahocorasick.Automaton()
        self._shorter: dict[str, str | None] = {}
        # A token unreachable by merging is only emitted when it equals a whole pre-tokenizer match.
        reachable_tokens = {
            token for token in self._ranks if self._merged(token) == [token]
        }
        for token in reachable_tokens:
            self._automaton.add_word(token, token)
            prefixes = (token[:size] for size in range(len(token) - 1, 0, -1))
            self._shorter[token] = next(
                filter(reachable_tokens.__contains__, prefixes), None
            )
        self._automaton.make_automaton()

    def encode(self, text: str) -> list[int]:
        """Return the token ids of ``text``."""
        ranks, tokens = self._ranks, []
        for match in self._split(text):
            piece = match.encode().decode("latin-1")
            tokens += (piece,) if piece in ranks else self._backtrack(piece)
        return [ranks[token] for token in tokens]

    def _backtrack(self, piece: str) -> list[str]:
        """Tokenize ``piece`` by longest match with backtracking.

        Only one compatible sequence reaches each position, so dead ends are never retried.
        """
        longest_match: list[str | None] = [None] * (len(piece) + 1)
        for last_pos, token in self._automaton.iter(piece):
            longest_match[last_pos + 1 - len(token)] = token
        is_compatible = self._compatible
        longest_prefix = self._shorter
        tokens = []
        dead_ends = set()
        pos = 0
        token = longest_match[0]
        while token:
            end = pos + len(token)
            if end not in dead_ends and (
                not tokens or is_compatible(tokens[-1], token)
            ):
                tokens.append(token)
                pos, token = end, longest_match[end]
            elif not (token := longest_prefix[token]):
                dead_ends.add(pos)
                token = tokens.pop()
                pos -= len(token)
        return tokens

    def _stay_apart(self, left: str, right: str) -> bool:
        return self._merged(left + right) == [left, right]

    def _merged(self, piece: str) -> list[str]:
        """Apply rank-based BPE merges. Intended only for inputs up to two tokens long."""
        parts, get_rank = list(piece), self._ranks.get
        while True:
            ranks = [get_rank(left + right, inf) for left, right in pairwise(parts)]
            if (min_rank := min(ranks, default=inf)) == inf:
                return parts
            pos = ranks.index(min_rank)
            parts[pos] += parts.pop(pos + 1)


def _build_pretokenizer() -> Callable[[str], list[str]]:
    excluded = "".join(
        f"{chr(first)}-{chr(last)}" for first, last in NEWER_UNICODE_RANGES
    )
    # Most characters fall below all the ranges, so check the overall span first to short-circuit.
    excluded = f"[[{excluded[0]}-{excluded[-1]}]&&[{excluded}]]"
    pattern = regex.sub(
        r"\\p\{[LN]\}", lambda match: f"[{match[0]}--{excluded}]", SPLIT_PATTERN
    )
    return regex.compile(pattern, regex.VERSION1).findall


def _build_chunk_encoder(ranks: Mapping[bytes, int]) -> ChunkCache:
    encoder = BacktrackingEncoder(ranks)

    def encode_chunk(chunk: str) -> bytes:
        return array("i", encoder.encode(chunk)).tobytes()

    return ChunkCache(word_ends, partial(map, encode_chunk), pa.binary())


def _build_decode_table(ranks: Mapping[bytes, int]) -> pa.Array:
    """Build an id-to-token lookup array, with nulls for unused ids and a trailing null sentinel."""
    token_by_id = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [token_by_id.get(rank) for rank in range(max(token_by_id) + 2)], pa.binary()
    )


def _decode_ids(id_lists: pa.Array, decode_table: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(decode_table)), ids, len(decode_table) - 1)
    bounds = sizes_to_bounds(id_lists.value_lengths().fill_null(0).to_numpy())
    token_lists = pa.ListArray.from_arrays(
        bounds, decode_table.take(ids), mask=id_lists.is_null()
    )
    return pc.binary_join(token_lists, b"")

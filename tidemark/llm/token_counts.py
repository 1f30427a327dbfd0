"""Count the tokens of a SentencePiece BPE model without materializing them.

Each merge combines two symbols into one, so the token count is the number of initial symbols minus
the number of merges. The SentencePiece library only reads the model file and normalizes the text.
"""

from collections.abc import Mapping
from functools import partial
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tidemark.llm.batches import cache_per_worker, segment_sums, make_batched_udf
from tidemark.llm.chunks import ChunkCache
from tidemark.llm.columns import sanitize_text

_SPACE_MARK = "▁"


def count_tokens(
    df: DataFrame, model_path: str, text: str = "text", into: str = "n_tokens"
) -> DataFrame:
    """Add the token count of each text, or 0 for null or empty text. Requires no shuffle.

    BOS and EOS tokens aren't counted, texts aren't truncated, and special token names are treated
    as ordinary text. All rows are preserved, including duplicates, so empty input gives empty
    output. Other columns are kept, but an existing ``into`` column is overwritten. The model must
    be BPE with byte fallback and no user-defined symbols.
    """
    model = Path(model_path).read_bytes()
    TokenCounter(model).check_model()
    get_counter = cache_per_worker(df.sparkSession, TokenCounter, model)
    count_udf = make_batched_udf(lambda texts: get_counter().count(texts), "bigint")
    return df.withColumn(into, count_udf(sanitize_text(text)))


def count_merges(text: str, ranks: Mapping[str, float]) -> int:
    """Count the BPE merges, always merging the lowest-ranked adjacent pair (leftmost on ties).

    Symbols form a doubly linked list indexed by start offset. The heap stores pairs by span, and
    entries made stale by an earlier merge are skipped when popped.
    """
    size, get_rank = len(text), ranks.get
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(text[start : start + 2])) is not None
    ]
    heapify(heap)
    merges = 0
    while heap:
        _, start, end = heappop(heap)
        middle = next_start[start]
        if next_start[middle] != end:
            continue
        merges += 1
        next_start[start], next_start[middle], prev_start[end] = end, size, start
        if start and (rank := get_rank(text[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], end))
        if end < size and (rank := get_rank(text[start : next_start[end]])) is not None:
            heappush(heap, (rank, start, next_start[end]))
    return merges


class TokenCounter:
    """Counts tokens using the pieces and scores of a serialized model."""

    def __init__(self, model: bytes):
        self._model = processor = SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        self._ranks = {
            processor.id_to_piece(piece_id).replace(
                _SPACE_MARK, " "
            ): -processor.get_score(piece_id)
            for piece_id in range(len(processor))
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        # Two characters can't be merged if the byte pair at their boundary appears in no piece.
        self._separable = np.ones((256, 256), bool)
        self._separable[:, 0x80:0xC0] = False
        vocab_bytes = np.frombuffer(
            b"\xff".join(map(str.encode, self._ranks)), np.uint8
        )
        self._separable[vocab_bytes[:-1], vocab_bytes[1:]] = False
        self._memo = ChunkCache(self._cuts, partial(map, self._count_chunk), pa.int64())

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        normalized = [
            self._model.normalize(text).replace(_SPACE_MARK, " ")
            for text in texts.tolist()
        ]
        counts, bounds = self._memo.apply(pa.array(normalized, pa.large_string()))
        return pa.array(segment_sums(counts.to_numpy(), bounds))

    def check_model(self) -> None:
        """Reject unsupported models by comparing counts with SentencePiece on the first pieces."""
        pieces = list(self._ranks)[:1000]
        samples = [*pieces, "".join(pieces), "\U0010fffd"]
        if self.count(pa.array(samples)).tolist() != [
            len(self._model.encode(s)) for s in samples
        ]:
            raise ValueError("the model must be plain BPE with byte fallback")

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        return np.flatnonzero(self._separable[data[:-1], data[1:]]) + 1

    def _count_chunk(self, chunk: str) -> int:
        """Count a chunk's tokens; out-of-vocabulary characters fall back to one token per byte."""
        ranks = self._ranks
        extra_bytes = sum(
            [len(symbol.encode()) - 1 for symbol in chunk if symbol not in ranks]
        )
        return len(chunk) + extra_bytes - count_merges(chunk, ranks)

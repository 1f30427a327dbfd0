"""Chunk-level caching, so that each distinct word is tokenized only once.

Texts are split at boundaries no token can span, which mostly yields single words. Arrow
deduplicates each batch's chunks and maps the results back, so Python only tokenizes cache misses.
"""

import os
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import regex

from tidemark.llm.batches import distinct, from_buffer, to_buffer

_MAX_CACHE_ENTRIES = 1_000_000
_MAX_CACHED_CHUNK_BYTES = 32

# Class of the character ending at a position, as far as the two preceding bytes determine it.
_UNCERTAIN, _NO_SPACE, _LETTER_OR_NUMBER = range(3)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class ChunkCache:
    """Applies ``compute`` to text chunks and memoizes the results in a bounded cache.

    ``find_splits`` returns the byte offsets at which a UTF-8 buffer may be split.
    """

    def __init__(
        self,
        find_splits: Callable[[np.ndarray], np.ndarray],
        compute: Callable[[list[str]], Iterable],
        result_type: pa.DataType,
    ):
        self._find_cuts = find_splits
        self._compute = compute
        self._result = result_type
        self._known: dict[bytes, object] = {}

    def apply(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the per-chunk results and the offsets that delimit each text's chunks."""
        data, bounds = to_buffer(texts)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[self._find_cuts(data)] = is_split[bounds] = True
        splits = np.flatnonzero(is_split)
        chunks, indices = distinct(from_buffer(data, splits))
        results = self._results(chunks.to_numpy(zero_copy_only=False).tolist())
        return pa.array(results, self._result).take(indices), np.searchsorted(
            splits, bounds
        )

    def joined(self, texts: pa.Array) -> pa.Array:
        """Return the concatenated binary chunk results for each text."""
        results, bounds = self.apply(texts)
        data, offsets = to_buffer(results)
        return from_buffer(data, offsets[bounds])

    def _results(self, chunks: list[bytes]) -> list:
        cache = self._known
        results = list(map(cache.get, chunks))
        misses = [i for i, result in enumerate(results) if result is None]
        for i, result in zip(
            misses, self._compute([chunks[i].decode() for i in misses])
        ):
            results[i] = result
            if len(chunks[i]) <= _MAX_CACHED_CHUNK_BYTES:
                cache[chunks[i]] = result
        # Evict the newest entries first, since frequent words tend to be cached early.
        if len(cache) > _MAX_CACHE_ENTRIES:
            for _ in range(len(cache) - _MAX_CACHE_ENTRIES * 3 // 4):
                cache.popitem()
        return results


def word_ends(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which words end.

    These are ASCII whitespace after non-whitespace, or one of ``.,;:!?`` after a letter or number.
    """
    required_class = _NEEDED_BEFORE[data]
    candidates = np.flatnonzero(required_class[2:] > 0) + 2
    return candidates[
        _ENDINGS[data[candidates - 2], data[candidates - 1]]
        >= required_class[candidates]
    ]


def _build_endings_table() -> np.ndarray:
    endings = np.full((256, 256), _NO_SPACE, np.uint8)
    characters = "".join(map(chr, range(0xD800)))
    # Two bytes only identify a character up to U+07FF; all whitespace is below U+D800.
    # A tokenizer may lowercase first, which makes a dotted capital I end in a combining mark.
    chars_by_class = {
        _LETTER_OR_NUMBER: [
            char for char in characters[:0x800] if char.lower().isalnum()
        ],
        _UNCERTAIN: regex.findall(r"\s", characters),
    }
    for char_class, members in chars_by_class.items():
        for *leading, last in map(str.encode, members):
            endings[leading[-1] if leading else slice(None), last] = char_class
    return endings


_ENDINGS = _build_endings_table()
_NEEDED_BEFORE = np.zeros(256, np.uint8)
_NEEDED_BEFORE[list(b" \t\n\r")] = _NO_SPACE
_NEEDED_BEFORE[list(b".,;:!?")] = _LETTER_OR_NUMBER

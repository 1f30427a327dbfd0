"""Helpers for processing text as contiguous byte buffers, in chunks of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 4 << 20

Data = TypeVar("Data")
Built = TypeVar("Built")


class Words(NamedTuple):
    """Words from a batch of texts. The words of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``.

    ``starts`` holds the byte offset of each word in the concatenated text buffer.
    """

    values: pa.Array
    bounds: np.ndarray
    starts: np.ndarray


def make_batched_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that passes whole texts to ``func``, about ``chunk_bytes`` at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in _slice_by_bytes(texts, chunk_bytes)]
        )

    return arrow_udf(apply, return_type)


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each has about ``chunk_bytes`` bytes in its ``text`` column."""
    for batch in batches:
        yield from (
            batch[chunk] for chunk in _slice_by_bytes(batch["text"], chunk_bytes)
        )


def cache_per_worker(
    spark: SparkSession, factory: Callable[[Data], Built], data: Data
) -> Callable[[], Built]:
    """Broadcast ``data`` and return a getter that calls ``factory(data)`` once per Python worker.

    ``data`` must be bounded in size. Workers retain broadcast values between tasks, so anything
    the cached object memoises is also reused across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["data"])
        return cache["built"]

    return get_or_create


def to_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``values`` and their ``len(values) + 1`` offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    data, offsets = to_buffer(texts)
    is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 4)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
    values = from_buffer(data[is_word_byte], sizes_to_bounds(ends - starts + 1))
    return Words(values, np.searchsorted(starts, offsets), starts)


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values in order of appearance, and each input's index into them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_segments(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment ID and position within its segment, given segment sizes."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_bounds(sizes)[segment_ids],
    )


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum the rows of each segment, or 0 if it is empty. The last offset must be ``len(values)``."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def _slice_by_bytes(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    _, offsets = to_buffer(texts)
    chunk_starts = np.flatnonzero(
        np.diff(offsets[:-1] // chunk_bytes, prepend=-1)
    ).tolist()
    return (slice(start, stop) for start, stop in pairwise([*chunk_starts, len(texts)]))

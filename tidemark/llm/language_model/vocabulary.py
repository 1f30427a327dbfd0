"""Tokenization, word counts, and the mapping from words to network symbols.

A text's tokens are its ASCII-lowercased words followed by an end-of-text token, represented by the
empty word. Each frequent word has a dedicated symbol. Every other word, seen or unseen, maps to a
spelling class by a hash of its leading bytes. The counts stay in a DataFrame; only a bounded subset
is collected to the driver.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, length, log2

from tidemark.llm.batches import distinct, split_batches, split_words, to_buffer
from tidemark.scratch import RollingCheckpoint

SMOOTHING = 0.1
NUM_SPELLING_CLASSES = 1024
FREQUENCY_SORT_KEYS = [("count", "descending"), ("word", "ascending")]

_CLASS_BYTES = 3
_MAX_COMMON_WORD_LENGTH = 64
_COUNT_BATCH_BYTES = 16 << 20


class Tokens(NamedTuple):
    """Dictionary-encoded tokens of a batch of texts.

    ``words`` are distinct, and text ``i`` consists of ``words[places[bounds[i]:bounds[i + 1]]]``.
    """

    words: pa.Array
    places: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """Word frequency statistics for a corpus.

    Attributes:
        counts: Every distinct ``word`` with its ``count``.
        tokens, size: The total and distinct token counts.
        common: The ``word`` and ``count`` of the most frequent words, by descending count.
        own_symbols: The number of common words that have a dedicated symbol.
        mass: The smoothed count of each symbol; a spelling class includes one unseen word.
    """

    counts: DataFrame
    tokens: int
    size: int
    common: pa.Table
    own_symbols: int
    mass: np.ndarray


def build_vocabulary(
    texts: DataFrame, own_symbols: int, common_words: int
) -> Vocabulary:
    """Count the tokens in the ``text`` column and collect up to ``common_words`` frequent words."""
    partial_counts_df = texts.mapInArrow(
        _count_words, "word binary, spelling int, count bigint"
    )
    counts_df = RollingCheckpoint().save(
        partial_counts_df.groupBy("word", "spelling").agg(F.sum("count").alias("count"))
    )
    # Use a bounded log-scale histogram to find a count threshold leaving at most common_words words.
    count_bin = floor(log2("count") * 4).alias("level")
    histogram = (
        counts_df.groupBy("spelling", count_bin)
        .agg(count("*"), F.sum("count"))
        .toArrow()
    )
    classes, bins, num_words, num_tokens = (column.to_numpy() for column in histogram)
    min_bin = np.count_nonzero(
        np.cumsum(np.bincount(bins, num_words)[::-1]) > common_words
    )
    common = counts_df.filter(
        (count_bin >= int(min_bin)) & (length("word") <= _MAX_COMMON_WORD_LENGTH)
    )
    common = common.toArrow().sort_by(FREQUENCY_SORT_KEYS)

    top_words = common[:own_symbols]
    top_mass = top_words["count"].to_numpy() + SMOOTHING
    class_mass = np.bincount(
        classes, num_tokens + SMOOTHING * num_words, NUM_SPELLING_CLASSES
    )
    class_mass = class_mass - np.bincount(
        top_words["spelling"].to_numpy(), top_mass, NUM_SPELLING_CLASSES
    )
    mass = np.concatenate([np.maximum(class_mass, 0) + SMOOTHING, top_mass])
    common = common.select(["word", "count"])
    return Vocabulary(
        counts_df,
        int(num_tokens.sum()),
        int(num_words.sum()),
        common,
        len(top_words),
        mass,
    )


def tokenize(texts: pa.Array) -> Tokens:
    """Split each text into ASCII-lowercased words and append an end-of-text token."""
    all_words = split_words(pc.ascii_lower(texts))
    words, word_ids = distinct(all_words.values)
    return Tokens(
        pa.concat_arrays([words, pa.array([b""])]),
        np.insert(word_ids, all_words.bounds[1:], len(words)),
        all_words.bounds + np.arange(len(all_words.bounds)),
    )


def find_word_indices(words: pa.Array, known: pa.ChunkedArray) -> np.ndarray:
    """Return each word's index in ``known``, or ``len(known)`` if it is missing."""
    return pc.index_in(words, known).fill_null(len(known)).to_numpy()


def words_to_symbols(
    words: pa.Array, common_idx: np.ndarray, own_symbols: int
) -> np.ndarray:
    """Map words to symbol ids, given their indices in the list of common words."""
    return np.where(
        common_idx < own_symbols,
        NUM_SPELLING_CLASSES + common_idx,
        _spelling_classes(words),
    )


def _spelling_classes(words: pa.Array) -> np.ndarray:
    data, bounds = to_buffer(words)
    data = np.pad(data, (0, _CLASS_BYTES))
    prefixes = np.zeros(len(words), np.uint32)
    for i in range(_CLASS_BYTES):
        prefixes = (prefixes << np.uint32(8)) + data[bounds[:-1] + i] * (
            i < np.diff(bounds)
        )
    hashes = (prefixes * np.uint32(0x9E3779B1)) >> np.uint32(22)
    return (hashes % NUM_SPELLING_CLASSES).astype(np.int32)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _COUNT_BATCH_BYTES):
        words, word_ids, _ = tokenize(batch["text"])
        classes = _spelling_classes(words)
        counts = np.bincount(word_ids)
        yield pa.record_batch({"word": words, "spelling": classes, "count": counts})

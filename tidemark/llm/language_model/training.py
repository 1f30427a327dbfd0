"""Distributed training on every token of a corpus, using parameter averaging.

Texts are split by hash into a few shards (``lots``). For each shard, every task starts from the
shared parameters and trains on its own partition. The results are averaged by tree aggregation,
weighted by token count. Only parameters are sent over the network; texts are never shuffled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit, pmod, xxhash64

from tidemark.llm.batches import split_batches
from tidemark.llm.columns import sanitize_text
from tidemark.llm.language_model.network import Network
from tidemark.llm.language_model.vocabulary import (
    Vocabulary,
    build_vocabulary,
    find_word_indices,
    words_to_symbols,
    tokenize,
)

# Keeps AdaGrad's initial updates small for rarely seen symbols.
_INITIAL_ACCUMULATOR = 3.0


@dataclass(frozen=True)
class LanguageModel:
    """A vocabulary and trained network. Unless saved, the word counts last only for the session."""

    vocabulary: Vocabulary
    network: Network


def train_model(
    documents: DataFrame,
    text: str = "text",
    own_symbols: int = 2048,
    width: int = 16,
    lots: int = 3,
    epochs: int = 1,
    rate: float = 0.15,
    common_words: int = 1 << 18,
    seed: int = 0,
) -> LanguageModel:
    """Build the vocabulary and train the network on all rows.

    A null text contributes only an end-of-text token, duplicate rows are counted each time, and
    empty input gives an untrained model. The ``own_symbols`` most frequent words get dedicated
    embeddings of dimension ``width``; other words share those of their spelling class. During
    scoring, each worker holds a table quadratic in the number of symbols (38 MB by default) and the
    counts of up to ``common_words`` words, which avoids a join for those words. The result depends
    slightly on how the input is partitioned.
    """
    texts = documents.select(sanitize_text(text).alias("text"))
    vocabulary = build_vocabulary(texts, own_symbols, common_words)
    network = Network(vocabulary.mass / vocabulary.mass.sum(), width)
    network.initialise(np.random.default_rng(seed))
    squared_grads = np.full_like(network.parameters, _INITIAL_ACCUMULATOR)
    top_words = pa.array(
        vocabulary.common["word"][: vocabulary.own_symbols].to_pylist(), pa.binary()
    )

    for step in range(epochs * lots):
        shard_df = texts.filter(pmod(xxhash64("text"), lit(lots)) == step % lots)
        train_fn = partial(
            _train_partition, network, squared_grads, top_words, rate, (seed, step)
        )
        results = shard_df.mapInArrow(train_fn, "weighted binary").rdd
        weighted_sums = results.treeAggregate(np.zeros(1), _accumulate_result, add)
        if weighted_sums[-1]:
            network.parameters[:], squared_grads[:] = np.split(
                weighted_sums[:-1] / weighted_sums[-1], 2
            )
    return LanguageModel(vocabulary, network)


def _train_partition(
    shared: Network,
    squares: np.ndarray,
    own: pa.Array,
    rate: float,
    seed: tuple[int, int],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train on one partition; yield ``[parameters, squared gradients, 1]`` times its token count."""
    network = Network(shared.shares, shared.width, shared.parameters.copy())
    rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
    squares, num_tokens = squares.copy(), 0
    for batch in split_batches(batches):
        words, word_ids, bounds = tokenize(batch["text"])
        symbols = words_to_symbols(words, find_word_indices(words, own), len(own))[
            word_ids
        ]
        network.learn(network.trigrams(symbols, bounds), squares, rate, rng)
        num_tokens += len(symbols)
    if num_tokens:
        weighted = num_tokens * np.concatenate(
            [network.parameters, squares, [1]], dtype=float
        )
        yield pa.record_batch({"weighted": [weighted.tobytes()]})


def _accumulate_result(sums: np.ndarray, result: Row) -> np.ndarray:
    return sums + np.frombuffer(result.weighted)

"""Log-probability scoring of full texts.

A word's probability is its symbol's conditional probability times the word's fraction of that
symbol's smoothed count. The probabilities of all words, including one unseen word per spelling
class, therefore sum to 1.
"""

from math import log, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    zeroifnull,
)

from tidemark.llm.batches import cache_per_worker, segment_sums, make_batched_udf
from tidemark.llm.columns import sanitize_text
from tidemark.llm.language_model.network import Network
from tidemark.llm.language_model.training import LanguageModel
from tidemark.llm.language_model.vocabulary import (
    SMOOTHING,
    find_word_indices,
    words_to_symbols,
    tokenize,
)
from tidemark.scratch import RollingCheckpoint

_PARTIAL_SCORE_FIELDS = {
    "tokens": "bigint",
    "known": "bigint",
    "log_counts": "double",
    "context": "double",
    "uncommon": "array<binary>",
}
_TOKEN_BATCH_SIZE = 1 << 15


def score_texts(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Score every row, dropping the text column and adding or replacing these columns:

    - ``n_tokens``: the word count plus one end-of-text token, so 1 for a null or empty text;
    - ``n_known``: the number of tokens that occur in the training data;
    - ``base_score``: the log10 probability under smoothed unigram counts;
    - ``score``: the log10 probability under the model. Divide by ``n_tokens`` to compare texts.

    Texts are never truncated, duplicate rows get the same scores, other columns may contain nulls,
    and empty input gives empty output. Uncommon words are shuffled, but the texts are not.
    """
    vocabulary = model.vocabulary
    network = model.network
    settings = {
        "common": vocabulary.common,
        "own_symbols": vocabulary.own_symbols,
        "network": (network.shares, network.width, network.parameters),
        "log_normalisers": network.log_normalisers(),
    }
    get_scorer = cache_per_worker(
        documents.sparkSession, lambda kwargs: _Scorer(**kwargs), settings
    )
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in _PARTIAL_SCORE_FIELDS.items()
    )
    partial_scores = make_batched_udf(
        lambda texts: get_scorer().sums(texts), f"struct<{fields}>"
    )(sanitize_text(text))

    other_columns = documents.drop(text).columns
    alias_to_name = {f"column_{i}": name for i, name in enumerate(other_columns)}
    scored_df = RollingCheckpoint().save(
        documents.select(
            *(_quoted_col(name).alias(alias) for alias, name in alias_to_name.items()),
            monotonically_increasing_id().alias("serial"),
            *(partial_scores[name].alias(name) for name in _PARTIAL_SCORE_FIELDS),
        )
    )
    # Uncommon words were scored as unseen. Add a correction for those found in the counts table.
    corrections_df = (
        scored_df.select("serial", explode("uncommon").alias("word"))
        .join(vocabulary.counts, "word")
        .groupBy("serial")
        .agg(
            count("*").alias("found"),
            expr(f"sum(log10(count / {SMOOTHING}D + 1)) AS gain"),
        )
    )
    log_counts = col("log_counts") + zeroifnull("gain")
    base_mass = vocabulary.tokens + SMOOTHING * (vocabulary.size + 1)
    score_columns = {
        "n_tokens": col("tokens"),
        "n_known": col("known") + zeroifnull("found"),
        "base_score": log_counts - col("tokens") * log10(base_mass),
        "score": log_counts
        - col("tokens") * log10(vocabulary.mass.sum())
        + col("context"),
    }
    passthrough = {
        name: col(alias)
        for alias, name in alias_to_name.items()
        if name.lower() not in score_columns
    }
    joined_df = scored_df.join(corrections_df, "serial", "left")
    return joined_df.select(
        *(column.alias(name) for name, column in (passthrough | score_columns).items())
    )


def _quoted_col(name: str) -> Column:
    return col("`{}`".format(name.replace("`", "``")))


class _Scorer:
    """Executor-side scorer that computes partial scores using only the common words' counts."""

    def __init__(
        self,
        common: pa.Table,
        own_symbols: int,
        network: tuple,
        log_normalisers: np.ndarray,
    ):
        self._common = common["word"]
        self._own_symbols = own_symbols
        self._log_counts = np.log10(
            np.append(common["count"].to_numpy(), 0) + SMOOTHING
        )
        self._network = Network(*network)
        self._log_normalisers = log_normalisers

    def sums(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``_PARTIAL_SCORE_FIELDS`` for each text."""
        words, word_ids, bounds = tokenize(texts)
        common_idx = find_word_indices(words, self._common)
        symbols = words_to_symbols(words, common_idx, self._own_symbols)[word_ids]
        trigrams = self._network.trigrams(symbols, bounds)
        batches = np.array_split(
            trigrams, len(symbols) // _TOKEN_BATCH_SIZE + 1, axis=1
        )
        log_ratios = [
            self._network.log_ratios(batch, self._log_normalisers) for batch in batches
        ]
        uncommon_idx = np.flatnonzero((common_idx == len(self._common))[word_ids])
        uncommon_bounds = np.searchsorted(uncommon_idx, bounds)
        columns = [
            np.diff(bounds),
            np.diff(bounds - uncommon_bounds),
            segment_sums(self._log_counts[common_idx][word_ids], bounds),
            segment_sums(np.concatenate(log_ratios), bounds, float) / log(10),
            pa.ListArray.from_arrays(
                uncommon_bounds, words.take(word_ids[uncommon_idx])
            ),
        ]
        return pa.StructArray.from_arrays(columns, list(_PARTIAL_SCORE_FIELDS))

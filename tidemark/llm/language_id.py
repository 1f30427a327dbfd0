"""Language identification for documents and for the spans of mixed-language documents.

Each word's candidate languages are restricted to those that use its script, then scored by
character n-grams. Viterbi decoding labels all words of a text jointly, with a penalty for each
language switch. Training counts the n-grams of all labeled rows in hash buckets, so the model has
a fixed size per language. Inference requires no shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tidemark.llm.batches import (
    Words,
    sizes_to_bounds,
    distinct,
    cache_per_worker,
    segment_sums,
    split_batches,
    make_batched_udf,
    split_words,
    to_buffer,
)
from tidemark.llm.columns import sanitize_text
from tidemark.llm.scripts import NO_LETTER, OTHER_LETTER, SCRIPT_COUNT, script_table
from tidemark.llm.viterbi import viterbi_decode
from tidemark.operators.columns import temp_column_name

UNDETERMINED = "und"

_MAX_NGRAM_ORDER = 4
_BUCKET_BITS = 17
_NUM_BUCKETS = 1 << _BUCKET_BITS
_SMOOTHING = 0.01
# A language uses a script if at least this fraction of its letters belong to that script.
_MIN_SCRIPT_SHARE = 0.01
_LOG_PROB_FLOOR = -1e9
_SCORE_BUFFER_BYTES = 32 << 20

_PREDICTION_FIELDS = ["lang_pred", "score", "spans"]
_SPAN_FIELDS = ["start", "end", "lang"]
_PREDICTION_SCHEMA = (
    "struct<lang_pred: string, score: double,"
    " spans: array<struct<start: int, end: int, lang: string>>>"
)


@dataclass(frozen=True)
class LanguageProfiles:
    """Trained n-gram and script profiles for a set of languages.

    Attributes:
        languages: Language names, in descending order of training text size.
        weights: The log-probability of each n-gram bucket in each language.
        written_in: For each script and language, whether the language uses the script.
    """

    languages: list[str]
    weights: np.ndarray
    written_in: np.ndarray


def train_language_profiles(
    labeled_df: DataFrame,
    text: str = "text",
    label: str = "lang",
    max_languages: int = 256,
) -> LanguageProfiles:
    """Train on all rows that contain a letter and have a label other than null or ``und``.

    Duplicate rows are counted each time. ``max_languages`` limits the model size, which is half a
    megabyte per language; more distinct labels raise ``ValueError``.
    """
    examples = labeled_df.select(sanitize_text(text), col(label).cast("string")).toDF(
        "text", "lang"
    )
    examples = examples.filter(col("lang") != UNDETERMINED)
    languages = examples.select("lang").distinct().limit(max_languages + 1).collect()
    if len(languages) > max_languages:
        raise ValueError(f"{label} has more than {max_languages} distinct values")
    languages = sorted(name for (name,) in languages)

    count_fn = partial(_count_features, languages=languages, scripts=script_table())
    counts_df = (
        examples.mapInArrow(count_fn, "cell bigint, count bigint")
        .groupBy("cell")
        .sum("count")
    )
    counts = np.zeros((len(languages), _NUM_BUCKETS + SCRIPT_COUNT))
    counts.put(*(column.to_numpy() for column in counts_df.toArrow()))
    ngrams, letters = counts[:, :_NUM_BUCKETS], counts[:, _NUM_BUCKETS:]
    letters[:, :OTHER_LETTER] = 0
    lang_ids = np.argsort(-letters.sum(1), kind="stable")[
        : np.count_nonzero(letters.sum(1))
    ]
    ngrams, letters = (
        matrix[lang_ids].T / matrix[lang_ids].sum(1) for matrix in (ngrams, letters)
    )
    weights = np.log((1 - _SMOOTHING) * ngrams + _SMOOTHING / _NUM_BUCKETS).astype(
        np.float32, "C"
    )
    return LanguageProfiles(
        [languages[i] for i in lang_ids], weights, letters >= _MIN_SCRIPT_SHARE
    )


def save_profiles(spark: SparkSession, profiles: LanguageProfiles, path: str) -> None:
    """Write profiles to a new Parquet directory, one row per language, for later reuse."""
    columns = {
        "place": np.arange(len(profiles.languages)),
        "lang": pa.array(profiles.languages, pa.string()),
        "weights": pa.array(list(profiles.weights.T), pa.list_(pa.float32())),
        "written_in": pa.array(profiles.written_in.T.tolist(), pa.list_(pa.bool_())),
    }
    spark.createDataFrame(pa.table(columns)).write.parquet(path)


def load_profiles(spark: SparkSession, path: str) -> LanguageProfiles:
    """Load profiles written by ``save_profiles``."""
    table = spark.read.parquet(path).toArrow().sort_by("place")
    weights, written_in = (
        np.asarray(table[name].combine_chunks().flatten()).reshape(-1, size).T.copy()
        for name, size in (("weights", _NUM_BUCKETS), ("written_in", SCRIPT_COUNT))
    )
    return LanguageProfiles(table["lang"].to_pylist(), weights, written_in)


def identify_languages(
    documents: DataFrame,
    profiles: LanguageProfiles,
    text: str = "text",
    penalty: float = 12.0,
) -> DataFrame:
    """Add ``spans``, ``lang_pred`` and a ``score`` from 0 to 1, computed on each full text.

    Each span has a ``lang`` and code point offsets from the ``start`` of its first word to the
    ``end`` of its last. Words in a script that no trained language uses are labeled ``und``.
    ``lang_pred`` is the trained language whose spans contain the most letters; ties go to the one
    with the most training text. ``score`` is that language's fraction of all letters, multiplied
    by its probability given those spans.

    A text that is null or has no letters is ``und`` with score 0 and no spans. With empty profiles,
    every text is ``und``. All rows are preserved, including duplicates, and empty input gives empty
    output. Existing columns with the output names are replaced. ``penalty`` is the log-likelihood
    cost of a language switch.
    """
    prediction = _predict_language(documents.sparkSession, profiles, text, penalty)
    return documents.withColumns(
        {name: prediction[name] for name in _PREDICTION_FIELDS}
    )


def filter_by_language_score(
    documents: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.5,
    text: str = "text",
    penalty: float = 12.0,
) -> DataFrame:
    """Keep rows for which ``identify_languages`` finds a language with at least ``min_score``.

    The rows are returned unchanged.
    """
    temp_col = temp_column_name()
    scored_df = documents.withColumn(
        temp_col, _predict_language(documents.sparkSession, profiles, text, penalty)
    )
    is_confident = (col(temp_col)["lang_pred"] != UNDETERMINED) & (
        col(temp_col)["score"] >= min_score
    )
    return scored_df.filter(is_confident).drop(temp_col)


class _NormalizedWords:
    """Lowercased words reduced to letters and marks, concatenated with a space around each."""

    def __init__(self, words: pa.Array, scripts: np.ndarray):
        lowercased = pc.utf8_lower(words.cast(pa.string()))
        data, _ = to_buffer(pc.binary_join_element_wise("", lowercased, " "))
        code_points = np.frombuffer(
            f"{data.tobytes().decode()} ".encode("utf-32-le"), np.uint32
        )
        self._points = code_points[
            (scripts[code_points] != NO_LETTER) | (code_points == 0x20)
        ]
        self.scripts = scripts[self._points]
        self.bounds = np.flatnonzero(self._points == 0x20)
        self.bounds[-1] += 1

    def grams(self) -> Iterator[np.ndarray]:
        """Yield each position's hash bucket per n-gram order, or ``_NUM_BUCKETS`` if no n-gram."""
        code_points = np.pad(self._points, (0, _MAX_NGRAM_ORDER), constant_values=0x20)
        size = len(self._points)
        non_space = code_points != 0x20
        hashes = np.zeros(size, np.uint32)
        is_valid = non_space[:size]
        for order in range(_MAX_NGRAM_ORDER):
            hashes = (hashes + code_points[order : order + size]) * np.uint32(
                0x9E3779B1
            )
            hashes ^= hashes >> np.uint32(15)
            if order:
                is_valid = (
                    non_space[1 : size + 1]
                    if order < 3
                    else is_valid & non_space[order - 1 :][:size]
                )
            yield np.where(
                is_valid, hashes >> np.uint32(32 - _BUCKET_BITS), _NUM_BUCKETS
            )

    def letters(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the scripts present and each word's letter count per script."""
        script_ids = (
            np.flatnonzero(np.bincount(self.scripts)[OTHER_LETTER:]) + OTHER_LETTER
        )
        counts = np.zeros((len(self.bounds) - 1, len(script_ids)), np.float32)
        for column, script in enumerate(script_ids):
            counts[:, column] = segment_sums(
                self.scripts == script, self.bounds, np.int32
            )
        return script_ids, counts


def _count_features(
    batches: Iterable[pa.RecordBatch], languages: list[str], scripts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero cells of a language-by-feature count matrix (n-grams, then scripts)."""
    counts = np.zeros((len(languages), _NUM_BUCKETS + SCRIPT_COUNT))
    for batch in split_batches(batches, 8 << 20):
        for language in batch["lang"].unique().tolist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            words, frequencies = split_words(texts).values.value_counts().flatten()
            if not len(words):
                continue
            normalized = _NormalizedWords(words, scripts)
            row = counts[languages.index(language)]
            frequencies = np.repeat(
                frequencies.to_numpy().astype(float), np.diff(normalized.bounds)
            )
            row[_NUM_BUCKETS:] += np.bincount(
                normalized.scripts, frequencies, SCRIPT_COUNT
            )
            for buckets in normalized.grams():
                row[:_NUM_BUCKETS] += np.bincount(buckets, frequencies, _NUM_BUCKETS)[
                    :_NUM_BUCKETS
                ]
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "count": counts.take(cells).astype(np.int64)})


def _predict_language(
    spark: SparkSession, profiles: LanguageProfiles, text: str, penalty: float
) -> Column:
    settings = {**vars(profiles), "scripts": script_table(), "penalty": penalty}
    get_classifier = cache_per_worker(
        spark, lambda kwargs: _LanguageClassifier(**kwargs), settings
    )
    batch_size = _SCORE_BUFFER_BYTES // max(len(profiles.languages) + 1, 4)
    return make_batched_udf(
        lambda texts: get_classifier().judge(texts), _PREDICTION_SCHEMA, batch_size
    )(sanitize_text(text))


class _LanguageClassifier:
    """Executor-side text classifier. The label index after the last language is ``und``."""

    def __init__(
        self,
        languages: list[str],
        weights: np.ndarray,
        written_in: np.ndarray,
        scripts: np.ndarray,
        penalty: float,
    ):
        self._names = pa.array([*languages, UNDETERMINED])
        # N-grams of different orders cover the same letters, so average them to avoid overcounting.
        self._weights = np.pad(weights, ((0, 1), (0, 0))) / np.float32(_MAX_NGRAM_ORDER)
        self._written_in = written_in
        self._scripts = scripts
        self._penalty = penalty

    def judge(self, texts: pa.Array) -> pa.Array:
        """Predict the language, score and spans of each text."""
        words = split_words(texts)
        vocabulary, word_ids = distinct(words.values)
        scores, letter_counts = self._score(vocabulary)
        valid_idx = np.flatnonzero((letter_counts > 0)[word_ids])
        scores = scores.take(word_ids[valid_idx], 0)
        letter_counts = letter_counts[word_ids[valid_idx]]
        bounds = np.searchsorted(valid_idx, words.bounds)
        labels = viterbi_decode(scores, bounds, self._penalty)

        span_bounds = np.union1d(bounds, np.flatnonzero(np.diff(labels)) + 1)
        span_labels = labels[span_bounds[:-1]]
        text_idx = np.searchsorted(bounds, span_bounds[:-1], "right") - 1
        letters_by_lang = np.zeros((len(texts), len(self._names)))
        np.add.at(
            letters_by_lang,
            (text_idx, span_labels),
            segment_sums(letter_counts, span_bounds, float),
        )
        total_letters = letters_by_lang.sum(1)
        letters_by_lang[:, -1] = 0
        best_labels = np.where(
            total_letters > 0, letters_by_lang.argmax(1), len(self._names) - 1
        )

        log_likelihoods = np.zeros_like(letters_by_lang)
        is_best = span_labels == best_labels[text_idx]
        np.add.at(
            log_likelihoods,
            text_idx[is_best],
            segment_sums(scores, span_bounds, float)[is_best],
        )
        best_idx = np.arange(len(texts)), best_labels
        posterior = np.exp(
            log_likelihoods[best_idx] - np.logaddexp.reduce(log_likelihoods, axis=1)
        )
        score = posterior * letters_by_lang[best_idx] / np.maximum(total_letters, 1)

        offsets = _span_offsets(
            texts,
            words,
            text_idx,
            valid_idx[span_bounds[:-1]],
            valid_idx[span_bounds[1:] - 1],
        )
        spans = pa.StructArray.from_arrays(
            [*offsets, self._names.take(span_labels)], _SPAN_FIELDS
        )
        spans = pa.ListArray.from_arrays(
            sizes_to_bounds(np.bincount(text_idx, minlength=len(texts))), spans
        )
        return pa.StructArray.from_arrays(
            [self._names.take(best_labels), score, spans], _PREDICTION_FIELDS
        )

    def _score(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's score per label, shifted so the best is 0, and its letter count."""
        normalized = _NormalizedWords(words, self._scripts)
        script_ids, script_counts = normalized.letters()
        letter_counts = script_counts.sum(1)
        coverage = script_counts @ self._written_in[script_ids]
        candidates = (coverage == coverage.max(1, initial=0, keepdims=True)) & (
            coverage > 0
        )
        weights = sum(self._weights.take(buckets, 0) for buckets in normalized.grams())
        scores = np.where(
            candidates, segment_sums(weights, normalized.bounds), _LOG_PROB_FLOOR
        )
        scores -= scores.max(1, initial=_LOG_PROB_FLOOR, keepdims=True)
        # Clip scores by word length so that a single name or loanword can't force a switch.
        scores = np.where(
            candidates, np.maximum(scores, -1 - letter_counts[:, None]), _LOG_PROB_FLOOR
        )
        und_scores = np.where(candidates.any(1), _LOG_PROB_FLOOR, 0)
        return np.column_stack([scores, und_scores]).astype(np.float32), letter_counts


def _span_offsets(
    texts: pa.Array,
    words: Words,
    text_idx: np.ndarray,
    first_word: np.ndarray,
    last_word: np.ndarray,
) -> list[np.ndarray]:
    """Return the start and end code point offsets of each span, relative to its text."""
    data, bounds = to_buffer(texts)
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    end = (
        words.starts[last_word]
        + pc.binary_length(words.values.take(last_word)).to_numpy()
    )
    text_start, start, end = (
        pos - np.searchsorted(continuations, pos)
        for pos in (bounds[text_idx], words.starts[first_word], end)
    )
    return [(start - text_start).astype(np.int32), (end - text_start).astype(np.int32)]

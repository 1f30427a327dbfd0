import math
import zlib
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    generate_sample_texts,
    make_documents_df,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_records, collect_rows
from tidemark.llm import jobs
from tidemark.llm.language_model import score_texts, train_model
from tidemark.llm.language_model.network import Network
from tidemark.llm.language_model.vocabulary import find_word_indices, words_to_symbols


def tokens_of(text):
    return [*(text or "").encode().lower().split(), b""]


def reference_unigram_scores(train_texts, texts):
    """Yield each text's token count, in-vocabulary token count and unigram log10 probability."""
    counts = Counter(token for text in train_texts for token in tokens_of(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for tokens in map(tokens_of, texts):
        score = math.fsum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        yield len(tokens), sum(token in counts for token in tokens), score


def compute_logits(network, first_symbol, second_symbol):
    embeddings = network.inputs
    position_weights = network.positions
    context_vector = (
        embeddings[first_symbol] @ position_weights[0]
        + embeddings[second_symbol] @ position_weights[1]
    )
    return network.outputs @ context_vector + network.bias


@pytest.fixture
def network():
    rng = np.random.default_rng(1)
    unigram_probs = rng.dirichlet(np.ones(5))
    return Network(
        unigram_probs, 3, rng.normal(0, 0.7, Network(unigram_probs, 3).parameters.shape)
    )


def test_nce_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    trigrams = rng.integers(5, size=(3, 8))
    noise = rng.integers(5, size=(2, 3))

    def nce_objective(delta):
        perturbed = Network(network.shares, 3, network.parameters + delta)
        total = 0
        for i, (first_symbol, second_symbol, target) in enumerate(trigrams.T):
            odds = np.exp(compute_logits(perturbed, first_symbol, second_symbol)) / 3
            total += (
                np.log(odds / (1 + odds))[target] - np.log1p(odds)[noise[i // 4]].sum()
            )
        return total

    steps = np.eye(len(network.parameters)) * 1e-6
    numerical_gradient = [
        (nce_objective(step) - nce_objective(-step)) / 2e-6 for step in steps
    ]
    assert network.gradient(trigrams, noise) == pytest.approx(
        numerical_gradient, abs=1e-4
    )


def test_probabilities_sum_to_one_in_every_context(network):
    trigrams = np.array(list(product(range(6), range(6), range(5)))).T
    ratios = np.exp(network.log_ratios(trigrams, network.log_normalisers()))
    assert ratios.reshape(36, 5) @ network.shares == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("common_words", [0, 40, 10**6])
def test_counts_are_exact_for_any_common_words_limit(spark, common_words):
    texts = generate_sample_texts()
    df = add_conflicting_columns(
        make_documents_df(spark, texts, [None] * len(texts)), "score", "word", "tokens"
    )
    model = train_model(
        make_documents_df(spark, texts[::2]), own_symbols=20, common_words=common_words
    )
    scored_df = score_texts(df, model)
    assert set(scored_df.columns) == {
        *df.columns,
        "n_tokens",
        "n_known",
        "base_score",
    } - {"text"}
    actual = collect_rows(
        scored_df.select("n_tokens", "n_known", "base_score", "score")
    )
    assert_same_rows(
        [row[:3] for row in actual], list(reference_unigram_scores(texts[::2], texts))
    )
    assert all(-math.inf < score < 0 for *_, score in actual)


def test_learns_word_order_and_matches_full_softmax_scores(spark):
    rng = Random(6)
    words = "one two three four five six seven eight nine".split()
    train_texts = [" ".join((words * 9)[rng.randrange(9) :][:60]) for _ in range(1500)]
    model = train_model(make_documents_df(spark, train_texts), own_symbols=6, epochs=3)
    texts = [" ".join(words), " ".join(words[::-1]), "nine ninety unseen"]
    ordered_row, reversed_row, _ = actual = sorted(
        collect_records(score_texts(make_documents_df(spark, texts), model))
    )
    assert (
        ordered_row.score > ordered_row.base_score + 3
        and reversed_row.score < reversed_row.base_score
    )

    network = model.network
    vocabulary = model.vocabulary
    counts = Counter(token for text in train_texts for token in tokens_of(text))
    for row, tokens in zip(actual, map(tokens_of, texts)):
        word_indices = find_word_indices(pa.array(tokens), vocabulary.common["word"])
        context, expected = [len(network.shares)] * 2, 0
        for token, symbol in zip(
            tokens, words_to_symbols(pa.array(tokens), word_indices, 6)
        ):
            weights = network.shares * np.exp(compute_logits(network, *context[-2:]))
            prob_given_symbol = (counts[token] + 0.1) / vocabulary.mass[symbol]
            expected += math.log10(weights[symbol] / weights.sum() * prob_given_symbol)
            context.append(symbol)
        assert row.score == pytest.approx(expected, abs=1e-3)


def test_model_learns_with_many_small_partitions(spark, corpus):
    texts = list(corpus.values())
    model = train_model(make_documents_df(spark, texts[100:]).repartition(8))
    actual = collect_records(score_texts(make_documents_df(spark, texts[:100]), model))
    assert (
        np.mean([(row.score - row.base_score) / row.n_tokens for row in actual]) > 0.1
    )


def test_handles_empty_input(spark):
    model = train_model(make_documents_df(spark, []))
    assert collect_rows(score_texts(make_documents_df(spark, []), model)) == []
    (row,) = collect_records(
        score_texts(make_documents_df(spark, ["new words"]), model)
    )
    assert row[:4] == (0, 3, 0, 0) and -math.inf < row.score < 0


def test_job_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir, corpus
):
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 10 == 0 for doc_id in corpus}
    train_texts = [text for doc_id, text in corpus.items() if not held_out[doc_id]]
    n_train_tokens = sum(len(tokens_of(text)) for text in train_texts)
    expected = [
        (doc_id, held_out[doc_id], n_tokens, n_known, n_train_tokens, base_score)
        for doc_id, (n_tokens, n_known, base_score) in zip(
            corpus, reference_unigram_scores(train_texts, corpus.values())
        )
    ]
    actual = collect_records(jobs.language_model_scores(spark, sample_dir))
    assert_same_rows([row[:6] for row in actual], expected)
    gains = [
        (row.score - row.base_score) / row.n_tokens for row in actual if row.held_out
    ]
    assert np.mean(gains) > 0.2 and np.mean(np.array(gains) > 0) > 0.95

import zlib
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.texts import (
    SYLLABLES,
    generate_sample_texts,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import make_df, collect_records, collect_rows
from tidemark.llm import jobs
from tidemark.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_profiles,
)
from tidemark.llm.viterbi import viterbi_decode

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def profiles(spark):
    rng = Random(1)
    rows = [
        (generate_text(rng, 300, lang), lang)
        for lang in [*SYLLABLES, "en"]
        for _ in range(5)
    ]
    rows += [
        (None, "en"),
        ("", "fr"),
        ("12 34", "digits"),
        ("ελληνικά", None),
        ("ไทย", "und"),
    ] * 2
    return train_language_profiles(
        add_conflicting_columns(make_df(spark, LABELLED_SCHEMA, rows), "cell")
    )


def test_viterbi_finds_optimal_path():
    rng = np.random.default_rng(3)
    offsets = np.cumsum([0, 0, 1, 6, 0, 6, *rng.integers(1, 7, 40)])
    scores = rng.integers(-6, 1, (offsets[-1], 3)).astype(float)
    labels = viterbi_decode(scores, offsets, 2.5)

    def score_path(start, path):
        n_switches = sum(a != b for a, b in pairwise(path))
        return (
            sum(scores[start + i, label] for i, label in enumerate(path))
            - 2.5 * n_switches
        )

    for start, stop in pairwise(offsets):
        best_score = max(
            score_path(start, path) for path in product(range(3), repeat=stop - start)
        )
        assert score_path(start, labels[start:stop]) == best_score


def test_spans_split_on_language_changes_but_ignore_single_loanword(spark, profiles):
    rng = Random(2)
    segments = {
        lang: generate_text(rng, n_words, lang)
        for lang, n_words in (("fr", 30), ("de", 90), ("ru", 1))
    }
    segments["und"] = "日本語"
    loanword_text = f"{generate_text(rng, 20)} {generate_text(rng, 1, 'fr')} {generate_text(rng, 20)}"
    texts = ["😀 12 " + " - ".join(segments.values()), loanword_text]
    mixed_row, loanword_row = collect_records(
        identify_languages(make_documents_df(spark, texts), profiles)
    )
    actual = [
        (span["lang"], mixed_row.text[span["start"] : span["end"]])
        for span in mixed_row.spans
    ]
    assert actual == list(segments.items())
    letter_counts = {
        lang: sum(map(str.isalpha, segment)) for lang, segment in segments.items()
    }
    assert mixed_row.lang_pred == "de"
    assert mixed_row.score == pytest.approx(
        letter_counts["de"] / sum(letter_counts.values())
    )
    assert (loanword_row.lang_pred, loanword_row.score, len(loanword_row.spans)) == (
        "en",
        1,
        1,
    )


def test_only_texts_without_letters_are_undetermined(spark, profiles):
    assert profiles.languages[0] == "en" and set(profiles.languages) == set(SYLLABLES)
    texts = [*generate_sample_texts(), "ελληνικά"]
    df = add_conflicting_columns(
        make_documents_df(spark, texts, [None] * len(texts)), "score", "spans"
    )
    result_df = identify_languages(df, profiles)
    assert result_df.columns == [*df.columns, "lang_pred"]
    predictions = collect_rows(result_df.select("lang_pred", "score", "spans"))
    for text, (lang, score, spans) in zip(texts, predictions, strict=True):
        assert any(map(str.isalpha, text or "")) == (lang != "und") == bool(spans)
        assert 0 <= score <= bool(spans)
    assert predictions[-1][:2] == ("en", 0)


def test_filter_drops_texts_in_unknown_languages(spark, profiles):
    texts = [generate_text(Random(3), 9, "ru"), None, "4 + 4", "ελληνικά κείμενα the"]
    df = add_conflicting_columns(make_documents_df(spark, texts), "score")
    assert collect_rows(filter_by_language_score(df, profiles)) == collect_rows(df)[:1]
    for texts_without_letters in ([], [None], ["", " "], ["1"]):
        assert (
            collect_rows(
                filter_by_language_score(
                    make_documents_df(spark, texts_without_letters), profiles
                )
            )
            == []
        )


def test_handles_empty_training_data_and_rejects_too_many_languages(spark):
    empty_profiles = train_language_profiles(make_df(spark, LABELLED_SCHEMA, []))
    result_df = identify_languages(
        make_documents_df(spark, ["some words", None]), empty_profiles
    )
    assert collect_rows(result_df.select("lang_pred", "score")) == [("und", 0)] * 2
    with pytest.raises(ValueError, match="more than 2"):
        train_language_profiles(
            make_df(spark, LABELLED_SCHEMA, [("a", lang) for lang in "xyz"]),
            max_languages=2,
        )


def test_job_accuracy_on_held_out_documents(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    true_labels = dict(collect_rows(table.select(["doc_id", "lang"])))
    predictions = collect_records(jobs.document_languages(spark, sample_dir))
    assert len(predictions) == len(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )

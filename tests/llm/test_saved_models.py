from random import Random

import pytest
from pyspark.errors import AnalysisException

from tests.llm.texts import make_documents_df, generate_text
from tests.support import assert_same_rows, make_df, collect_rows
from tidemark.llm.language_id import (
    identify_languages,
    train_language_profiles,
    load_profiles,
    save_profiles,
)
from tidemark.llm.language_model import load_model, save_model, score_texts, train_model

RNG = Random(11)
TRAINING_ROWS = [
    (generate_text(RNG, 400, lang), lang) for lang in ("fr", "en", "de", "en")
]
UNSEEN_TEXTS = [
    generate_text(RNG, 50, "de"),
    generate_text(RNG, 50, "fr") + " unheard-of",
    "",
    None,
]

parametrize_training_rows = pytest.mark.parametrize(
    "rows", [TRAINING_ROWS, []], ids=["trained", "empty"]
)


@parametrize_training_rows
def test_language_model_round_trip_preserves_scores(spark, tmp_path, rows):
    training_df = make_df(spark, "text string, lang string", rows)
    path = str(tmp_path / "model")
    model = train_model(training_df, own_symbols=8, common_words=16, lots=1)
    save_model(model, path)
    unseen_df = make_documents_df(spark, UNSEEN_TEXTS)
    expected = collect_rows(score_texts(unseen_df, model))
    assert_same_rows(score_texts(unseen_df, load_model(spark, path)), expected)
    with pytest.raises(AnalysisException, match="already exists"):
        save_model(model, path)


@parametrize_training_rows
def test_language_profiles_round_trip_preserves_predictions(spark, tmp_path, rows):
    profiles = train_language_profiles(make_df(spark, "text string, lang string", rows))
    unseen_df = make_documents_df(spark, UNSEEN_TEXTS)
    path = str(tmp_path / "profiles")
    save_profiles(spark, profiles, path)
    loaded_profiles = load_profiles(spark, path)
    assert loaded_profiles.languages == profiles.languages
    expected = identify_languages(unseen_df, profiles).collect()
    assert identify_languages(unseen_df, loaded_profiles).collect() == expected

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.texts import (
    generate_sample_texts,
    make_documents_df,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from tidemark.llm import jobs
from tidemark.llm.chunks import tokenizer_path
from tidemark.llm.token_counts import TokenCounter, count_merges, count_tokens

MODEL_PATH = tokenizer_path("piece_bpe_32k.model")
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)
COUNTER = TokenCounter(REFERENCE_TOKENIZER.serialized_model_proto())


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    assert count_merges("abcd", {"bc": 0, "ab": 1, "cd": 1}) == 1
    assert count_merges("abcd", {"bc": 2, "ab": 1, "cd": 1, "abcd": 0}) == 3
    assert count_merges("aaab", {"aa": 0, "ab": 1}) == 2
    assert count_merges("", {}) == 0


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text(" ▁\nthe.é"), min_size=1))
def test_token_counts_match_sentencepiece(texts):
    assert COUNTER.count(pa.array(texts)).tolist() == [
        len(REFERENCE_TOKENIZER.encode(t)) for t in texts
    ]


def test_count_tokens_handles_edge_cases_and_preserves_columns(spark):
    texts = generate_sample_texts()
    df = add_conflicting_columns(
        make_documents_df(spark, texts, [None] * len(texts)), "n_tokens"
    ).coalesce(1)
    result = count_tokens(df, MODEL_PATH)
    assert result.columns == df.columns
    assert collect_rows(result.select("n_tokens")) == [
        (len(REFERENCE_TOKENIZER.encode(t or "")),) for t in texts
    ]
    assert collect_rows(count_tokens(make_documents_df(spark, []), MODEL_PATH)) == []


def test_job_counts_tokens_for_every_document(spark, sample_dir, corpus):
    counts = zip(
        corpus.items(), map(len, REFERENCE_TOKENIZER.encode(list(corpus.values())))
    )
    expected = [
        (doc_id, len(text.encode()), count, count > 4096)
        for (doc_id, text), count in counts
    ]
    assert_same_rows(jobs.token_counts(spark, sample_dir), expected)

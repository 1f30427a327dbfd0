import hashlib
import sys
from random import Random

import pytest
import regex
import tiktoken

from tests.llm.texts import (
    generate_sample_texts,
    make_documents_df,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows
from tidemark.llm import jobs
from tidemark.llm.byte_bpe import (
    SPLIT_PATTERN,
    BacktrackingEncoder,
    decode,
    encode,
    read_ranks,
)
from tidemark.llm.chunks import tokenizer_path

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(tokenizer_path("byte_bpe_multi_50k.tiktoken"))


def test_token_ids_match_tiktoken_and_round_trip(spark, ranks):
    texts = generate_sample_texts()
    reference = make_tiktoken_encoding(ranks)
    df = add_conflicting_columns(
        make_documents_df(spark, texts, [None] * len(texts)), "ids", "decoded"
    ).coalesce(1)
    result_df = decode(encode(df, ranks), ranks)
    assert result_df.columns == df.columns
    expected = [
        (t, reference.encode_ordinary(t or ""), (t or "").encode()) for t in texts
    ]
    assert collect_rows(result_df.select("text", "ids", "decoded")) == expected


@pytest.mark.parametrize("seed", range(20))
def test_matches_tiktoken_for_arbitrary_merge_ranks(seed):
    # Random vocabularies contain tokens that no merge reaches, or whose parts have higher ranks.
    rng = Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(70)
    )
    ranks = SINGLE_BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    encoder = BacktrackingEncoder(ranks)
    reference = make_tiktoken_encoding(ranks)
    for _ in range(200):
        text = "".join(rng.choices("aaabbc", k=rng.randint(1, 40)))
        assert encoder.encode(text) == reference.encode_ordinary(text)


def test_pretokenization_matches_tiktoken_for_all_letters_and_numbers():
    # These tokens merge "a" or "1" with the next character only if both are in one regex match.
    pairs = (bytes([first, second]) for first in b"a1" for second in range(256))
    ranks = SINGLE_BYTE_RANKS | {pair: rank for rank, pair in enumerate(pairs, 256)}
    encoder = BacktrackingEncoder(ranks)
    reference = make_tiktoken_encoding(ranks)
    characters = regex.findall(
        r"[\p{L}\p{N}\s]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    texts = (f"a{character}\n1{character}" for character in characters)
    assert [
        text
        for text in texts
        if encoder.encode(text) != reference.encode_ordinary(text)
    ] == []


def test_encoding_scales_linearly_with_word_length():
    ranks = SINGLE_BYTE_RANKS | {b"a" * length: 254 + length for length in range(2, 8)}

    def count_pair_checks(length):
        encoder = BacktrackingEncoder(ranks)
        encoder.encode("a" * length)
        return sum(encoder._compatible.cache_info()[:2])

    assert count_pair_checks(100_000) <= 10.1 * count_pair_checks(10_000)


def test_invalid_token_ids_decode_to_null(spark):
    id_lists = [[104, 105], [], None, [104, None], [-1], [256], [2**40], [0xC3]]
    df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "ids array<bigint>"
    ).coalesce(1)
    expected = [b"hi", b"", None, None, None, None, None, b"\xc3"]
    assert collect_rows(decode(df, SINGLE_BYTE_RANKS)) == list(zip(id_lists, expected))


def test_invalid_utf8_is_encoded_as_replacement_character(spark):
    # The text is deliberately corrupted.
    encoded_df = encode(
        spark.sql("SELECT CAST(X'61FF' AS string) AS text"), SINGLE_BYTE_RANKS
    )
    assert collect_rows(encoded_df.select("ids")) == [(list("a�".encode()),)]


def test_handles_empty_input_and_rejects_incomplete_vocabulary(spark):
    assert (
        collect_rows(
            decode(
                encode(make_documents_df(spark, []), SINGLE_BYTE_RANKS),
                SINGLE_BYTE_RANKS,
            )
        )
        == []
    )
    with pytest.raises(ValueError, match="every single byte"):
        encode(make_documents_df(spark, []), {b"a": 0})


def test_job_encodes_each_document_once_without_shuffle(
    spark, sample_dir, corpus, ranks
):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = zip(
        corpus.items(),
        make_tiktoken_encoding(ranks).encode_ordinary_batch(list(corpus.values())),
    )
    expected = [
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for (doc_id, text), ids in encoded
    ]
    result_df = jobs.bpe_round_trip(spark, sample_dir)
    assert_same_rows(result_df, expected)
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("apply(") == 1
    )

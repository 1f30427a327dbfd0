import json
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.texts import (
    generate_sample_texts,
    make_documents_df,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, group_by_key, collect_records, collect_rows
from tidemark.llm import jobs
from tidemark.llm.chunks import tokenizer_path
from tidemark.llm.packing import decompose, tokenize, write_buckets

WORD_BPE, BYTE_BPE = map(tokenizer_path, ("word_bpe_49k.json", "byte_bpe_50k.json"))


def pack_ids(ids):
    return np.array(ids, "<u4").tobytes()


def reference_token_ids(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], False, False
    )
    return [[*encoding.ids, 2] for encoding in encodings]


@pytest.mark.parametrize("path", [WORD_BPE, BYTE_BPE], ids=["words", "bytes"])
def test_per_word_tokenization_matches_full_text_tokenization(spark, path):
    texts = generate_sample_texts()
    df = add_conflicting_columns(make_documents_df(spark, texts), "tokens").coalesce(1)
    expected = [(pack_ids(ids),) for ids in reference_token_ids(path, texts)]
    assert collect_rows(tokenize(df, path, 2).select("tokens")) == expected


def test_prefix_space_tokenizer_requires_full_text_tokenization(spark, tmp_path):
    config = json.loads(Path(BYTE_BPE).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(config))
    df = make_documents_df(spark, ["One, two.\nThree"])
    with pytest.raises(ValueError, match="by_word"):
        tokenize(df, str(path), 2)
    (ids,) = reference_token_ids(str(path), ["One, two.\nThree"])
    assert tokenize(df, str(path), 2, by_word=False).first().tokens == pack_ids(ids)


def test_decompose_splits_documents_into_power_of_two_chunks(spark, tmp_path):
    docs = [(size, pack_ids(range(size))) for size in range(70)] + [(99, None)]
    docs = add_conflicting_columns(
        spark.createDataFrame(docs, "doc_id long, tokens binary"), "length"
    )
    chunks = collect_records(decompose(docs, 16))
    chunks_by_doc = group_by_key(chunks, lambda chunk: chunk.doc_id)
    assert list(chunks_by_doc) == list(range(1, 70))
    for size, doc_chunks in chunks_by_doc.items():
        lengths = [16] * (size // 16) + [bit for bit in (8, 4, 2, 1) if size & bit]
        assert [(chunk.length, chunk.doc_tokens) for chunk in doc_chunks] == [
            (n, size) for n in lengths
        ]
        assert b"".join(chunk.tokens for chunk in doc_chunks) == pack_ids(range(size))
    assert all(
        c.tokens == pack_ids(range(c.start, c.start + 2**c.bucket)) for c in chunks
    )

    write_buckets(decompose(docs, 16), str(tmp_path / "out"))
    bucket_df = spark.read.parquet(str(tmp_path / "out" / "bucket=3"))
    assert collect_rows(bucket_df.groupBy("length").count()) == [(8, 32)]


def test_null_and_duplicate_doc_ids_get_distinct_sequence_ids(spark):
    chunks = collect_records(
        jobs.pack_documents(
            make_documents_df(spark, ["a b", "a b", None], [7, 7, None])
        )
    )
    assert [chunk[:3] for chunk in chunks] == [(7, 0, 2), (7, 2, 1)] * 2 + [
        (None, 0, 1)
    ]
    assert len({chunk.sequence_id for chunk in chunks}) == 5


def test_handles_empty_input_and_rejects_non_power_of_two_length(spark):
    assert collect_rows(jobs.pack_documents(make_documents_df(spark, []))) == []
    with pytest.raises(ValueError, match="power of two"):
        decompose(make_documents_df(spark, []), 3000)


def test_job_assigns_each_token_to_exactly_one_sequence(spark, sample_dir, corpus):
    expected = []
    for doc_id, ids in zip(corpus, reference_token_ids(WORD_BPE, corpus.values())):
        start = 0
        while start < len(ids):
            length = min(1 << (len(ids) - start).bit_length() - 1, 4096)
            checksum = zlib.crc32(pack_ids(ids[start : start + length]))
            expected.append((doc_id, start, length, checksum, len(ids), 0))
            start += length
    chunks = collect_records(jobs.packed_sequences(spark, sample_dir))
    assert_same_rows([(*chunk[:5], chunk.offset) for chunk in chunks], expected)
    assert len({chunk.sequence_id for chunk in chunks}) == len(chunks)

from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.texts import generate_text, add_conflicting_columns
from tests.support import make_arrow_table, group_by_key, collect_records, collect_rows
from tidemark.llm.chunks import tokenizer_path
from tidemark.scratch import materialize

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

RNG = Random(7)
LONG = generate_text(RNG, 20_000)
NOTICE = generate_text(RNG, 51)
FRENCH, GERMAN, NAMELESS = (
    generate_text(RNG, 300, lang) for lang in ("fr", "de", "fr")
)
ROWS = [
    *[(1, LONG, "en")] * 2,
    (2, LONG + " and more", "en"),
    (3, f"{FRENCH}<{NOTICE}>", "fr"),
    (4, f"({NOTICE}){GERMAN}", "de"),
    (5, NOTICE, None),
    (None, NAMELESS, None),
    (6, None, "en"),
    (7, "", None),
    (8, "12 + 34", "en"),
    (9, "ελληνικά κείμενα", None),
]
EXPECTED_TEXTS = {1: LONG, 3: f"{FRENCH}<>", 4: f"(){GERMAN}", None: NAMELESS}


def write_documents(directory, rows):
    table = make_arrow_table(
        DOCUMENT_SCHEMA, [(*row, None, row[1] and len(row[1]) or None) for row in rows]
    )
    pq.write_table(table, directory / "documents.parquet")
    return str(directory)


def test_each_stage_filters_previous_output_and_preserves_schema(spark, tmp_path):
    input_dir = write_documents(tmp_path, ROWS)
    docs = add_conflicting_columns(
        spark.read.parquet(input_dir), "score", "spans", "fingerprint", "tokens"
    )
    input_dtypes, ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, input_dir))
        assert docs.dtypes == input_dtypes
        ids_by_stage.append(
            sorted(doc_id or 0 for (doc_id,) in collect_rows(docs.select("doc_id")))
        )
    assert ids_by_stage == [[0, 1, 1, 2, 3, 4, 5], [0, 1, 3, 4, 5], [0, 1, 3, 4]]
    assert dict(collect_rows(docs.select("doc_id", "text"))) == EXPECTED_TEXTS
    assert docs.filter("n_chars != length(text)").isEmpty()


@pytest.mark.parametrize(
    ("rows", "cleaned"), [(ROWS, EXPECTED_TEXTS), ([], {})], ids=["odd", "empty"]
)
def test_sequences_match_tokenized_cleaned_documents(spark, tmp_path, rows, cleaned):
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    sequences = collect_records(
        corpus_pipeline.run(spark, write_documents(tmp_path, rows)).orderBy("start")
    )
    actual = {
        doc_id: np.frombuffer(
            b"".join(sequence.tokens for sequence in doc_sequences), "<u4"
        ).tolist()
        for doc_id, doc_sequences in group_by_key(
            sequences, lambda sequence: sequence.doc_id
        ).items()
    }
    assert actual == {
        doc_id: [*tokenizer.encode(text).ids, 2] for doc_id, text in cleaned.items()
    }

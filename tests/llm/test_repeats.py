import hashlib
import re
from collections import Counter
from random import Random

import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from tidemark.llm import jobs
from tidemark.llm.repeats import find_repeats, remove_repeats


def brute_force_repeats(texts, window_size):
    """Yield each text's repeated spans and the bytes that remain after removing them."""
    texts = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(t[i : i + window_size]) for i in range(len(t) - window_size + 1)]
        for t in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for text, doc_hashes in zip(texts, window_hashes):
        repeat_mask = bytearray(len(text))
        for i, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                repeat_mask[i : i + window_size] = b"\1" * window_size
        remaining = b"".join(
            text[slice(*run.span())] for run in re.finditer(b"\0+", repeat_mask)
        )
        yield [run.span() for run in re.finditer(b"\1+", repeat_mask)], remaining


def assert_matches_brute_force(df, texts, window_size, **kwargs):
    actual = find_repeats(df, window_size, **kwargs).select("text", "spans", "kept")
    actual = [
        (t, [tuple(span.values()) for span in spans], remaining)
        for t, spans, remaining in collect_rows(actual)
    ]
    assert_same_rows(
        actual,
        [
            (t, *result)
            for t, result in zip(texts, brute_force_repeats(texts, window_size))
        ],
    )


def generate_overlapping_texts(rng, window_size):
    """Generate texts sharing substrings below, at and above ``window_size``, in varying contexts."""

    def random_string(length):
        return "".join(rng.choices("abcé", k=length))

    source = random_string(12 * window_size)
    texts = [source]
    for _ in range(60):
        starts = [rng.randrange(10 * window_size) for _ in range(rng.randint(1, 3))]
        lengths = [rng.randint(window_size // 2, window_size + 2) for _ in starts]
        texts.append(
            "".join(
                random_string(3) + source[i : i + n] for i, n in zip(starts, lengths)
            )
        )
    common_substring = "".join(rng.choices("mnop", k=window_size - 3))
    return texts + [
        random_string(4) + common_substring + random_string(4) for _ in range(120)
    ]


@pytest.fixture
def scattered(spark):
    """Return a session in which runs of equal pairs often span Arrow batches and partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 23)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", 3)
    return session


@pytest.mark.parametrize(("size", "spacing"), [(13, 1), (40, None), (50, 24), (9, 9)])
def test_find_repeats_matches_brute_force(scattered, size, spacing):
    texts = generate_overlapping_texts(Random(size), size) + [
        text and text[:200] for text in EDGE_CASE_TEXTS
    ]
    assert_matches_brute_force(
        make_documents_df(scattered, texts),
        texts,
        size,
        spacing=spacing,
        part_bytes=150,
    )


def test_handles_edge_cases_at_typical_window_size(spark):
    rng = Random(5)
    a, b, c, d = (generate_text(rng, 200) for _ in range(4))
    texts = [
        *EDGE_CASE_TEXTS,
        a,
        a,
        f"<{b[:400]}>",
        f"({b[:400]})",
        f"<{c[:399]}>",
        f"({c[:399]})",
    ]
    texts += [
        "z" * 400,
        "y" * 401,
        f"{d}1{generate_text(rng, 30_000)}2{d}",
        "q" * 200_000,
    ]
    df = make_documents_df(spark, texts, [None] * 5 + [1] * (len(texts) - 5))
    assert_matches_brute_force(
        add_conflicting_columns(df, "spans", "kept", "digest", "offset"), texts, 400
    )


def test_remove_repeats_preserves_multibyte_characters_and_other_columns(spark):
    texts = ["1é shared words è2", "3ĩ shared words é4", None, "alone"]
    df = add_conflicting_columns(make_documents_df(spark, texts), "spans")
    deduped_df = remove_repeats(df, 10, spacing=5)
    assert deduped_df.columns == df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [*enumerate(["1éè2", "3ĩé4", None, "alone"])],
    )


def test_handles_empty_input_and_rejects_invalid_spacing(spark):
    assert collect_rows(find_repeats(make_documents_df(spark, []))) == []
    with pytest.raises(ValueError, match="spacing"):
        find_repeats(make_documents_df(spark, []), 10, spacing=11)


def test_job_matches_brute_force(spark, sample_dir, corpus):
    expected = [
        (
            doc_id,
            num_bytes,
            num_bytes - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, (spans, remaining) in zip(
            corpus, brute_force_repeats(corpus.values(), 400)
        )
        for num_bytes in [len(corpus[doc_id].encode())]
    ]
    assert_same_rows(jobs.repeated_passages(spark, sample_dir), expected)

from random import Random

import numpy as np
import pytest

from tests.llm.texts import (
    generate_sample_texts,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows
from tidemark.llm.fingerprints import (
    fingerprint,
    fingerprint_similarity,
    search,
    add_near_duplicate_counts,
)
from tidemark.llm.votes import compute_simhash

FINGERPRINT_SCHEMA = "doc_id bigint, fingerprint string"


@pytest.mark.parametrize("weighted", [False, True])
def test_simhash_sets_bits_with_positive_signed_sum(weighted):
    rng = np.random.default_rng(1)
    hashes = rng.integers(2**64, size=3000, dtype=np.uint64)
    hashes[1000:2000] = 2**64 - 1
    weights = (
        rng.integers(250, 256, 3000, np.uint64)
        if weighted
        else np.ones(3000, np.uint64)
    )
    offsets = np.array([0, 0, 1, 3, 258, 258, 1000, 2000, 3000, 3000])
    signs = (hashes[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)).astype(
        int
    ) * 2 - 1
    sums = [
        weights[start:stop].astype(int) @ signs[start:stop]
        for start, stop in zip(offsets, offsets[1:])
    ]
    expected = [
        sum(1 << int(bit) for bit in np.flatnonzero(total > 0)) for total in sums
    ]
    assert (
        compute_simhash(hashes, offsets, weights if weighted else None).tolist()
        == expected
    )


def test_fingerprint_is_independent_of_other_rows(spark):
    texts = generate_sample_texts()
    forward_rows, reversed_rows = (
        collect_rows(
            make_documents_df(spark, ordered_texts).select("text", fingerprint("text"))
        )
        for ordered_texts in (texts, texts[::-1])
    )
    assert forward_rows == reversed_rows[::-1] and len(set(forward_rows)) == len(
        set(texts)
    )
    assert all(
        (value == "0" * 32) != bool((t or "").encode().split())
        for t, value in forward_rows
    )


def test_similarity_increases_with_term_overlap(spark):
    rng = Random(4)
    words = generate_text(rng, 2000).split()
    other_words = generate_text(rng, 2000).split()
    variants = [
        " ".join(words[:n_shared] + other_words[n_shared:]).upper()
        for n_shared in (2000, 1960, 1000, 0)
    ]
    variants += [" ".join(words + ["again and again"] * 5000)]
    pairs_df = make_df(
        spark, "a string, b string", [(" ".join(words), text) for text in variants]
    )
    similarity_df = pairs_df.select(
        fingerprint_similarity(fingerprint("a"), fingerprint("b"))
    )
    same, edited, half, unrelated, padded = (
        value for (value,) in collect_rows(similarity_df)
    )
    assert same == 1 and min(edited, padded) > 0.85 > half > 0.58 > unrelated > 0.38


@pytest.mark.parametrize(
    ("radius", "leading_blocks", "tile_size"), [(6, 2, 16), (3, 1, 1000)]
)
def test_hamming_radius_search_matches_brute_force(
    spark, radius, leading_blocks, tile_size
):
    rng = Random(radius)
    values = [0, 2**128 - 1, *(rng.getrandbits(128) for _ in range(5))]
    for _ in range(300):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(128), rng.randint(0, radius + 1))
        )
        values.append(rng.choice(values[: rng.choice((1, 300))]) ^ flip_mask)
    rows = [
        *enumerate(values),
        (3, values[3]),
        (None, values[9]),
        (None, 12345 << 60 | 2**50 - 1),
    ]
    expected = [(1000, None, None), (1001, None, None)]
    for doc_id, value in rows:
        neighbour_ids = [
            other_id
            for other_id, other in rows
            if (value ^ other).bit_count() <= radius
        ]
        expected.append(
            (
                doc_id,
                len(neighbour_ids) - 1,
                min(set(neighbour_ids) - {None}, default=None),
            )
        )

    rows = [(doc_id, f"{value:032x}") for doc_id, value in rows] + [
        (1000, None),
        (1001, "xyz"),
    ]
    df = add_conflicting_columns(
        make_df(spark, FINGERPRINT_SCHEMA, rows), "n_near", "digits", "table"
    )
    result_df = add_near_duplicate_counts(
        df, radius, leading_blocks=leading_blocks, tile_size=tile_size
    )
    assert result_df.columns == [*df.columns, "first_near_id"]
    assert_same_rows(result_df.select("doc_id", "n_near", "first_near_id"), expected)

    pairs = {
        (f"{a:032x}", f"{b:032x}", (a ^ b).bit_count())
        for a in values[:20]
        for b in values
    }
    matches_df = search(df.filter("doc_id < 20 OR doc_id >= 1000"), df, radius)
    assert_same_rows(matches_df, [pair for pair in pairs if pair[2] <= radius])


def test_handles_empty_input_and_rejects_oversized_radius(spark):
    fingerprints_df = make_documents_df(spark, []).withColumn(
        "fingerprint", fingerprint("text")
    )
    assert (
        collect_rows(add_near_duplicate_counts(fingerprints_df))
        == collect_rows(search(fingerprints_df, fingerprints_df))
        == []
    )
    with pytest.raises(ValueError, match="radius"):
        add_near_duplicate_counts(fingerprints_df, 31)

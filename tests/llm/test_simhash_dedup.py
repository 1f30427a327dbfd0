from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.texts import (
    generate_sample_texts,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows
from tidemark.llm import jobs
from tidemark.llm.hamming_tiles import build_hamming_edges, choose_section_count
from tidemark.llm.simhash_dedup import (
    drop_near_duplicates,
    group_near_duplicates,
    simhash,
)


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    bit_counts = (np.count_nonzero(hashes & np.uint64(1 << bit)) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def brute_force_near_pairs(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def test_simhash_matches_reference_on_edge_cases(spark):
    texts = generate_sample_texts()
    actual = collect_rows(make_documents_df(spark, texts).select(simhash("text")))
    assert [value % 2**64 for (value,) in actual] == list(map(plain_simhash, texts))


@pytest.mark.parametrize(("radius", "tile_size"), [(4, 5), (4, 1000), (1, 20), (7, 20)])
def test_hamming_edges_preserve_components_with_fewer_edges(spark, radius, tile_size):
    rng, values = Random(radius), [0, -1, -(2**63)]
    values += [rng.getrandbits(63) for _ in range(20)]
    for _ in range(400):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 2))
        )
        values.append((rng.choice(values) ^ flip_mask) % 2**64 - 2**63 ^ -(2**63))
    values = set(values) | {12345 << 20 | low_bits for low_bits in range(256)}
    df = make_df(spark, "fingerprint bigint", [(value,) for value in values])
    edges = collect_rows(build_hamming_edges(df, radius, tile_size))
    pairs = brute_force_near_pairs(values, radius)
    assert reference_components(values, edges) == reference_components(values, pairs)
    assert len(edges) < len(pairs) / 2


@pytest.mark.parametrize(
    ("tile_size", "sections"), [(512, 1), (64, 2), (16, 3), (4, 4), (1, 5)]
)
def test_finds_all_edges_for_any_section_count(spark, tile_size, sections):
    rng, values = Random(tile_size), []
    for distance in [1, 2, 3, 4, 4, 4, 5] * 200:
        value = rng.getrandbits(64)
        values += [
            value,
            value ^ sum(1 << bit for bit in rng.sample(range(64), distance)),
        ]
    values = np.array(values, np.uint64)
    near_pair_indices = np.argwhere(
        np.triu(np.bitwise_count(values[:, None] ^ values) <= 4, 1)
    )
    signed = values.view(np.int64)
    df = make_df(spark, "fingerprint bigint", [(value,) for value in signed.tolist()])

    assert choose_section_count(len(values), tile_size) == sections
    edges = collect_rows(build_hamming_edges(df, 4, tile_size))
    assert set(map(frozenset, edges)) == set(
        map(frozenset, signed[near_pair_indices].tolist())
    )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rng = Random(2)
    long_text = generate_text(rng, 3000)
    short_text = generate_text(rng, 50)
    null_id_text = generate_text(rng, 50)
    rows = [
        (9, long_text),
        (4, long_text.upper() + " tail"),
        (None, long_text),
        (5, short_text),
        (5, short_text),
    ]
    rows += [(5, "another text"), (None, null_id_text), (8, None), (7, " "), (6, "")]
    df = add_conflicting_columns(
        make_documents_df(spark, *list(zip(*rows))[::-1]), "fingerprint", "leader"
    )
    components = [4, 4, 4, 5, 5, 5, None, 6, 6, 6]
    expected = [(doc_id, component) for (doc_id, _), component in zip(rows, components)]
    assert_same_rows(group_near_duplicates(df).drop("fingerprint"), expected)

    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [rows[i] for i in (1, 3, 5, 6, 9)]
    )


def test_handles_empty_input(spark):
    assert collect_rows(group_near_duplicates(make_documents_df(spark, []))) == []
    assert collect_rows(drop_near_duplicates(make_documents_df(spark, []))) == []


def test_job_matches_brute_force(spark, sample_dir, corpus):
    fingerprints = {doc_id: plain_simhash(text) for doc_id, text in corpus.items()}
    components = reference_components(
        fingerprints.values(), brute_force_near_pairs(set(fingerprints.values()), 4)
    )
    component_ids = {
        components[fingerprints[doc_id]]: doc_id
        for doc_id in sorted(fingerprints, reverse=True)
    }
    expected = [
        (doc_id, f"{value:016x}", component_ids[components[value]])
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(jobs.near_copy_groups(spark, sample_dir), expected)

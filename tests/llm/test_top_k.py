import math
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.llm.texts import add_conflicting_columns
from tests.support import assert_same_rows, collect_rows, run_reference_sql
from tidemark.llm import jobs
from tidemark.llm.top_k import quantize, top_k

INT64_MAX = 2**63 - 1


def make_embeddings_df(spark, rows, element_type="bigint"):
    return spark.createDataFrame(
        rows, f"vec_id bigint, embedding array<{element_type}>"
    )


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        negated_scores = [
            (
                max(
                    min(-sum(a * b for a, b in zip(query, vector)), INT64_MAX),
                    -INT64_MAX,
                ),
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(negated_scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize("tile_rows", [7, 1000])
def test_handles_ties_duplicates_and_ragged_vectors_for_any_tile_size(spark, tile_rows):
    rng = Random(3)
    rows = [
        (i, rng.choices(range(-2, 3), k=rng.choice((0, 3, 4, 4))))
        for i in range(-9, 60)
    ]
    rows += rows[:6] + [(3, [2, 2, 2, 2])]
    candidates_df = add_conflicting_columns(
        make_embeddings_df(spark, rows), "score", "vector", "shard"
    )
    actual = top_k(
        make_embeddings_df(spark, rows[::3]),
        candidates_df,
        9,
        tile_rows=tile_rows,
        fan_in=3,
    )
    assert_same_rows(actual, list(brute_force_top_k(rows[::3], rows, 9)))


@pytest.mark.parametrize("size", [2**29, 2**40])
def test_scores_are_exact_beyond_float_precision_and_saturate_at_int64(spark, size):
    rows = [
        (0, [size, 1]),
        (1, [size, 2]),
        (2, [size, 3]),
        (3, [-size, 0]),
        (4, [1, -size]),
    ]
    df = make_embeddings_df(spark, rows)
    assert_same_rows(top_k(df, df, 10), list(brute_force_top_k(rows, rows, 10)))


def test_ignores_invalid_rows(spark):
    invalid_rows = [
        (3, None),
        (4, [None, 1.0]),
        (5, [math.nan]),
        (6, [-math.inf]),
        (None, [9.0]),
    ]
    df = make_embeddings_df(
        spark, [(1, [0.5, -0.001]), (2, [2.0, 0.0]), *invalid_rows], "double"
    )
    assert_same_rows(top_k(df, df, 3), [(1, 1, 2, 1.0), (2, 1, 1, 1.0)])
    assert_same_rows(
        top_k(df, df, 1, skip_same_id=False), [(1, 1, 2, 1.0), (2, 1, 2, 4.0)]
    )
    quantized_df = df.select(quantize(col("embedding"), 256))
    assert collect_rows(quantized_df) == [
        ([128, -1],),
        ([512, 0],),
        *[(None,)] * 4,
        ([2304],),
    ]


def test_returns_no_rows_for_empty_input_or_self_match(spark):
    single_row_df = make_embeddings_df(spark, [(1, [1])])
    empty_df = make_embeddings_df(spark, [])
    for inputs in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (empty_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert collect_rows(top_k(*inputs, 5)) == []


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(sample_dir, "nearest_embeddings")
    assert_same_rows(jobs.nearest_embeddings(spark, sample_dir), expected)

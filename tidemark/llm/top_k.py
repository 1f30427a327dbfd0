"""Exact top-k maximum inner product search.

Queries are partitioned into blocks and candidates into shards. Each block-shard pair forms a tile,
which is scored by matrix multiplication and reduced to each query's top k by partial selection. The
lists are then merged by tree aggregation. Nothing is broadcast or collected, so both inputs can be
of any size.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tidemark.llm.batches import sizes_to_bounds
from tidemark.scratch import materialize
from tidemark.session import run_concurrently

_SCORE_BATCH_SIZE = 1 << 21
_INT64_MAX = np.iinfo(np.int64).max


def quantize(vector: Column, scale: float) -> Column:
    """Multiply each component by ``scale`` and floor it; return null if any is null or non-finite."""
    quantized = transform(vector, lambda value: floor(value.cast("double") * scale))
    return when(_is_finite_vector(vector), quantized)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector: str = "embedding",
    skip_same_id: bool = True,
    tile_rows: int = 16_384,
    fan_in: int = 32,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id, rank, vec_id, score``.

    Ranks start at 1 and ties go to the smaller id. With ``skip_same_id``, candidates with the
    query's own id are excluded. Ids must be integers. Rows with a null id, a null vector, or a null
    or non-finite component are dropped. Duplicate rows count separately, other columns are ignored,
    and shorter vectors are zero-padded. If both inputs hold integers, scores are exact and saturate
    at the 64-bit limits; otherwise they are doubles. If either input is empty, so is the result.

    A task holds about ``tile_rows`` vectors from each input. Candidates are shuffled once per query
    block, so set it as high as memory allows. Each merge combines at most ``fan_in`` lists.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1, and fan_in at least 2")
    inputs = queries, candidates
    element_types = [df.select(vector).schema[0].dataType.elementType for df in inputs]
    numeric_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    (queries, num_blocks), (candidates, num_shards) = run_concurrently(
        queries.sparkSession,
        *(
            partial(
                _assign_random_partitions,
                df,
                id_column,
                vector,
                numeric_type,
                tile_rows,
            )
            for df in inputs
        ),
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard, k, skip_same_id)

    def replicate_to_tiles(
        rows: DataFrame, partition_column: str, replica_column: str, num_replicas: int
    ):
        replica_ids = explode(sequence(lit(0), lit(num_replicas - 1))).alias(
            replica_column
        )
        return (
            rows.withColumnRenamed("part", partition_column)
            .select("*", replica_ids)
            .groupBy("block", "shard")
        )

    # Scores are negated so that an ascending sort puts the best entries first.
    schema = f"serial bigint, id bigint, shard int, best array<struct<cost: {numeric_type}, id: bigint>>"
    cogrouped = replicate_to_tiles(queries, "block", "shard", num_shards).cogroup(
        replicate_to_tiles(candidates, "shard", "block", num_blocks)
    )
    top_lists = cogrouped.applyInArrow(search, schema)
    while num_shards > 1:
        merged = F.slice(sort_array(flatten(collect_list("best"))), 1, k)
        parent_shard = floor(col("shard") / fan_in).alias("shard")
        top_lists = top_lists.groupBy("serial", "id", parent_shard).agg(
            merged.alias("best")
        )
        num_shards = ceil(num_shards / fan_in)
    return top_lists.select("id", posexplode("best")).selectExpr(
        "id AS query_id", "pos + 1 AS rank", "col.id AS vec_id", "0 - col.cost AS score"
    )


def _is_finite_vector(vector: Column) -> Column:
    return forall(vector, lambda value: F.abs(value.cast("double")) < float("inf"))


def _assign_random_partitions(
    rows: DataFrame, id_column: str, vector: str, number: str, tile_rows: int
) -> tuple[DataFrame, int]:
    """Return the valid rows with a pseudorandom partition id (``part``), and the partition count."""
    valid_rows = rows.filter(
        col(id_column).isNotNull() & _is_finite_vector(col(vector))
    ).select(
        monotonically_increasing_id().alias("serial"),
        col(id_column).cast("bigint").alias("id"),
        col(vector).cast(f"array<{number}>").alias("vector"),
    )
    valid_rows = materialize(valid_rows)
    num_partitions = max(ceil(valid_rows.count() / tile_rows), 1)
    return (
        valid_rows.withColumn(
            "part", pmod(xxhash64("serial"), lit(num_partitions)).cast("int")
        ),
        num_partitions,
    )


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, skip_same_id: bool
) -> pa.Table:
    shard = shard.sort_by("id")
    query_ids = block["id"].to_numpy()
    candidate_ids = shard["id"].to_numpy()
    queries = _to_matrix(block)
    candidates = _to_matrix(shard)
    score_dtype = queries.dtype
    dim = min(queries.shape[1], candidates.shape[1])
    exact_dtype = _choose_exact_dtype(queries, candidates, dim)
    queries = queries[:, :dim].astype(exact_dtype)
    candidates = candidates[:, :dim].astype(exact_dtype)

    k = min(k, len(candidate_ids))
    top_indices = np.empty((len(block), k), int)
    scores = np.empty((len(block), k), score_dtype)
    batch_size = _SCORE_BATCH_SIZE // (len(candidate_ids) + 1) + 1
    for start in range(0, len(block) if k else 0, batch_size):
        rows = slice(start, start + batch_size)
        products = queries[rows] @ candidates.T
        if exact_dtype is object:
            products = products.clip(-_INT64_MAX, _INT64_MAX)
        products = products.astype(score_dtype, copy=False)
        if skip_same_id:
            products[query_ids[rows, None] == candidate_ids] = (
                -np.inf if score_dtype == float else -_INT64_MAX - 1
            )
        top_indices[rows] = _top_k_indices(products, k)
        scores[rows] = np.take_along_axis(products, top_indices[rows], 1)

    is_valid = ~(skip_same_id & (candidate_ids[top_indices] == query_ids[:, None]))
    entries = pa.StructArray.from_arrays(
        [0 - scores[is_valid], candidate_ids[top_indices][is_valid]], ["cost", "id"]
    )
    top_lists = pa.ListArray.from_arrays(sizes_to_bounds(is_valid.sum(1)), entries)
    return block.select(["serial", "id", "shard"]).append_column("best", top_lists)


def _to_matrix(rows: pa.Table) -> np.ndarray:
    vectors = rows["vector"].combine_chunks()
    values = vectors.flatten().to_numpy()
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


def _choose_exact_dtype(queries: np.ndarray, candidates: np.ndarray, dim: int) -> type:
    """Return the fastest dtype that computes integer dot products without rounding or overflow."""
    max_abs = [
        np.abs(matrix.astype(float)).max(initial=0) for matrix in (queries, candidates)
    ]
    bound = 0 if queries.dtype == float else max_abs[0] * max_abs[1] * dim
    return np.float64 if bound < 2**52 else np.int64 if bound < 2**62 else object


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's top ``k`` scores, best first; ties go to the lower index."""
    threshold = np.partition(scores, -k, axis=1)[:, -k, None]
    is_above = scores > threshold
    is_tied = scores == threshold
    tie_slots = k - is_above.sum(1, keepdims=True)
    indices = np.nonzero(
        is_above | (is_tied & (is_tied.cumsum(1, dtype=np.int32) <= tie_slots))
    )[1].reshape(-1, k)
    indices = indices[:, ::-1]
    ascending_order = np.argsort(
        np.take_along_axis(scores, indices, 1), axis=1, kind="stable"
    )
    return np.take_along_axis(indices, ascending_order[:, ::-1], 1)

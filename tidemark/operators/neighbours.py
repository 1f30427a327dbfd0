"""Approximate nearest neighbour search by cosine similarity, using an inverted file (IVF) index.

The ``n`` vectors are clustered into about ``sqrt(n)`` cells, and each query probes only the cells
with the nearest centroids. The centroids are sent to every task: 10,000 for 100 million vectors.
Cells are grouped into buckets (the ``shelf`` column), so a vector is shuffled once per bucket
rather than once per cell.
"""

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    asc,
    broadcast,
    ceil,
    col,
    count_if,
    desc,
    explode,
    lit,
    transform,
)

from tidemark.operators.matrices import dense_to_matrix, to_lists
from tidemark.operators.picking import top_per_key
from tidemark.scratch import materialize

SEARCH_WIDTH = 3.5

# Number of vectors on each side of one matrix multiplication.
TILE_VECTORS = 2000

# Maximum number of vector components per task on each side (64 MB).
_TASK_VALUES = 8_000_000

# Number of partitions to use on each side even if the vectors would fit into fewer tasks.
_MIN_PARTITIONS = 4

# Leave headroom so that skewed cell sizes rarely push a bucket into a second task.
_BUCKET_FILL_RATIO = 0.8

_NEIGHBOUR_SCHEMA = "id bigint, neighbour bigint, similarity double"


def compute_search_params(
    num_vectors: int, width: float = SEARCH_WIDTH
) -> tuple[int, int]:
    """Return the number of cells and of probes per query for ``num_vectors`` distinct vectors."""
    num_cells = math.ceil(math.sqrt(num_vectors))
    return num_cells, min(math.ceil(width * math.sqrt(num_cells)), num_cells)


def nearest_neighbours(
    vectors: DataFrame,
    k: int,
    width: float = SEARCH_WIDTH,
    tile_vectors: int = TILE_VECTORS,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each ``id`` by its unit-length ``vector``.

    Returns ``id``, ``neighbour``, their exact ``similarity`` and the neighbour's rank as ``place``.
    Each query probes ``width * sqrt(num_cells)`` cells, so the fraction scanned falls as the data
    grows: by default 63% of a thousand vectors, 11% of a million. Increase ``width`` to improve
    recall, especially on data that doesn't cluster well.
    """
    vectors = materialize(vectors)
    # Among duplicate vectors, only the lowest k + 1 ids can be returned as neighbours.
    eligible = materialize(top_per_key(vectors, ["vector"], [asc("id")], k + 1))
    distinct_vectors = eligible.filter("place = 1")
    num_cells, num_probes = compute_search_params(distinct_vectors.count(), width)
    centroids = _fit_centroids(distinct_vectors, num_cells)
    candidates = _assign_cells(eligible.drop("place"), centroids, 1).withColumn(
        "seeks", lit(False)
    )
    queries = _assign_cells(vectors, centroids, num_probes).withColumn(
        "seeks", lit(True)
    )
    target_rows = max(math.ceil(vectors.count() / _MIN_PARTITIONS), tile_vectors)
    max_rows = min(target_rows, math.ceil(_TASK_VALUES / max(centroids.shape[-1], 1)))
    num_buckets = max(math.ceil(eligible.count() / (max_rows * _BUCKET_FILL_RATIO)), 1)
    partitioned = _split_buckets(
        materialize(candidates.union(queries)), num_buckets, max_rows
    )

    def search(partition: pa.Table) -> pa.Table:
        return _search_partition(partition, k, tile_vectors)

    matches = partitioned.groupBy("part").applyInArrow(search, _NEIGHBOUR_SCHEMA)
    return top_per_key(matches, ["id"], [desc("similarity"), asc("neighbour")], k)


def _fit_centroids(distinct_vectors: DataFrame, num_cells: int) -> np.ndarray:
    if num_cells < 2:
        return np.array([row.vector for row in distinct_vectors.take(1)])
    features = distinct_vectors.select(array_to_vector(col("vector")).alias("features"))
    model = KMeans(k=num_cells, initMode="random", maxIter=5, seed=1).fit(features)
    return np.array(model.clusterCenters())


def _rank_cells_by_distance(matrix: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argsort(
        (centroids**2).sum(axis=1) / 2 - matrix @ centroids.T, axis=1, kind="stable"
    )


def _assign_cells(
    vectors: DataFrame, centroids: np.ndarray, num_probes: int
) -> DataFrame:
    """Add a ``cells`` column with the ``num_probes`` nearest cells of each vector."""

    @arrow_udf("array<bigint>")
    def nearest_cells(batch: pa.Array) -> pa.Array:
        tiles = np.array_split(dense_to_matrix(batch), len(batch) // TILE_VECTORS + 1)
        nearest = (
            _rank_cells_by_distance(tile, centroids)[:, :num_probes] for tile in tiles
        )
        return pa.concat_arrays(list(map(to_lists, nearest)))

    return vectors.withColumn("cells", nearest_cells("vector"))


def _split_buckets(df: DataFrame, num_buckets: int, max_rows: int) -> DataFrame:
    """Shard buckets so each ``part`` has at most about ``max_rows`` candidates and queries each."""
    bucket_ids = array_distinct(transform("cells", lambda cell: cell % num_buckets))
    bucketed = df.withColumn("shelf", explode(bucket_ids))
    shards = bucketed.groupBy("shelf").agg(
        ceil(count_if("seeks") / max_rows).alias("seeker_shards"),
        ceil(count_if(~col("seeks")) / max_rows).alias("member_shards"),
    )
    return (
        bucketed.join(
            broadcast(shards.filter("seeker_shards > 0 AND member_shards > 0")), "shelf"
        )
        .selectExpr(
            "*",
            "pmod(xxhash64(id), if(seeks, seeker_shards, member_shards)) AS own",
            "explode(sequence(0, if(seeks, member_shards, seeker_shards) - 1)) AS other",
        )
        .selectExpr(
            "id",
            "vector",
            "seeks",
            f"filter(cells, cell -> cell % {num_buckets} = shelf) AS cells",
            "if(seeks, array(shelf, own, other), array(shelf, other, own)) AS part",
        )
    )


def _search_partition(partition: pa.Table, k: int, tile_vectors: int) -> pa.Table:
    """Return each query's top ``k`` candidates from the cells it probes in this partition."""
    ids = partition["id"].to_numpy()
    matrix = dense_to_matrix(partition["vector"])
    is_query = partition["seeks"].to_numpy()
    cells = pc.list_flatten(partition["cells"]).to_numpy()
    rows = np.repeat(
        np.arange(len(ids)), pc.list_value_length(partition["cells"]).to_numpy()
    )
    cell_order = np.lexsort((ids[rows], cells))

    def split_tiles(indices: np.ndarray) -> list[np.ndarray]:
        return [
            indices[start : start + tile_vectors]
            for start in range(0, len(indices), tile_vectors)
        ]

    matches = [(rows[:0], ids[:0], np.empty(0))]
    for cell in np.split(
        rows[cell_order], np.flatnonzero(np.diff(cells[cell_order])) + 1
    ):
        for queries, candidates in product(
            split_tiles(cell[is_query[cell]]), split_tiles(cell[~is_query[cell]])
        ):
            query_idx, candidate_idx, similarity = _top_k_similar(
                ids[queries], matrix[queries], ids[candidates], matrix[candidates], k
            )
            matches.append(
                (queries[query_idx], ids[candidates[candidate_idx]], similarity)
            )

    query_idx, neighbour, similarity = map(np.concatenate, zip(*matches))
    ranked = np.lexsort((neighbour, -similarity, query_idx))
    top_k = ranked[
        np.arange(len(ranked)) - np.searchsorted(query_idx[ranked], query_idx[ranked])
        < k
    ]
    return pa.table(
        {
            "id": ids[query_idx[top_k]],
            "neighbour": neighbour[top_k],
            "similarity": similarity[top_k],
        }
    )


def _top_k_similar(
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidate_ids: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, candidate indices and similarities of each query's top ``k`` matches.

    Self-matches are excluded.
    """
    similarity = queries @ candidates.T
    similarity[query_ids[:, None] == candidate_ids] = -np.inf
    rows = np.arange(len(queries))
    top_k = np.empty((len(queries), min(k, len(candidates))), np.int64)
    scores = np.empty(top_k.shape)
    for rank in range(top_k.shape[1]):
        top_k[:, rank] = similarity.argmax(axis=1)
        scores[:, rank] = similarity[rows, top_k[:, rank]]
        similarity[rows, top_k[:, rank]] = -np.inf
    is_valid = np.isfinite(scores)
    return np.nonzero(is_valid)[0], top_k[is_valid], scores[is_valid]

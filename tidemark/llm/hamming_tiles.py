"""Link all 64-bit fingerprints within a Hamming radius using exact tile-by-tile comparison.

The difference between two popcounts is a lower bound on the Hamming distance. The bound also holds
for each *section* (bit range) and is additive across sections. Fingerprints with equal popcounts in
every section form a *cell*, cells are partitioned into tiles, and two tiles are compared only if
their popcount differences sum to at most the radius.

Larger inputs need more sections to shrink a cell to the size of a tile, which also prunes a larger
fraction of pairs. Each task uses additional sections to prune within its tiles and reduces its
edges to a spanning forest, so a large cluster never emits all of its pairs.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from math import comb, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tidemark.llm.batches import sizes_to_bounds
from tidemark.scratch import materialize

# Starting bit offsets of the sections, in the order they are added as the section count grows.
_SECTION_BOUNDARIES = [0, 32, 16, 48, *range(8, 64, 16), *range(4, 64, 8)]
_SECTIONS_IN_TASK = 3
_COMPARISON_BATCH_SIZE = 1 << 16
_PAIRS_PER_TASK = 1 << 30
_TASKS_PER_HOST = 4
# NumPy copies rows that are shorter than its buffer, which takes longer than comparing them.
_NUMPY_BUFFER_SIZE = 64


def build_hamming_edges(
    fingerprints_df: DataFrame, radius: int, tile_size: int = 32_768
) -> DataFrame:
    """Return ``source``, ``target`` edges linking fingerprints within ``radius`` bits, transitively.

    The edges have the same connected components as the graph of all pairs within ``radius``.
    ``fingerprints_df`` must have distinct values in its ``fingerprint`` column and is scanned three
    times. Oversized cells are hash-partitioned so that no tile is much larger than ``tile_size``.
    """
    num_sections = choose_section_count(fingerprints_df.count(), tile_size)
    popcounts = {
        f"ones_{i}": _masked_bit_count(mask)
        for i, mask in enumerate(_build_section_masks(num_sections))
    }
    cell_cols = list(popcounts)
    tile_cols = [*popcounts, "part"]
    popcounts_df = fingerprints_df.select("fingerprint").withColumns(popcounts)
    num_tiles = ceil(count("*") / tile_size).alias("parts")
    cells_df = materialize(
        popcounts_df.groupBy(*cell_cols).agg(count("*").alias("size"), num_tiles)
    )
    tiles_df = materialize(
        popcounts_df.join(cells_df, cell_cols)
        .groupBy(*cell_cols, pmod(xxhash64("fingerprint"), "parts").alias("part"))
        .agg(collect_list("fingerprint").alias("members"))
        .select(struct(*tile_cols).alias("tile"), "members")
    )

    candidates_df = materialize(_candidate_tile_pairs(cells_df, cell_cols, radius))
    num_partitions = (
        int(candidates_df.agg(F.sum("pairs")).first()[0] or 0) // _PAIRS_PER_TASK + 1
    )
    # Probe-side (guest) tiles are shuffled once per pair, build-side (host) tiles once per task.
    probe_df = candidates_df.join(tiles_df.toDF("guest", "b"), "guest")
    probe_df = probe_df.withColumn(
        "salt", pmod(xxhash64("guest"), lit(_TASKS_PER_HOST))
    )
    salts = expr(f"explode(sequence(0L, {_TASKS_PER_HOST - 1}))")
    build_df = tiles_df.toDF("host", "a").withColumn("salt", salts)
    probe_df, build_df = (
        df.repartition(num_partitions, "host", "salt") for df in (probe_df, build_df)
    )
    pairs_df = probe_df.join(build_df.hint("shuffle_hash"), ["host", "salt"]).select(
        "a", "b"
    )
    compute_edges = partial(
        _compute_tile_edges,
        masks=_build_section_masks(num_sections + _SECTIONS_IN_TASK),
        radius=radius,
    )
    return pairs_df.mapInArrow(compute_edges, "source bigint, target bigint")


def choose_section_count(num_fingerprints: int, tile_size: int) -> int:
    """Return the fewest sections for which a random fingerprint's cell is at most half a tile."""
    max_sections = len(_SECTION_BOUNDARIES) - _SECTIONS_IN_TASK
    for num_sections in range(1, max_sections):
        widths = np.bitwise_count(_build_section_masks(num_sections)).tolist()
        collision_prob = prod(comb(2 * width, width) / 4**width for width in widths)
        if num_fingerprints * collision_prob <= tile_size / 2:
            return num_sections
    return max_sections


def _build_section_masks(num_sections: int) -> np.ndarray:
    bounds = pairwise([*sorted(_SECTION_BOUNDARIES[:num_sections]), 64])
    return np.array([(1 << end) - (1 << start) for start, end in bounds], np.uint64)


def _masked_bit_count(mask: np.uint64) -> Column:
    return bit_count(col("fingerprint").bitwiseAND(int(mask.view(np.int64))))


def _candidate_tile_pairs(
    cells_df: DataFrame, cell_cols: list[str], radius: int
) -> DataFrame:
    """Return candidate tile pairs (``host``, ``guest``) and their estimated comparisons (``pairs``).

    Neighboring cells are enumerated by varying one popcount at a time within the remaining radius.
    """

    def explode_tiles(df: DataFrame, output_col: str) -> DataFrame:
        exploded_df = df.withColumn("part", expr("explode(sequence(0, parts - 1))"))
        return exploded_df.withColumn(output_col, struct(*cell_cols, "part"))

    neighbors_df = explode_tiles(cells_df, "host").selectExpr(
        *cell_cols, "host", "size / parts AS host_size", f"{min(radius, 64)} AS slack"
    )
    for prefix_len, count_col in enumerate(cell_cols, 1):
        neighbors_df = (
            neighbors_df.withColumn("step", expr("explode(sequence(-slack, slack))"))
            .withColumns(
                {
                    count_col: expr(f"{count_col} + step"),
                    "slack": expr("slack - abs(step)"),
                }
            )
            .join(
                cells_df,
                cell_cols[:prefix_len],
                "left_semi" if prefix_len < len(cell_cols) else "inner",
            )
        )
    # Keep each pair once, with the larger tile as the host so that it is shuffled less often.
    dedup_condition = (
        "host_size > size / parts OR (host_size = size / parts AND host <= guest)"
    )
    pairs_df = explode_tiles(neighbors_df, "guest").filter(dedup_condition)
    return pairs_df.selectExpr("host", "guest", "host_size * size / parts AS pairs")


def _compute_tile_edges(
    batches: Iterable[pa.RecordBatch], masks: np.ndarray, radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tile_pair in zip(batch["a"], batch["b"]):
            a, b = (tile.values.to_numpy().view(np.uint64) for tile in tile_pair)
            nodes = np.concatenate([a, b]).view(np.int64)
            roots = np.arange(len(a) + len(b))
            with np.errstate():
                np.setbufsize(_NUMPY_BUFFER_SIZE)
                for a_idx, b_idx in _find_near_pairs(a, b, masks, radius):
                    roots = _union_components(roots, a_idx, len(a) + b_idx)
            non_roots = np.flatnonzero(nodes[roots] != nodes)
            if len(non_roots):
                yield pa.record_batch(
                    {"source": nodes[non_roots], "target": nodes[roots[non_roots]]}
                )


def _find_near_pairs(
    a: np.ndarray, b: np.ndarray, masks: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices in ``a`` and ``b`` of pairs within ``radius``, in bounded batches."""
    (a_order, a_counts, a_sizes), (b_order, b_counts, b_sizes) = _group_by_cell(
        a, masks
    ), _group_by_cell(b, masks)
    a = a[a_order, None]
    b = b[b_order]
    bounds = sizes_to_bounds(a_sizes).tolist()
    buffer = np.empty(max(_COMPARISON_BATCH_SIZE, len(b)), np.uint64)
    is_near_cell = (
        sum(
            abs(a_count[:, None] - b_count)
            for a_count, b_count in zip(a_counts, b_counts)
        )
        <= radius
    )
    for cell in np.flatnonzero(is_near_cell.any(1)):
        is_candidate = is_near_cell[cell].repeat(b_sizes)
        candidates = b[is_candidate]
        batch_size = len(buffer) // len(candidates)
        for start in range(bounds[cell], bounds[cell + 1], batch_size):
            a_batch = a[start : min(start + batch_size, bounds[cell + 1])]
            diff_bits = buffer[: len(a_batch) * len(candidates)].reshape(
                len(a_batch), len(candidates)
            )
            distances = np.bitwise_count(np.bitwise_xor(a_batch, candidates, diff_bits))
            if distances.min() <= radius:
                row, column = np.divmod(
                    np.flatnonzero(distances <= radius), len(candidates)
                )
                yield a_order[start + row], b_order[is_candidate][column]


def _group_by_cell(
    tile: np.ndarray, masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort a tile by cell, and each cell's section popcounts and size."""
    popcounts = np.bitwise_count(tile & masks[:, None]).view(np.int8)
    order = np.lexsort(popcounts)
    popcounts = popcounts.take(order, 1)
    cell_starts = np.flatnonzero(
        np.r_[True, (popcounts[:, 1:] != popcounts[:, :-1]).any(0)]
    )
    return order, popcounts[:, cell_starts], np.diff(cell_starts, append=len(tile))


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each (left, right) pair using union-find with path compression."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots

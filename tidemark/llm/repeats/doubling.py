"""Prefix doubling with discarding (Manber and Myers, 1993; Dementiev and others, 2008).

After each iteration, two suffixes have the same rank if their first ``known`` bytes match. An
iteration pairs each suffix's rank with the rank ``known`` bytes ahead, sorts the pairs in Spark,
and reranks them. A suffix with a unique pair is discarded, as no longer prefix can be repeated.
The sort's range partitioning may split equal pairs, so a passage in every document causes no skew.

The suffix array is sparse: it holds the positions selected by ``sampling``, at most ``spacing``
apart. This has two consequences. First, the partner is a sampled position shortly before the exact
offset, so the few bytes that the two ranks don't cover are added to the sort key as ``rest``.
Second, doubling stops ``spacing - 1`` bytes short of the threshold, at the *core* that starts at a
window's first sample. A final step adds the flanking bytes on both sides to resolve each individual
window. With a spacing of 1 this is the standard algorithm.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import any_value, count, expr, monotonically_increasing_id
from xxhash import xxh64_intdigest

from tidemark.llm.batches import (
    sizes_to_bounds,
    distinct,
    from_buffer,
    split_batches,
    to_buffer,
    expand_segments,
)
from tidemark.llm.repeats.sampling import SLICE_BYTES, compute_minimizers
from tidemark.llm.repeats.spans import merge_spans
from tidemark.operators.hot_keys import join_aggregate
from tidemark.scratch import RollingCheckpoint

Batches = Iterable[pa.RecordBatch]

_SORT_KEY = ["rank", "partner", "rest"]
# ``copied`` marks suffixes whose piece occurs more than once, so all of its content is repeated.
_PAIRS_SCHEMA = "rank bigint, partner bigint, rest binary, copied boolean, piece bigint, position int"
_WINDOW_BATCH_SIZE = 1 << 19


def find_repeated_spans(pieces: DataFrame, min_length: int, spacing: int) -> DataFrame:
    """Return the ``spans`` covered by repeated windows in each piece of ``text``, by ``digest``."""
    prefix_lengths = [min_length - spacing + 1]
    while prefix_lengths[0] // 2 >= max(spacing - 1, 1):
        prefix_lengths.insert(0, (prefix_lengths[0] + 1) // 2)
    pair_builder = _PairBuilder(min_length, spacing, gram=min(prefix_lengths[0], 8))

    checkpoint = RollingCheckpoint()
    state = checkpoint.save(
        pieces.groupBy("digest")
        .agg(any_value("text").alias("text"), (count("*") > 1).alias("copied"))
        .withColumn("piece", monotonically_increasing_id())
    )
    for known, wanted in pairwise([0, *prefix_lengths]):
        build_pairs = (
            partial(pair_builder.doubled, known=known)
            if known
            else pair_builder.initial
        )
        ranks = _rerank(
            state.mapInArrow(partial(build_pairs, wanted=wanted), _PAIRS_SCHEMA)
        )
        ranks_by_piece = ranks.groupBy("piece").agg(
            expr("collect_list(struct(position, rank)) ranks")
        )
        state = checkpoint.save(state.drop("ranks").join(ranks_by_piece, "piece"))
        if state.isEmpty():
            break

    flanked_cores = _range_sort_pairs(
        state.mapInArrow(pair_builder.flanked, _PAIRS_SCHEMA)
    )
    resolve = partial(_resolve_windows, spacing=spacing)
    windows = RollingCheckpoint().save(
        flanked_cores.mapInArrow(resolve, f"{_PAIRS_SCHEMA}, windows int")
    )
    boundary_windows = windows.filter("rank IS NOT NULL")
    duplicate_keys = boundary_windows.groupBy(*_SORT_KEY).count().filter("count > 1")
    repeated_windows = windows.filter("rank IS NULL").unionByName(
        join_aggregate(
            boundary_windows.filter("NOT copied"),
            duplicate_keys,
            _SORT_KEY,
            "left_semi",
        )
    )
    end_expr = f"position + windows + {min_length - 1} AS end"
    spans = merge_spans(
        repeated_windows.selectExpr("piece", "position AS start", end_expr), ["piece"]
    )
    return spans.join(state.select("piece", "digest"), "piece").drop("piece")


class _PairBuilder:
    """Builds sortable pairs from text pieces and the ``ranks`` of their remaining suffixes."""

    def __init__(self, min_length: int, spacing: int, gram: int):
        self._min_length = min_length
        self._spacing = spacing
        self._gram = gram

    def initial(self, batches: Batches, wanted: int) -> Iterator[pa.RecordBatch]:
        """Yield each sampled suffix with its first ``wanted`` bytes."""
        for batch in split_batches(batches, SLICE_BYTES):
            data, bounds = to_buffer(batch["text"])
            hashes, minimizers = compute_minimizers(data, self._gram, self._spacing)
            offsets = minimizers[
                (np.diff(minimizers, prepend=-1) > 0) & (minimizers < len(data))
            ]
            offsets = offsets[
                offsets + wanted <= bounds[np.searchsorted(bounds, offsets, "right")]
            ]
            rest = _slice_bytes(data, offsets, np.full(len(offsets), wanted))
            yield _build_pair_batch(
                batch,
                bounds,
                offsets,
                hashes[offsets].view(np.int64),
                np.zeros_like(offsets),
                rest,
            )

    def doubled(
        self, batches: Batches, known: int, wanted: int
    ) -> Iterator[pa.RecordBatch]:
        """Pair each suffix with the partner that extends it to ``wanted`` bytes, if still ranked."""
        for batch, data, bounds, minimizers, offsets, ends, ranks in self._suffixes(
            batches
        ):
            suffix_idx = np.flatnonzero(offsets + wanted <= ends)
            partner_offsets = minimizers[
                offsets[suffix_idx] + wanted - known - self._spacing + 1
            ]
            partner_idx = np.searchsorted(offsets, partner_offsets).clip(
                max=len(offsets) - 1
            )
            has_partner = offsets[partner_idx] == partner_offsets
            suffix_idx = suffix_idx[has_partner]
            partner_idx = partner_idx[has_partner]
            rest = _slice_bytes(
                data,
                offsets[partner_idx] + known,
                offsets[suffix_idx] + wanted - offsets[partner_idx] - known,
            )
            yield _build_pair_batch(
                batch,
                bounds,
                offsets[suffix_idx],
                ranks[suffix_idx],
                ranks[partner_idx],
                rest,
            )

    def flanked(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield each core with the bytes that its windows cover before and after it.

        Here ``position`` is the start of the first window and ``partner`` its distance to the core.
        """
        for batch, data, bounds, minimizers, offsets, ends, ranks in self._suffixes(
            batches
        ):
            starts = bounds[np.searchsorted(bounds, offsets, "right") - 1]
            first = np.maximum(np.searchsorted(minimizers, offsets), starts)
            last = np.minimum(
                np.searchsorted(minimizers, offsets, "right") - 1,
                ends - self._min_length,
            )
            offsets, ranks, first, last = (
                column[first <= last] for column in (offsets, ranks, first, last)
            )
            core_end = offsets + self._min_length - self._spacing + 1
            right_flank = _slice_bytes(
                data, core_end, last + self._min_length - core_end
            )
            rest = pc.binary_join_element_wise(
                _slice_bytes(data, first, offsets - first), right_flank, b""
            )
            yield _build_pair_batch(batch, bounds, first, ranks, offsets - first, rest)

    def _suffixes(self, batches: Batches) -> Iterator[tuple]:
        """Yield each buffer with the starts, ends and ranks of its suffixes, in offset order."""
        for batch in split_batches(batches, SLICE_BYTES):
            data, bounds = to_buffer(batch["text"])
            _, minimizers = compute_minimizers(data, self._gram, self._spacing)
            row_idx, _ = expand_segments(batch["ranks"].value_lengths().to_numpy())
            positions, ranks = (
                field.to_numpy() for field in batch["ranks"].flatten().flatten()
            )
            offsets = bounds[row_idx] + positions
            order = np.argsort(offsets)
            yield batch, data, bounds, minimizers, offsets[order], bounds[
                row_idx + 1
            ], ranks[order]


def _slice_bytes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    width = max(sizes.max(initial=0), 1)
    windows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    return from_buffer(
        windows[np.arange(width) < sizes[:, None]], sizes_to_bounds(sizes)
    )


def _build_pair_batch(
    batch: pa.RecordBatch, bounds: np.ndarray, offsets: np.ndarray, *key_columns
) -> pa.RecordBatch:
    row_idx = np.searchsorted(bounds, offsets, "right") - 1
    piece_columns = {name: batch[name].take(row_idx) for name in ("copied", "piece")}
    position = (offsets - bounds[row_idx]).astype(np.int32)
    return pa.record_batch(
        {**dict(zip(_SORT_KEY, key_columns)), **piece_columns, "position": position}
    )


def _range_sort_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.repartitionByRange(*_SORT_KEY, "piece").sortWithinPartitions(
        *_SORT_KEY
    )


def _rerank(pairs: DataFrame) -> DataFrame:
    """Return the ``piece``, ``position`` and new ``rank`` of each suffix with a non-unique pair."""
    return _range_sort_pairs(pairs).mapInArrow(
        _rank_runs, "piece bigint, position int, rank bigint"
    )


def _find_runs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of equal pairs; return their starts, their repeat flags and each row's run id."""
    is_run_start = np.arange(len(batch)) == 0
    for name in _SORT_KEY:
        is_run_start[1:] |= np.asarray(pc.not_equal(batch[name][1:], batch[name][:-1]))
    run_starts = np.flatnonzero(is_run_start)
    is_repeated = (np.diff(run_starts, append=len(batch)) > 1) | np.asarray(
        batch["copied"]
    )[run_starts]
    return run_starts, is_repeated, np.cumsum(is_run_start) - 1


def _rank_runs(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rank each run by its position in the sort order.

    The first and last runs of a batch may continue in other tasks. They get a negative hash of
    their pair as rank and are always kept, since discarding unique suffixes is only an optimization.
    """
    rank_offset = TaskContext.get().partitionId() << 36
    for batch in filter(len, batches):
        run_starts, is_repeated, run_ids = _find_runs(batch)
        ranks = rank_offset + run_starts
        for boundary in (0, -1):
            pair = repr(
                [batch[name][run_starts[boundary]].as_py() for name in _SORT_KEY]
            )
            ranks[boundary], is_repeated[boundary] = (
                ~(xxh64_intdigest(pair.encode()) >> 1),
                True,
            )
        ranked = batch.select(["piece", "position"]).append_column(
            "rank", pa.array(ranks[run_ids])
        )
        yield ranked.filter(is_repeated[run_ids])
        rank_offset += len(batch)


def _resolve_windows(batches: Batches, spacing: int) -> Iterator[pa.RecordBatch]:
    """Compare the windows around equal cores, which are adjacent after sorting.

    A row with a null key represents ``windows`` consecutive repeated windows from its position.
    Windows of cores at batch boundaries are also emitted with their keys, to be counted across tasks.
    """
    size = _WINDOW_BATCH_SIZE // spacing
    for batch in (
        source.slice(start, size)
        for source in batches
        for start in range(0, len(source), size)
    ):
        run_starts, is_repeated, run_ids = _find_runs(batch)
        flanks, bounds = to_buffer(batch["rest"])
        window_counts = np.diff(bounds) - spacing + 2
        yield _build_resolved_batch(
            batch.filter(is_repeated[run_ids]), window_counts[is_repeated[run_ids]]
        )

        # A flanked core that is unique as a whole may still share windows with others of that core.
        core_ranks = batch["rank"].to_numpy()[run_starts]
        candidate_runs = np.flatnonzero(
            np.isin(core_ranks, np.r_[core_ranks[~is_repeated], core_ranks[[0, -1]]])
        )
        candidate_idx, shift = expand_segments(
            window_counts[run_starts[candidate_runs]]
        )
        run_idx = candidate_runs[candidate_idx]
        row_idx = run_starts[candidate_runs[candidate_idx]]
        key = {
            "rank": core_ranks[run_idx],
            "partner": batch["partner"].to_numpy()[row_idx] - shift,
            "rest": _slice_bytes(
                flanks, bounds[row_idx] + shift, np.full(len(row_idx), spacing - 1)
            ),
        }
        key_prefix = (
            np.column_stack([key["rank"], key["partner"]]).view(np.uint8).ravel()
        )
        key_prefix = from_buffer(key_prefix, np.arange(len(row_idx) + 1) * 16)
        _, key_ids = distinct(pc.binary_join_element_wise(key_prefix, key["rest"], b""))
        is_duplicate = np.bincount(key_ids, 1 + is_repeated[run_idx])[key_ids] > 1
        position = (batch["position"].to_numpy()[row_idx] + shift).astype(np.int32)
        locations = {"piece": batch["piece"].take(row_idx), "position": position}
        windows = pa.record_batch({**key, "copied": is_duplicate, **locations})

        match_idx = np.flatnonzero(is_duplicate & ~is_repeated[run_idx])
        span_starts = np.flatnonzero(
            (np.diff(match_idx, prepend=-2) > 1) | (shift[match_idx] == 0)
        )
        yield _build_resolved_batch(
            windows.take(match_idx[span_starts]),
            np.diff(span_starts, append=len(match_idx)),
        )

        boundary_idx = np.flatnonzero(np.isin(key["rank"], core_ranks[[0, -1]]))
        unique_idx = boundary_idx[
            np.unique(key_ids[boundary_idx], return_index=True)[1]
        ]
        yield windows.take(unique_idx).append_column(
            "windows", pa.array(np.ones(len(unique_idx), np.int32))
        )


def _build_resolved_batch(
    first_windows: pa.RecordBatch, window_counts: np.ndarray
) -> pa.RecordBatch:
    columns = dict(zip(first_windows.column_names, first_windows.columns))
    columns |= {
        name: pa.nulls(len(first_windows), columns[name].type) for name in _SORT_KEY
    }
    return pa.record_batch({**columns, "windows": window_counts.astype(np.int32)})

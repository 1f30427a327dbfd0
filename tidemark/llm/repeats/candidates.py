"""A prefilter that drops text with no repeated windows, so that it doesn't need to be sorted.

Each window is fingerprinted by its minimizer (the ``mark`` column): the hash of one half-length
substring, selected by content. Identical windows have the same minimizer, so a window whose
minimizer occurs once is unique. The filter allows false positives but no false negatives. Adjacent
windows usually share a minimizer, giving about four minimizers per window length.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    length,
    lit,
    sha2,
    struct,
    substring,
    transform,
    unhex,
)

from tidemark.llm.batches import split_batches, to_buffer
from tidemark.llm.columns import bind_once
from tidemark.llm.repeats.sampling import SLICE_BYTES, compute_minimizers
from tidemark.llm.repeats.spans import hint_shuffle_hash, merge_spans
from tidemark.operators.hot_keys import join_aggregate
from tidemark.scratch import RollingCheckpoint

_PART_KEY = ["id_key", "text_key", "offset"]
_MARKS_SCHEMA = "id_key bigint, text_key bigint, offset int, mark bigint, count int, start int, end int"


def find_candidate_pieces(
    texts: DataFrame, min_length: int, part_bytes: int
) -> DataFrame:
    """Return the substrings of ``texts`` that may contain repeated windows.

    Each row has the document's ``id_key`` and ``text_key``, and the substring's ``offset``,
    ``text`` and SHA-256 ``digest``. No window appears in more than one row, and no row contains
    more than ``part_bytes`` windows.
    """
    overlapping_spans = expr(f"""transform(
        sequence(0, length(text) - {min_length}, {part_bytes}),
        at -> struct(at AS start, at + {part_bytes + min_length - 1} AS end))""")
    eligible_df = texts.filter(length("text") >= min_length).withColumn(
        "offset", lit(0)
    )
    parts_df = _explode_spans(eligible_df, overlapping_spans)
    checkpoint = RollingCheckpoint()
    marks_df = checkpoint.save(
        parts_df.mapInArrow(
            partial(_compute_marks, min_length=min_length), _MARKS_SCHEMA
        )
    )
    duplicate_marks_df = (
        marks_df.groupBy("mark").agg(F.sum("count").alias("count")).filter("count > 1")
    )
    candidates_df = join_aggregate(
        marks_df, duplicate_marks_df.select("mark"), ["mark"], "left_semi"
    )
    spans_df = hint_shuffle_hash(checkpoint.save(merge_spans(candidates_df, _PART_KEY)))
    pieces_df = _explode_spans(parts_df.join(spans_df, _PART_KEY), col("spans"))
    return checkpoint.save(pieces_df.withColumn("digest", unhex(sha2("text", 256))))


def _explode_spans(df: DataFrame, spans: Column) -> DataFrame:
    """Explode each text into one row per span, with the span's ``offset`` and ``text``."""

    def slice_span(text: Column, span: Column) -> Column:
        span_text = substring(text, span["start"] + 1, span["end"] - span["start"])
        return struct(
            (col("offset") + span["start"]).alias("offset"), span_text.alias("text")
        )

    slices = bind_once(
        col("text"), lambda text: transform(spans, lambda span: slice_span(text, span))
    )
    return df.select("id_key", "text_key", inline(slices))


def _compute_marks(
    batches: Iterable[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per run of consecutive windows with the same minimizer hash.

    ``count`` is the number of distinct positions that produced the hash within the run.
    """
    ngram_length = (min_length + 1) // 2
    for batch in split_batches(batches, SLICE_BYTES):
        data, bounds = to_buffer(batch["text"])
        hashes, minimizer_idx = compute_minimizers(
            data, ngram_length, min_length - ngram_length + 1
        )
        starts = np.union1d(
            np.flatnonzero(minimizer_idx[1:] != minimizer_idx[:-1]) + 1, bounds[:-1]
        )
        row_idx = np.searchsorted(bounds, starts, "right") - 1
        in_bounds = starts + min_length <= bounds[row_idx + 1]
        starts, row_idx, marks = (
            starts[in_bounds],
            row_idx[in_bounds],
            hashes[minimizer_idx[starts[in_bounds]]],
        )

        run_starts = np.flatnonzero(
            np.r_[True, (marks[1:] != marks[:-1]) | (row_idx[1:] != row_idx[:-1])]
        )
        counts = np.diff(run_starts, append=len(starts))
        starts, row_idx = starts[run_starts], row_idx[run_starts]
        ends = np.minimum(
            np.r_[starts[1:], len(data)] + min_length - 1, bounds[row_idx + 1]
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(row_idx) for name in _PART_KEY},
                "mark": marks[run_starts].view(np.int64),
                "count": counts.astype(np.int32),
                "start": (starts - bounds[row_idx]).astype(np.int32),
                "end": (ends - bounds[row_idx]).astype(np.int32),
            }
        )

"""Find and remove repeated substrings in documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    expr,
    inline,
    length,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tidemark.llm.columns import bind_once, join_lookup, row_key, sanitize_text
from tidemark.llm.repeats.candidates import find_candidate_pieces
from tidemark.llm.repeats.doubling import find_repeated_spans
from tidemark.llm.repeats.spans import hint_shuffle_hash, merge_spans
from tidemark.operators.columns import temp_column_name
from tidemark.operators.hot_keys import join_aggregate
from tidemark.scratch import scratch_scope, create_temp_dir

_EMPTY_SPANS_SQL = "CAST(array() AS array<struct<start: int, end: int>>)"


def find_repeats(
    documents: DataFrame,
    min_length: int = 400,
    id_column: str = "doc_id",
    text: str = "text",
    spacing: int | None = None,
    part_bytes: int = 1 << 16,
) -> DataFrame:
    """Add each text's repeated ``spans`` and a binary ``kept`` column with the remaining bytes.

    Texts are treated as UTF-8. A byte is repeated if it lies in a ``min_length``-byte window that
    also occurs elsewhere, in the same row or another; all occurrences count, even overlapping ones.
    Spans are maximal, sorted, half-open ranges ``[start, end)``.

    All rows are preserved, so empty input gives empty output. Null text is treated as empty,
    duplicate rows count as repeats of each other, and ids may be null or duplicated. Existing
    ``spans`` and ``kept`` columns are overwritten. Two settings only affect performance: suffixes
    are sampled at most ``spacing`` apart (a sixth of ``min_length`` by default), and long texts are
    searched in overlapping chunks of ``part_bytes``.
    """
    spans_column = temp_column_name()
    with_spans = _add_repeated_spans(
        documents, spans_column, min_length, id_column, text, spacing, part_bytes
    )
    remaining_bytes = _remove_spans(
        sanitize_text(text).cast("binary"), col(spans_column)
    ).cast("binary")
    return with_spans.withColumns(
        {"spans": col(spans_column), "kept": remaining_bytes}
    ).drop(spans_column)


def remove_repeats(
    documents: DataFrame,
    min_length: int = 400,
    id_column: str = "doc_id",
    text: str = "text",
    spacing: int | None = None,
    part_bytes: int = 1 << 16,
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from each text, preserving all rows and columns.

    Partially repeated characters are kept, so texts remain valid UTF-8. Null text stays null.
    """
    spans_column = temp_column_name()
    with_spans = _add_repeated_spans(
        documents, spans_column, min_length, id_column, text, spacing, part_bytes
    )
    remaining_text = _remove_spans(
        sanitize_text(text).cast("binary"), col(spans_column), whole_characters=True
    )
    return with_spans.withColumn(
        text, when(col(text).isNotNull(), remaining_text)
    ).drop(spans_column)


def _add_repeated_spans(
    documents: DataFrame,
    spans_column: str,
    min_length: int,
    id_column: str,
    text: str,
    spacing: int | None,
    part_bytes: int,
) -> DataFrame:
    spacing = max(min_length // 6, 1) if spacing is None else spacing
    if not 1 <= spacing <= min_length:
        raise ValueError("spacing must lie between 1 and min_length")
    spark = documents.sparkSession
    key = row_key(id_column, text)
    texts = documents.select(*key.values(), sanitize_text(text).cast("binary")).toDF(
        *key, "text"
    )
    path = create_temp_dir(spark)
    with scratch_scope():
        pieces = find_candidate_pieces(texts, min_length, part_bytes)
        piece_spans = find_repeated_spans(pieces, min_length, spacing)
        doc_spans = join_aggregate(pieces, piece_spans, ["digest"]).select(
            "*", inline("spans")
        )
        doc_spans = doc_spans.selectExpr(
            *key, "offset + start AS start", "offset + end AS end"
        )
        spans = merge_spans(doc_spans, list(key)).withColumnRenamed(
            "spans", spans_column
        )
        spans.write.parquet(path, mode="append")
    spans = hint_shuffle_hash(spark.read.schema(spans.schema).parquet(path))
    joined = join_lookup(documents, list(key.values()), spans)
    return joined.withColumn(
        spans_column, coalesce(spans_column, expr(_EMPTY_SPANS_SQL))
    )


def _remove_spans(
    data: Column, spans: Column, whole_characters: bool = False
) -> Column:
    """Concatenate the bytes outside the spans into a string, which may not be valid UTF-8."""

    def concat_gaps(data: Column) -> Column:
        def slice_gap(start: Column, end: Column) -> Column:
            return substring(data, start + 1, end - start).cast("string")

        spans_to_remove = (
            _align_to_char_boundaries(data, spans) if whole_characters else spans
        )
        starts = array_prepend(spans_to_remove["end"], 0)
        ends = array_append(spans_to_remove["start"], length(data))
        return array_join(zip_with(starts, ends, slice_gap), "")

    return bind_once(data, concat_gaps)


def _align_to_char_boundaries(data: Column, spans: Column) -> Column:
    """Shrink each span to the UTF-8 characters that it fully contains."""

    def find_boundary(offset: Column, direction: int) -> Column:
        positions = [offset + direction * step for step in range(4)]
        continuation_flags = [
            substring(data, pos + 1, 1).between(b"\x80", b"\xbf") for pos in positions
        ]
        return coalesce(
            *(
                when(~is_continuation, pos)
                for pos, is_continuation in zip(positions, continuation_flags)
            )
        )

    def shrink_span(span: Column) -> Column:
        return struct(
            find_boundary(span["start"], 1).alias("start"),
            find_boundary(span["end"], -1).alias("end"),
        )

    return F.filter(
        transform(spans, shrink_span), lambda span: span["start"] < span["end"]
    )

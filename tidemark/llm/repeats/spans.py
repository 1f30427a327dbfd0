"""Utilities for half-open byte ranges ``[start, end)``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, sort_array, struct


def merge_spans(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``spans`` array for each key.

    A span that starts later than another must not end earlier.
    """
    sorted_spans = sort_array(collect_set(struct("start", "end"))).alias("all")
    return (
        df.groupBy(*keys)
        .agg(sorted_spans)
        .selectExpr(
            *keys,
            """zip_with(
            filter(all, (span, i) -> i = 0 OR span.start > all[i - 1].end),
            filter(all, (span, i) -> i + 1 = size(all) OR span.end < all[i + 1].start),
            (first, last) -> named_struct('start', first.start, 'end', last.end)
        ) AS spans""",
        )
    )


def hint_shuffle_hash(spans: DataFrame) -> DataFrame:
    """Hint a shuffle hash join with the spans as the build side.

    Spans grow with the corpus, so they aren't broadcast, and a sort-merge join would sort all texts.
    """
    return spans.hint("shuffle_hash")

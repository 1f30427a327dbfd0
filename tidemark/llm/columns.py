"""Helpers for adding result columns to a DataFrame, regardless of its existing column names."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    transform,
    xxhash64,
)

from tidemark.operators.columns import temp_column_name


def sanitize_text(column: str) -> Column:
    """Cast the column to a valid UTF-8 string, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Inside a lambda, Spark would otherwise recompute it, or copy a binary column, for every element.
    """
    return transform(array(value), lambda x: func(x))[0]


def row_key(id_col: str, text_col: str) -> dict[str, Column]:
    """Build a composite key from non-null hashes of a row's id and text.

    Unlike the id alone, it distinguishes rows with duplicate or null ids. Unlike a text hash alone,
    it avoids the skew of sending every copy of a document to the same task.
    """
    return {"id_key": xxhash64(id_col), "text_key": xxhash64(sanitize_text(text_col))}


def join_lookup(
    df: DataFrame, keys: Sequence[Column], lookup_df: DataFrame
) -> DataFrame:
    """Left join ``lookup_df``, matching its leading columns to ``keys`` and adding the rest.

    Unmatched rows get nulls. Spark splits up the join if a key is heavily skewed.
    """
    temp_names = [temp_column_name() for _ in lookup_df.columns]
    conditions = [key == col(name) for key, name in zip(keys, temp_names)]
    value_cols = {
        name: col(alias)
        for name, alias in list(zip(lookup_df.columns, temp_names))[len(conditions) :]
    }
    joined_df = df.join(
        lookup_df.toDF(*temp_names).hint("rebalance"), conditions, "left"
    )
    return joined_df.withColumns(value_cols).drop(*temp_names)

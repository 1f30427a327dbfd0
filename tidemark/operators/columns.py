"""Helpers for selecting, adding and checking DataFrame columns."""

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr


def map_columns(
    df: DataFrame, mapping: Mapping[str, str], keep: Iterable[str] = ()
) -> DataFrame:
    """Select and rename the columns in ``mapping``, followed by the columns in ``keep``."""
    missing_cols = [name for name in mapping if name not in df.columns]
    if missing_cols:
        raise ValueError(f"input columns not found: {', '.join(missing_cols)}")
    renamed_cols = [
        col(f"`{source}`").alias(target) for source, target in mapping.items()
    ]
    return df.select(
        *renamed_cols, *(name for name in keep if name not in mapping.values())
    )


def temp_column_name() -> str:
    """Generate a unique name for a temporary column."""
    return f"_{uuid.uuid4().hex}"


def any_null(col_names: Iterable[str]) -> Column:
    """Return a condition that is true if any of the given columns is null."""
    return expr(" OR ".join(f"`{name}` IS NULL" for name in col_names))


def with_column_once(df: DataFrame, col_name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate its expensive expression only once per row.

    Spark inlines a regular column's expression into every filter that references it, so a response
    body, for example, would be parsed repeatedly. Generator output is not inlined.
    """
    return df.select("*", explode(array(value)).alias(col_name))

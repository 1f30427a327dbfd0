"""Column-level data profiling."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

_COLUMN_KEY = ["table_name", "column_name", "is_time"]

# SQL templates that convert each data type to a number or string with the same sort order.
_COMPARABLE_SQL_BY_TYPE = {
    "bigint": "{} AS number, string(NULL) AS text",
    "timestamp": "unix_micros({}) AS number, string(NULL) AS text",
    "string": "bigint(NULL) AS number, {} AS text",
}


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact counts, min, max and mode for every column, with values formatted as strings.

    Each table is scanned once, and value counts are pre-aggregated before the shuffle. Ties for the
    mode go to the smallest value, and timestamps are UTC. Columns of empty tables are included.
    """
    cells = reduce(
        DataFrame.union, (_unpivot_table(name, df) for name, df in tables.items())
    )
    not_null_filter = "FILTER (WHERE number IS NOT NULL OR text IS NOT NULL)"
    return (
        cells.groupBy(*_COLUMN_KEY, "number", "text")
        .agg(F.sum("rows").alias("rows"))
        .groupBy(*_COLUMN_KEY)
        .agg(
            F.sum("rows").alias("row_count"),
            expr(f"sum(rows) - nvl(sum(rows) {not_null_filter}, 0) AS null_count"),
            expr(f"count(*) {not_null_filter} AS distinct_count"),
            expr("struct(min(number) AS number, min(text) AS text) AS min"),
            expr("struct(max(number) AS number, max(text) AS text) AS max"),
            expr(
                f"min(struct(-rows AS rarity, number, text)) {not_null_filter} AS top"
            ),
        )
        .selectExpr(
            "table_name",
            "column_name",
            "row_count",
            "null_count",
            "distinct_count",
            *(f"{_as_text(name)} AS {name}_value" for name in ("min", "max", "top")),
            "nvl(-top.rarity, 0) AS top_count",
        )
    )


def _unpivot_table(table_name: str, df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, plus a zero-count null per column so empty tables appear."""
    counted = df.select(struct("*").alias("row"), lit(1).alias("rows"))
    counted = counted.union(df.sparkSession.range(1).selectExpr("NULL", "0"))
    cells_sql = ", ".join(
        f"struct('{name}' AS column_name, {dtype == 'timestamp'} AS is_time, "
        + _COMPARABLE_SQL_BY_TYPE[dtype].format(f"row.`{name}`")
        + ")"
        for name, dtype in df.dtypes
    )
    return counted.selectExpr(
        f"'{table_name}' AS table_name", f"inline(array({cells_sql}))", "rows"
    )


def _as_text(value: str) -> str:
    timestamp_sql = (
        f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL '0.000001' SECOND * {value}.number"
    )
    micros_sql = f"lpad(pmod({value}.number, 1000000), 6, '0')"
    formatted_sql = (
        f"substring_index(string({timestamp_sql}), '.', 1) || '.' || {micros_sql}"
    )
    return (
        f"coalesce({value}.text, if(is_time, {formatted_sql}, string({value}.number)))"
    )

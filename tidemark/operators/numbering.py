"""Consecutive id assignment in sort order, without a single-partition window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tidemark.scratch import materialize
from tidemark.session import run_concurrently


def with_consecutive_ids(
    df: DataFrame, order_by: Sequence[str], id_column: str, taken: DataFrame
) -> DataFrame:
    """Assign ids in ``order_by`` order, starting after the highest ``id_column`` in ``taken``."""
    # A sort samples its partition bounds, so materialize the result before reading it twice.
    position_columns = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    sorted_df, (last_id,) = run_concurrently(
        taken.sparkSession,
        lambda: materialize(df.orderBy(*order_by).withColumns(position_columns)),
        taken.agg(coalesce(F.max(id_column), lit(0))).first,
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(count("*"), F.max("_serial")).collect()
    )
    if not partition_stats:
        return sorted_df.selectExpr(*df.columns, f"_serial AS {id_column}")

    # _serial is consecutive within a partition, so one offset per partition converts it to an id.
    offsets = []
    for partition_id, row_count, last_serial in partition_stats:
        last_id += row_count
        offsets.append(f"{partition_id}, {last_id - last_serial}L")
    offset_sql = f"map({', '.join(offsets)})[_range]"
    return sorted_df.selectExpr(*df.columns, f"_serial + {offset_sql} AS {id_column}")

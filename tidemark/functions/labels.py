"""Column expressions for asset symbols, order sides and other labels."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    isnull,
    substring_index,
    when,
)

from tidemark.functions import ColumnOrName, as_column

BUY = "buy"
SELL = "sell"

# Side code for buy orders in an order book response.
_BUY_CODE = 1


def root_symbol(symbol: ColumnOrName) -> Column:
    """Strip the chain suffix from the first dot onward, as a token has one price across chains."""
    return substring_index(symbol, ".", 1)


def side_label(code: ColumnOrName) -> Column:
    """Map a side code to its label. Any non-buy code, including null, maps to sell."""
    return when(as_column(code) == _BUY_CODE, BUY).otherwise(SELL)


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the first label whose condition is true, or null. Evaluation short-circuits."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items())
    )


def null_column_names(names: Iterable[str]) -> Column:
    """Return a sorted array of the column ``names`` whose value is null."""
    return array_compact(array(*(when(isnull(name), name) for name in sorted(names))))

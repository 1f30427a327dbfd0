"""Arithmetic on amounts in atoms (an asset's smallest unit), rates and prices."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    expr,
    floor,
    lit,
    log1p,
    nanvl,
    pmod,
    signum,
    trim,
    try_divide,
    when,
)

from tidemark.functions import ColumnOrName, as_column

# A rate is the number of quote atoms paid for this many base atoms.
RATE_SCALE = 10**8

_DECIMAL_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
_BANDS_PER_LOG_UNIT = 1000


def widen_to_decimal(amount: ColumnOrName) -> Column:
    """Cast an integer to decimal so that sums and products beyond 64 bits stay exact."""
    return as_column(amount).cast("decimal(38,0)")


def exact_sum(amount: ColumnOrName) -> Column:
    """Sum integers exactly as decimals, returning 0 if there are no non-null values."""
    return coalesce(F.sum(widen_to_decimal(amount)), lit(0))


def fitting_sum(name: str) -> Column:
    """Sum like :func:`exact_sum`, but much faster. The total must fit in 64 bits.

    The high and low 32 bits are summed separately so that partial sums don't overflow.
    """
    high_sum = f"sum(shiftright(`{name}`, 32))"
    low_sum = f"sum(`{name}` & 4294967295)"
    total = f"shiftleft({high_sum} + shiftright({low_sum}, 32), 32) | ({low_sum} & 4294967295)"
    return expr(f"coalesce({total}, 0)")


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum floating-point values, returning 0 if all are null."""
    return coalesce(F.sum(value), lit(0.0))


def floor_divide(amount: Column, divisor: int | Column) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to floating point."""
    divisor_col = lit(divisor)
    return call_function("div", amount - pmod(amount, divisor_col), divisor_col)


def positive_or_null(value: ColumnOrName) -> Column:
    """Return ``value`` if it is positive, otherwise null."""
    value = as_column(value)
    return when(value > 0, value)


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return nanvl(value, lit(None))


def is_valid_price(price: ColumnOrName) -> Column:
    """Check that ``price`` is positive and finite. NaN fails, as Spark orders it above infinity."""
    price = as_column(price)
    return (price > 0) & (price < float("inf"))


def atoms_to_units(atoms: ColumnOrName, factor: ColumnOrName) -> Column:
    """Convert atoms to conventional units, returning null if the factor is zero or null."""
    return try_divide(atoms, factor)


def rate_to_price(
    rate: ColumnOrName, base_factor: ColumnOrName, quote_factor: ColumnOrName
) -> Column:
    """Convert a raw rate to quote units per base unit, or null unless all inputs are positive."""
    return (
        positive_or_null(rate)
        / RATE_SCALE
        * positive_or_null(base_factor)
        / positive_or_null(quote_factor)
    )


def magnitude_band(amount: ColumnOrName) -> Column:
    """Return a log-scale bucket index that is monotonic in ``amount``.

    Buckets are about 0.1% wide, so 64-bit amounts span fewer than 44,000 on each side of zero.
    """
    amount = as_column(amount).cast("double")
    return floor(signum(amount) * log1p(F.abs(amount)) * _BANDS_PER_LOG_UNIT)


def parse_finite_number(text: ColumnOrName) -> Column:
    """Parse a number in decimal or scientific notation, or return null if invalid or too large."""
    trimmed = trim(text)
    number = trimmed.try_cast("double")
    return when(
        trimmed.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number
    )

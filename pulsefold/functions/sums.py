"""Order-independent sums that never fail on any input value.

Adding 0.1, 0.2 and 2.2 as doubles gives 2.5 or 2.5000000000000004 depending on row order, and
these round to different integers. To avoid this, each value's decimal representation is split
into units of 1, 1e-9 and 1e-18. These components are integers, which doubles add exactly up to
2**53. The result matches a `DECIMAL(38, 18)` sum at a fraction of the per-row cost. Values that
would overflow that type, and digits beyond its scale, are retained at double precision.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, rint, when
from pyspark.sql.types import DecimalType

# Wide enough to sum bigints without overflow.
WIDE_INTEGER = DecimalType(38, 0)

_PARTS = ("whole", "billionths", "rest")


def _split(value: Column) -> tuple[Column, Column, Column]:
    whole = rint(value)
    billionths = rint((value - whole) * 1e9)
    as_decimal = value.try_cast("decimal(34, 18)")
    decimal_remainder = (
        as_decimal - _units_to_decimal(whole) - _units_to_decimal(billionths, 9)
    ).try_cast("decimal(18, 18)")
    remainder = (decimal_remainder * expr(f"{10**18}BD")).cast("double") + (
        value - as_decimal.cast("double")
    ) * 1e18
    # Fast path: nearly all values provably have no remainder and skip the decimal arithmetic.
    is_exact = (F.abs(value) < 1e6) & ((whole * 1e9 + billionths) / 1e9 == value)
    return whole, billionths, when(~is_exact & (whole != value), remainder)


def _combine_parts(whole: Column, billionths: Column, remainder: Column) -> Column:
    remainder = coalesce(remainder, lit(0.0))
    decimal_total = (
        _units_to_decimal(whole)
        + _units_to_decimal(billionths, 9)
        + _units_to_decimal(rint(remainder), 18)
    )
    double_total = decimal_total.cast("double") + (remainder - rint(remainder)) / 1e18
    # Fall back to doubles on decimal overflow: a double that large cannot hold a fraction anyway.
    return coalesce(double_total, whole + billionths / 1e9 + remainder / 1e18)


def _units_to_decimal(units: Column, scale: int = 0) -> Column:
    """Convert an integer count of `10**-scale` units to a decimal, or null on overflow."""
    return (units.try_cast("decimal(19, 0)") * expr(f"1E-{scale}BD")).try_cast(
        "decimal(36, 18)"
    )


def exact_sum(value: Column) -> Column:
    """Aggregate non-null values into an exact sum, or null if there are none."""
    return _combine_parts(*map(F.sum, _split(value)))


def partial_sum_column_names(*names: str) -> list[str]:
    """Return the column names that `partial_sums` produces for each of `names`."""
    return [f"{name}_{part}" for name in names for part in _PARTS]


def partial_sums(name: str, value: Column, condition: Column) -> list[Column]:
    """Sum rows matching `condition` exactly, as three partial aggregates mergeable with `sum`."""
    parts = (F.sum(when(condition, part)) for part in _split(value))
    return [
        part.alias(column)
        for part, column in zip(parts, partial_sum_column_names(name))
    ]


def combine_partial_sums(name: str) -> Column:
    """Combine the `partial_sums` columns for `name` into the final total."""
    return _combine_parts(*map(col, partial_sum_column_names(name)))


def wide_sum(value: Column) -> Column:
    """Sum a bigint column as `DECIMAL(38, 0)` to avoid overflow."""
    return F.sum(value.cast(WIDE_INTEGER))


def narrow_to_bigint(total: Column) -> Column:
    """Cast a `wide_sum` result to bigint, returning 0 for a null sum and null on overflow."""
    return coalesce(total, lit(0)).try_cast("long")

"""Numeric parsing and rounding."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    octet_length,
    raise_error,
    rint,
    when,
)

from pulsefold.functions.times import HOUR
from pulsefold.vocabulary import OTHER_TOKENS, SLEEP_TOKENS

_DECIMAL_CHARACTERS = r"^[0-9. eE+-]++\z"


def parse_number(text: Column) -> Column:
    """Parse a finite decimal with optional sign, exponent and surrounding spaces, or return null.

    A plain cast would also accept `NaN`, `Infinity`, `1d` and hexadecimal.
    """
    number = when(text.rlike(_DECIMAL_CHARACTERS), text.try_cast("double"))
    # Overflow requires an exponent or hundreds of digits, so other strings are cast only once.
    may_overflow = text.contains("e") | text.contains("E") | (octet_length(text) > 300)
    return when(may_overflow & (F.abs(number) == float("inf")), None).otherwise(number)


def is_unreadable_value(
    text: Column, other_tokens: Sequence[str] = OTHER_TOKENS
) -> Column:
    """Check whether a record value is non-null but neither numeric nor a known category."""
    return (
        text.isNotNull()
        & ~text.isin(*SLEEP_TOKENS, *other_tokens)
        & parse_number(text).isNull()
    )


def decode_value(
    text: Column, strict: bool = False, other_tokens: Sequence[str] = OTHER_TOKENS
) -> Column:
    """Parse a numeric value. Categories become null; invalid text too, or raises if `strict`."""
    if not strict:
        return parse_number(text)
    parse_error = raise_error(concat(lit("Unreadable record value: "), text))
    return when(is_unreadable_value(text, other_tokens), parse_error).otherwise(
        parse_number(text)
    )


def round_half_even(number: Column, digits: int = 0) -> Column:
    """Round half to even by scaling and unscaling in double precision, matching NumPy.

    Spark's `round` and `bround` use the decimal representation, so some near-ties differ.
    """
    scale = 10**digits
    return rint(number * scale) / scale if digits else rint(number)


def round_for_comparison(number: Column) -> Column:
    """Round to six decimal places to remove floating-point error, so 0.1 + 0.2 equals 0.3."""
    return F.round(number, 6)


def seconds_to_hours(seconds: Column) -> Column:
    """Convert seconds to hours, rounded to one decimal place."""
    return round_half_even(seconds / HOUR, 1)


def elevation_meters(centimeters: Column) -> Column:
    """Convert an elevation gain string from centimeters to meters (one decimal); 0 if missing."""
    elevation_cm = coalesce(round_half_even(parse_number(centimeters), 1), lit(0.0))
    return round_half_even(elevation_cm / 100, 1)

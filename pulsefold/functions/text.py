"""String helpers for names and quantities."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, split, substr, substring_index, when


def strip_type_prefix(name: Column, length: int) -> Column:
    """Drop the first `length` characters without validating the prefix."""
    return substr(name, lit(length + 1))


def split_quantity(text: Column) -> tuple[Column, Column]:
    """Split text like `1225 cm` on the first space into value and unit (null if no space)."""
    return substring_index(text, " ", 1), get(split(text, " ", 2), 1)


def relabel(text: Column, labels: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in `labels`, leaving others unchanged."""
    result = text
    for value, label in labels.items():
        result = when(text == value, label).otherwise(result)
    return result

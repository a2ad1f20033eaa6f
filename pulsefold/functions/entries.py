"""Lookups in workout statistics and metadata arrays. For duplicate keys, the last entry is used."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, get, reverse, size


def last_entry(entries: Column, field: str, name: str) -> Column:
    """Return the last entry whose `field` equals `name`, or null."""
    # Unlike filter() with a lambda, these functions support codegen.
    reverse_position = array_position(reverse(entries[field]), name).cast("int")
    return get(entries, size(entries) - reverse_position)


def workout_statistic(statistics: Column, statistic_type: str) -> Column:
    """Return the last `(type, sum, unit)` entry of the given type, or null."""
    return last_entry(statistics, "type", statistic_type)


def workout_metadata(metadata: Column, key: str) -> Column:
    """Return the last `(key, value)` entry with the given key, or null."""
    return last_entry(metadata, "key", key)


def deduplicate_entries(entries: Column, field: str) -> Column:
    """Deduplicate entries by `field`, keeping the last occurrence and dropping null keys."""
    reversed_keys = reverse(entries[field])

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return array_position(reversed_keys, entry[field]) == size(entries) - index

    return F.filter(entries, is_last_occurrence)

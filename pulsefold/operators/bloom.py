"""Bloom filters that drop non-matching rows before a join shuffles them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

# Caps the filter at this many rows of two bigints, regardless of key count. Ten million keys
# give a false positive rate of about 5%.
_MAX_WORDS = 1 << 20


def might_match(
    probe_df: DataFrame,
    build_df: DataFrame,
    keys: Sequence[str],
    bitmask: str | None = None,
) -> DataFrame:
    """Return the rows of `probe_df` whose `keys` occur in `build_df`, plus some false positives.

    Uses a blocked Bloom filter, in which each key sets three bits of one 64-bit word, and does not
    shuffle `probe_df`. The keys must have the same types on both sides.

    Args:
        bitmask: A bigint column on both sides that replaces the three hash bits, e.g. one bit per
            minute of an hour. A probe row then passes only if build rows set all of its bits.
    """
    return probe_df.join(*_build_bloom_filter(build_df, keys, bitmask), "left_semi")


def cannot_match(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return exactly the rows that `might_match` filters out."""
    return probe_df.join(*_build_bloom_filter(build_df, keys, None), "left_anti")


def _build_bloom_filter(
    build_df: DataFrame, keys: Sequence[str], bitmask: str | None
) -> tuple[DataFrame, Column]:
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    word_index = f"pmod({key_hash} >> 18, {_MAX_WORDS})"
    bitmask = bitmask or " | ".join(
        f"shiftleft(1L, int({key_hash} >> {shift} & 63))" for shift in (0, 6, 12)
    )
    grouped_by_word = build_df.groupBy(expr(f"{word_index} AS bloom_word"))
    bloom_df = broadcast(grouped_by_word.agg(expr(f"bit_or({bitmask}) AS bloom_bits")))
    return bloom_df, expr(
        f"{word_index} = bloom_word AND (({bitmask}) & ~bloom_bits) = 0"
    )

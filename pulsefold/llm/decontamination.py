"""Detect benchmark contamination in documents with Wu-Manber multi-pattern search.

Implements Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994), over words instead
of characters. The corpus is scanned without a shuffle.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_union, col, lit, pmod, sort_array, xxhash64

from pulsefold.llm.sharing import share
from pulsefold.llm.texts import map_texts, text_bytes, with_struct_fields
from pulsefold.llm.words import (
    ALPHANUMERIC,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from pulsefold.storage import materialize

# Text is split into lanes of this many words, so all lane cursors advance in one vectorized step.
_LANE_WORDS = 256


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    pass_bytes: int = 4 << 20,
) -> DataFrame:
    """Flag the words in each `text` that are part of a matching benchmark n-gram.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. An
    n-gram is `window` consecutive words of an item, or the whole item if it is shorter.

    Null and empty texts have no words, in either input. Rows of `docs_df` are processed
    independently, so duplicates get identical results. Items that share an id are reported once.
    Items with a null id contribute to `hit_words` but are omitted from `item_ids`.

    Args:
        benchmark_df: Benchmark items with columns `(item_id, text)`.
        pass_bytes: Bytes of benchmark text to broadcast per pass. A larger benchmark is split into
            shards of about this size, each searched in a separate pass, with the same result.

    Returns:
        `docs_df` with these columns added or replaced: `n_words`, `hit_words` (zero-based
        positions of matched words) and `item_ids` (ids of matched items, as sorted strings).
    """
    items_df = benchmark_df.select(
        col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    total_bytes = items_df.agg(F.sum(F.length("text") + 16)).first()[0] or 1
    n_shards = math.ceil(total_bytes / pass_bytes)
    shard_col = pmod(xxhash64("item_id", "text"), lit(n_shards))

    first_matches = _search(items_df.filter(shard_col == 0), window)
    result_df = with_struct_fields(
        docs_df, first_matches, "n_words", "hit_words", "item_ids"
    )
    for shard in range(1, n_shards):
        shard_matches = _search(items_df.filter(shard_col == shard), window)
        result_df = materialize(result_df).withColumns(
            {
                c: sort_array(array_union(c, shard_matches[c]))
                for c in ("hit_words", "item_ids")
            }
        )
    return result_df


def _search(items_df: DataFrame, window: int) -> Column:
    rows = items_df.collect()
    item_ids = [row.item_id for row in rows]
    item_texts = [bytes(row.text) for row in rows]
    matcher = share(
        items_df.sparkSession, BenchmarkMatcher(item_ids, item_texts, window)
    )
    return map_texts(
        lambda texts: matcher.value.search(texts),
        "n_words long, hit_words array<int>, item_ids array<string>",
    )


class BenchmarkMatcher:
    """Matches benchmark n-grams, grouped by length so short patterns do not slow longer ones."""

    def __init__(self, item_ids: list[str | None], texts: list[bytes], window: int):
        words = split_words(texts, ALPHANUMERIC)
        self._item_ids = np.array(item_ids, object)
        self._vocabulary = words.values.unique()
        symbols = self._symbols(words.values)
        lengths = np.minimum(words.counts, window)
        self._pattern_sets = []
        for length in np.unique(lengths[lengths > 0]):
            item_indices = np.flatnonzero(lengths == length)
            ngram_counts = words.counts[item_indices] - length + 1
            starts = concat_ranges(words.offsets[item_indices], ngram_counts)
            ngrams = np.lib.stride_tricks.sliding_window_view(symbols, length)[starts]
            self._pattern_sets.append(
                WuManber(ngrams, np.repeat(item_indices, ngram_counts))
            )

    def search(self, texts: list[bytes]) -> tuple[np.ndarray, list, list]:
        """Return the word count, matched word positions and matched item ids for each text."""
        words = split_words(texts, ALPHANUMERIC)
        symbols = self._symbols(words.values)
        word_to_doc = words.owners
        hit_mask = np.zeros(len(symbols), bool)
        items_by_doc = defaultdict(set)
        for patterns in self._pattern_sets:
            starts, pattern_ids = patterns.find(symbols)
            within_doc = (
                word_to_doc[starts] == word_to_doc[starts + patterns.length - 1]
            )
            starts = starts[within_doc]
            pattern_ids = pattern_ids[within_doc]
            hit_mask[starts[:, None] + np.arange(patterns.length)] = True
            hit_docs, first_indices = np.unique(word_to_doc[starts], return_index=True)
            for doc, doc_patterns in zip(
                hit_docs, np.split(pattern_ids, first_indices[1:])
            ):
                items_by_doc[doc].update(
                    self._item_ids[patterns.sources_of(np.unique(doc_patterns))]
                )

        hit_words = [[]] * len(texts)
        item_ids = [[]] * len(texts)
        for doc, hit_ids in items_by_doc.items():
            doc_mask = hit_mask[words.offsets[doc] : words.offsets[doc + 1]]
            hit_words[doc], item_ids[doc] = np.flatnonzero(doc_mask).tolist(), sorted(
                hit_ids - {None}
            )
        return words.counts, hit_words, item_ids

    def _symbols(self, words: pa.Array) -> np.ndarray:
        """Map words to vocabulary indices. Out-of-vocabulary words share one extra index."""
        indices = pc.index_in(words, self._vocabulary).fill_null(len(self._vocabulary))
        return indices.to_numpy().astype(np.uint32)


class WuManber:
    """Matcher for equal-length patterns, using a shift table and suffix hash buckets."""

    def __init__(self, ngrams: np.ndarray, sources: np.ndarray):
        self._patterns, pattern_ids = np.unique(ngrams, axis=0, return_inverse=True)
        self._sources = sources[np.argsort(pattern_ids.ravel())]
        self._source_offsets = lengths_to_offsets(np.bincount(pattern_ids.ravel()))
        self.length = ngrams.shape[1]
        self._block = min(2, self.length)
        self._hash_bits = min(24, self._patterns.size.bit_length() + 2)

        flat_patterns = self._patterns.ravel()
        starts = np.arange(0, len(flat_patterns), self.length)
        self._shifts = np.full(
            1 << self._hash_bits, self._capped(self.length), np.uint8
        )
        for offset in range(self.length - self._block + 1):
            block_hashes = self._block_hash(flat_patterns, starts + offset)
            self._shifts[block_hashes] = self._capped(self.length - 1 - offset)

        keys = self._bucket_key(flat_patterns, starts)
        self._by_bucket = np.argsort(keys)
        self._bucket_keys = keys[self._by_bucket]

    def find(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern id of every match, in ascending offset order."""
        starts = self.unskippable_starts(symbols)
        keys = self._bucket_key(symbols, starts)
        cursors = np.searchsorted(self._bucket_keys, keys)
        bucket_ends = np.searchsorted(self._bucket_keys, keys, side="right")
        matched_ids = np.full(len(starts), -1)
        pending = np.flatnonzero(cursors < bucket_ends)
        while len(pending):
            pattern_ids = self._by_bucket[cursors[pending]]
            candidates = symbols[starts[pending, None] + np.arange(self.length)]
            is_match = (candidates == self._patterns[pattern_ids]).all(axis=1)
            matched_ids[pending[is_match]] = pattern_ids[is_match]
            cursors[pending] += 1
            pending = pending[~is_match & (cursors[pending] < bucket_ends[pending])]
        return starts[matched_ids >= 0], matched_ids[matched_ids >= 0]

    def unskippable_starts(self, symbols: np.ndarray) -> np.ndarray:
        """Return the candidate start offsets that the shift table cannot rule out."""
        n_starts = len(symbols) - self.length + 1
        cursors = np.arange(0, n_starts, _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, n_starts)
        candidate_starts = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                self._block_hash(symbols, cursors + self.length - self._block)
            ]
            candidate_starts.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.sort(np.concatenate(candidate_starts))

    def sources_of(self, pattern_ids: np.ndarray) -> np.ndarray:
        """Return the sources of all n-grams that equal the given patterns."""
        starts = self._source_offsets[pattern_ids]
        return self._sources[
            concat_ranges(starts, self._source_offsets[pattern_ids + 1] - starts)
        ]

    def _capped(self, remaining_words: int) -> int:
        """Return the safe shift for a block, capped at 255.

        `remaining_words` is the distance from the block's first word to the pattern's last word.
        """
        return min(255, remaining_words - self._block + 1)

    def _block_hash(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        mixed = (
            symbols[starts] * np.uint32(0x85EBCA6B) + symbols[starts + self._block - 1]
        )
        return (mixed * np.uint32(0x9E3779B1)) >> (32 - self._hash_bits)

    def _bucket_key(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Combine the suffix hash with the prefix hash, which avoids most full comparisons."""
        suffix_hash = self._block_hash(symbols, starts + self.length - self._block)
        return suffix_hash.astype(np.int64) << 32 | self._block_hash(symbols, starts)

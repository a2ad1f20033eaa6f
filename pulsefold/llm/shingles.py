"""Compute sets of word shingles as 64-bit hashes."""

import numpy as np
import xxhash

from pulsefold.llm.texts import chunked
from pulsefold.llm.words import LOWER_CASED, run_starts, split_words


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order.

    A text with fewer than `width` words has one shingle, and a text with no words has none.
    """
    return [
        shingles
        for chunk in chunked(texts)
        for shingles in _shingle_chunk(chunk, width)
    ]


def _shingle_chunk(texts: list[bytes], width: int) -> list[np.ndarray]:
    words = split_words(texts, LOWER_CASED)
    vocabulary, word_ids = words.distinct()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that shingles never span two texts and short texts fill a shingle.
    padded = np.zeros(len(word_ids) + width * (len(texts) + 1), np.uint64)
    padded[np.arange(len(word_ids)) + width * words.owners] = hashes[word_ids]
    rolling = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        rolling += padded[offset : offset + len(rolling)]
        rolling ^= rolling >> 29
        rolling *= np.uint64(0x9E3779B97F4A7C15)

    starts = words.offsets[:-1] + width * np.arange(len(texts))
    counts = np.minimum(words.counts, np.maximum(1, words.counts - width + 1))
    sorted_hashes = (
        np.sort(rolling[start : start + count]) for start, count in zip(starts, counts)
    )
    return [shingles[run_starts(shingles)] for shingles in sorted_hashes]

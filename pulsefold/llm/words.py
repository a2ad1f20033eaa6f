"""Vectorized word tokenization that avoids allocating a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = ord(" ")


def _make_translation_table(separators: bytes, lower_case: bool = True) -> bytes:
    table = bytes(_SPACE if byte in separators else byte for byte in range(256))
    return table.lower() if lower_case else table


_WHITE_SPACE = string.whitespace.encode()
_NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Translation tables for tokenization. Separators are ASCII only, and only A-Z is lowercased.
CASE_PRESERVING = _make_translation_table(_WHITE_SPACE, lower_case=False)
LOWER_CASED = _make_translation_table(_WHITE_SPACE)
ALPHANUMERIC = _make_translation_table(_NOT_ALPHANUMERIC)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts. Text `i` has the words `values[offsets[i]:offsets[i + 1]]`."""

    values: pa.Array
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def distinct(self) -> tuple[list[bytes], np.ndarray]:
        """Dictionary-encode the words, returning the distinct values and each word's index."""
        encoded = self.values.dictionary_encode()
        unique_words = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return unique_words, encoded.indices.to_numpy()


def split_words(texts: list[bytes], translation_table: bytes) -> Words:
    """Tokenize `texts` using one of this module's translation tables."""
    joined = b" ".join([b"", *texts, b""]).translate(translation_table)
    in_word = np.frombuffer(joined, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    buffers = [lengths_to_offsets(ends - starts), joined.translate(None, b" ")]
    values = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
    )
    return Words(
        values,
        np.searchsorted(starts, lengths_to_offsets([len(text) + 1 for text in texts])),
    )


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of `values`, sliced at `offsets`."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


class WordIndex:
    """An exact-match hash index over distinct words that needs no Python object per word."""

    def __init__(self, words: pa.Array):
        self._words, self._seed = words, 0
        while not run_starts(np.sort(hashes := _hashes(words, self._seed))).all():
            self._seed += 1
        self._places = np.argsort(hashes).astype(np.int32)
        self._hashes = hashes[self._places]

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's position in the indexed array, or -1 if it is not found."""
        if not len(self._words):
            return np.full(len(words), -1, np.int32)
        encoded = words.dictionary_encode()
        hashes = _hashes(encoded.dictionary, self._seed)
        order = np.argsort(hashes)
        indices = np.empty(len(hashes), np.int32)
        indices[order] = self._places.take(
            np.searchsorted(self._hashes, hashes[order]), mode="clip"
        )
        indices[
            pc.not_equal(self._words.take(indices), encoded.dictionary).to_numpy(False)
        ] = -1
        return indices.take(encoded.indices.to_numpy())


def _hashes(words: pa.Array, seed: int, batch_size: int = 1 << 14) -> np.ndarray:
    """Hash non-empty `large_binary` values by summing bytes with a random weight per position."""
    hashes = np.empty(len(words), np.uint64)
    for start in range(0, len(words), batch_size):
        batch = words.slice(start, batch_size)
        _, offsets, data = batch.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(batch) + 1, 8 * batch.offset)
        lengths = np.diff(offsets)
        terms = (
            np.random.PCG64(seed)
            .random_raw(lengths.max())
            .take(concat_ranges(0, lengths))
        )
        terms *= np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] + np.uint16(1)
        hashes[start : start + batch_size] = np.add.reduceat(
            terms, offsets[:-1] - offsets[0]
        )
    return hashes


class WordCache:
    """Memoizes an expensive per-word function for the first `capacity` words seen.

    Frequent words tend to appear early, so the hit rate stays high once the cache is full.
    """

    def __init__(self, capacity: int = 600_000):
        self._capacity = capacity
        self._known: dict = {}

    def lookup(self, words: list[bytes], compute) -> list:
        """Return the value for each word, calling `compute` on the list of cache misses."""
        values = list(map(self._known.get, words))
        missing_indices = [i for i, value in enumerate(values) if value is None]
        new_words = [words[i] for i in missing_indices]
        new_values = compute(new_words)
        for i, value in zip(missing_indices, new_values):
            values[i] = value
        if len(self._known) < self._capacity:
            self._known.update(zip(new_words, new_values))
        return values

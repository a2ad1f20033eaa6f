"""Executor-side steps of substring deduplication: segmenting, slicing, sorting and span removal."""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash

from pulsefold.llm.suffix_array import suffix_array
from pulsefold.llm.texts import ROW_KEY, batch_rows, chunked
from pulsefold.llm.words import lengths_to_offsets, concat_ranges, run_starts

SEGMENT_SCHEMA = (
    "row_id long, row_tag long, anchor long, start int, windows int, occurrences int"
)
PIECE_SCHEMA = (
    "row_id long, row_tag long, start int, family long, id long, tag long, text binary"
)
SPAN_SCHEMA = "row_id long, row_tag long, start int, end int, text binary"

# Texts are hashed in blocks that fit in the CPU cache.
_BLOCK_BYTES = 1 << 15
_COMPARISON_BATCH_SIZE = 1 << 12
_PIECE_CACHE_SIZE = 1 << 18


def anchored_segments(
    length: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each text into runs of windows with the same anchor (the window's minimum hash)."""
    blocks = (
        (row_id, row_tag, start, text[start : start + _BLOCK_BYTES + length - 1])
        for row_id, row_tag, text in batch_rows(batches, *ROW_KEY, "text")
        for start in range(0, len(text) - length + 1, _BLOCK_BYTES)
    )
    chunks = chunked(blocks, _BLOCK_BYTES, lambda block: len(block[-1]))
    segments = (_segment_blocks(chunk, length, anchor_bytes) for chunk in chunks)
    for parts in chunked(segments, 1 << 15, lambda columns: len(columns[0])):
        columns = list(map(np.concatenate, zip(*parts)))
        columns[3:] = [column.astype(np.int32) for column in columns[3:]]
        yield pa.record_batch(
            columns, [*ROW_KEY, "anchor", "start", "windows", "occurrences"]
        )


def _segment_blocks(
    blocks: list[tuple], length: int, anchor_bytes: int
) -> list[np.ndarray]:
    *metadata, texts = zip(*blocks)
    row_ids, row_tags, block_starts = np.array(metadata)
    offsets = lengths_to_offsets(list(map(len, texts)))
    symbols = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64)
    hashes = _sliding_reduce(_mix_hashes, symbols, anchor_bytes)
    min_hashes = _sliding_reduce(np.minimum, hashes, length - anchor_bytes + 1)

    is_start = run_starts(min_hashes)
    is_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_start)
    block_idx = np.searchsorted(offsets, starts, side="right") - 1
    windows = (
        np.minimum(
            np.append(starts[1:], len(min_hashes)), offsets[block_idx + 1] - length + 1
        )
        - starts
    )
    starts = starts[windows > 0]
    block_idx = block_idx[windows > 0]
    windows = windows[windows > 0]

    # In periodic text, duplicate windows can fall in the same segment. Their anchor then occurs
    # more than once among the hashes.
    anchors = min_hashes[starts]
    candidates = np.sort(hashes[hashes <= anchors.max()])
    counts = np.searchsorted(candidates, anchors, side="right") - np.searchsorted(
        candidates, anchors
    )
    starts_in_text = starts - offsets[block_idx] + block_starts[block_idx]
    keys = [row_ids[block_idx], row_tags[block_idx], anchors.view(np.int64)]
    return [*keys, starts_in_text, windows, np.minimum(counts, 2)]


def _sliding_reduce(combine, values: np.ndarray, width: int) -> np.ndarray:
    """Reduce each sliding window of `width` values, doubling the covered width on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _mix_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 32
    mixed += right
    return mixed


def cut_pieces(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract each text's `segments` as pieces, merging adjacent segments of the same family.

    A piece is identified by a 128-bit hash. If the hash is in the task's cache of emitted pieces,
    the row is emitted with a null `text`.
    """
    seen = set()
    for chunk in chunked(
        _texts_with_lists(batches, "segments"), size=lambda row: len(row[2])
    ):
        rows = []
        for row_id, row_tag, text, (starts, windows, families) in chunk:
            ends = starts + windows
            is_first = run_starts(families, starts // _BLOCK_BYTES)
            is_first[1:] |= starts[1:] != ends[:-1]
            spans = (
                starts[is_first],
                ends[np.roll(is_first, -1)] + length - 1,
                families[is_first],
            )
            for start, end, family in zip(*(column.tolist() for column in spans)):
                piece = text[start:end]
                digest = xxhash.xxh3_128_digest(piece, seed=family % 2**64)
                rows.append(
                    (
                        row_id,
                        row_tag,
                        start,
                        family,
                        digest,
                        None if digest in seen else piece,
                    )
                )
                if len(seen) < _PIECE_CACHE_SIZE:
                    seen.add(digest)
        row_ids, row_tags, starts, families, digests, pieces = zip(*rows)
        ids, tags = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T.copy()
        columns = [row_ids, row_tags, np.int32(starts), families, ids, tags]
        yield pa.record_batch(
            [*map(pa.array, columns), pa.array(pieces, pa.binary())],
            [*ROW_KEY, "start", "family", "id", "tag", "text"],
        )


def _texts_with_lists(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple]:
    for batch in batches:
        rows = batch_rows([batch], *ROW_KEY, "text")
        yield from (
            (*row, fields) for row, fields in zip(rows, _fields_per_row(batch[column]))
        )


def _fields_per_row(list_array: pa.Array) -> Iterator[list[np.ndarray]]:
    """Convert each row's list of structs to one NumPy array per field."""
    fields = [field.to_numpy() for field in list_array.flatten().flatten()]
    offsets = lengths_to_offsets(
        list_array.value_lengths().fill_null(0).to_numpy()
    ).tolist()
    return (
        [field[start:end] for field in fields]
        for start, end in zip(offsets, offsets[1:])
    )


def repeats_in_families(
    length: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find repeated spans in pieces, packing families into shards with one suffix array each.

    For families marked `is_split`, also emit spans with their `text` that cover each distinct
    window once, so that a later pass can compare windows across the family's parts.
    """
    rows = batch_rows(batches, "family", *ROW_KEY, "is_split", "text")
    families = (list(group) for _, group in groupby(rows, itemgetter(0)))
    for shard in chunked(
        families, shard_bytes, lambda family: sum(len(row[-1]) for row in family)
    ):
        _, row_ids, row_tags, is_split, pieces = zip(
            *(row for family in shard for row in family)
        )
        text, offsets = b"".join(pieces), lengths_to_offsets(list(map(len, pieces)))
        is_repeated, is_first = classify_windows(text, offsets, length)
        is_deferred = is_first & np.repeat(is_split, np.diff(offsets))
        repeated, deferred = _windows_to_spans(is_repeated, length), _windows_to_spans(
            is_deferred, length
        )

        spans = np.concatenate([repeated, deferred])
        piece_idx = np.searchsorted(offsets, spans[:, 0], side="right") - 1
        starts, ends = (spans.T - offsets[piece_idx]).astype(np.int32)
        texts = [None] * len(repeated) + [text[start:end] for start, end in deferred]
        keys = [np.array(row_ids)[piece_idx], np.array(row_tags)[piece_idx]]
        yield pa.record_batch(
            [*keys, starts, ends, pa.array(texts, pa.binary())],
            [*ROW_KEY, "start", "end", "text"],
        )


def classify_windows(
    text: bytes, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two byte masks, marking the starts of repeated windows and of first occurrences.

    Equal windows are adjacent in the suffix array once windows that cross an offset are excluded.
    """
    is_window, is_repeated, is_first = np.zeros((3, len(text)), bool)
    is_window[concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)] = True
    order = suffix_array(text)
    order = order[is_window[order]]

    windows = np.lib.stride_tricks.sliding_window_view(
        np.frombuffer(text, np.uint8), length
    )
    is_run_start = run_starts(windows[:, -1][order])
    candidates = np.flatnonzero(~is_run_start)
    for batch_start in range(0, len(candidates), _COMPARISON_BATCH_SIZE):
        ranks = candidates[batch_start : batch_start + _COMPARISON_BATCH_SIZE]
        is_run_start[ranks] = (windows[order[ranks - 1]] != windows[order[ranks]]).any(
            axis=1
        )

    is_repeated[order] = ~(is_run_start & np.roll(is_run_start, -1))
    is_first[np.minimum.reduceat(order, np.flatnonzero(is_run_start))] = True
    return is_repeated, is_first


def _windows_to_spans(is_selected: np.ndarray, length: int) -> np.ndarray:
    """Return the `(start, end)` byte span covered by each run of selected windows."""
    boundaries = np.flatnonzero(np.diff(is_selected, prepend=False, append=False))
    return boundaries.reshape(-1, 2) + [0, length - 1]


def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove each text's sorted spans, returning the `kept` bytes and merged `removed` spans."""
    kept = []
    run_counts = []
    all_starts = []
    all_ends = []
    for text, (starts, ends) in zip(texts, _fields_per_row(spans)):
        text = text.as_py()
        if len(starts):
            max_ends = np.maximum.accumulate(ends)
            is_first = np.append(True, starts[1:] > max_ends[:-1])
            starts, ends = (
                starts[is_first].tolist(),
                max_ends[np.roll(is_first, -1)].tolist(),
            )
            text = b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))
            all_starts += starts
            all_ends += ends
        kept.append(text)
        run_counts.append(len(starts))
    runs = pa.StructArray.from_arrays(
        [np.int32(all_starts), np.int32(all_ends)], ["start", "end"]
    )
    removed = pa.ListArray.from_arrays(
        lengths_to_offsets(run_counts).astype(np.int32), runs
    )
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()), removed], ["kept", "removed"]
    )

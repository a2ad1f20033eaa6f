"""Executor-side Jaccard join steps: build the token-group matrix, count overlaps and verify pairs.

The matrix is partitioned by token into buckets of bounded size. Entries are shuffled as packed
arrays with each token truncated to 32 bits. Collisions only loosen the overlap bounds, since
verification uses all 64 bits.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash

from pulsefold.llm.shingles import shingle_sets
from pulsefold.llm.texts import batch_rows, chunked
from pulsefold.llm.words import (
    lengths_to_offsets,
    to_binary_array,
    concat_ranges,
    run_starts,
)

PROFILE_SCHEMA = (
    "n_shingles long, digest binary, marks array<long>, sampled array<long>"
)
ENTRY_SCHEMA = "bucket int, tokens binary, sets binary, groups binary, counts binary"
OVERLAP_SCHEMA = "set long, group long, overlap long"
VERIFIED_SET_SCHEMA = "set long, root long, n_links long"

SAMPLE_ONE_IN = 1024
_NUM_MINHASHES = 8
# Replaces a hot token and is always counted as a common token.
_PLACEHOLDER = 0
_ENTRY_TEXT_BYTES = 8 << 20
_COLUMN_BATCH_SIZE = 4096


def profile(width: int, texts: list[bytes]) -> list[list]:
    """Return each shingle set's size, digest, MinHash sketch and sample for hot-token detection."""
    sets = shingle_sets(texts, width)
    digests = [xxhash.xxh3_128_digest(tokens) for tokens in sets]
    sampled = [
        tokens[tokens % SAMPLE_ONE_IN == int.from_bytes(digest) % SAMPLE_ONE_IN].view(
            np.int64
        )
        for tokens, digest in zip(sets, digests)
    ]
    return [
        list(map(len, sets)),
        digests,
        [t[:_NUM_MINHASHES].view(np.int64) for t in sets],
        sampled,
    ]


def matrix_entries(
    width: int,
    n_buckets: int,
    hot_tokens: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Partition the tokens of `(set, group, text)` rows into buckets."""
    rows = batch_rows(batches, "set", "group", "text")
    for chunk in chunked(rows, _ENTRY_TEXT_BYTES, lambda row: len(row[2])):
        set_ids, groups, texts = zip(*chunk)
        sets = [
            _mask_hot_tokens(tokens, hot_tokens)
            for tokens in shingle_sets(texts, width)
        ]
        tokens = np.concatenate(sets)
        set_idx = np.repeat(np.arange(len(sets), dtype=np.int32), list(map(len, sets)))
        bucket = ((tokens >> 32) * n_buckets >> 32).view(np.int64)

        # A set's tokens are sorted, so those in one bucket form a run that stores the set id once.
        runs = np.flatnonzero(run_starts(set_idx, bucket))
        counts = np.diff(runs, append=len(tokens))
        bucket_order = np.argsort(bucket[runs], kind="stable")
        runs = runs[bucket_order]
        counts = counts[bucket_order]
        offsets = np.append(np.flatnonzero(run_starts(bucket[runs])), len(runs))
        run_sets = np.array(set_ids)[set_idx[runs]]
        columns = {
            "bucket": bucket[runs[offsets[:-1]]].astype(np.int32),
            "tokens": to_binary_array(
                tokens.astype(np.uint32)[concat_ranges(runs, counts)],
                lengths_to_offsets(counts)[offsets],
            ),
            "sets": to_binary_array(run_sets, offsets),
            # Most sets are their own group, so XOR with the set id gives zeros that compress well.
            "groups": to_binary_array(
                np.array(groups)[set_idx[runs]] ^ run_sets, offsets
            ),
            "counts": to_binary_array(counts.astype(np.int32), offsets),
        }
        yield pa.record_batch(columns)


def _mask_hot_tokens(tokens: np.ndarray, hot_tokens: np.ndarray) -> np.ndarray:
    """Replace each hot token with a placeholder whose bucket is derived from the set's tokens."""
    if not len(hot_tokens):
        return tokens
    is_hot = hot_tokens.take(np.searchsorted(hot_tokens, tokens), mode="clip") == tokens
    placeholder = tokens.sum() >> 32 << 32 | _PLACEHOLDER
    return np.concatenate([tokens[~is_hot], np.full(is_hot.sum(), placeholder)])


def bucket_overlaps(max_groups: int, entries: pa.Table) -> pa.Table:
    """Count the tokens in one bucket that each set shares with the other members of each group.

    Tokens found in more than `max_groups` groups are treated as common and not matched per group.
    Rows with a null group hold each set's count of common tokens.
    """

    def unpack(column: str, dtype) -> np.ndarray:
        return np.frombuffer(b"".join(entries[column].to_pylist()), dtype)

    set_ids, first_idx, run_sets = np.unique(
        unpack("sets", np.int64), return_index=True, return_inverse=True
    )
    groups = unpack("groups", np.int64)[first_idx] ^ set_ids
    group_order = np.argsort(groups)
    set_ids = set_ids[group_order]
    groups = groups[group_order]
    set_idx = np.repeat(np.argsort(group_order)[run_sets], unpack("counts", np.int32))

    keys = np.sort(unpack("tokens", np.int32).astype(np.int64) << 32 | set_idx)
    is_new_token = run_starts(keys >> 32)
    keys = keys[
        ~(is_new_token & np.append(is_new_token[1:], True))
        | (keys >> 32 == _PLACEHOLDER)
    ]
    tokens, set_idx = keys >> 32, keys & 0xFFFFFFFF

    # A matrix cell is a (token, group) pair where the group contains the token.
    cells = np.flatnonzero(run_starts(tokens, groups[set_idx]))
    cell_sizes = np.diff(cells, append=len(keys))
    column = np.cumsum(run_starts(tokens)) - 1
    cells_in_column = np.bincount(column[cells])
    first_cell = lengths_to_offsets(cells_in_column)[column]
    n_cells = cells_in_column[column]
    n_cells[tokens == _PLACEHOLDER] = max_groups + 1

    pairs = [keys[:0]]
    active_entries = np.flatnonzero(n_cells <= max_groups)
    group_starts = np.searchsorted(groups, groups)
    for step in range(max_groups):
        active_entries = active_entries[n_cells[active_entries] > step]
        probe = set_idx[active_entries]
        cell = first_cell[active_entries] + step
        member = set_idx[cells[cell]]
        pairs.append(
            (probe << 32 | group_starts[member])[
                (member != probe) | (cell_sizes[cell] > 1)
            ]
        )
    pairs, overlaps = np.unique(np.concatenate(pairs), return_counts=True)
    common_set_idx, common_counts = np.unique(
        set_idx[n_cells > max_groups], return_counts=True
    )
    return pa.table(
        {
            "set": set_ids[np.concatenate([pairs >> 32, common_set_idx])],
            "group": pa.chunked_array(
                [groups[pairs & 0xFFFFFFFF], pa.nulls(len(common_set_idx), pa.int64())]
            ),
            "overlap": np.concatenate([overlaps, common_counts]),
        }
    )


def open_groups(
    width: int, percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify probe sets (`asks`) against group members for each consecutive `(group, slice)`.

    Links are reduced to one per set, pointing to the root of its connected component in the slice.
    """
    rows = batch_rows(
        batches, "group", "slice", "set", "copies", "asks", "member", "text"
    )
    slices = (list(slice_rows) for _, slice_rows in groupby(rows, itemgetter(0, 1)))
    for chunk in chunked(
        slices, size=lambda slice_rows: sum(len(row[-1]) for row in slice_rows)
    ):
        sets = iter(
            shingle_sets([row[-1] for slice_rows in chunk for row in slice_rows], width)
        )
        results = []
        for slice_rows in chunk:
            set_ids, copies, is_probe, is_member = np.array(
                [row[2:-1] for row in slice_rows]
            ).T
            probes = np.flatnonzero(is_probe)
            members = np.flatnonzero(is_member)
            adjacency = _links(
                [next(sets) for _ in slice_rows], probes, members, percent
            )
            n_links = np.zeros(len(slice_rows), np.int64)
            n_links[probes] = adjacency @ copies[members]
            results.append(
                [
                    set_ids,
                    set_ids[_roots(adjacency, probes, members, len(slice_rows))],
                    n_links,
                ]
            )
        yield pa.record_batch(
            list(map(np.concatenate, zip(*results))), ["set", "root", "n_links"]
        )


def _links(
    sets: list[np.ndarray], probes: np.ndarray, members: np.ndarray, percent: int
) -> np.ndarray:
    """Return a mask of probe-member pairs that meet the Jaccard threshold, excluding self-pairs."""
    sizes = np.array(list(map(len, sets)))
    tokens = np.concatenate(sets)
    order = np.argsort(tokens)
    is_new_token = run_starts(tokens[order])
    is_shared = ~(is_new_token & np.append(is_new_token[1:], True))
    set_idx = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(is_new_token[is_shared]) - 1

    intersection = np.zeros((len(probes), len(members)), np.int64)
    n_columns = columns.max(initial=-1) + 1
    for start in range(0, n_columns, _COLUMN_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE]))
        incidence = np.zeros(
            (len(sets), min(_COLUMN_BATCH_SIZE, n_columns - start)), np.float32
        )
        incidence[set_idx[batch], columns[batch] - start] = 1
        intersection += (incidence[probes] @ incidence[members].T).astype(np.int64)
    union = sizes[probes, None] + sizes[members] - intersection
    return (100 * intersection >= percent * union) & (probes[:, None] != members)


def _roots(
    adjacency: np.ndarray, probes: np.ndarray, members: np.ndarray, size: int
) -> np.ndarray:
    """Return the minimum row index in each row's connected component, using union-find."""
    rows, columns = np.nonzero(adjacency)
    roots = np.arange(size)
    left = probes[rows]
    right = members[columns]
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots

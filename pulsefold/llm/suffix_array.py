"""Non-recursive suffix array construction by grouping (GSACA).

Implements Baier, "Linear-time Suffix Sorting - A New Approach for Suffix Array Construction"
(2016). The first phase sorts suffixes into groups by their longest Lyndon prefix; the second sorts
each group by the suffixes that follow those prefixes.

Both phases process groups in the order given in the paper. Consecutive independent groups are
processed in one vectorized batch, which gives the same result as processing them sequentially.
"""

import numpy as np

from pulsefold.llm.words import lengths_to_offsets

_MIN_WAVE = 256


def suffix_array(text: bytes) -> np.ndarray:
    """Return the start positions of all suffixes of `text`, in lexicographic suffix order."""
    groups = LyndonGroups(text)
    groups.refine()
    return groups.emit()[2:] - 1


class LyndonGroups:
    """Ordered suffix groups of a text wrapped in two sentinels, which sort first.

    A group is a contiguous range of `order`, identified by its first slot. Its members share a
    prefix, called the context, which grows from a single byte to the longest Lyndon prefix.
    """

    def __init__(self, text: bytes):
        symbols = np.concatenate(
            [
                np.uint16([0]),
                np.frombuffer(text, np.uint8) + np.uint16(2),
                np.uint16([1]),
            ]
        )
        positions = np.arange(len(symbols), dtype=np.int32)
        sizes = np.bincount(symbols)
        offsets = lengths_to_offsets(sizes).astype(np.int32)
        self.order = np.argsort(symbols, kind="stable").astype(np.int32)
        self.group = offsets[symbols]
        self._slot = np.empty_like(positions)
        self._slot[self.order] = positions
        self._group_end = np.zeros_like(positions)
        self._group_end[offsets[:-1][sizes > 0]] = offsets[1:][sizes > 0]
        # Doubly linked list of unprocessed positions. When a group is processed, `_previous` points
        # to the previous position in the same or a smaller group, and `_next` past the context.
        self._previous = positions - 1
        self._next = positions + 1
        # Number of consecutive repeats of each position's context, up to `_next`.
        self._repeats = np.zeros_like(positions)

    def refine(self) -> None:
        """Process groups in descending order, appending each context to the one preceding it."""
        end, lookahead = len(self.order), _MIN_WAVE
        while end > 2:
            members = self.order[
                self.group[self.order[max(2, end - lookahead)]] : end
            ].astype(np.intp)
            groups = self.group[members]
            prev_groups = self.group.take(self._previous[members])
            # A group adjacent to a greater group in the text is blocked until that is processed.
            max_blocked = np.minimum(groups, prev_groups).max(
                where=groups != prev_groups, initial=-1
            )
            batch = np.sort(members[groups > max_blocked])
            self._append_to_previous(batch)
            end = end - len(batch)
            lookahead = max(_MIN_WAVE, 2 * len(batch))

    def emit(self) -> np.ndarray:
        """Process groups in ascending order, sorting each by the ranked suffixes that follow it."""
        slots = np.arange(len(self.order), dtype=np.int32)
        groups = self.group[self.order]
        slots = slots[self._group_end[groups] - groups > 1]
        members, groups = self.order[slots], groups[slots]
        successors = self._next[members]
        dependencies = self.group[successors]
        dependencies[self._group_end[dependencies] - dependencies == 1] = -1

        start, lookahead = 0, _MIN_WAVE
        while start < len(slots):
            last = min(start + lookahead, len(slots)) - 1
            end = last + self._group_end[groups[last]] - slots[last]
            blocked = np.flatnonzero(dependencies[start:end] >= groups[start])
            if len(blocked):
                end = start + blocked[0]
                end -= slots[end] - groups[end]
            batch = members[start:end]
            # Run lengths never exceed the group size, so group and run length fit in one sort key.
            run_keys = groups[start:end].astype(np.int64) + self._repeats.take(batch)
            batch = batch[
                np.argsort(run_keys << 32 | self._slot.take(successors[start:end]))
            ]
            self.order[slots[start:end]] = batch
            self._slot[batch] = slots[start:end]
            start = end
            lookahead = max(_MIN_WAVE, 2 * len(batch))
        return self.order

    def _append_to_previous(self, batch: np.ndarray) -> None:
        """Append each run of equal contexts to the context at its previous smaller position."""
        previous = self._previous[batch]
        is_boundary = np.ones(len(batch) + 1, bool)
        is_boundary[1:-1] = previous[1:] != batch[:-1]
        boundaries = is_boundary.nonzero()[0]
        starts, ends = boundaries[:-1], boundaries[1:]
        lengths = ends - starts
        parents = previous[starts].astype(np.intp)
        successors = self._next[batch[ends - 1]]
        self._next[parents], self._previous[successors] = successors, parents
        self._next[batch] = successors.repeat(lengths)
        self._repeats[batch] = ends.repeat(lengths) - np.arange(len(batch))
        self._split(parents, self.group[batch[starts]] + lengths)

    def _split(self, parents: np.ndarray, extension: np.ndarray) -> None:
        """Move `parents` to new groups at the end of their old groups, ordered by `extension`."""
        keys = self.group[parents].astype(np.int64) << 32 | extension
        key_order = keys.argsort()
        parents = parents[key_order]
        keys = keys[key_order]
        old_groups = keys >> 32
        ranks = np.arange(len(parents))

        boundaries = _run_boundaries(old_groups)
        sizes = boundaries[1:] - boundaries[:-1]
        split_groups = old_groups[boundaries[:-1]]
        self._group_end[split_groups] -= sizes
        split_points = self._group_end[split_groups].repeat(sizes)
        target_slots = split_points + ranks - boundaries[:-1].repeat(sizes)

        boundaries = _run_boundaries(keys)
        sizes = boundaries[1:] - boundaries[:-1]
        new_groups = target_slots[boundaries[:-1]]
        self._group_end[new_groups] = new_groups + sizes
        self.group[parents] = new_groups.repeat(sizes)

        displaced = self.order[target_slots]
        displaced = displaced[self.group.take(displaced) < split_points]
        free_slots = self._slot[parents]
        free_slots = free_slots[free_slots < split_points]
        self.order[free_slots], self._slot[displaced] = displaced, free_slots
        self.order[target_slots], self._slot[parents] = parents, target_slots


def _run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return is_boundary.nonzero()[0]

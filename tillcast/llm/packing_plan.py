"""Plan the bin packing of pieces into sequences using only the histogram of piece lengths.

The histogram has at most ``capacity`` entries regardless of corpus size, and sequences with the same layout are
planned in bulk, so the plan size grows only logarithmically with the counts.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

MAX_COMPLEMENT = 3


class PackingLayout(NamedTuple):
    """A combination of piece ``lengths`` shared by ``count`` sequences."""

    lengths: tuple[int, ...]
    count: int


class ComplementIndex:
    """A hash index from a target sum to the singles, pairs and triples of lengths that add up to it.

    ``available_counts[length]`` is the number of unassigned pieces of that length. Entries are built lazily from the
    entries with one fewer length, and exhausted combinations are pruned on lookup.
    """

    def __init__(self, available_counts: np.ndarray):
        self._stock = available_counts
        self._entries: dict[tuple[int, int], np.ndarray] = {}

    def combinations(self, size: int, target_sum: int) -> np.ndarray:
        """Return one row per available combination of ``size`` lengths (longest first) summing to ``target_sum``."""
        candidates = self._entries.get((size, target_sum))
        if candidates is None:
            candidates = self._build(size, target_sum)
        if len(candidates):
            candidates = candidates[self.supply(candidates) > 0]
        self._entries[size, target_sum] = candidates
        return candidates

    def supply(self, candidates: np.ndarray) -> np.ndarray:
        """Return how many times each combination can be formed from the available pieces."""
        multiplicities = (candidates[:, :, None] == candidates[:, None, :]).sum(axis=2)
        return (self._stock[candidates] // multiplicities).min(axis=1)

    def complement(self, gap: int) -> list[int]:
        """Return the fewest lengths that sum to ``gap``, breaking ties by highest supply. Empty if none are found."""
        for size in range(1, MAX_COMPLEMENT + 1):
            if len(candidates := self.combinations(size, gap)):
                return candidates[self.supply(candidates).argmax()].tolist()
        return []

    def _build(self, size: int, target_sum: int) -> np.ndarray:
        if size == 1:
            return np.array([[target_sum]], np.int32)
        min_lengths = np.flatnonzero(self._stock[: target_sum // size + 1]).astype(
            np.int32
        )
        if size == 2:
            return np.column_stack([target_sum - min_lengths, min_lengths])
        parts = [np.empty((0, size), np.int32)]
        for length in min_lengths.tolist():
            if len(prefixes := self.combinations(size - 1, target_sum - length)):
                parts.append(
                    np.insert(
                        prefixes[prefixes[:, -1] >= length], size - 1, length, axis=1
                    )
                )
        return np.concatenate(parts)


def _find_exact_fill(
    index: ComplementIndex, available_counts: np.ndarray, first_length: int
) -> list[int]:
    """Return available lengths, starting with ``first_length``, that exactly fill a sequence. Empty if none are found.

    Greedily adds the longest piece that fits until an indexed combination fills the remaining gap.
    """
    selected = []
    gap = len(available_counts) - 1
    complement = []
    candidates = [first_length]
    while len(candidates) and not complement:
        selected.append(int(candidates[-1]))
        available_counts[selected[-1]] -= 1
        gap -= selected[-1]
        candidates = np.flatnonzero(available_counts[: gap + 1])
        if len(candidates) and gap <= MAX_COMPLEMENT * candidates[-1]:
            complement = index.complement(gap)
    np.add.at(available_counts, selected, 1)
    return selected + complement if sum(complement) == gap else []


def _plan_exact_layouts(available_counts: np.ndarray) -> list[PackingLayout]:
    """Plan exactly filled sequences, longest pieces first, decrementing ``available_counts`` in place."""
    index = ComplementIndex(available_counts)
    layouts = []
    for first_length in np.flatnonzero(available_counts)[::-1].tolist():
        while available_counts[first_length] and (
            lengths := _find_exact_fill(index, available_counts, first_length)
        ):
            unique_lengths, multiplicities = np.unique(lengths, return_counts=True)
            max_count = int((available_counts[unique_lengths] // multiplicities).min())
            # A single-piece complement is always optimal. Otherwise use only half, to avoid exhausting a length early.
            count = max_count if len(lengths) <= 2 else (max_count + 1) // 2
            available_counts[unique_lengths] -= count * multiplicities
            layouts.append(PackingLayout(tuple(lengths), count))
    return layouts


def _plan_best_fit_layouts(available_counts: np.ndarray) -> list[PackingLayout]:
    """Pack with best-fit decreasing: assign each piece, longest first, to the fullest sequence it fits in."""
    capacity = len(available_counts) - 1
    by_free_space = [(capacity, PackingLayout((), int(available_counts.sum())))]
    for length in np.flatnonzero(available_counts)[::-1].tolist():
        remaining = int(available_counts[length])
        while remaining:
            free_space, layout = by_free_space.pop(
                bisect_left(by_free_space, (length,))
            )
            per_sequence = min(free_space // length, remaining)
            count = min(layout.count, remaining // per_sequence)
            insort(
                by_free_space,
                (
                    free_space - per_sequence * length,
                    PackingLayout(layout.lengths + (length,) * per_sequence, count),
                ),
            )
            if count < layout.count:
                insort(
                    by_free_space,
                    (free_space, PackingLayout(layout.lengths, layout.count - count)),
                )
            remaining -= per_sequence * count
    return [layout for _, layout in by_free_space if layout.lengths]


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> list[PackingLayout]:
    """Return layouts that cover every piece once, using exact fills first and best fit for the remainder."""
    available_counts = np.zeros(capacity + 1, np.int64)
    available_counts[list(histogram)] = list(histogram.values())
    return _plan_exact_layouts(available_counts) + _plan_best_fit_layouts(
        available_counts
    )

"""Build a bin-packing plan from the histogram of piece lengths.

The histogram has at most ``capacity`` entries regardless of corpus size, and each step repeats a
pattern as many times as the counts allow. The plan's size and cost therefore depend on the
capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Maximum number of pieces combined to fill a gap exactly.
MAX_COMPLEMENT = 3


class PackingPattern(NamedTuple):
    """A layout with ``lengths[n]`` pieces of length n, repeated ``sequences`` times."""

    lengths: Counter[int]
    sequences: int


class SumIndex:
    """Subset-sum index over the lengths of available pieces, for subsets of up to three pieces."""

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.counts = np.zeros(capacity + 1, np.int64)
        # Entry [k, s] is the number of ways to choose k available pieces whose lengths sum to s.
        self._ways = np.zeros((MAX_COMPLEMENT + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.change(length, count)

    def change(self, length: int, delta: int) -> None:
        """Adjust the number of available pieces of ``length`` by ``delta``, which may be negative."""
        num_indexed = min(self.counts[length], MAX_COMPLEMENT)
        self.counts[length] += delta
        indexed_delta = min(self.counts[length], MAX_COMPLEMENT) - num_indexed
        subset_sizes = range(1, MAX_COMPLEMENT + 1)
        for _ in range(indexed_delta):
            for size in reversed(subset_sizes):
                self._ways[size, length:] += self._ways[size - 1, :-length]
        for _ in range(-indexed_delta):
            for size in subset_sizes:
                self._ways[size, length:] -= self._ways[size - 1, :-length]

    def take_longest(self, gap: int) -> list[int]:
        """Remove the longest piece that fits into ``gap``, if any, and return its length."""
        longest = np.flatnonzero(self.counts[: gap + 1])[-1:].tolist()
        for length in longest:
            self.change(length, -1)
        return longest

    def take_complement(self, gap: int) -> list[int]:
        """Remove the fewest pieces that fill ``gap`` exactly, if any, and return their lengths.

        Ties are broken by maximizing the length of the shortest piece. Short pieces fit most gaps,
        so they are saved for gaps that nothing else can fill.
        """
        subset_sizes = np.flatnonzero(self._ways[:, gap])
        if not gap or not len(subset_sizes):
            return []
        remainder_ways = self._ways[subset_sizes[0] - 1]
        lengths = np.flatnonzero(self.counts[: gap // subset_sizes[0] + 1])
        for length in lengths[remainder_ways[gap - lengths] > 0][::-1].tolist():
            self.change(length, -1)
            if remainder_ways[gap - length]:
                return [length, *self.take_complement(gap - length)]
            self.change(length, 1)
        raise AssertionError("The index promised a combination that doesn't exist")


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack ``counts[n]`` pieces of each length n, using exact fills first and best fit for the rest.

    Each sequence starts with the longest remaining piece, and its gap is looked up in the
    subset-sum index. If no combination fills the gap, the longest piece that fits is added and the
    lookup repeats. If no exact fill is found, pieces of the starting length are left for best fit.
    """
    index = SumIndex(counts, capacity)
    patterns, residuals = [], {}
    while lengths := index.take_longest(capacity):
        gap = capacity - lengths[0]
        while fill_lengths := index.take_complement(gap) or index.take_longest(gap):
            lengths += fill_lengths
            gap -= sum(fill_lengths)
        pattern_counts = Counter(lengths)
        for length, count in pattern_counts.items():
            index.change(length, count)
        if gap:
            residuals[lengths[0]] = int(index.counts[lengths[0]])
            index.change(lengths[0], -residuals[lengths[0]])
            continue
        num_sequences = int(
            min(
                index.counts[length] // count
                for length, count in pattern_counts.items()
            )
        )
        for length, count in pattern_counts.items():
            index.change(length, -count * num_sequences)
        patterns.append(PackingPattern(pattern_counts, num_sequences))
    return patterns + best_fit(residuals, capacity)


def best_fit(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack by best-fit decreasing: put each piece, longest first, in the fullest sequence it fits."""

    def get_gap(pattern: PackingPattern) -> int:
        return capacity - sum(
            length * count for length, count in pattern.lengths.items()
        )

    patterns = [PackingPattern(Counter(), sum(counts.values()))]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            best = patterns.pop(bisect_left(patterns, length, key=get_gap))
            per_sequence = min(get_gap(best) // length, remaining)
            num_filled = min(best.sequences, remaining // per_sequence)
            remaining -= per_sequence * num_filled
            insort(
                patterns,
                PackingPattern(
                    best.lengths + Counter({length: per_sequence}), num_filled
                ),
                key=get_gap,
            )
            if num_filled < best.sequences:
                insort(
                    patterns,
                    PackingPattern(best.lengths, best.sequences - num_filled),
                    key=get_gap,
                )
    return [pattern for pattern in patterns if pattern.lengths]

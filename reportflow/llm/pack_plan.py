"""Plan sequence packing using only a histogram of piece lengths.

Each pattern is repeated as many times as the counts allow, so the running time depends on the
sequence capacity rather than the corpus size.
"""

from bisect import bisect_left, insort
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """The ordered piece ``lengths`` of a packed sequence, used for ``repeats`` sequences."""

    lengths: tuple[int, ...]
    repeats: int


def plan_patterns(counts: np.ndarray) -> list[PackingPattern]:
    """Pack ``counts[n]`` pieces of each length n into sequences of ``len(counts) - 1`` tokens.

    Each sequence starts with the longest remaining piece and is completed by up to three pieces
    that fill it exactly. If no such combination exists, the longest pieces that fit are added
    first. Pieces that cannot be packed exactly fall back to best-fit decreasing.
    """
    capacity = len(counts) - 1
    inventory = _PieceInventory(counts)
    patterns = []
    for first_length in range(capacity, 0, -1):
        while inventory.counts[first_length] and (
            lengths := inventory.full_sequence(first_length)
        ):
            patterns.append(PackingPattern(lengths, inventory.supply(lengths)))
            inventory.consume(patterns[-1])
    return patterns + best_fit(inventory.counts)


def best_fit(counts: np.ndarray) -> list[PackingPattern]:
    """Pack by best-fit decreasing: longest piece first, into the fullest sequence with room."""
    capacity, bins = len(counts) - 1, []
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            index = bisect_left(bins, (length,))
            has_room = index < len(bins)
            gap, lengths, repeats = (
                bins.pop(index) if has_room else (capacity, (), remaining)
            )
            per_sequence = min(gap // length, remaining)
            filled = min(repeats, remaining // per_sequence)
            insort(
                bins,
                (
                    gap - per_sequence * length,
                    lengths + (length,) * per_sequence,
                    filled,
                ),
            )
            if lengths and repeats > filled:
                insort(bins, (gap, lengths, repeats - filled))
            remaining -= per_sequence * filled
    return [PackingPattern(lengths, repeats) for _, lengths, repeats in bins]


class _PieceInventory:
    """Counts of the pieces still to be packed, with an index of reachable length sums.

    ``ways[k][s]`` is the number of ordered k-tuples of available lengths that sum to s. Sums are
    small integers, so they are used directly as array indices.
    """

    def __init__(self, counts: np.ndarray):
        self.counts = counts.astype(np.int64)
        self.capacity = len(counts) - 1
        self.ways = [np.eye(1, len(counts), dtype=np.int64)[0]]
        for _ in range(3):
            self.ways.append(np.convolve(self.ways[-1], counts > 0)[: len(counts)])

    def supply(self, lengths: tuple[int, ...]) -> int:
        """Return how many sequences with these lengths the remaining pieces can fill."""
        return min(
            int(self.counts[length]) // lengths.count(length) for length in set(lengths)
        )

    def consume(self, pattern: PackingPattern) -> None:
        for length in pattern.lengths:
            self.counts[length] -= pattern.repeats
            if not self.counts[length]:
                self._forget(length)

    def full_sequence(self, first_length: int) -> tuple[int, ...] | None:
        """Return the lengths of an exact fit starting with ``first_length``, if one is found."""
        available = self.counts.copy()
        lengths = []
        length = first_length
        gap = self.capacity
        while True:
            available[length] -= 1
            lengths.append(length)
            gap -= length
            for k in range(len(self.ways)):
                if (rest := self._complement(gap, k, available)) is not None:
                    return (*lengths, *rest)
            candidates = np.flatnonzero(available[: min(gap, first_length) + 1])
            if not len(candidates):
                return None
            length = int(candidates[-1])

    def _complement(
        self, gap: int, k: int, available: np.ndarray
    ) -> tuple[int, ...] | None:
        """Return ``k`` lengths from ``available`` that sum to ``gap``, or None if there are none.

        Prefers the most frequent lengths, which preserves a variety of lengths for later gaps.
        """
        if not self.ways[k][gap]:
            return None
        if k == 0:
            return ()
        if k == 1:
            return (gap,) if available[gap] else None
        complement_counts = available[gap::-1] if k == 2 else self.ways[2][gap::-1]
        scores = available[: gap + 1] * complement_counts.astype(float)
        while scores[length := int(scores.argmax())] > 0:
            available[length] -= 1
            rest = self._complement(gap - length, k - 1, available)
            available[length] += 1
            if rest is not None:
                return (length, *rest)
            scores[length] = 0
        return None

    def _forget(self, length: int) -> None:
        """Remove a length from the index using the binomial expansion of (P - x^length)^k."""
        for k, coefficients in ((3, (-3, 3, -1)), (2, (-2, 1)), (1, (-1,))):
            for power, coefficient in enumerate(coefficients, 1):
                if (shift := power * length) <= self.capacity:
                    self.ways[k][shift:] += coefficient * self.ways[k - power][:-shift]

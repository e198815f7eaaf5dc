"""Bin packing plans for training sequences, computed from the piece length histogram alone.

Each step exhausts a piece length or an open sequence pattern, regardless of how many pieces that
covers. Runtime and plan size therefore depend on the sequence capacity, not the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Pattern(NamedTuple):
    """A sequence layout with ``pieces[length]`` pieces of each length, repeated ``sequences`` times."""

    pieces: Counter[int]
    sequences: int


class SumIndex:
    """Available piece counts, with lookup tables for the sums of one, two and three piece lengths."""

    def __init__(self, counts: Sequence[int]) -> None:
        self.counts = np.array(counts, np.int64)
        self.singles = (self.counts > 0).astype(np.int64)
        self.pairs = np.convolve(self.singles, self.singles)[: len(counts)]
        self.triples = np.convolve(self.pairs, self.singles)[: len(counts)]

    def complement(self, gap: int, selected: Counter[int]) -> Counter[int] | None:
        """Return ``selected`` plus the fewest available pieces (up to three) that sum to ``gap``, or None."""
        if gap == 0:
            return selected
        for num_pieces, table in enumerate(
            (self.singles, self.pairs, self.triples), start=1
        ):
            if table[gap] and (
                combination := self._combination(gap, num_pieces, selected)
            ):
                return combination
        return None

    def spare(self, selected: Counter[int]) -> np.ndarray:
        """Return the available counts minus the selected pieces."""
        counts = self.counts.copy()
        counts[list(selected)] -= list(selected.values())
        return counts

    def consume(self, pieces: Counter[int]) -> Pattern:
        """Remove as many copies of the combination as the counts allow and return the resulting pattern."""
        num_sequences = int(
            min(self.counts[length] // count for length, count in pieces.items())
        )
        for length, count in pieces.items():
            self.counts[length] -= num_sequences * count
            if not self.counts[length]:
                self._forget(length)
        return Pattern(pieces, num_sequences)

    def _combination(
        self, gap: int, num_pieces: int, selected: Counter[int]
    ) -> Counter[int] | None:
        available = self.spare(selected)
        if num_pieces == 1:
            return selected + Counter([gap]) if available[gap] else None
        # Try the most even split first: short pieces are scarce and are the only way to fill small gaps.
        candidates = np.arange(gap // num_pieces, 0, -1)
        remainder_table = (self.singles, self.pairs)[num_pieces - 2]
        for length in candidates[
            (available[candidates] > 0) & (remainder_table[gap - candidates] > 0)
        ].tolist():
            if combination := self._combination(
                gap - length, num_pieces - 1, selected + Counter([length])
            ):
                return combination
        return None

    def _forget(self, length: int) -> None:
        """Remove ``length`` from the sum tables, subtracting every ordered pair and triple that contains it."""

        def shift(table: np.ndarray, multiple: int) -> np.ndarray:
            return np.concatenate([np.zeros(multiple * length, np.int64), table])[
                : len(table)
            ]

        empty_sum = (np.arange(len(self.counts)) == 0).astype(np.int64)
        self.singles[length] = 0
        self.pairs -= 2 * shift(self.singles, 1) + shift(empty_sum, 2)
        self.triples -= (
            3 * shift(self.pairs, 1) + 3 * shift(self.singles, 2) + shift(empty_sum, 3)
        )


def plan_sequences(counts: Sequence[int]) -> list[Pattern]:
    """Return packing patterns covering exactly ``counts[length]`` pieces of each length up to the capacity.

    Lengths are processed in descending order, accepting sequences that the index can fill exactly.
    Remaining pieces are placed by best fit. Pieces longer than half the capacity each need their own
    sequence, so any left over are packed by best fit before short pieces are combined with each other.
    """
    capacity = len(counts) - 1
    index = SumIndex(counts)
    patterns = []
    long_lengths = range(capacity, capacity // 2, -1)
    short_lengths = range(capacity // 2, 0, -1)
    for lengths, require_exact_fit in (
        (long_lengths, True),
        (long_lengths, False),
        (short_lengths, True),
    ):
        for length in lengths:
            while index.counts[length]:
                pieces, gap = _fill_sequence(index, length, capacity)
                if gap and require_exact_fit:
                    break
                patterns.append(index.consume(pieces))
    return patterns + best_fit_decreasing(index.counts.tolist())


def best_fit_decreasing(counts: Sequence[int]) -> list[Pattern]:
    """Run best-fit decreasing bin packing, processing sequences with the same pattern as a batch."""
    capacity = len(counts) - 1
    patterns_by_gap: list[tuple[int, Pattern]] = []
    for length in range(capacity, 0, -1):
        remaining = counts[length]
        while remaining:
            index = bisect_left(patterns_by_gap, length, key=_gap)
            gap, (pieces, num_sequences) = (
                patterns_by_gap.pop(index)
                if index < len(patterns_by_gap)
                else (capacity, (Counter(), remaining))
            )
            per_sequence = min(gap // length, remaining)
            num_used = min(num_sequences, remaining // per_sequence)
            remaining -= num_used * per_sequence
            insort(
                patterns_by_gap,
                (
                    gap - per_sequence * length,
                    Pattern(pieces + Counter({length: per_sequence}), num_used),
                ),
                key=_gap,
            )
            if pieces and num_used < num_sequences:
                insort(
                    patterns_by_gap,
                    (gap, Pattern(pieces, num_sequences - num_used)),
                    key=_gap,
                )
    return [pattern for _, pattern in patterns_by_gap]


def _fill_sequence(
    index: SumIndex, length: int, capacity: int
) -> tuple[Counter[int], int]:
    """Fill a sequence starting from a piece of ``length`` and return its pieces and unused capacity.

    Adds the longest piece that fits until an exact complement exists or nothing else fits.
    """
    selected = Counter([length])
    gap = capacity - length
    while not (combination := index.complement(gap, selected)):
        candidates = np.flatnonzero(index.spare(selected)[: gap + 1])
        if not len(candidates):
            return selected, gap
        selected[int(candidates[-1])] += 1
        gap -= int(candidates[-1])
    return combination, 0


def _gap(entry: tuple[int, Pattern]) -> int:
    return entry[0]

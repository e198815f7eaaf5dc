"""T-occurrence search over weighted inverted lists using DivideSkip (Li, Lu and Lu, 2008).

A set can meet a Jaccard threshold with a query only if it appears in at least T of the query's lists.
The longest lists, whose total weight is below T, are excluded from the merge. The short lists are merged
with MergeSkip, and the resulting candidates are looked up in the long lists by binary search.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tellerlake.llm.arrays import offsets_to_run_indices, concat_ranges

# The paper's mu coefficient. With the longest list's length, it sets the share of T assigned to long lists.
_MU = 0.0085


class BlockIndex:
    """Inverted index over a block of rows from ``build_inverted_sets``. Sets are identified by row index."""

    def __init__(self, sets: pa.Table, threshold: Fraction) -> None:
        lists = sets["lists"].combine_chunks()
        self.sizes = sets["n_shingles"].to_numpy()
        self._unshared = sets["unshared"].to_numpy()
        self._offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        self._weights = sets["weights"].combine_chunks().flatten().to_numpy()
        self._overlap_share = threshold / (1 + threshold)
        list_ids = lists.flatten().to_numpy()
        set_indices = offsets_to_run_indices(self._offsets)
        # Store all lists in one sorted array, encoding each posting as its list's base plus the set index.
        self._bases = np.unique(list_ids, return_inverse=True)[1] * len(sets)
        self._postings = np.sort(self._bases + set_indices)
        self._signatures = self._sign(list_ids, set_indices)

    def search(
        self, query: int, candidate_mask: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set index, overlap)``, in index order, for candidates that meet the threshold with ``query``.

        The caller may clear entries of ``candidate_mask`` between results to make the merge skip those sets.
        """
        mask_view = np.frombuffer(candidate_mask, bool)
        candidates = np.flatnonzero(mask_view)
        required_overlaps = self._required_overlap(query, candidates)
        mask_view[candidates] = can_match = (
            self._overlap_bound(query, candidates) >= required_overlaps
        )
        if not can_match.any():
            return
        min_overlap = int(required_overlaps[can_match].min())

        query_slice = slice(*self._offsets[query : query + 2])
        bases = self._bases[query_slice]
        weights = self._weights[query_slice]
        starts, ends = np.searchsorted(self._postings, [bases, bases + len(self.sizes)])
        longest_first = np.argsort(starts - ends)
        max_weight = min(
            min_overlap - 1, min_overlap / (_MU * math.log2((ends - starts).max()) + 1)
        )
        long, short = np.split(
            longest_first,
            [np.searchsorted(np.cumsum(weights[longest_first]), max_weight, "right")],
        )

        cursors = np.column_stack([starts, ends, bases, weights])[short].tolist()
        min_short_weight = min_overlap - int(weights[long].sum())
        for candidate, overlap in merge_skip(
            memoryview(self._postings), cursors, min_short_weight, candidate_mask
        ):
            lookup_keys = bases[long] + candidate
            found = (
                self._postings.take(
                    np.searchsorted(self._postings, lookup_keys), mode="clip"
                )
                == lookup_keys
            )
            if (
                overlap := overlap + int(weights[long][found].sum())
            ) >= self._required_overlap(query, candidate):
                yield candidate, overlap

    def _required_overlap(self, query: int, candidates: np.ndarray | int) -> np.ndarray:
        ratio = self._overlap_share
        return -(
            -(self.sizes[query] + self.sizes[candidates])
            * ratio.numerator
            // ratio.denominator
        )

    def _overlap_bound(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Upper-bound the overlap: each differing signature bit or unshared shingle belongs to only one set."""
        hamming = np.bitwise_count(
            self._signatures[candidates] ^ self._signatures[query]
        ).sum(axis=1, dtype=np.int64)
        n_query = self.sizes[query] - self._unshared[query]
        n_candidate = self.sizes[candidates] - self._unshared[candidates]
        return np.minimum(
            (n_query + n_candidate - hamming) // 2, np.minimum(n_query, n_candidate)
        )

    def _sign(self, list_ids: np.ndarray, set_indices: np.ndarray) -> np.ndarray:
        """Build a bitmap signature for each set by flipping one bit per shared shingle."""
        n_bits = max(2 ** int(2 * self.sizes.mean()).bit_length(), 64)
        positions = (
            np.repeat(set_indices * n_bits, self._weights)
            + concat_ranges(list_ids % n_bits, self._weights) % n_bits
        )
        parity = np.bincount(positions, minlength=len(self.sizes) * n_bits) % 2 == 1
        return np.packbits(parity).view(np.uint64).reshape(len(self.sizes), -1)


def merge_skip(
    postings: Sequence[int],
    cursors: list[list[int]],
    min_weight: int,
    candidate_mask: bytearray,
) -> Iterator[tuple[int, int]]:
    """Yield ``(set index, total weight)`` for candidates whose list weights sum to at least ``min_weight``.

    Each cursor holds a list's start and end in ``postings``, its base and its weight. Lists are popped until
    their total weight reaches ``min_weight``. No set before the head of the last popped list can qualify,
    so all popped lists skip ahead to it.
    """
    heap = sorted(
        (postings[start] - base, start, end, base, weight)
        for start, end, base, weight in cursors
    )
    while heap:
        popped, total_weight = [], 0
        while heap and (total_weight < min_weight or heap[0][0] == popped[-1][0]):
            popped.append(heapq.heappop(heap))
            total_weight += popped[-1][-1]
        candidate = popped[-1][0]
        if (
            total_weight >= min_weight
            and popped[0][0] == candidate
            and candidate_mask[candidate]
        ):
            yield candidate, total_weight
            candidate += 1
        if (
            total_weight < min_weight
            or (candidate := candidate_mask.find(1, candidate)) < 0
        ):
            return
        for _, start, end, base, weight in popped:
            if (start := bisect_left(postings, base + candidate, start, end)) < end:
                heapq.heappush(heap, (postings[start] - base, start, end, base, weight))

"""Subword segmentation lattices, with forward-backward dynamic programming over all segmentations."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tellerlake.llm.arrays import find_run_offsets, lengths_to_offsets, concat_ranges
from tellerlake.llm.texts import texts_to_bytes


class PieceTrie:
    """Byte-level trie of vocabulary pieces. Includes every single byte, so any word can be segmented."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        self.pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))})
        self.longest = max(map(len, self.pieces))
        prefixes = sorted(
            {piece[:end] for piece in self.pieces for end in range(len(piece) + 1)}
        )
        node_ids = {prefix: node for node, prefix in enumerate(prefixes)}
        # Node 0 is the root and never a child, so 0 doubles as the sentinel for a missing child.
        self.children = np.zeros(len(prefixes) * 256, np.min_scalar_type(len(prefixes)))
        self.children[
            [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]]
        ] = range(1, len(prefixes))
        self.piece_at = np.full(len(prefixes), -1, np.int32)
        self.piece_at[[node_ids[piece] for piece in self.pieces]] = range(
            len(self.pieces)
        )

    def matches(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and id of every piece in ``data`` no longer than ``max_lengths[start]``."""
        starts = np.arange(len(data))
        nodes = self.children[data]
        length = 1
        results = []
        while not results or len(starts):
            piece_ids = self.piece_at[nodes]
            terminal = np.flatnonzero(piece_ids >= 0)
            results.append(
                (starts[terminal], np.full(len(terminal), length), piece_ids[terminal])
            )
            nodes = self.children[
                nodes.astype(np.int64) * 256 + data.take(starts + length, mode="clip")
            ]
            active = np.flatnonzero((nodes > 0) & (max_lengths[starts] > length))
            starts = starts[active]
            nodes = nodes[active]
            length = length + 1
        return tuple(map(np.concatenate, zip(*results)))

    def reach(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the end offset of any piece beginning at each start, capped at ``ends``."""
        positions = starts.copy()
        nodes = np.zeros(len(starts), np.int64)
        active = np.flatnonzero(starts < ends)
        while len(active):
            nodes[active] = self.children[nodes[active] * 256 + data[positions[active]]]
            active = active[nodes[active] > 0]
            positions[active] += 1
            active = active[positions[active] < ends[active]]
        return positions


class Lattice:
    """Segmentation lattice for a batch of words. States are byte boundaries and edges are pieces.

    All words are processed together, one byte per step. Sums are computed in log space to avoid underflow
    on long words. ``log_probs`` has one row per piece and one column per model. Pieces may end, but not
    start, in the last ``overhang`` bytes of a word.
    """

    def __init__(
        self, trie: PieceTrie, words: pa.Array, overhang: np.ndarray | int = 0
    ) -> None:
        data, offsets = texts_to_bytes(words)
        lengths = np.diff(offsets)
        word_idx = np.repeat(np.arange(len(words)), lengths)
        depth = concat_ranges(np.zeros_like(lengths), lengths)
        start, length, piece_ids = trie.matches(data, lengths[word_idx] - depth)
        self.overhang = np.broadcast_to(overhang, len(words))
        is_valid = (depth < (lengths - overhang)[word_idx])[start]
        start = start[is_valid]
        length = length[is_valid]
        self.piece = piece_ids[is_valid]
        state_offsets = lengths_to_offsets(lengths + 1)
        self.states = state_offsets[-1]
        self.first = state_offsets[:-1]
        self.last = state_offsets[1:] - 1
        self.word = word_idx[start]
        self.depth = depth[start]
        self.length = length
        self.source = start + self.word
        self.target = self.source + length

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood under each model, marginalised over all segmentations.

        Each word has ``overhang + 1`` rows, one per possible end position of its last piece.
        """
        return self._forward(log_probs)[
            concat_ranges(self.last - self.overhang, self.overhang + 1)
        ]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each model's expected piece counts, weighting words by that model's column of ``word_counts``."""
        forward = self._forward(log_probs)
        steps = self.depth.max(initial=0) - self.depth
        backward = self._sweep(log_probs, self.last, steps, self.target, self.source)
        edge_log_probs = (
            forward[self.source] + log_probs[self.piece] + backward[self.target]
        )
        counts = (
            np.exp(edge_log_probs - forward[self.last][self.word])
            * word_counts[self.word]
        )
        return np.column_stack(
            [np.bincount(self.piece, column, len(log_probs)) for column in counts.T]
        )

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        return self._sweep(
            log_probs, self.first, self.depth + self.length, self.source, self.target
        )

    def _sweep(
        self,
        log_probs: np.ndarray,
        start_states: np.ndarray,
        steps: np.ndarray,
        source: np.ndarray,
        target: np.ndarray,
    ) -> np.ndarray:
        """Accumulate path probabilities into ``target`` states in step order, with ``start_states`` at log(1)."""
        order = np.argsort(
            steps.astype(np.min_scalar_type(steps.max(initial=0))), kind="stable"
        )
        source = source[order]
        target = target[order]
        piece_ids = self.piece[order]
        # Edges within a step are ordered by length, so a single-byte edge always reaches each state first.
        length = self.length[order]
        run_offsets = find_run_offsets(steps[order], length).tolist()
        log_sums = np.full((self.states, log_probs.shape[1]), -np.inf)
        log_sums[start_states] = 0
        for start, end in zip(run_offsets, run_offsets[1:]):
            path_log_probs = log_sums.take(source[start:end], axis=0) + log_probs.take(
                piece_ids[start:end], axis=0
            )
            if length[start] > 1:
                path_log_probs = _log_add(
                    path_log_probs, log_sums.take(target[start:end], axis=0)
                )
            log_sums[target[start:end]] = path_log_probs
        return log_sums


def _log_add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``np.logaddexp`` using operations that NumPy vectorises."""
    return np.maximum(left, right) + np.log(1 + np.exp(-np.abs(left - right)))

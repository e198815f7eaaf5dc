"""Chunked forward algorithm for words of any length, with bounded memory and few sequential steps.

A lattice takes one step per byte of its longest word, so words are split into chunks that are
processed in parallel. A piece may cross a chunk boundary, in which case the segmentation enters the
next chunk at a small offset. Each chunk therefore yields a small transition matrix from every entry
offset to every exit offset. The product of these matrices is the sum over all segmentations of the
whole word.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tellerlake.llm.arrays import (
    find_run_offsets,
    lengths_to_offsets,
    offsets_to_run_indices,
    concat_ranges,
)
from tellerlake.llm.lattice import Lattice, PieceTrie
from tellerlake.llm.texts import texts_from_bytes, texts_to_bytes

# Cells (bytes times models) per lattice, sized to fit in the CPU cache.
_LATTICE_CELLS = 1 << 18


class WordChunks:
    """Words split into chunks of ``max(chunk_bytes, trie.longest)`` bytes. Chunk size does not affect likelihoods."""

    def __init__(self, trie: PieceTrie, words: pa.Array, chunk_bytes: int) -> None:
        self._trie = trie
        chunk_size = max(chunk_bytes, trie.longest)
        self._data, self._offsets = texts_to_bytes(words)
        chunk_counts = -(-np.diff(self._offsets) // chunk_size)
        self._word = offsets_to_run_indices(lengths_to_offsets(chunk_counts))
        self._number = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        self._is_whole = chunk_counts[self._word] == 1
        self._start = self._offsets[self._word] + chunk_size * self._number
        self._end = np.minimum(self._start + chunk_size, self._offsets[self._word + 1])

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of each word under each model, marginalized over all segmentations."""
        num_models = log_probs.shape[1]
        exit_counts = self._overhangs() + 1
        entry_counts = np.roll(exit_counts, 1)
        word_log_probs = np.zeros((len(self._offsets) - 1, num_models))
        log_alpha = None
        for batch in self._parts(entry_counts, num_models):
            chunk_log_probs = self._lattice(
                batch, entry_counts[batch], exit_counts[batch]
            ).log_likelihoods(log_probs)
            matrix_offsets = lengths_to_offsets(
                entry_counts[batch] * exit_counts[batch]
            )
            is_whole_word = self._is_whole[batch]
            word_log_probs[self._word[batch[is_whole_word]]] = chunk_log_probs[
                matrix_offsets[:-1][is_whole_word]
            ]
            for chunk, start, end in zip(
                batch[~is_whole_word],
                matrix_offsets[:-1][~is_whole_word],
                matrix_offsets[1:][~is_whole_word],
            ):
                matrix = chunk_log_probs[start:end].reshape(
                    entry_counts[chunk], exit_counts[chunk], num_models
                )
                log_alpha = (
                    np.logaddexp.reduce(log_alpha[:, None] + matrix)
                    if self._number[chunk]
                    else matrix[0]
                )
                # The word's last chunk has a single exit and overwrites any intermediate value.
                word_log_probs[self._word[chunk]] = log_alpha[0]
        return word_log_probs

    def lattices(self, num_models: int) -> Iterator[tuple[Lattice, np.ndarray]]:
        """Yield lattices that treat each chunk as a separate word, with each chunk's source word index."""
        ones = np.ones_like(self._start)
        for batch in self._parts(ones, num_models):
            yield self._lattice(batch, ones[batch], ones[batch]), self._word[batch]

    def _overhangs(self) -> np.ndarray:
        """Return the maximum number of bytes that a piece extends past the end of each chunk."""
        word_ends = self._offsets[self._word + 1]
        max_piece_bytes = self._trie.longest
        non_final_chunks = np.flatnonzero(self._end < word_ends)
        starts = (
            self._end[non_final_chunks, None] - 1 - np.arange(max_piece_bytes)
        ).ravel()
        match_ends = self._trie.reach(
            self._data, starts, np.repeat(word_ends[non_final_chunks], max_piece_bytes)
        )
        overhangs = np.zeros_like(self._end)
        overhangs[non_final_chunks] = (
            match_ends.reshape(-1, max_piece_bytes).max(axis=1)
            - self._end[non_final_chunks]
        )
        return overhangs

    def _parts(self, entry_counts: np.ndarray, num_models: int) -> Iterator[np.ndarray]:
        """Group consecutive chunk indices into batches that fill roughly one lattice each."""
        cell_offsets = lengths_to_offsets(
            entry_counts * (self._end - self._start) * num_models
        )[:-1]
        return (
            np.arange(*bounds)
            for bounds in pairwise(find_run_offsets(cell_offsets // _LATTICE_CELLS))
        )

    def _lattice(
        self, batch: np.ndarray, entry_counts: np.ndarray, exit_counts: np.ndarray
    ) -> Lattice:
        """Build a lattice with one word per entry offset, extending to that chunk's furthest exit."""
        starts = concat_ranges(self._start[batch], entry_counts)
        overhangs = np.repeat(exit_counts - 1, entry_counts)
        lengths = np.repeat(self._end[batch], entry_counts) + overhangs - starts
        return Lattice(
            self._trie,
            texts_from_bytes(
                self._data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
            ),
            overhangs,
        )

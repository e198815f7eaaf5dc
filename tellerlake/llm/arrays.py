"""NumPy helpers for ragged arrays, stored as a flat array of short runs delimited by ``offsets``."""

from itertools import pairwise

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_run_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_runs(
    operation: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each run with ``operation``, returning 0 for empty runs."""
    nonempty_runs = np.flatnonzero(np.diff(offsets))
    reduced = operation.reduceat(values, offsets[nonempty_runs], axis=0)
    result = np.zeros((len(offsets) - 1, *values.shape[1:]), reduced.dtype)
    result[nonempty_runs] = reduced
    return result


def sort_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a copy of ``values`` with each run sorted."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    return values


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs in which all keys are constant."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    is_boundary[[0, -1]] = True
    return np.flatnonzero(is_boundary)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers bijectively using one step of the SplitMix64 generator."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union ``left`` with ``right`` in place. ``roots`` maps each node to the lowest index in its component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents

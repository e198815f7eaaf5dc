"""Cover trees over unit vectors, with dual-tree traversal for all-pairs cosine similarity search.

The metric is chord distance between unit vectors, so ``cosine >= c`` means ``distance <= sqrt(2 - 2c)``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import product
from math import isqrt

import numpy as np

from tellerlake.llm.arrays import find_run_offsets, concat_ranges
from tellerlake.llm.vectors import ArrayRecord

# Groups up to this size get no internal node, since visiting it would cost more than pruning saves.
_SMALL_NODE_SIZE = 32

# Number of cosine similarities computed per batch.
_TILE_SIZE = 1 << 20

# Bounds are widened by more than the chord rounding error, so borderline cases are decided point by point.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class CoverTree(ArrayRecord):
    """Array-backed cover tree, rooted at node 0.

    Node ``n`` covers ``size[n]`` points starting at ``start[n]``, all within ``radius[n]`` of the first.
    It has ``children[n]`` children starting at ``first_child[n]``; a leaf is its own child.
    Levels are nested because the first child keeps its parent's centre. The covering distance halves
    at each level, and the centres of internal sibling nodes are separated by more than that distance.
    """

    ids: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    children: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, weights: np.ndarray, vectors: np.ndarray
    ) -> "CoverTree":
        """Build a tree from one or more vectors. Ids and weights are stored but do not affect its structure."""
        points = normalize_vectors(vectors)
        order = np.arange(len(ids))
        spans, nodes = [(0, len(ids))], []
        for node_index, (start, size) in enumerate(spans):
            if size == 1:
                nodes.append((start, size, 0.0, node_index, 1))
                continue
            members = order[start : start + size]
            radius = np.linalg.norm(points[members] - points[members[0]], axis=1).max()
            if size <= _SMALL_NODE_SIZE or radius < _ROUNDING_TOLERANCE:
                offsets = np.arange(size + 1)
            else:
                centres = greedy_cover(
                    points[members], 2.0 ** (np.ceil(np.log2(0.99 * radius)) - 1)
                )
                members[:] = members[np.argsort(centres, kind="stable")]
                centres = np.sort(centres)
                offsets = find_run_offsets(
                    centres,
                    np.where(
                        np.bincount(centres)[centres] > _SMALL_NODE_SIZE,
                        0,
                        np.arange(size),
                    ),
                )
            nodes.append((start, size, radius, len(spans), len(offsets) - 1))
            spans.extend(
                zip((start + offsets[:-1]).tolist(), np.diff(offsets).tolist())
            )
        return cls(
            ids[order], weights[order], vectors[order], *map(np.array, zip(*nodes))
        )

    @cached_property
    def points(self) -> np.ndarray:
        """The vectors normalized to unit length."""
        return normalize_vectors(self.vectors)

    def expand(self, nodes: np.ndarray) -> np.ndarray:
        """Return the child indices of the given nodes."""
        return concat_ranges(self.first_child[nodes], self.children[nodes])


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize vectors in double precision, rescaling first to avoid overflow and underflow."""
    scaled = vectors.astype(np.float64)
    scaled = np.ldexp(scaled, -np.frexp(np.abs(scaled).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def greedy_cover(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to the first centre within ``radius``. Uncovered points become new centres."""
    centres = np.arange(len(points))
    unassigned = np.arange(len(points))
    min_cosine = 1 - radius**2 / 2
    while len(unassigned):
        within_radius = (
            points[unassigned[: max(_TILE_SIZE // len(unassigned), 1)]]
            @ points[unassigned].T
            >= min_cosine
        )
        np.fill_diagonal(within_radius, True)
        uncovered = np.ones(len(unassigned), bool)
        for candidate, covered in enumerate(within_radius):
            if uncovered[candidate]:
                centres[unassigned[covered & uncovered]] = unassigned[candidate]
                uncovered &= ~covered
        unassigned = unassigned[uncovered]
    return centres


def find_similar_node_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node pairs whose point pairs all meet ``min_cosine``, covering each matching point pair exactly once.

    Centre distance and both radii bound the distance between points. A node pair is pruned if no
    points can match and yielded if all must match. Only the remaining pairs are expanded.
    """
    max_distance = chord_distance(min_cosine)
    root = np.zeros(1, np.int64)
    stack = [(root, root)]
    while stack:
        left_nodes, right_nodes = stack.pop()
        if len(left_nodes) * len(right_nodes) > _TILE_SIZE:
            stack += product(
                *(
                    np.array_split(side, 1 + len(side) // isqrt(_TILE_SIZE))
                    for side in (left_nodes, right_nodes)
                )
            )
            continue
        a, b, cosines = _prune_node_pairs(
            left, right, left_nodes, right_nodes, max_distance
        )
        is_leaf_pair = (left.size[a] == 1) & (right.size[b] == 1)
        all_in_range = (
            chord_distance(cosines) + left.radius[a] + right.radius[b]
            <= max_distance - _ROUNDING_TOLERANCE
        )
        is_self_pair = left.ids[left.start[a]] == right.ids[right.start[b]]
        is_match = np.where(
            is_leaf_pair, (cosines >= min_cosine) | is_self_pair, all_in_range
        )
        if is_match.any():
            yield a[is_match], b[is_match]
        a, b = a[~is_match & ~is_leaf_pair], b[~is_match & ~is_leaf_pair]
        is_internal = left.size[a] > 1
        stack += [
            (left.expand(node), right.expand(candidates))
            for node, candidates in _group_pairs_by_node(a[is_internal], b[is_internal])
        ]
        stack += [
            (candidates, right.expand(node))
            for node, candidates in _group_pairs_by_node(
                b[~is_internal], a[~is_internal]
            )
        ]


def _prune_node_pairs(
    left: CoverTree,
    right: CoverTree,
    left_nodes: np.ndarray,
    right_nodes: np.ndarray,
    max_distance: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prune node pairs by covering radius and return the rest with the cosine similarity of their centres."""
    left_centres = left.points[left.start[left_nodes]]
    right_centres = right.points[right.start[right_nodes]]
    left_bound = left.radius[left_nodes] + max_distance
    right_bound = right.radius[right_nodes]
    # Append three coordinates so one matrix product gives ``cosine - (1 - (left_bound + right_bound)**2 / 2)``.
    # This is only a bound, so float32 is sufficient with a margin above its worst-case rounding error.
    augmented = np.column_stack(
        [left_centres, left_bound**2 / 2 - 1, left_bound, np.ones(len(left_bound))]
    ).astype(np.float32)
    slack = (
        augmented
        @ np.column_stack(
            [right_centres, np.ones(len(right_bound)), right_bound, right_bound**2 / 2]
        )
        .astype(np.float32)
        .T
    )
    is_candidate = slack >= -16 * augmented.shape[1] * np.finfo(np.float32).eps
    active_rows = np.flatnonzero(is_candidate.any(axis=1))
    active_cols = np.flatnonzero(is_candidate.any(axis=0))
    row_idx, col_idx = np.nonzero(is_candidate[active_rows][:, active_cols])
    cosines = left_centres[active_rows] @ right_centres[active_cols].T
    return (
        left_nodes[active_rows[row_idx]],
        right_nodes[active_cols[col_idx]],
        cosines[row_idx, col_idx],
    )


def _group_pairs_by_node(
    nodes: np.ndarray, candidates: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    order = np.argsort(nodes, kind="stable")
    offsets = find_run_offsets(nodes[order]).tolist()
    for start, end in zip(offsets, offsets[1:]):
        yield nodes[order[start : start + 1]], candidates[order[start:end]]

"""A vantage-point tree over one shard of vectors, with batched k-nearest-neighbour search."""

from dataclasses import dataclass

import numpy as np

from tellerlake.llm.vectors import ArrayRecord

# Relative tolerance that widens the bounds so floating-point error never prunes a tie.
_ROUNDING_TOLERANCE = 1e-9

_SENTINEL_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Queries(ArrayRecord):
    """A batch of query vectors. A query never matches the point with the same id."""

    ids: np.ndarray
    vectors: np.ndarray


@dataclass(frozen=True)
class VantageTree(ArrayRecord):
    """Array-backed tree rooted at node 1, where node ``n`` splits its points evenly into ``2n`` and ``2n + 1``.

    The left child gets the half closer to ``vantage[n]``. ``shell[n]`` bounds the distances from a node's
    points to its parent's vantage point. Nodes with ``n >= len(vantage)`` are leaves.
    """

    ids: np.ndarray
    vectors: np.ndarray
    vantage: np.ndarray
    shell: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int
    ) -> "VantageTree":
        """Build a tree with ``leaf_rows`` to ``2 * leaf_rows`` points per leaf. Requires at least one vector."""
        points = vectors.astype(np.float64)
        order = np.arange(len(ids))
        num_leaves = 2 ** (max(len(ids) // leaf_rows, 1).bit_length() - 1)
        vantage = np.zeros((num_leaves, vectors.shape[1]))
        shell = np.zeros((2 * num_leaves, 2))
        indices_by_node = {1: order}
        for node in range(1, num_leaves):
            indices = indices_by_node.pop(node)
            # An outlying vantage point gives the widest spread of distances, which improves pruning.
            vantage[node] = points[
                indices[_distances(points[indices], points[indices[0]]).argmax()]
            ]
            distance = _distances(points[indices], vantage[node])
            half = len(indices) // 2
            indices[:] = indices[np.argsort(distance, kind="stable")]
            shell[2 * node : 2 * node + 2] = np.sort(distance)[
                [[0, half - 1], [half, -1]]
            ]
            indices_by_node[2 * node], indices_by_node[2 * node + 1] = (
                indices[:half],
                indices[half:],
            )
        return cls(ids[order], vectors[order], vantage, shell)


class KnnSearch:
    """Find the ``k`` nearest neighbours of each query in a tree, breaking ties by lowest id.

    A branch is pruned when its triangle-inequality lower bound exceeds the k-th best distance divided
    by ``relaxation``. At 1 the search is exact. Above 1, each returned distance is within that factor
    of the true distance at the same rank. ``examined`` counts the query-point pairs evaluated.
    """

    def __init__(
        self, tree: VantageTree, queries: Queries, k: int, relaxation: float
    ) -> None:
        self._tree = tree
        self._query_ids = queries.ids
        self._relaxation = relaxation
        self._points = tree.vectors.astype(np.float64)
        self._queries = queries.vectors.astype(np.float64)
        self._ids = np.full((len(queries.ids), k), _SENTINEL_ID)
        self._distances = np.full((len(queries.ids), k), np.inf)
        self.examined = 0
        self._visit(1, 0, len(tree.ids), np.arange(len(queries.ids)), at_home=None)
        self._visit(
            1,
            0,
            len(tree.ids),
            np.arange(len(queries.ids)),
            at_home=np.ones(len(queries.ids), bool),
        )

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the results as parallel arrays of query ids, neighbour ids and distances."""
        query_indices, ranks = np.nonzero(
            (self._ids != _SENTINEL_ID) | (self._distances < np.inf)
        )
        return (
            self._query_ids[query_indices],
            self._ids[query_indices, ranks],
            self._distances[query_indices, ranks],
        )

    def _visit(
        self,
        node: int,
        start: int,
        end: int,
        query_indices: np.ndarray,
        at_home: np.ndarray | None,
    ) -> None:
        """Traverse a subtree. If ``at_home`` is None, each query scans only its nearest leaf for an initial bound.

        Otherwise it scans all other leaves within its bound; ``at_home`` marks queries on the path to their initial leaf.
        """
        if node >= len(self._tree.vantage):
            self._scan(
                start,
                end,
                query_indices if at_home is None else query_indices[~at_home],
            )
            return
        distance = _distances(self._queries[query_indices], self._tree.vantage[node])
        is_inner = distance <= self._tree.shell[2 * node, 1]
        middle = start + (end - start) // 2
        for child, span, in_child in (
            (2 * node, (start, middle), is_inner),
            (2 * node + 1, (middle, end), ~is_inner),
        ):
            low, high = self._tree.shell[child]
            lower_bound = np.maximum(
                low - distance, distance - high
            ) - _ROUNDING_TOLERANCE * (distance + high)
            visit_mask = (
                in_child
                if at_home is None
                else ~(
                    lower_bound * self._relaxation > self._distances[query_indices, -1]
                )
            )
            if visit_mask.any():
                self._visit(
                    child,
                    *span,
                    query_indices[visit_mask],
                    None if at_home is None else (at_home & in_child)[visit_mask]
                )

    def _scan(self, start: int, end: int, query_indices: np.ndarray) -> None:
        """Prefilter a leaf with a matrix product, then update the top k with the candidates' exact distances."""
        points = self._points[start:end]
        ids = self._tree.ids[start:end]
        queries = self._queries[query_indices]
        self.examined += len(query_indices) * len(ids)
        squared_norms = np.add.outer((queries**2).sum(axis=1), (points**2).sum(axis=1))
        too_far = (
            1 - _ROUNDING_TOLERANCE
        ) * squared_norms - 2 * queries @ points.T > self._distances[
            query_indices, -1:
        ] ** 2
        row, column = np.nonzero(
            ~too_far & (self._query_ids[query_indices, None] != ids)
        )
        update_indices, inverse = np.unique(row, return_inverse=True)
        new_distances = np.full((len(update_indices), len(ids)), np.inf)
        new_ids = np.full(new_distances.shape, _SENTINEL_ID)
        new_ids[inverse, column] = ids[column]
        for chunk in np.array_split(
            np.arange(len(row)), 1 + len(row) * points.shape[1] // 2**20
        ):
            new_distances[inverse[chunk], column[chunk]] = _distances(
                queries[row[chunk]], points[column[chunk]]
            )

        update_indices = query_indices[update_indices]
        distances = np.hstack([self._distances[update_indices], new_distances])
        ids = np.hstack([self._ids[update_indices], new_ids])
        top_k = np.lexsort((ids, distances))[:, : self._ids.shape[1]]
        self._distances[update_indices] = np.take_along_axis(distances, top_k, axis=1)
        self._ids[update_indices] = np.take_along_axis(ids, top_k, axis=1)


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(((left - right) ** 2).sum(axis=1))

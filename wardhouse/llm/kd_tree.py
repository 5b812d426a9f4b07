"""A KD-tree for maximum inner product search over the integer points of one shard."""

from itertools import pairwise

import numpy as np

from wardhouse.llm.batches import find_run_starts

LEAF_ROWS = 128
# Sentinel below any real score, exactly representable as both a double and a 64-bit integer.
MIN_SCORE = -(1 << 62)
_FRONTIER_CELLS = 1 << 20


class KdTree:
    """A complete binary tree rooted at 1, where node ``n`` has children ``2n`` and ``2n + 1``.

    Each node stores its points' bounding box and splits at the median of the widest dimension.
    """

    def __init__(self, points: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.size = len(points)
        self.leaves = 1 << ((self.size - 1) // max(2, leaf_rows)).bit_length()
        self._low, self._high = np.zeros(
            (2, 2 * self.leaves, points.shape[1]), points.dtype
        )
        self._first_row = np.zeros(2 * self.leaves, int)
        # Pad leaves to equal length with an out-of-range row index.
        self._leaf_rows = np.full(
            (self.leaves, -(-self.size // self.leaves)), self.size
        )
        rows_by_node = {1: np.arange(self.size)}
        for node in range(1, 2 * self.leaves):
            rows = rows_by_node.pop(node)
            node_points = points[rows]
            self._low[node], self._high[node] = node_points.min(
                axis=0
            ), node_points.max(axis=0)
            self._first_row[node] = rows.min()
            if node < self.leaves:
                split_dim = (self._high[node] - self._low[node]).argmax()
                mid = len(rows) // 2
                rows = rows[np.argpartition(node_points[:, split_dim], mid)]
                rows_by_node[2 * node], rows_by_node[2 * node + 1] = (
                    rows[:mid],
                    rows[mid:],
                )
            else:
                self._leaf_rows[node - self.leaves, : len(rows)] = rows
        self._leaf_points = points.take(self._leaf_rows, axis=0, mode="clip")
        self.scanned_leaves = 0

    def search(
        self,
        queries: np.ndarray,
        excluded_rows: np.ndarray,
        min_scores: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and scores of each query's top ``k`` points.

        Each query skips its row in ``excluded_rows`` and points that score below its entry in
        ``min_scores``. Ties go to the lower row index. Unfilled slots hold the row index ``size``.

        The search is best-first: each query keeps its own frontier and expands the node with the
        highest upper bound until no node can beat its k-th score. Queries are processed in
        vectorized batches, sized so that their frontiers fit in a few megabytes.
        """
        batch_size = max(1, _FRONTIER_CELLS // (2 * self.leaves))
        rows = np.empty((len(queries), k), int)
        scores = np.empty((len(queries), k), min_scores.dtype)
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            rows[batch], scores[batch] = self._descend(
                queries[batch], excluded_rows[batch], min_scores[batch], k
            )
        return rows, scores

    def _descend(
        self,
        queries: np.ndarray,
        excluded_rows: np.ndarray,
        min_scores: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.full((len(queries), k), self.size)
        scores = np.repeat(min_scores[:, None], k, axis=1)
        active = np.arange(len(queries))
        frontier = np.full((len(queries), 2 * self.leaves), MIN_SCORE, queries.dtype)
        frontier[:, 1] = self._bounds(queries, np.ones(len(queries), int))
        while len(active):
            nodes = frontier[active].argmax(axis=1)
            bounds = frontier[active, nodes]
            kth_scores = scores[active, -1]
            frontier[active, nodes] = MIN_SCORE
            still_active = (bounds > MIN_SCORE) & (bounds >= kth_scores)
            can_improve = still_active & (
                (bounds > kth_scores) | (self._first_row[nodes] < rows[active, -1])
            )
            expand_mask = can_improve & (nodes < self.leaves)
            scan_mask = can_improve & (nodes >= self.leaves)
            for children in (2 * nodes[expand_mask], 2 * nodes[expand_mask] + 1):
                frontier[active[expand_mask], children] = self._bounds(
                    queries[active[expand_mask]], children
                )
            query_indices = active[scan_mask]
            candidates = self._scan(
                queries[query_indices],
                excluded_rows[query_indices],
                nodes[scan_mask] - self.leaves,
            )
            _merge_top_k(rows, scores, query_indices, *candidates)
            active = active[still_active]
        return rows, scores

    def _bounds(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return each box's score upper bound, reached at the corner in the query's direction."""
        corners = np.where(queries > 0, self._high[nodes], self._low[nodes])
        return np.einsum("ij,ij->i", queries, corners)

    def _scan(
        self, queries: np.ndarray, excluded_rows: np.ndarray, leaves: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and scores of the points in each query's leaf."""
        self.scanned_leaves += len(leaves)
        rows = self._leaf_rows[leaves]
        leaf_order = leaves.argsort()
        scores = np.empty(rows.shape, queries.dtype)
        for start, stop in pairwise(
            [*find_run_starts(leaves[leaf_order]), len(leaves)]
        ):
            group = leaf_order[start:stop]
            scores[group] = queries[group] @ self._leaf_points[leaves[group[0]]].T
        rows[rows == excluded_rows[:, None]] = self.size
        scores[rows == self.size] = MIN_SCORE
        return rows, scores


def _merge_top_k(
    rows: np.ndarray,
    scores: np.ndarray,
    query_indices: np.ndarray,
    new_rows: np.ndarray,
    new_scores: np.ndarray,
) -> None:
    """Merge new candidates into the sorted top-k results of ``query_indices``, in place."""
    can_improve = new_scores.max(axis=1) >= scores[query_indices, -1]
    query_indices = query_indices[can_improve]
    all_rows = np.hstack([rows[query_indices], new_rows[can_improve]])
    all_scores = np.hstack([scores[query_indices], new_scores[can_improve]])
    top_k = np.lexsort((all_rows, -all_scores))[:, : rows.shape[1]]
    rows[query_indices] = np.take_along_axis(all_rows, top_k, axis=1)
    scores[query_indices] = np.take_along_axis(all_scores, top_k, axis=1)

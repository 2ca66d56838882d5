"""A cover tree for exact maximum inner product search (MIPS) within score windows.

Each point is augmented with an extra coordinate that raises its norm to the maximum norm. Inner
products with a query are unchanged, but all points now lie on one sphere, where distances
correspond to angles. A node's covering radius therefore defines a cone around its centre, and the
angle between the query and that cone gives lower and upper bounds on all scores in the subtree.
"""

import heapq
from typing import NamedTuple

import numpy as np

# The covering radius shrinks by this factor from level to level.
EXPANSION_BASE = 1.3
MAX_LEAF_POINTS = 64
# Well above the rounding error of any angle computed here, so bounds are never too tight.
_ANGLE_TOLERANCE = 1e-6
_EMPTY_SENTINEL = np.iinfo(np.int64).min


class CoverTree(NamedTuple):
    """Tree nodes stored as parallel arrays in breadth-first order, starting at the root.

    A node covers the points ``order[first:end]``. The first is its centre, and all lie within
    ``radius`` of it. Its children are the nodes in the range ``[first_child, end_child)``.
    """

    order: np.ndarray
    first: np.ndarray
    end: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    end_child: np.ndarray


class SearchWindows(NamedTuple):
    """Range searches, each for points that score from ``low`` to ``high`` against one query.

    A matching point has the given ``label`` if ``same_label`` is true, and a different label
    otherwise. ``own_point`` is always excluded.
    """

    query: np.ndarray
    low: np.ndarray
    high: np.ndarray
    label: np.ndarray
    same_label: np.ndarray
    own_point: np.ndarray


def build_tree(points: np.ndarray, leaf_points: int = MAX_LEAF_POINTS) -> CoverTree:
    """Build a cover tree over a non-empty array of integer points.

    A node's children cover it with a radius of the next smaller power of ``EXPANSION_BASE``, and
    their centres are separated by more than that radius. The first child inherits its parent's
    centre. Duplicate points share a leaf.
    """
    unit_points = _project_to_unit_sphere(points)
    order = np.arange(len(points))
    nodes = [(0, len(points))]
    rows = []
    for first, end in nodes:
        uncovered = order[first:end].copy()
        first_child = len(nodes)
        radius = _distances_from_first(unit_points, uncovered).max()
        if end - first > leaf_points and radius > 0:
            level = np.ceil(np.log(radius) / np.log(EXPANSION_BASE) - 1e-9) - 1
            offset = first
            while len(uncovered):
                is_covered = (
                    _distances_from_first(unit_points, uncovered)
                    <= EXPANSION_BASE**level
                )
                nodes.append((offset, offset + np.count_nonzero(is_covered)))
                order[offset : nodes[-1][1]], uncovered = (
                    uncovered[is_covered],
                    uncovered[~is_covered],
                )
                offset = nodes[-1][1]
        rows.append((first, end, radius, first_child, len(nodes)))
    return CoverTree(order, *map(np.array, zip(*rows)))


class TopKCandidates:
    """Track the top ``count`` points per window. Ties are broken by the smaller point id."""

    def __init__(self, windows: int, count: int) -> None:
        self._count = count
        self._scores = np.full((windows, count), _EMPTY_SENTINEL)
        self._points = np.zeros((windows, count), np.int64)

    @property
    def bar(self) -> np.ndarray:
        """The pruning threshold per window: lower-scoring candidates cannot enter the top k."""
        return self._scores[:, -1]

    def offer(self, window: np.ndarray, point: np.ndarray, score: np.ndarray) -> None:
        """Merge candidate points into the top k of their respective windows."""
        affected_windows = np.unique(window)
        window = np.concatenate((window, affected_windows.repeat(self._count)))
        point = np.concatenate((point, self._points[affected_windows].ravel()))
        score = np.concatenate((score, self._scores[affected_windows].ravel()))
        order = np.lexsort((point, ~score, window))
        top_k = order[
            window[order].searchsorted(affected_windows)[:, None]
            + np.arange(self._count)
        ]
        self._points[affected_windows], self._scores[affected_windows] = (
            point[top_k],
            score[top_k],
        )

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the window, point and score of each top-k entry, by descending score per window."""
        window, rank = np.nonzero(self._scores > _EMPTY_SENTINEL)
        return window, self._points[window, rank], self._scores[window, rank]


class BestFirstSearch:
    """A best-first tree traversal, batched over many windows.

    Points are indexed in tie-breaking order. ``verified`` counts the (window, point) pairs that
    could not be pruned by any bound.
    """

    def __init__(
        self,
        tree: CoverTree,
        points: np.ndarray,
        labels: np.ndarray,
        queries: np.ndarray,
        windows: SearchWindows,
        count: int,
    ) -> None:
        self._tree = tree
        self._labels = labels
        self._windows = windows
        self._reach = _norms(queries) * _norms(points).max()
        # Float multiplication is much faster, and float64 represents integers exactly up to 2^53.
        dtype = np.float64 if self._reach.max() < 2.0**52 else np.int64
        self._points = points.astype(dtype)
        self._queries = queries.astype(dtype)
        self._leaders = TopKCandidates(len(windows.query), count)
        self.verified = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the window, point and score of each window's top ``count`` points."""
        tree = self._tree
        all_windows = np.arange(len(self._windows.query))
        queue: list[tuple] = []
        self._visit(np.array([0]), all_windows, queue)
        while queue:
            _, node, window_ids, upper = heapq.heappop(queue)
            window_ids = window_ids[upper >= self._leaders.bar[window_ids]]
            if len(window_ids):
                self._visit(
                    np.arange(tree.first_child[node], tree.end_child[node]),
                    window_ids,
                    queue,
                )
        return self._leaders.results()

    def _visit(
        self, nodes: np.ndarray, window_ids: np.ndarray, queue: list[tuple]
    ) -> None:
        """Prune sibling nodes by score bounds, then score the leaves and enqueue the internal nodes."""
        tree, windows = self._tree, self._windows
        lower, upper = self._bounds(nodes, window_ids)
        min_score = np.maximum(windows.low[window_ids], self._leaders.bar[window_ids])
        may_match = (upper >= min_score[:, None]) & (
            lower <= windows.high[window_ids, None]
        )
        is_candidate = may_match.any(axis=0)
        is_leaf = tree.first_child[nodes] == tree.end_child[nodes]
        if (leaf_mask := is_candidate & is_leaf).any():
            self._verify(nodes[leaf_mask], window_ids, may_match[:, leaf_mask])
        for column in np.flatnonzero(is_candidate & ~is_leaf):
            upper_bounds = upper[may_match[:, column], column]
            remaining_windows = window_ids[may_match[:, column]]
            heapq.heappush(
                queue,
                (-upper_bounds.max(), nodes[column], remaining_windows, upper_bounds),
            )

    def _bounds(
        self, nodes: np.ndarray, window_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        tree = self._tree
        query_ids, inverse = np.unique(
            self._windows.query[window_ids], return_inverse=True
        )
        norm_product = self._reach[query_ids, None]
        centre_scores = (
            self._queries[query_ids] @ self._points[tree.order[tree.first[nodes]]].T
        )
        angle = np.arccos(np.clip(centre_scores / np.maximum(norm_product, 1), -1, 1))
        cone_angle = (
            2 * np.arcsin(np.minimum(tree.radius[nodes] / 2, 1)) + _ANGLE_TOLERANCE
        )
        lower = norm_product * (
            np.cos(np.minimum(angle + cone_angle, np.pi)) - _ANGLE_TOLERANCE
        )
        upper = norm_product * (
            np.cos(np.maximum(angle - cone_angle, 0)) + _ANGLE_TOLERANCE
        )
        return lower[inverse], upper[inverse]

    def _verify(
        self, leaves: np.ndarray, window_ids: np.ndarray, may_match: np.ndarray
    ) -> None:
        tree, windows = self._tree, self._windows
        window_ids, may_match = (
            window_ids[may_match.any(axis=1)],
            may_match[may_match.any(axis=1)],
        )
        sizes = tree.end[leaves] - tree.first[leaves]
        positions = np.arange(sizes.sum()) + np.repeat(
            tree.end[leaves] - sizes.cumsum(), sizes
        )
        points = tree.order[positions]
        is_candidate = np.repeat(may_match, sizes, axis=1)
        self.verified += np.count_nonzero(is_candidate)

        query_ids, inverse = np.unique(windows.query[window_ids], return_inverse=True)
        scores = (self._queries[query_ids] @ self._points[points].T).astype(np.int64)[
            inverse
        ]
        low, high, label, same_label, own_point = (
            field[window_ids, None] for field in windows[1:]
        )
        is_candidate &= (
            scores >= np.maximum(low, self._leaders.bar[window_ids, None])
        ) & (scores <= high)
        is_candidate &= ((self._labels[points] == label) == same_label) & (
            points != own_point
        )
        row, column = np.nonzero(is_candidate)
        self._leaders.offer(window_ids[row], points[column], scores[row, column])


def _norms(points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points.astype(np.float64), axis=1)


def _project_to_unit_sphere(points: np.ndarray) -> np.ndarray:
    """Map points onto the unit sphere by adding one dimension and rescaling."""
    squared_norms = np.einsum("ij,ij->i", points, points, dtype=np.int64)
    augmented = np.column_stack((points, np.sqrt(squared_norms.max() - squared_norms)))
    return augmented / max(np.sqrt(squared_norms.max()), 1)


def _distances_from_first(unit_points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from the first selected point to each selected point."""
    deltas = unit_points[indices] - unit_points[indices[0]]
    return np.sqrt(np.einsum("ij,ij->i", deltas, deltas))

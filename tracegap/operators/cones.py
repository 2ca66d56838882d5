"""Minimum-point polyline simplification, using breadth-first search over slope cones.

A point has an edge to a later point if the segment between them is within tolerance of all
intermediate points. This holds while its slope stays inside the *cone* (feasible slope range) that
those points constrain. The smallest set of points that approximates a series is the shortest path
through this graph (Imai and Iri, 1986).
"""

import numpy as np

# A point's cone: its index in the series, BFS depth, coordinates and feasible slope range.
CONE_DTYPE = np.dtype(
    [
        ("point", "<i8"),
        ("depth", "<i8"),
        *[(name, "<f8") for name in ("x", "y", "low", "high")],
    ]
)

# Maximum tile shape when comparing cones against points.
_TILE_CONES, _TILE_POINTS = 4096, 64


def fewest_points(
    x: np.ndarray, y: np.ndarray, lengths: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the points to keep for short series concatenated in ``x`` and ``y``."""
    last_indices = lengths.cumsum() - 1
    series_end = np.repeat(last_indices, lengths)
    frontier = last_indices - lengths + 1
    parents = np.full(len(x), -1)
    parents[frontier] = frontier
    while len(origins := frontier[parents[series_end[frontier]] < 0]):
        low = np.full(len(origins), -np.inf)
        high = np.full(len(origins), np.inf)
        targets, visited = origins + 1, []
        while len(origins):
            dx = x[targets] - x[origins]
            dy = y[targets] - y[origins]
            is_new = (low <= dy / dx) & (dy / dx <= high) & (parents[targets] < 0)
            parents[targets[is_new]] = origins[is_new]
            visited.append(targets[is_new])
            low = np.maximum(low, (dy - tolerance) / dx)
            high = np.minimum(high, (dy + tolerance) / dx)
            is_open = (low <= high) & (targets < series_end[origins])
            origins = origins[is_open]
            low = low[is_open]
            high = high[is_open]
            targets = targets[is_open] + 1
        frontier = np.concatenate(visited)

    keep_mask = np.zeros(len(x), dtype=bool)
    path_nodes = last_indices
    while len(path_nodes := path_nodes[~keep_mask[path_nodes]]):
        keep_mask[path_nodes] = True
        path_nodes = parents[path_nodes]
    return keep_mask


class BlockSearch:
    """Breadth-first search over one block of a long series, starting at point index ``first``.

    The only state needed from earlier blocks is the cones still open at the start of this block
    and their relative depths.
    """

    def __init__(
        self, x: np.ndarray, y: np.ndarray, first: int, tolerance: float
    ) -> None:
        self._x = x
        self._y = y
        self._first = first
        self._tolerance = tolerance
        self._own = np.zeros(len(x), CONE_DTYPE)
        for name, values in zip(
            CONE_DTYPE.names, (first + np.arange(len(x)), 0, x, y, -np.inf, np.inf)
        ):
            self._own[name] = values
        self._unreached = np.ones(len(x), bool)
        self.parents = np.full(len(x), -1)

    def run(self, incoming: np.ndarray, is_last: bool) -> np.ndarray:
        """Populate ``parents`` and return the cones still open at the end of the block.

        Returned depths are normalized to a minimum of 0. If there are no incoming cones, the series
        starts in this block. The last block returns only the cone of its last point.
        """
        num_points = len(self._x)
        all_cones = np.concatenate((incoming, self._own))
        outgoing = (
            all_cones[-1:] if is_last else self._narrowed(all_cones, 0, num_points)
        )
        is_local = outgoing["point"] >= self._first
        pending = outgoing["point"][is_local] - self._first

        frontier = np.arange(0 if len(incoming) else 1)
        depth = 0
        self._unreached[frontier] = False
        while len(pending := pending[self._unreached[pending]]):
            at_depth = incoming["depth"] == depth
            frontier = self._follow(
                np.concatenate((incoming[at_depth], self._own[frontier]))
            )
            incoming, depth = incoming[~at_depth], depth + 1
            self._own["depth"][frontier] = depth
        outgoing["depth"][is_local] = self._own["depth"][
            outgoing["point"][is_local] - self._first
        ]
        outgoing["depth"] -= outgoing["depth"].min()
        return outgoing

    def entries(self, points: np.ndarray) -> np.ndarray:
        """Return the nearest ancestor before this block for each given visited point, or -1."""
        ancestors = self.parents.copy()
        while (in_block := ancestors >= self._first).any():
            ancestors[in_block] = ancestors[ancestors[in_block] - self._first]
        return ancestors[points - self._first]

    def _follow(self, origins: np.ndarray) -> np.ndarray:
        """Visit and return the unvisited points that are one edge away from these cones."""
        visited = [np.empty(0, np.int64)]
        for batch_start in range(0, len(origins), _TILE_CONES):
            cones = origins[batch_start : batch_start + _TILE_CONES]
            offset = max(cones["point"][0] - self._first + 1, 0)
            while len(cones) and offset < len(self._x):
                target = offset + self._unreached[offset:].argmax()
                if not self._unreached[target]:
                    break
                if target - offset >= _TILE_POINTS:
                    cones = self._narrowed(cones, offset, target)
                    offset = target
                    continue
                origin_indices = cones["point"]
                cones, edges = self._through_tile(cones, offset, offset + _TILE_POINTS)
                new_points = np.flatnonzero(
                    edges.any(axis=0) & self._unreached[offset : offset + _TILE_POINTS]
                )
                self.parents[offset + new_points] = origin_indices[
                    edges[:, new_points].argmax(axis=0)
                ]
                self._unreached[offset + new_points] = False
                visited.append(offset + new_points)
                offset += _TILE_POINTS
        return np.sort(np.concatenate(visited))

    def _through_tile(
        self, cones: np.ndarray, start: int, end: int
    ) -> tuple[np.ndarray, ...]:
        """Return the cones still open after a tile and the cone-to-point adjacency matrix."""
        dx = self._x[start:end] - cones["x"][:, None]
        dy = self._y[start:end] - cones["y"][:, None]
        dx[dx <= 0] = np.nan
        lower_bounds = (dy - self._tolerance) / dx
        upper_bounds = (dy + self._tolerance) / dx
        low = np.fmax.accumulate(np.fmax(lower_bounds, cones["low"][:, None]), axis=1)
        high = np.fmin.accumulate(np.fmin(upper_bounds, cones["high"][:, None]), axis=1)
        slope = dy / dx
        return _narrow_cones(cones, low[:, -1], high[:, -1]), (low <= slope) & (
            slope <= high
        )

    def _narrowed(self, cones: np.ndarray, start: int, end: int) -> np.ndarray:
        """Return the cones still open after a range of points. Only later points narrow a cone."""
        if not len(cones) or end - start <= _TILE_POINTS and len(cones) <= _TILE_CONES:
            return self._through_tile(cones, start, end)[0]
        split_indices = cones["point"].searchsorted(
            self._first + np.array([start, end])
        )
        before, inside, after = np.split(cones, split_indices)
        middle = (start + end) // 2
        inside = self._narrowed(inside, middle, end)
        inside = self._narrowed(inside, start, middle) if start < middle else inside
        return np.concatenate((self._past_hull(before, start, end), inside, after))

    def _past_hull(self, cones: np.ndarray, start: int, end: int) -> np.ndarray:
        """Narrow cones by a range of later points, using only their convex hull vertices."""
        x = self._x[start:end]
        y = self._y[start:end]
        tolerance = self._tolerance
        # If the points deviate this far from their chord, no line is within tolerance of them all.
        if (
            not len(cones)
            or np.abs(np.interp(x, x[[0, -1]], y[[0, -1]]) - y).max() > 3 * tolerance
        ):
            return cones[:0]
        low = _max_slopes(cones["x"], cones["y"], x, y, tolerance)
        high = -_max_slopes(cones["x"], -cones["y"], x, -y, tolerance)
        return _narrow_cones(
            cones, np.maximum(cones["low"], low), np.minimum(cones["high"], high)
        )


def _narrow_cones(cones: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    open_cones = cones[low <= high]
    open_cones["low"], open_cones["high"] = low[low <= high], high[low <= high]
    return open_cones


def _max_slopes(
    origin_x: np.ndarray,
    origin_y: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Return the maximum slope from each origin to the later points ``(x, y - tolerance)``."""
    hull: list[tuple[float, float]] = []
    for cx, cy in zip(x.tolist(), y.tolist()):
        while len(hull) > 1:
            (ax, ay), (bx, by) = hull[-2:]
            if (bx - ax) * (cy - ay) < (by - ay) * (cx - ax):
                break
            hull.pop()
        hull.append((cx, cy))
    x, y = np.array(hull).T

    def slope_to(vertex: np.ndarray) -> np.ndarray:
        return (y[vertex] - origin_y - tolerance) / (x[vertex] - origin_x)

    # The slope is unimodal along the upper hull, so binary search finds its maximum.
    left = np.zeros(len(origin_x), int)
    right = np.full(len(origin_x), len(x) - 1)
    while (left < right).any():
        middle = (left + right) // 2
        is_increasing = slope_to(middle) < slope_to(np.minimum(middle + 1, right))
        left = np.where(is_increasing, middle + 1, left)
        right = np.where(is_increasing, right, middle)
    return slope_to(left)

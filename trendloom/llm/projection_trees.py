"""Random-projection trees over a bounded set of points: the vectors of one shard, or a sample of all vectors."""

import heapq
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import islice
from math import ceil

import numpy as np


@dataclass(frozen=True)
class ForestSettings:
    """Size parameters and recall targets for the two-level index.

    `recall` is the target for the forest within a shard, and `routing_recall` is the target for shard selection. Both
    are calibrated on the neighbours of `probes` vectors. `shard_values` limits the total number of vector components
    per shard, and `sample_values` does the same for the sample used to fit the router.
    """

    trees: int = 12
    leaf_size: int = 32
    recall: float = 0.96
    routing_recall: float = 0.99
    probes: int = 64
    shard_values: int = 1 << 22
    sample_values: int = 1 << 22
    min_cells: int = 8
    seed: int = 0


class Forest:
    """Balanced random-projection trees over distinct points.

    Each node projects its points onto the line through two of them and splits at the median. A tree is stored as a
    permutation of point indices. Node 1 is the root, and nodes 2n and 2n + 1 are the children of node n.
    """

    def __init__(self, points: np.ndarray, settings: ForestSettings):
        self.leaves_per_tree = (
            1 << (ceil(len(points) / max(2, settings.leaf_size)) - 1).bit_length()
        )
        self._points = points
        self._random = np.random.default_rng(settings.seed)
        self._orders = np.tile(np.arange(len(points)), (settings.trees, 1))
        internal_nodes = range(1, self.leaves_per_tree)
        self._cuts = [
            {node: self._cut(order, node) for node in internal_nodes}
            for order in self._orders
        ]

    def walk(self, query: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield every (tree, leaf) best-first, by the sum of squared query distances to the split planes crossed."""
        queue = [(0.0, tree, 1) for tree in range(len(self._orders))]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < self.leaves_per_tree:
                normal, offset = self._cuts[tree][node]
                margin = float(normal.dot(query)) - offset
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield tree, node - self.leaves_per_tree

    def leaves(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the point indices of each leaf in `walk` order."""
        return (
            self._orders[tree, self._span(self.leaves_per_tree + leaf)]
            for tree, leaf in self.walk(query)
        )

    def nearest(
        self, query: np.ndarray, num_leaves: int
    ) -> Iterator[tuple[float, int]]:
        """Yield (exact distance, point index) for all points in the first `num_leaves` visited, nearest first."""
        is_candidate = np.zeros(len(self._points), bool)
        is_candidate[np.concatenate(list(islice(self.leaves(query), num_leaves)))] = (
            True
        )
        point_indices = np.flatnonzero(is_candidate)
        distances = _euclidean_distances(self._points[point_indices], query)
        return ((float(distances[i]), point_indices[i]) for i in np.argsort(distances))

    def leaves_needed(self, k: int, recall: float, num_probes: int) -> int:
        """Estimate how many leaves to search to reach the target recall@k, using `num_probes` random points."""
        probe_indices = self._random.permutation(len(self._points))[:num_probes]
        return max(
            len(self._orders),
            _calibrate_search_steps(
                self._points, probe_indices, self.leaves, k, recall
            ),
        )

    def _span(self, node: int) -> slice:
        level = node.bit_length() - 1
        position = node - (1 << level)
        return slice(
            position * len(self._points) >> level,
            (position + 1) * len(self._points) >> level,
        )

    def _cut(self, order: np.ndarray, node: int) -> tuple[np.ndarray, float]:
        """Sort a node's points in place along a random direction and return the split plane as (normal, offset)."""
        span = self._span(node)
        point_indices = self._random.permutation(order[span])
        normal = self._points[point_indices[0]] - self._points[point_indices[-1]]
        normal /= np.linalg.norm(normal) or 1.0
        projections = self._points[point_indices] @ normal
        sort_order = np.argsort(projections)
        middle = self._span(2 * node).stop - span.start
        order[span] = point_indices[sort_order]
        return (
            normal,
            float(projections[sort_order[middle - 1]] + projections[sort_order[middle]])
            / 2,
        )


class Router:
    """A single tree, fitted on a sample, whose leaves partition the space into about `num_cells` balanced cells.

    `share` is the sampling fraction. On average, a query's k nearest neighbours in the full dataset are no farther
    than its ceil(k * share) nearest in the sample, so the number of cells to search can be calibrated on the sample
    alone.
    """

    def __init__(
        self,
        sample: np.ndarray,
        share: float,
        num_cells: int,
        k: int,
        settings: ForestSettings,
    ):
        points = np.unique(sample, axis=0)
        self._k = k
        self._tree = Forest(
            points, replace(settings, trees=1, leaf_size=ceil(len(points) / num_cells))
        )
        self.cells = self._tree.leaves_per_tree
        indices_by_cell = defaultdict(list)
        for point_idx, point in enumerate(points):
            indices_by_cell[self.home(point)].append(point_idx)
        self._members = [
            np.array(indices_by_cell[cell], np.int64) for cell in range(self.cells)
        ]

        sample_k = ceil(k * share)
        probe_indices = np.random.default_rng(settings.seed).permutation(len(points))[
            : settings.probes * k // sample_k
        ]
        self._visits = _calibrate_search_steps(
            points,
            probe_indices,
            self._sampled_cells,
            sample_k,
            settings.routing_recall,
        )

    def home(self, vector: np.ndarray) -> int:
        """Return the cell a vector is assigned to."""
        return next(self._tree.walk(vector))[1]

    def route(self, query: np.ndarray) -> list[int]:
        """Return the cells to search: the calibrated number, extended until they hold more than k sampled points."""
        cells, num_points = [], 0
        for _, cell in self._tree.walk(query):
            cells.append(cell)
            num_points += len(self._members[cell])
            if len(cells) >= self._visits and num_points > self._k:
                break
        return cells

    def _sampled_cells(self, query: np.ndarray) -> Iterator[np.ndarray]:
        return (self._members[cell] for _, cell in self._tree.walk(query))


def _calibrate_search_steps(
    points: np.ndarray,
    probe_indices: np.ndarray,
    search: Callable[[np.ndarray], Iterable[np.ndarray]],
    k: int,
    recall: float,
) -> int:
    """Return how many `search` steps the probes need to reach the target recall@k, measured against brute force."""
    hit_steps = []
    for probe in points[probe_indices]:
        missing = set(
            np.argsort(_euclidean_distances(points, probe))[1 : k + 1].tolist()
        )
        for step, candidates in enumerate(search(probe), start=1):
            found = missing.intersection(candidates.tolist())
            hit_steps += [step] * len(found)
            missing -= found
            if not missing:
                break
    return ceil(np.quantile(hit_steps or [0], recall))


def _euclidean_distances(points: np.ndarray, query: np.ndarray) -> np.ndarray:
    differences = points - query
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))

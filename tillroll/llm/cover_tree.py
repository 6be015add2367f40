"""Cover trees over integer vectors and dual-tree maximum inner product search.

The tree follows Beygelzimer, Kakade and Langford (2006) and the bounds follow Curtin and Ram (2014).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillroll.llm.arrays import concat_ranges, lengths_to_offsets, slices_by_size

# Covering radii shrink by this factor from level to level.
_BASE = 1.3
_LEAF_SIZE = 8
_CENTRE_BATCH_SIZE = 64
# Approximate number of queries and data points per matrix product when scoring unpruned candidates.
_QUERY_BATCH_SIZE = 64
_POINT_BATCH_SIZE = 512
# Bounds are widened by this fraction of the product of the norms, which far exceeds floating-point error.
_ROUNDING_TOLERANCE = 1e-9
_MAX_SCORE = 2**63 - 1


class CoverTree(NamedTuple):
    """An array-backed cover tree rooted at node 0. Each node covers a range of points, centred on the first.

    A node's children are contiguous. The first shares its centre (nesting), each covers its points within
    the next smaller scale (covering), and their centres are further apart than that scale (separation).
    """

    ids: np.ndarray
    points: np.ndarray
    norms: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    child_count: np.ndarray

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of all children of the given nodes."""
        return concat_ranges(self.first_child[nodes], self.child_count[nodes])

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of all points covered by the given nodes."""
        return concat_ranges(self.start[nodes], self.size[nodes])


def build_cover_tree(ids: np.ndarray, points: np.ndarray) -> CoverTree:
    """Build a cover tree from one or more points. Nodes with few points, or only identical ones, are leaves."""
    coordinates = points.astype(np.float64)
    order = np.arange(len(points))
    ranges = [(0, len(points))]
    radii = []
    child_counts = []
    for start, size in ranges:
        members = order[start : start + size]
        offsets = coordinates[members] - coordinates[members[0]]
        radius = math.sqrt(np.einsum("ij,ij->i", offsets, offsets).max())
        balls = []
        if size > _LEAF_SIZE and radius > 0:
            balls = list(
                _greedy_cover(
                    offsets, _BASE ** math.floor(math.log(0.999 * radius, _BASE))
                )
            )
            members[:] = members[np.concatenate(balls)]
            sizes = [len(ball) for ball in balls]
            ranges.extend(zip((start + lengths_to_offsets(sizes)).tolist(), sizes))
        radii.append(radius)
        child_counts.append(len(balls))
    starts, sizes = np.array(ranges).T
    norms = np.linalg.norm(coordinates, axis=1)
    first_children = 1 + lengths_to_offsets(child_counts)[:-1]
    return CoverTree(
        ids[order],
        points[order],
        norms[order],
        starts,
        sizes,
        np.array(radii),
        first_children,
        np.array(child_counts),
    )


def _greedy_cover(points: np.ndarray, scale: float) -> Iterator[np.ndarray]:
    """Yield each ball's point indices: the first uncovered point and all uncovered points within `scale` of it."""
    remaining = np.arange(len(points))
    while len(remaining):
        vectors = points[remaining]
        squared_norms = np.einsum("ij,ij->i", vectors, vectors)
        centres = slice(_CENTRE_BATCH_SIZE)
        within_scale = (
            squared_norms[centres, None]
            + squared_norms
            - 2 * vectors[centres] @ vectors.T
            <= scale**2
        )
        uncovered = np.ones(len(vectors), bool)
        for centre, neighbours in enumerate(within_scale):
            if uncovered[centre]:
                ball = np.flatnonzero(neighbours & uncovered)
                uncovered[ball] = False
                yield remaining[ball]
        remaining = remaining[uncovered]


class DualTreeSearch:
    """Tracks the top `k` matches for each point in a query tree across all data trees searched so far.

    A query never matches its own id, and ties go to the smaller id.
    """

    def __init__(self, queries: CoverTree, k: int) -> None:
        self.queries, self.k = queries, k
        self.scored_pairs = 0
        # Lower bounds on each query's kth score, and the top matches keyed by the first query in each group.
        self._floors = np.full(len(queries.ids), -np.inf)
        self._best: dict[int, np.ndarray] = {}

    def matches(self) -> np.ndarray:
        """Return the matches as rows of (query id, match id, score)."""
        rows = np.concatenate([np.zeros((0, 3), np.int64), *self._best.values()])
        return np.column_stack([self.queries.ids[rows[:, 0]], rows[:, 1:]])

    def search(self, data: CoverTree) -> None:
        """Traverse both trees together, always expanding the side with the larger covering radius."""
        queries = self.queries
        root = np.zeros(1, np.int64)
        stack = [(root, root)]
        while stack:
            group, nodes = stack.pop()
            can_split = (
                len(group) == 1
                and queries.size[group[0]] > _QUERY_BATCH_SIZE
                and queries.child_count[group[0]]
            )
            max_radius = queries.radius[group[0]] if can_split else 0
            nodes = self._prune(group, data, nodes)
            while (
                to_expand := (data.child_count[nodes] > 0)
                & (data.radius[nodes] > max_radius)
            ).any():
                nodes = np.append(
                    nodes[~to_expand],
                    self._prune(group, data, data.children(nodes[to_expand])),
                )
            if not len(nodes):
                continue
            if can_split:
                stack.extend(
                    (siblings, nodes)
                    for siblings in self._sibling_groups(queries.children(group))
                )
                continue
            # Visit the leaves with the highest centre scores first, since their results help prune the rest.
            priority = _inner_products(
                queries.points[queries.start[group]], data.points[data.start[nodes]]
            ).max(axis=0)
            nodes = nodes[np.argsort(-priority)]
            for batch in slices_by_size(data.size[nodes], _POINT_BATCH_SIZE):
                self._score(
                    queries.members(group),
                    data,
                    data.members(self._prune(group, data, nodes[batch])),
                )

    def _sibling_groups(self, siblings: np.ndarray) -> list[np.ndarray]:
        """Put each large query node in its own group and batch the small ones together."""
        is_large = self.queries.size[siblings] > _QUERY_BATCH_SIZE // 4
        small_nodes = siblings[~is_large]
        batches = slices_by_size(self.queries.size[small_nodes], _QUERY_BATCH_SIZE)
        return [*siblings[is_large, None], *(small_nodes[batch] for batch in batches)]

    def _prune(
        self, group: np.ndarray, data: CoverTree, nodes: np.ndarray
    ) -> np.ndarray:
        """Return the data nodes whose score upper bound reaches the lowest kth score of at least one query node."""
        queries = self.queries
        query_centres = queries.start[group]
        centres = data.start[nodes]
        scores = _inner_products(queries.points[query_centres], data.points[centres])
        query_norms = queries.norms[query_centres]
        norms = data.norms[centres]
        margin = np.outer(
            (query_norms + queries.radius[group]) * (1 + _ROUNDING_TOLERANCE),
            norms + data.radius[nodes],
        )
        margin -= np.outer(query_norms, norms)

        # If a data node has more than k points, its lowest possible score is a lower bound on each query's kth score.
        exceeds_k = data.size[nodes] > self.k
        lower_bounds = (scores[:, exceeds_k] - margin[:, exceeds_k]).max(
            axis=1, initial=-np.inf
        )
        members = queries.members(group)
        sizes = queries.size[group]
        self._raise_floors(members, np.repeat(lower_bounds, sizes))
        thresholds = np.minimum.reduceat(
            self._floors[members], lengths_to_offsets(sizes)[:-1]
        )
        return nodes[(scores + margin >= thresholds[:, None]).any(axis=0)]

    def _score(self, rows: np.ndarray, data: CoverTree, columns: np.ndarray) -> None:
        """Score the queries at `rows` against the data points at `columns` and update their top-k matches."""
        queries, k = self.queries, self.k
        scores = _inner_products(queries.points[rows], data.points[columns])
        tolerance = (
            _ROUNDING_TOLERANCE
            * queries.norms[rows]
            * data.norms[columns].max(initial=0)
        )
        not_self = queries.ids[rows, None] != data.ids[columns]
        if len(columns) > k:
            self._raise_floors(
                rows, np.partition(scores, -k - 1, axis=1)[:, -k - 1] - tolerance
            )
        left, right = np.nonzero(
            (scores >= (self._floors[rows] - tolerance)[:, None]) & not_self
        )

        # float64 represents these integer sums exactly unless the norms are very large; recompute those pairs.
        lossy = queries.norms[rows[left]] * data.norms[columns[right]] >= 2**52
        exact = np.where(lossy, 0, scores[left, right]).astype(np.int64)
        left, right = rows[left], columns[right]
        exact[lossy] = [
            _exact_inner_product(*pair)
            for pair in zip(queries.points[left[lossy]], data.points[right[lossy]])
        ]

        candidates = np.column_stack([left, data.ids[right], exact])
        best = np.concatenate([self._best.get(rows[0], candidates[:0]), candidates])
        best = best[np.lexsort((best[:, 1], -best[:, 2], best[:, 0]))]
        ranks = np.arange(len(best)) - np.searchsorted(best[:, 0], best[:, 0])
        self._best[rows[0]] = best[ranks < k]
        kth_matches = best[ranks == k - 1]
        self._raise_floors(kth_matches[:, 0], kth_matches[:, 2])

    def _raise_floors(self, rows: np.ndarray, scores: np.ndarray) -> None:
        # Scores outside the int64 range saturate and become ties, so a lower bound must not distinguish them.
        scores = np.where(
            scores > -_MAX_SCORE, np.minimum(scores, float(_MAX_SCORE)), -np.inf
        )
        self._floors[rows] = np.maximum(self._floors[rows], scores)


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    dims = min(left.shape[1], right.shape[1])
    return left[:, :dims].astype(np.float64) @ right[:, :dims].astype(np.float64).T


def _exact_inner_product(left: np.ndarray, right: np.ndarray) -> int:
    product = sum(x * y for x, y in zip(left.tolist(), right.tolist()))
    return max(-_MAX_SCORE, min(product, _MAX_SCORE))

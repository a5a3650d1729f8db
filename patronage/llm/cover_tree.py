"""Exact maximum inner product search using dual-tree traversal of cover trees (Curtin and Ram, 2014).

For a query node with centre q and covering radius a, and a data node with centre r and radius b, the score of any
pair of their points is at most q.r + a|r| + b|q| + ab. The node pair is pruned if this upper bound is below the
lowest current k-th best score among the node's queries.
"""

from collections.abc import Iterator

import numpy as np

from patronage.llm.arrays import concat_ranges

LEAF_SIZE = 128
MAX_CHILDREN = 16
POINTS_AT_ONCE = 1024
ROOT = np.array([0])
MAX_SCORE = np.iinfo(np.int64).max
NO_SCORE, MIN_SCORE = -MAX_SCORE, 1 - MAX_SCORE
# Relative tolerance added to the bounds, so that floating-point rounding never prunes a valid pair.
EPSILON = 1e-9


class Balls:
    """Bounding balls for groups of points, each with a `centre`, a `radius` and a maximum point norm (`longest`)."""

    def __init__(self, centres: np.ndarray, radii: np.ndarray, max_norms: np.ndarray):
        self.centre = centres
        self.radius = radii
        self.longest = max_norms
        self.length = np.linalg.norm(centres, axis=1)

    def score_bounds(
        self, query_node: int, data: "Balls", nodes: np.ndarray | slice
    ) -> np.ndarray:
        """Return, per data node, an upper bound on the score between its points and those of `query_node`."""
        norm_bound = (self.length[query_node] + self.radius[query_node]) * (
            data.length[nodes] + data.radius[nodes]
        )
        ball_bound = (
            data.centre[nodes] @ self.centre[query_node]
            + norm_bound
            - self.length[query_node] * data.length[nodes]
        )
        return np.maximum(
            np.minimum(ball_bound, self.longest[query_node] * data.longest[nodes])
            + EPSILON * norm_bound,
            MIN_SCORE,
        )


class CoverTree(Balls):
    """A cover tree with leaf buckets over integer vectors. Each node is a contiguous range of the reordered points.

    Child centres are selected farthest first, starting with the node's centre (nesting) and more than half its radius
    apart (separation), until they cover the node within half its radius. In high dimensions that could require nearly
    all points, so selection also stops at `MAX_CHILDREN`. Nodes store their measured radius, so the bounds still hold.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_SIZE
    ):
        points = vectors.astype(np.float64)
        order = np.arange(len(ids))
        nodes, node_stats = [(0, 0, len(ids))], []
        for centre, start, size in nodes:
            members = order[start : start + size]
            node_points = points[members]
            distances = np.linalg.norm(node_points - points[centre], axis=1)
            radius, first_child = distances.max(), len(nodes)
            if size > leaf_size:
                if radius:
                    centres, assignments = _select_child_centres(node_points, distances)
                else:
                    centres = [0, size - 1]
                    assignments = np.arange(size) * 2 // size
                sizes = np.bincount(assignments)
                nodes += zip(members[centres], start + np.cumsum(sizes) - sizes, sizes)
                members[:] = members[np.argsort(assignments, kind="stable")]
            node_stats.append(
                (
                    radius,
                    np.linalg.norm(node_points, axis=1).max(),
                    first_child,
                    len(nodes) - first_child,
                )
            )

        centres, self.start, self.size = map(np.array, zip(*nodes))
        radii, max_norms, self.first_child, self.children = map(
            np.array, zip(*node_stats)
        )
        super().__init__(points[centres], radii, max_norms)
        self.ids, self.points = ids[order], vectors[order]

    def span(self, node: int) -> slice:
        """Return the slice of `ids` and `points` that belongs to a node."""
        return slice(self.start[node], self.start[node] + self.size[node])


def _select_child_centres(
    points: np.ndarray, distances: np.ndarray
) -> tuple[list[int], np.ndarray]:
    """Select a node's child centres farthest first, and assign each point to the nearest one."""
    centres = [distances.argmin()]
    assignments = np.zeros(len(points), np.int64)
    cover_radius = distances.max() / 2
    while len(centres) < MAX_CHILDREN and distances.max() > cover_radius:
        centres.append(distances.argmax())
        new_distances = np.linalg.norm(points - points[centres[-1]], axis=1)
        assignments[new_distances < distances] = len(centres) - 1
        distances = np.minimum(distances, new_distances)
    return centres, assignments


def inner_products(left: np.ndarray, right: np.ndarray, bound: float) -> np.ndarray:
    """Compute exact pairwise inner products, clipped to [`MIN_SCORE`, `MAX_SCORE`].

    `bound` must be an upper bound on their absolute values.
    """
    left_float = left.astype(np.float64)
    right_float = right.astype(np.float64)
    if bound < 2**52:
        return (left_float @ right_float.T).astype(np.int64)
    scores = left @ right.T
    may_overflow = np.abs(left_float) @ np.abs(right_float.T) >= 2**62
    for row in np.flatnonzero(may_overflow.any(axis=1)):
        exact = right[may_overflow[row]].astype(object) @ left[row].astype(object)
        scores[row, may_overflow[row]] = exact.clip(MIN_SCORE, MAX_SCORE)
    return scores


class DualTreeSearch:
    """Find the top `k` `scores` and `neighbours` for each of `queries.ids`, padding missing scores with `NO_SCORE`.

    Ties are broken by smallest id, and a query never matches its own id. `scored` counts the pairs that were not pruned.
    """

    def __init__(self, queries: CoverTree, data: CoverTree, k: int):
        self.queries = queries
        self.data = data
        self.k = k
        self.scored = 0
        self.scores = np.full((len(queries.ids), k), NO_SCORE)
        self.neighbours = np.zeros((len(queries.ids), k), np.int64)
        self.assured = self.scores[:, -1].copy()

        # Warm start: scoring the best candidate batch gives each query a lower bound on its k-th score, so entire
        # subtrees of the query tree can prune before any of their leaves has been fully searched.
        for leaf in np.flatnonzero(queries.children == 0):
            self._score(leaf, next(self._promising_points(leaf, ROOT)))
        self.assured, self.scores = self.scores[:, -1], np.full_like(
            self.scores, NO_SCORE
        )

        stack = [(0, ROOT)]
        while stack:
            query_node, nodes = stack.pop()
            if queries.children[query_node]:
                nodes = self._unpruned(
                    query_node,
                    self._open(nodes, data.radius[nodes] >= queries.radius[query_node]),
                )
                stack += [
                    (queries.first_child[query_node] + child, nodes)
                    for child in range(queries.children[query_node])
                ]
            else:
                for point_indices in self._promising_points(query_node, nodes):
                    self._score(query_node, point_indices)

    def _promising_points(self, leaf: int, nodes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield point indices from the data leaves under `nodes`, highest bound first, pruning after each batch."""
        while len(nodes := self._unpruned(leaf, nodes)):
            sizes = self.data.size[nodes]
            in_batch = np.cumsum(sizes) - sizes < POINTS_AT_ONCE
            if self.data.children[nodes[in_batch]].any():
                nodes = self._open(nodes, in_batch)
            else:
                yield concat_ranges(self.data.start[nodes[in_batch]], sizes[in_batch])
                nodes = nodes[~in_batch]

    def _unpruned(self, query_node: int, nodes: np.ndarray) -> np.ndarray:
        """Return the data nodes that may still contain a neighbour for a query in `query_node`, by descending bound."""
        rows = self.queries.span(query_node)
        bounds = self.queries.score_bounds(query_node, self.data, nodes)
        order = np.argsort(-bounds)
        return nodes[
            order[
                bounds[order]
                >= np.maximum(self.assured[rows], self.scores[rows, -1]).min()
            ]
        ]

    def _open(self, nodes: np.ndarray, expand_mask: np.ndarray) -> np.ndarray:
        """Replace the data nodes selected by `expand_mask` with their children, if they have any."""
        expand_mask = expand_mask & (self.data.children[nodes] > 0)
        children = concat_ranges(
            self.data.first_child[nodes[expand_mask]],
            self.data.children[nodes[expand_mask]],
        )
        return np.append(nodes[~expand_mask], children)

    def _score(self, leaf: int, point_indices: np.ndarray) -> None:
        rows = self.queries.span(leaf)
        bound = self.queries.longest[leaf] * self.data.longest[0]
        new_scores = inner_products(
            self.queries.points[rows], self.data.points[point_indices], bound
        )
        new_scores[self.queries.ids[rows, None] == self.data.ids[point_indices]] = (
            NO_SCORE
        )
        self.scored += new_scores.size
        scores = np.hstack([self.scores[rows], new_scores])
        ids = np.hstack(
            [
                self.neighbours[rows],
                np.broadcast_to(self.data.ids[point_indices], new_scores.shape),
            ]
        )
        candidates = np.nonzero(
            scores >= np.partition(scores, -self.k, axis=1)[:, [-self.k]]
        )
        scores = scores[candidates]
        ids = ids[candidates]
        query_indices = candidates[0]
        top_k = np.lexsort((ids, -scores, query_indices))[
            np.searchsorted(query_indices, range(len(new_scores)))[:, None]
            + range(self.k)
        ]
        self.scores[rows], self.neighbours[rows] = scores[top_k], ids[top_k]

"""Vantage-point trees over 64-bit fingerprints, for finding all pairs within a Hamming distance.

Each node partitions its fingerprints at a `radius` around a vantage point. By the triangle inequality, all matches
of a fingerprint inside the radius are within `radius + max_distance`. The inner branch includes that overlap region
and the outer branch holds everything beyond the radius, so the two branches never need to be compared.
"""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

LEAF_SIZE = 192
CANDIDATE_VANTAGE_POINTS = 4
MAX_COMPARISONS_PER_BATCH = 1 << 20


class Split(NamedTuple):
    """An internal tree node, defined by a vantage point and a radius."""

    vantage: np.uint64
    radius: int

    def branches(
        self, fingerprints: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split fingerprints into the inner and outer branches. Both include the overlap region."""
        distances = np.bitwise_count(fingerprints ^ self.vantage)
        return (
            fingerprints[distances <= self.radius + max_distance],
            fingerprints[distances > self.radius],
        )


def find_best_split(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[Split | None, float]:
    """Return the cheapest split among a few vantage points, and its cost as the fraction of pairs left to compare."""
    vantage_points = fingerprints[:: -(-len(fingerprints) // CANDIDATE_VANTAGE_POINTS)]
    counts = [
        np.bincount(np.bitwise_count(fingerprints ^ point), minlength=65 + max_distance)
        for point in vantage_points
    ]
    distance_cdf = np.cumsum(counts, axis=1) / len(fingerprints)
    inner = distance_cdf[:, max_distance:]
    outer = 1 - distance_cdf[:, :65]
    costs = np.where((inner < 1) & (outer < 1), inner**2 + outer**2, np.inf)
    best_idx, radius = divmod(int(costs.argmin()), 65)
    min_cost = costs[best_idx, radius]
    return (
        Split(vantage_points[best_idx], radius) if np.isfinite(min_cost) else None
    ), min_cost


class ShardTree:
    """The top levels of a vantage-point tree, with overlapping shards as leaves.

    An unrepresentative sample can skew shard sizes but never causes a missed pair.
    """

    def __init__(
        self,
        sample: np.ndarray,
        max_distance: int,
        min_shards: int,
        max_sampled_per_shard: float,
    ):
        self.max_distance = max_distance
        self.nodes: dict[int, tuple[Split, int]] = {}
        max_heap = [(-len(sample), 0, np.sort(sample))] if len(sample) else []
        while max_heap and (
            len(self.nodes) + 1 < min_shards or -max_heap[0][0] > max_sampled_per_shard
        ):
            _, node, fingerprints = heapq.heappop(max_heap)
            if split := find_best_split(fingerprints, max_distance)[0]:
                first_child = 2 * len(self.nodes) + 1
                self.nodes[node] = split, first_child
                for child, branch in enumerate(
                    split.branches(fingerprints, max_distance), first_child
                ):
                    heapq.heappush(max_heap, (-len(branch), child, branch))

    def route(self, fingerprints: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Assign fingerprints to shards, yielding the id and fingerprints of each non-empty shard."""
        stack = [(0, fingerprints)]
        while stack:
            node, fingerprints = stack.pop()
            if len(fingerprints) and node in self.nodes:
                split, first_child = self.nodes[node]
                stack += enumerate(
                    split.branches(fingerprints, self.max_distance), first_child
                )
            elif len(fingerprints):
                yield node, fingerprints


def find_pairs_within_distance(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of all pairs within `max_distance`, with the smaller fingerprint first.

    The input fingerprints must be distinct. Pairs in an overlap region may be yielded more than once.
    """
    stack = [np.sort(fingerprints)]
    while stack:
        fingerprints = stack.pop()
        split, cost = (
            find_best_split(fingerprints, max_distance)
            if len(fingerprints) > LEAF_SIZE
            else (None, 1)
        )
        if cost < 1:
            stack += split.branches(fingerprints, max_distance)
            continue
        batch_size = MAX_COMPARISONS_PER_BATCH // (len(fingerprints) + 1) + 1
        for start in range(0, len(fingerprints), batch_size):
            batch = fingerprints[start : start + batch_size]
            candidates = fingerprints[start:]
            is_match = np.bitwise_count(batch[:, None] ^ candidates) <= max_distance
            rows, columns = np.divmod(np.flatnonzero(is_match), len(candidates))
            if (upper_triangle := rows < columns).any():
                yield batch[rows[upper_triangle]], candidates[columns[upper_triangle]]

"""Vantage-point trees (Yianilos, 1993) for all-pairs radius search over 64-bit fingerprints.

Each node partitions fingerprints by Hamming distance to a vantage point. By the triangle
inequality, a query can match across the split only if its own distance is within the search radius
of the threshold. Over all 64 bits that holds for most queries, so a single tree would prune little.
The bits are therefore divided into bands such that a close pair differs by at most one bit in some
band. Each band gets a tree that measures distance on its bits, so few queries search both sides.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np

_ALL_BITS = np.uint64(2**64 - 1)
_NUM_VANTAGE_CANDIDATES = 4
_PAIRS_PER_CHUNK = 1 << 18


@dataclass(frozen=True)
class HammingBound:
    """Requires matching pairs to differ in at most ``radius`` of the bits in ``mask``."""

    mask: np.uint64
    radius: int

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.bitwise_count((left ^ right) & self.mask).view(np.int8)


@dataclass(frozen=True)
class Leaf:
    number: int
    points: np.ndarray | None


@dataclass(frozen=True)
class Node:
    """An internal node. Fingerprints at most ``border`` from ``vantage`` go to ``inside``."""

    bound: HammingBound
    vantage: np.uint64
    border: int
    inside: "Node | Leaf"
    outside: "Node | Leaf"


def covering_bounds(radius: int) -> list[tuple[HammingBound, HammingBound]]:
    """Return each tree's bounds. Any pair within ``radius`` meets both for at least one tree."""
    n_bands = radius // 2 + 1
    edges = [64 * band // n_bands for band in range(n_bands + 1)]
    masks = [np.uint64(2**high - 2**low) for low, high in pairwise(edges)]
    return [
        (HammingBound(mask, radius // n_bands), HammingBound(_ALL_BITS, radius))
        for mask in masks
    ]


def build(
    points: np.ndarray,
    bounds: tuple[HammingBound, ...],
    leaf_size: int,
    keep_points: bool = True,
) -> Node | Leaf:
    """Build a tree with leaves numbered depth-first, inside subtree first.

    A leaf can exceed ``leaf_size`` if its points are too close together for a split to save work.
    """
    leaf_ids, rng = count(), np.random.default_rng(0)

    def build_subtree(points: np.ndarray) -> Node | Leaf:
        split = len(points) > leaf_size and _find_best_split(points, bounds, rng)
        if not split:
            return Leaf(next(leaf_ids), points if keep_points else None)
        bound, vantage, threshold = split
        inside = bound.distances(points, vantage) <= threshold
        return Node(
            bound,
            vantage,
            threshold,
            build_subtree(points[inside]),
            build_subtree(points[~inside]),
        )

    return build_subtree(points)


def route_to_leaves(
    tree: Node | Leaf, points: np.ndarray, queries: np.ndarray
) -> Iterator[tuple[Leaf, np.ndarray, np.ndarray]]:
    """Yield each leaf with the ``points`` assigned to it and the queries that must search it.

    ``queries`` are routed to every leaf that may contain a match. Points also act as queries, but
    only for leaves after their own, since each pair of points needs to be compared just once.
    """
    if not len(points) + len(queries):
        return
    if isinstance(tree, Leaf):
        yield tree, points, queries
        return
    radius = tree.bound.radius
    point_margin = tree.bound.distances(points, tree.vantage) - tree.border
    query_margin = tree.bound.distances(queries, tree.vantage) - tree.border
    boundary_points = points[(point_margin <= 0) & (point_margin > -radius)]
    yield from route_to_leaves(
        tree.inside, points[point_margin <= 0], queries[query_margin <= radius]
    )
    yield from route_to_leaves(
        tree.outside,
        points[point_margin > 0],
        np.concatenate([queries[query_margin > -radius], boundary_points]),
    )


def find_close_pairs(
    points: np.ndarray,
    queries: np.ndarray,
    bounds: tuple[HammingBound, HammingBound],
    leaf_size: int = 128,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of pairs within the last bound, including every pair that meets both bounds."""
    for leaf, _, leaf_queries in route_to_leaves(
        build(points, bounds, leaf_size), points[:0], queries
    ):
        chunk_size = max(_PAIRS_PER_CHUNK // len(leaf.points), 1)
        for start in range(0, len(leaf_queries), chunk_size):
            query_chunk = leaf_queries[start : start + chunk_size]
            is_match = (
                np.bitwise_count(query_chunk[:, None] ^ leaf.points)
                <= bounds[-1].radius
            )
            query_idx, point_idx = np.divmod(np.flatnonzero(is_match), len(leaf.points))
            yield query_chunk[query_idx], leaf.points[point_idx]


def _find_best_split(
    points: np.ndarray, bounds: tuple[HammingBound, ...], rng: np.random.Generator
) -> tuple[HammingBound, np.uint64, int] | None:
    """Return the candidate split that prunes the most pairs, or None if none prunes over 5%."""
    best_split = None
    max_pruned = len(points) ** 2 / 20
    for vantage in points[rng.integers(len(points), size=_NUM_VANTAGE_CANDIDATES)]:
        for bound in bounds:
            radius = bound.radius
            histogram = np.bincount(bound.distances(points, vantage))
            cumulative = np.cumsum(
                np.concatenate([np.zeros(radius), histogram, np.zeros(radius)])
            )
            far_inside = cumulative[: len(histogram)]
            inside = cumulative[radius:][: len(histogram)]
            far_outside = len(points) - cumulative[2 * radius :]
            pruned = far_inside * (len(points) - inside) + far_outside * inside
            if pruned.max() > max_pruned:
                best_split = (bound, vantage, int(pruned.argmax()))
                max_pruned = pruned.max()
    return best_split

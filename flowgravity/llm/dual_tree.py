"""The assignment step of Lloyd's algorithm, using a dual k-d tree traversal (Curtin, 2017).

One tree indexes the points and the other the codebook centroids. A node pair is pruned when the distance between its
bounding boxes exceeds an upper bound on the distance from the node's points to some other centroid. All bounds and
distances are integers, so there is no rounding error.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LEAF_SIZE = 64


class TreeLevel(NamedTuple):
    """The nodes at one depth: each node's start offset in the sorted points, point count, bounding box and sum."""

    starts: np.ndarray
    counts: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray


class Assignment(NamedTuple):
    """The centroid index per point, the point count and sum per centroid, and the number of distances computed."""

    codes: np.ndarray
    counts: np.ndarray
    sums: np.ndarray
    distances: int


def build_tree(
    points: np.ndarray, leaf_points: int
) -> tuple[np.ndarray, list[TreeLevel]]:
    """Build a balanced k-d tree and return its point order and levels. Node n has children 2n and 2n + 1."""
    # NumPy reduces fastest along rows, so transpose to one row per dimension.
    order, coords, levels = np.arange(len(points)), np.ascontiguousarray(points.T), []
    while True:
        num_nodes = 1 << len(levels)
        starts = np.arange(num_nodes) * len(points) // num_nodes
        counts = np.diff(starts, append=len(points))
        stats = (
            ufunc.reduceat(coords, starts, axis=1).T.copy()
            for ufunc in (np.minimum, np.maximum, np.add)
        )
        levels.append(level := TreeLevel(starts, counts, *stats))
        if counts.min() <= leaf_points:
            return order, levels
        node_ids = np.repeat(np.arange(num_nodes), counts)
        split_coords = coords[
            (level.high - level.low).argmax(axis=1)[node_ids], np.arange(len(points))
        ]
        permutation = np.lexsort((split_coords, node_ids))
        order, coords = order[permutation], coords.take(permutation, axis=1)


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean norm of each row."""
    return np.einsum("ij,ij->i", vectors, vectors)


def _expand_children(
    parent_nodes: np.ndarray, paired_nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return (2 * parent_nodes[:, None] + (0, 1)).ravel(), np.repeat(paired_nodes, 2)


def assign(
    points: np.ndarray, centroids: np.ndarray, leaf_points: int = LEAF_SIZE
) -> Assignment:
    """Assign each point to its nearest centroid, breaking ties by lowest index.

    Distances are computed in the input dtype, which must be wide enough to avoid overflow. Sums use at least 64 bits.
    """
    # Drop duplicate centroids, which always lose ties. Repeat the rest to pad to a power of two, one per leaf.
    unique_indexes = sorted(
        {
            tuple(row): index
            for index, row in reversed(list(enumerate(centroids.tolist())))
        }.values()
    )
    indexes = np.resize(unique_indexes, 1 << (len(unique_indexes) - 1).bit_length())
    centroid_order, centroid_levels = build_tree(centroids[indexes], 1)
    indexes = indexes[centroid_order]
    point_order, point_levels = build_tree(points, leaf_points)

    codes = np.empty(len(points), np.int64)
    counts = np.zeros(len(centroids), np.int64)
    sums = np.zeros(centroids.shape, point_levels[0].sums.dtype)
    point_nodes, centroid_nodes = np.zeros(1, np.int64), np.zeros(1, np.int64)
    for depth in range(max(len(point_levels), len(centroid_levels))):
        if 0 < depth < len(centroid_levels):
            centroid_nodes, point_nodes = _expand_children(centroid_nodes, point_nodes)
        if 0 < depth < len(point_levels):
            point_nodes, centroid_nodes = _expand_children(point_nodes, centroid_nodes)
        point_level, centroid_level = (
            point_levels[: depth + 1][-1],
            centroid_levels[: depth + 1][-1],
        )
        pair_order = np.argsort(point_nodes, kind="stable")
        point_nodes, centroid_nodes = (
            point_nodes[pair_order],
            centroid_nodes[pair_order],
        )

        low = point_level.low.take(point_nodes, axis=0)
        high = point_level.high.take(point_nodes, axis=0)
        gaps = np.maximum(
            centroid_level.low.take(centroid_nodes, axis=0) - high,
            low - centroid_level.high.take(centroid_nodes, axis=0),
        )
        lower_bound = squared_norms(gaps.clip(min=0))
        pivots = centroids[indexes[centroid_level.starts]].take(centroid_nodes, axis=0)
        upper_bound = squared_norms(np.maximum(high - pivots, pivots - low))
        _, starts, pair_counts = np.unique(
            point_nodes, return_index=True, return_counts=True
        )
        is_candidate = lower_bound <= np.repeat(
            np.minimum.reduceat(upper_bound, starts), pair_counts
        )
        point_nodes, centroid_nodes = (
            point_nodes[is_candidate],
            centroid_nodes[is_candidate],
        )

        nodes, starts, pair_counts = np.unique(
            point_nodes, return_index=True, return_counts=True
        )
        min_code, max_code = (
            ufunc.reduceat(
                ufunc.reduceat(indexes, centroid_level.starts)[centroid_nodes], starts
            )
            for ufunc in (np.minimum, np.maximum)
        )
        for node, code in zip(
            nodes[min_code == max_code], min_code[min_code == max_code]
        ):
            codes[
                point_order[point_level.starts[node] :][: point_level.counts[node]]
            ] = code
            counts[code] += point_level.counts[node]
            sums[code] += point_level.sums[node]
        unresolved = np.repeat(min_code != max_code, pair_counts)
        point_nodes, centroid_nodes = (
            point_nodes[unresolved],
            centroid_nodes[unresolved],
        )
        if not len(point_nodes):
            return Assignment(codes, counts, sums, 0)

    nodes, starts = np.unique(point_nodes, return_index=True)
    leaf_members = []
    num_distances = 0
    sq_norms = squared_norms(centroids)
    doubled = np.ascontiguousarray(2 * centroids.T)
    for node, remaining in zip(nodes, np.split(indexes[centroid_nodes], starts[1:])):
        members = point_order[point_level.starts[node] :][: point_level.counts[node]]
        candidates = np.sort(remaining)
        # Omit the point's squared norm, which is constant across its candidates.
        scores = sq_norms[candidates] - np.einsum(
            "ik,kj->ij", points[members], doubled.take(candidates, axis=1)
        )
        codes[members] = candidates[scores.argmin(axis=1)]
        leaf_members.append(members)
        num_distances += scores.size
    members = np.concatenate(leaf_members)
    np.add.at(counts, codes[members], 1)
    np.add.at(sums, codes[members], points[members].astype(sums.dtype))
    return Assignment(codes, counts, sums, num_distances)

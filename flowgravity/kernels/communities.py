"""Community detection for a single network by modularity maximization (Newman, 2006)."""

from __future__ import annotations

import numpy as np

# Local search starts once from singleton communities, and this many times from a few randomly assigned ones.
RANDOM_STARTS = 8
_MIN_MODULARITY_GAIN = 1e-10


def _optimize_modularity(
    modularity_matrix: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Greedily apply the best node move, or else the best community merge, until neither improves modularity."""
    nodes = np.arange(len(labels))
    labels = labels.copy()
    affinity = modularity_matrix @ (labels[:, None] == nodes)
    while True:
        gains = affinity - affinity[nodes, labels, None]
        node, target = divmod(gains.argmax(), len(nodes))
        move_mask = nodes == node
        if gains[node, target] <= _MIN_MODULARITY_GAIN:
            gains = np.triu((labels == nodes[:, None]) @ affinity, 1)
            target, source = divmod(gains.argmax(), len(nodes))
            if gains[target, source] <= _MIN_MODULARITY_GAIN:
                return labels
            move_mask = labels == source
        delta = modularity_matrix[:, move_mask].sum(axis=1)
        affinity[:, labels[move_mask][0]] -= delta
        affinity[:, target] += delta
        labels[move_mask] = target


def detect_communities(flows: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the co-membership matrix and the modularity of the best clustering found."""
    weights = (flows + flows.T) / (2 * flows.sum())
    modularity_matrix = weights - np.outer(weights.sum(axis=0), weights.sum(axis=0))
    rng = np.random.default_rng(0)
    off_diagonal = modularity_matrix - np.diag(modularity_matrix.diagonal())
    starts = (
        rng.integers(min(2 + attempt % 4, len(flows)), size=len(flows))
        for attempt in range(RANDOM_STARTS)
    )
    clusterings = (
        _optimize_modularity(off_diagonal, start)
        for start in (np.arange(len(flows)), *starts)
    )
    same_community = max(
        (labels[:, None] == labels for labels in clusterings),
        key=lambda mask: modularity_matrix[mask].sum(),
    )
    return same_community, modularity_matrix[same_community].sum()

"""Chi-squared divergence of two sparse count vectors, using galloping search to intersect their sorted ids."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Probabilities are stored as fixed-point integers with this scale.
PROBABILITY_SCALE = 1_000_000_000
_LANE_WIDTH = 8


class SparseCounts(NamedTuple):
    """Sorted term ids with their counts. ``mass`` is the denominator used to normalize smoothed counts."""

    ids: np.ndarray
    counts: np.ndarray
    mass: int


def smoothed_probabilities(counts: np.ndarray, mass: int) -> np.ndarray:
    """Return 1 + floor(``PROBABILITY_SCALE`` * (count + 1) / ``mass``), using long division to avoid overflow."""
    quotient, remainder = 0, counts + 1
    for _ in range(3):
        digits, remainder = np.divmod(remainder * 1_000, mass)
        quotient = quotient * 1_000 + digits
    return quotient + 1


def galloping_search(
    values: np.ndarray, starts: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the first index at or after each start whose value is at least its target, or ``len(values)`` if none.

    The step size doubles until it overshoots and then halves (Bentley and Yao, 1976). Vectorized across all searches.
    """
    lower, step = starts - 1, np.ones_like(starts)

    def advance(active: np.ndarray) -> np.ndarray:
        probes = lower[active] + step[active]
        advanced = active[
            (probes < len(values))
            & (values.take(probes, mode="clip") < targets[active])
        ]
        lower[advanced] += step[advanced]
        return advanced

    active = np.arange(len(starts))
    while len(active := advance(active)):
        step[active] *= 2
    active = np.arange(len(starts))
    while len(active := active[step[active] > 1]):
        step[active] //= 2
        advance(active)
    return lower + 1


def intersect_sorted(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the common values in each of two sorted arrays.

    The shorter array is split into lanes. Within a lane, each search resumes from the previous value's position.
    """
    if len(left) > len(right):
        return intersect_sorted(right, left)[::-1]
    positions = np.empty(len(left), np.int64)
    cursors = np.zeros(len(left[::_LANE_WIDTH]), np.int64)
    for offset in range(min(_LANE_WIDTH, len(left))):
        targets = left[offset::_LANE_WIDTH]
        positions[offset::_LANE_WIDTH] = cursors = galloping_search(
            right, cursors[: len(targets)], targets
        )
    left_idx = np.flatnonzero(right.take(positions, mode="clip") == left)
    return left_idx, positions[left_idx]


def _bidirectional_chi_square(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    squared_diffs = (p - q) ** 2
    return np.array([np.sum(squared_diffs // q), np.sum(squared_diffs // p)])


def chi_square_divergences(
    left: SparseCounts, right: SparseCounts, n_terms: int
) -> np.ndarray:
    """Sum floor((p - q)^2 / q) over ``n_terms`` terms in both directions: p from ``left``, then p from ``right``."""
    if not n_terms:
        return np.zeros(2, np.int64)
    p, q = (
        smoothed_probabilities(vector.counts, vector.mass) for vector in (left, right)
    )
    p_absent, q_absent = (
        smoothed_probabilities(np.int64(0), vector.mass) for vector in (left, right)
    )
    left_idx, right_idx = intersect_sorted(left.ids, right.ids)
    n_absent_from_both = n_terms - len(p) - len(q) + len(left_idx)
    return (
        _bidirectional_chi_square(p[left_idx], q[right_idx])
        + _bidirectional_chi_square(np.delete(p, left_idx), q_absent)
        + _bidirectional_chi_square(p_absent, np.delete(q, right_idx))
        + _bidirectional_chi_square(p_absent, q_absent) * n_absent_from_both
    )

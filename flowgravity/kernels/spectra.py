"""Leave-one-out leading eigenvalues and eigenvectors of a network.

A dense solver costs about 25 n^3 operations per omitted node. Batched power iteration advances all omissions with
one matrix product, and trade networks converge in about a hundred iterations. Weakly coupled blocs and cycles
produce a few other eigenvalues of nearly the same magnitude, which Arnoldi iteration separates in a few more
products. The dense solver is only a fallback for omissions whose leading eigenvalue is negative, complex or repeated.
"""

from __future__ import annotations

import numpy as np

NO_NODE = -1
STRICT_TOLERANCE = 1e-13
# Relative tolerance within which eigenvalues, or entries of a vector, are treated as equal.
TIE_TOLERANCE = 1e-6
ZERO_TOLERANCE = 1e-9

_STEPS_PER_CHECK = 15
_MAX_CHECKS = 48
# Maps a convergence check index to the Krylov subspace size used for the omissions that have not yet converged.
_ARNOLDI_SIZES = {4: 6, 7: 12, 10: 24, 13: 48}
_MIN_SEPARATION = 1e-5


def _refine_eigenvectors(
    matrix: np.ndarray, start: np.ndarray, mask: np.ndarray, size: int, tolerance: float
) -> np.ndarray:
    """Return the leading Ritz vector for each unit start vector, or the start vector itself if Arnoldi does not converge."""
    basis = np.zeros((len(start), size + 1, len(matrix)))
    hessenberg = np.zeros((len(start), size + 1, size))
    basis[:, 0] = start
    for step in range(size):
        product = (basis[:, step] @ matrix.T) * mask
        current_basis = basis[:, : step + 1]
        for _ in range(2):
            projections = current_basis @ product[:, :, None]
            product -= (projections.mT @ current_basis)[:, 0]
            hessenberg[:, : step + 1, step] += projections[:, :, 0]
        hessenberg[:, step + 1, step] = residual_norm = np.linalg.norm(product, axis=1)
        breakdown = residual_norm <= STRICT_TOLERANCE / 10 * np.abs(hessenberg).max(
            axis=(1, 2)
        )
        basis[:, step + 1] = (
            product / np.where(breakdown, np.inf, residual_norm)[:, None]
        )

    values, weights = np.linalg.eig(np.nan_to_num(hessenberg[:, :size]))
    rows = np.arange(len(start))
    lead_idx = values.real.argmax(axis=1)
    value = values[rows, lead_idx].real
    vector = (weights[rows, None, :, lead_idx].real @ basis[:, :size])[:, 0]
    is_dominant = value >= np.abs(values).max(axis=1) * (1 - TIE_TOLERANCE / 10)
    is_simple = (
        np.abs(values - value[:, None]) <= _MIN_SEPARATION * value[:, None]
    ).sum(axis=1) == 1
    converged = (
        np.linalg.norm((vector @ matrix.T) * mask - value[:, None] * vector, axis=1)
        < tolerance * value
    )
    return np.where((is_dominant & is_simple & converged)[:, None], vector, start)


def _power_iteration(
    matrix: np.ndarray, omitted: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the dominant eigenvalue and unit eigenvector per omitted node. The eigenvalue is NaN unless real and positive."""
    masks = (np.arange(len(matrix)) != omitted[:, None]).astype(float)
    vectors = np.random.default_rng(0).uniform(0.5, 1.5, masks.shape) * masks
    values = np.full(len(omitted), np.nan)
    active = np.arange(len(omitted))
    with np.errstate(all="ignore"):
        for check in range(_MAX_CHECKS):
            current, mask = vectors[active], masks[active]
            for _ in range(_STEPS_PER_CHECK):
                current = (current @ matrix.T) * mask
            current /= np.linalg.norm(current, axis=1, keepdims=True)
            if 2 * _ARNOLDI_SIZES.get(check, np.inf) <= len(matrix):
                current = _refine_eigenvectors(
                    matrix, current, mask, _ARNOLDI_SIZES[check], tolerance
                )
            product = (current @ matrix.T) * mask
            estimate = (current * product).sum(axis=1)
            converged = (
                np.linalg.norm(product - estimate[:, None] * current, axis=1)
                < tolerance * estimate
            )
            vectors[active], values[active[converged]] = current, estimate[converged]
            active = active[~converged & np.isfinite(estimate)]
            if not len(active):
                break
    return values, vectors


def _without(matrix: np.ndarray, node: int) -> np.ndarray:
    mask = np.arange(len(matrix)) != node
    return matrix[np.ix_(mask, mask)]


def _extract_submatrix(
    matrix: np.ndarray, omitted: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the submatrix selected by ``mask``, its unique omitted nodes, and their inverse indices for ``omitted``."""
    reindexed = np.where(
        mask[omitted] & (omitted != NO_NODE), mask.cumsum()[omitted] - 1, NO_NODE
    )
    return matrix[np.ix_(mask, mask)], *np.unique(reindexed, return_inverse=True)


def rightmost_eigenvalues(
    matrix: np.ndarray, omitted: np.ndarray, tolerance: float = STRICT_TOLERANCE
) -> np.ndarray:
    """Return the largest real part among the eigenvalues after omitting each node, or NaN if no node remains."""
    if len(matrix) < 2:
        return np.full(len(omitted), np.nan)
    # A node that lacks incoming or outgoing edges only adds the eigenvalue 0. For a niche product, that is most nodes.
    in_core = matrix.any(axis=0) & matrix.any(axis=1)
    core, core_omitted, inverse = _extract_submatrix(matrix, omitted, in_core)
    values, _ = _power_iteration(core, core_omitted, tolerance)
    for i in np.flatnonzero(np.isnan(values)):
        values[i] = np.linalg.eigvals(_without(core, core_omitted[i])).real.max(
            initial=-np.inf
        )
    has_zero_eigenvalue = (~in_core).sum() > ~in_core[omitted]
    return np.where(
        has_zero_eigenvalue, np.maximum(values[inverse], 0.0), values[inverse]
    )


def _dense_vector(matrix: np.ndarray) -> np.ndarray:
    """Return the leading eigenvector, ranking eigenvalues by modulus, real part, then imaginary part; NaN if not unique."""
    if not matrix.any():
        return np.full(len(matrix), np.nan)
    values, vectors = np.linalg.eig(matrix)
    radius = np.abs(values).max()
    candidates = np.abs(values) >= radius * (1 - TIE_TOLERANCE)
    candidates &= values.real >= values.real[candidates].max() - radius * TIE_TOLERANCE
    lead_idx = np.argmax(np.where(candidates, values.imag, -np.inf))
    is_repeated = (
        np.count_nonzero(np.abs(values - values[lead_idx]) <= radius * TIE_TOLERANCE)
        > 1
    )
    return (
        np.full(len(matrix), np.nan)
        if is_repeated or radius < ZERO_TOLERANCE
        else vectors[:, lead_idx]
    )


def _unit_eigenvectors(matrix: np.ndarray, omitted: np.ndarray) -> np.ndarray:
    """Return a unit leading eigenvector per omitted node, with 0 at that node and an arbitrary phase."""
    # Two different start vectors converge to the same eigenvector only if the eigenvalue is simple.
    values, stacked_vectors = _power_iteration(
        matrix, np.tile(omitted, 2), STRICT_TOLERANCE
    )
    first, second = np.split(stacked_vectors, 2)
    distance = np.minimum(
        np.linalg.norm(first - second, axis=1), np.linalg.norm(first + second, axis=1)
    )
    vectors = first.astype(complex)
    for i in np.flatnonzero(
        ~(
            (values >= ZERO_TOLERANCE).reshape(2, -1).all(axis=0)
            & (distance < ZERO_TOLERANCE)
        )
    ):
        mask = np.arange(len(matrix)) != omitted[i]
        vectors[i] = _dense_vector(matrix * np.outer(mask, mask))
    return vectors


def leading_eigenvectors(matrix: np.ndarray, omitted: np.ndarray) -> np.ndarray:
    """Return the real part of the unit leading eigenvector, one row per omitted node.

    Each vector's phase is normalised so that its largest entry is positive. The omitted node's own entry is NaN, and
    so is the whole row if the eigenvalue is zero or repeated.
    """
    # A node without outgoing edges has entry 0 in every eigenvector of a nonzero eigenvalue.
    is_exporter = matrix.any(axis=1)
    if not is_exporter.any():
        return np.full((len(omitted), len(matrix)), np.nan)
    core, core_omitted, inverse = _extract_submatrix(matrix, omitted, is_exporter)
    vectors = np.zeros((len(omitted), len(matrix)), dtype=complex)
    vectors[:, is_exporter] = _unit_eigenvectors(core, core_omitted)[inverse]

    moduli = np.abs(vectors)
    pivot = vectors[
        np.arange(len(omitted)),
        np.argmax(
            moduli >= moduli.max(axis=1, keepdims=True) * (1 - TIE_TOLERANCE), axis=1
        ),
    ]
    rotated = (vectors * np.exp(-1j * np.angle(pivot))[:, None]).real
    is_defined = (np.arange(len(matrix)) != omitted[:, None]) & ~np.isnan(moduli).any(
        axis=1, keepdims=True
    )
    return np.where(
        is_defined, np.where(np.abs(rotated) < ZERO_TOLERANCE, 0.0, rotated), np.nan
    )


def transitive_closure(adjacency: np.ndarray) -> np.ndarray:
    """Compute the reachability matrix by repeated squaring. Each squaring doubles the maximum path length."""
    reachable = (adjacency | np.eye(len(adjacency), dtype=bool)).astype(np.float32)
    for _ in range(len(adjacency).bit_length()):
        reachable = np.minimum(reachable @ reachable, 1)
    return reachable > 0

"""Absorption of exporter and importer fixed effects for one product and year.

Fixed effects of different years share no rows. For given coefficients, each year can therefore fit its own effects
and return moments with those effects partialled out. Summing the yearly moments gives a Newton step on the
coefficients.
"""

from __future__ import annotations

import math

import numpy as np

from flowgravity.kernels.ascent import (
    TINY,
    NewtonOptimizer,
    Moments,
    orthonormal_basis,
    triangular_factor,
)
from flowgravity.kernels.poisson import deviance

# Relative error in the marginal totals: the target (rounding permitting), and the limit above which balancing fails.
_BALANCED, _UNBALANCED = 1e-10, 1e-7
_SWEEPS_PER_STEP = 8
# Balancing stops after this many consecutive iterations without a 1% reduction in the error.
_MAX_ITERATIONS = 60


def _solve_importer_effects(weights: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Solve for the importer effects that eliminate the residuals, with exporter effects partialled out.

    The effects are identified only up to a constant, so a small ridge term makes the solution unique.
    """
    totals = weights.sum(axis=0)
    coupling = (weights / totals).T @ (weights / weights.sum(axis=1, keepdims=True))
    return np.linalg.solve(
        np.eye(len(totals)) * (1 + 1e-12) - np.nan_to_num(coupling),
        (residuals.T / totals).T,
    )


def balance_flows(
    seed_matrix: np.ndarray,
    exports: np.ndarray,
    imports: np.ndarray,
    col_factors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Scale rows and columns to the given totals by iterative proportional fitting, starting from ``col_factors``.

    Return the balanced flows and their column factors, or NaN flows and the initial factors if balancing fails.
    """
    initial_factors = col_factors
    best_error = np.inf
    n_stalled = 0
    while n_stalled < _MAX_ITERATIONS:
        for _ in range(_SWEEPS_PER_STEP):
            col_factors = imports / (
                (exports / (seed_matrix @ col_factors)) @ seed_matrix
            )
        flows = seed_matrix * np.outer(
            exports / (seed_matrix @ col_factors), col_factors
        )
        residuals = imports - flows.sum(axis=0)
        error = np.abs(residuals / imports).max(initial=0.0)
        if not _BALANCED < error < np.inf:
            break
        best_error, n_stalled = (
            (error, 0) if error < 0.99 * best_error else (best_error, n_stalled + 1)
        )
        col_factors = col_factors * np.exp(
            np.clip(_solve_importer_effects(flows, residuals), -1, 1)
        )
    return (
        (flows, col_factors)
        if error <= _UNBALANCED
        else (np.full_like(flows, np.nan), initial_factors)
    )


class TradeMatrices:
    """The valid rows of one network as exporter-by-importer matrices, excluding countries with no trade."""

    def __init__(self, rows: np.ndarray):
        """The columns of ``rows`` are the exporter index, the importer index, the value and then the terms."""
        origin = rows[:, 0].astype(int)
        destination = rows[:, 1].astype(int)
        value = rows[:, 2]
        is_valid = (np.bincount(origin, value)[origin] > 0) & (
            np.bincount(destination, value)[destination] > 0
        )
        exporters, row_idx = np.unique(origin[is_valid], return_inverse=True)
        importers, col_idx = np.unique(destination[is_valid], return_inverse=True)
        matrices = np.zeros((rows.shape[1] - 1, len(exporters), len(importers)))
        matrices[0, row_idx, col_idx], matrices[1:, row_idx, col_idx] = (
            1,
            rows[is_valid, 2:].T,
        )
        self.present = matrices[0]
        self.observed = matrices[1]
        self.terms = matrices[2:]
        self.pull = np.ones(len(importers))

    def _within(self, weights: np.ndarray) -> np.ndarray:
        """Apply the weighted within transformation for both sets of fixed effects, giving one flat row per term."""
        shares = weights / weights.sum(axis=1, keepdims=True)
        demeaned = self.terms - (self.terms * shares).sum(axis=2, keepdims=True)
        demeaned -= _solve_importer_effects(
            weights, (demeaned * weights).sum(axis=1).T
        ).T[:, None, :]
        return (demeaned - (demeaned * shares).sum(axis=2, keepdims=True)).reshape(
            len(demeaned), weights.size
        )

    def _means(self, coefficients: np.ndarray) -> np.ndarray:
        """Compute the fitted flows under the optimal fixed effects, which match each country's exports and imports."""
        seed_matrix = self.present * np.exp(np.tensordot(coefficients, self.terms, 1))
        means, self.pull = balance_flows(
            seed_matrix, self.observed.sum(axis=1), self.observed.sum(axis=0), self.pull
        )
        return means

    def profile(self) -> np.ndarray:
        """Return the row count, the terms' sums of squares, and the demeaned terms' fourth-power sums and R factor."""
        demeaned = self._within(self.present) * self.present.ravel()
        power_sums = (self.terms**2).sum(axis=(1, 2)), (demeaned**4).sum(axis=1)
        return np.concatenate(
            [[self.present.sum()], *power_sums, triangular_factor(demeaned.T).ravel()]
        )

    def moments(self, ascent: NewtonOptimizer) -> Moments:
        """Compute the moments. The initial means are halfway between the observed flows and a fixed-effects-only fit."""
        means = self._means(ascent.basis @ ascent.trial)
        if ascent.aimed:
            trial_deviance = deviance(self.observed, means)
            residuals = self.observed - means
        else:
            means = (self.observed + np.nan_to_num(means)) / 2
            trial_deviance = 0.0
            residuals = (
                means * np.log(np.where(means > 0, means, 1.0)) + self.observed - means
            )
        demeaned = ascent.basis.T @ self._within(means)
        return Moments(
            trial_deviance,
            0.0,
            demeaned @ residuals.ravel(),
            (demeaned * means.ravel()) @ demeaned.T,
        )


def begin(profiles: np.ndarray) -> tuple[np.ndarray, NewtonOptimizer]:
    """Combine the yearly profiles into a row count and an optimizer over the terms the fixed effects do not absorb."""
    n_terms = math.isqrt(profiles.shape[1]) - 1
    counts, squares, fourth_powers, r_factors = np.split(
        profiles, np.cumsum([1, n_terms, n_terms]), axis=1
    )
    stacked = r_factors.reshape(-1, n_terms)
    optimizer = NewtonOptimizer.at_origin(
        orthonormal_basis(stacked, np.sqrt(squares.sum(axis=0))) * np.sqrt(counts.sum())
    )
    # The ratio of fourth to second powers gives the scale of a term's large values: about 1 for a dummy, however rare.
    optimizer.reach = np.sqrt(
        fourth_powers.sum(axis=0) / np.maximum((stacked**2).sum(axis=0), TINY)
    )
    optimizer.finished = not optimizer.basis.size
    return counts.sum(axis=0), optimizer


def describe(totals: np.ndarray, ascent: NewtonOptimizer) -> dict:
    """Summarize a finished optimizer as a row of the fit table."""
    status = ascent.outcome() if ascent.basis.size else "no_free_term"
    return {
        "status": status,
        "n_rounds": ascent.iterations,
        "n_obs": int(totals[0]),
        "estimates": ascent.estimates(),
    }


def fit(partitions: list[TradeMatrices]) -> dict:
    """Fit one product in memory, given one partition per year, with no iteration limit."""
    totals, optimizer = begin(
        np.array([partition.profile() for partition in partitions])
    )
    optimizer.complete(partitions)
    return describe(totals, optimizer)

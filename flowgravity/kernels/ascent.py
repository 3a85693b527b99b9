"""Newton's method for a single model, driven by statistics aggregated over its rows.

A model's rows are split into partitions. Each partition computes a profile once and its ``Moments`` at every
iteration. Term selection and ``NewtonOptimizer`` use the same code whether the partitions are in one task or many.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np

# A term is dropped as collinear if its residual on the preceding terms is within this fraction of its norm.
COLLINEARITY_TOLERANCE = 1e-7
# A fit has converged once the relative change in deviance is below this value.
CONVERGENCE_TOLERANCE = 1e-8
# Lower bound for positive values that may underflow, to avoid division by zero.
TINY = 1e-300

_CONVERGED_STEP_SIZE = 1e-9
_DIVERGING_STEP_SIZE = 1e-3
_INITIAL_STEP_LIMIT = 1.5
# After this many consecutive halvings, a step is below the floating-point precision of the coefficients.
_UNDERFLOW_THRESHOLD = 60
# Coefficients that are still changing after this many iterations at a stable deviance will never converge.
_STABLE_ITERATIONS = 25


class Moments(NamedTuple):
    """Statistics summed over a model's rows at given coefficients. They are additive across partitions."""

    deviance: float
    pearson: float
    score: np.ndarray
    information: np.ndarray

    def pack(self) -> np.ndarray:
        """Serialize to a flat vector, storing only the upper triangle of the information matrix."""
        upper = self.information[np.triu_indices(len(self.score))]
        return np.concatenate([[self.deviance, self.pearson], self.score, upper])

    @classmethod
    def unpack(cls, packed: Sequence[float | None]) -> Moments:
        """Deserialize a vector produced by ``pack``."""
        sums = np.array(packed, dtype=float)
        n_terms = (math.isqrt(8 * len(sums) - 7) - 3) // 2
        upper = np.zeros((n_terms, n_terms))
        upper[np.triu_indices(n_terms)] = sums[2 + n_terms :]
        return cls(sums[0], sums[1], sums[2 : 2 + n_terms], upper + np.triu(upper, 1).T)

    @classmethod
    def total(cls, partials: Iterable[Moments]) -> Moments:
        """Sum the moments of all partitions."""
        return cls(*map(sum, zip(*partials, strict=True)))


class ModelPartition(Protocol):
    """A subset of a model's rows that fits in one task."""

    def profile(self) -> np.ndarray:
        """Return the summary statistics needed for term selection."""

    def moments(self, ascent: NewtonOptimizer) -> Moments:
        """Compute the moments at ``trial`` in the optimizer's basis.

        Until the optimizer is initialized (``aimed``), return a least squares problem for the starting values instead.
        """


def triangular_factor(design: np.ndarray) -> np.ndarray:
    """Reduce a design matrix to its square QR factor R, avoiding the precision loss of cross products."""
    r_factor = np.zeros((design.shape[1], design.shape[1]))
    r_factor[: len(design)] = np.linalg.qr(design, mode="r")
    return r_factor


def orthonormal_basis(
    design: np.ndarray, norms: np.ndarray | None = None
) -> np.ndarray:
    """Return the change of basis that orthonormalizes the design matrix. Collinear terms get all-zero rows."""
    r_factor = np.linalg.qr(design, mode="r")
    norms = np.linalg.norm(r_factor, axis=0) if norms is None else norms
    span = np.empty((len(r_factor), 0))
    independent_terms = []
    for term, column in enumerate(r_factor.T):
        residual = column - span @ (span.T @ column)
        residual -= span @ (span.T @ residual)
        residual_norm = np.sqrt(residual @ residual)
        if residual_norm > COLLINEARITY_TOLERANCE * norms[term]:
            span = np.column_stack([span, residual / residual_norm])
            independent_terms = [*independent_terms, term]
    basis = np.zeros((design.shape[1], len(independent_terms)))
    basis[independent_terms] = np.linalg.inv(span.T @ r_factor[:, independent_terms])
    return basis


def inverse_root(information: np.ndarray) -> np.ndarray:
    """Return R such that R R' inverts the information matrix. R stays finite for singular or overflowed input."""
    if not np.isfinite(information).all():
        return np.zeros_like(information)
    eigenvalues, eigenvectors = np.linalg.eigh(information)
    return eigenvectors / np.sqrt(
        np.maximum(eigenvalues, max(eigenvalues.max(initial=0.0) * 1e-15, TINY))
    )


@dataclass
class NewtonOptimizer:
    """Optimizer state for one fit, in ``basis`` coordinates: ``point`` is the best iterate, ``trial`` the next one.

    Where the likelihood is flat, a Newton step can be off by many orders of magnitude. Steps are therefore clipped
    so that no term changes the log means by more than ``stride``, based on ``reach``, the scale of its large values.
    """

    basis: np.ndarray
    point: np.ndarray
    trial: np.ndarray
    reach: np.ndarray
    stride: float = _INITIAL_STEP_LIMIT
    root: np.ndarray | None = None
    deviance: float = np.inf
    pearson: float = np.inf
    max_iterations: int | None = None
    iterations: int = 0
    halvings: int = 0
    steady_rounds: int = 0
    aimed: bool = False
    finished: bool = False

    @classmethod
    def at_origin(cls, basis: np.ndarray) -> NewtonOptimizer:
        """Create an optimizer with all coefficients initialized to zero."""
        return cls(
            basis,
            np.zeros(basis.shape[1]),
            np.zeros(basis.shape[1]),
            np.zeros(len(basis)),
        )

    @classmethod
    def from_row(cls, row: Mapping) -> NewtonOptimizer:
        """Restore an optimizer from the state stored in a table row."""
        values = (row[name] for name in cls.__match_args__)
        return cls(
            *(
                np.array(value, dtype=float) if isinstance(value, list) else value
                for value in values
            )
        )

    def _length(self, step: np.ndarray) -> float:
        return float(np.abs(self.reach * (self.basis @ step)).max())

    def advance(self, moments: Moments) -> None:
        """Given the moments at ``trial``, accept it and compute the next Newton step, or halve the step on overshoot.

        The first trial is the solution of a weighted least squares problem. Terms that cover little trade barely
        affect the deviance, so iteration continues until their coefficients converge too.
        """
        if not self.aimed:
            root = inverse_root(moments.information)
            self.trial, self.aimed = root @ (root.T @ moments.score), True
            return
        tolerance = CONVERGENCE_TOLERANCE * (abs(moments.deviance) + 0.1)
        is_finite = (
            np.isfinite(moments.deviance) and np.isfinite(moments.information).all()
        )
        if not is_finite or moments.deviance > self.deviance + tolerance:
            self.trial, self.halvings = (self.trial + self.point) / 2, self.halvings + 1
            self.stride = min(
                self.stride, self._length(self.trial - self.point) or np.inf
            )
            self.finished = self.halvings >= _UNDERFLOW_THRESHOLD
            return
        self.halvings = 0
        self.steady_rounds = (
            self.steady_rounds + 1
            if self.deviance - moments.deviance < tolerance
            else 0
        )
        self.deviance, self.pearson, self.root = (
            moments.deviance,
            moments.pearson,
            inverse_root(moments.information),
        )
        step = self.root @ (self.root.T @ moments.score)
        if (step_size := self._length(step)) > self.stride:
            step, self.stride = step * self.stride / step_size, 2 * self.stride
        self.point, self.trial, self.iterations = (
            self.trial,
            self.trial + step,
            self.iterations + 1,
        )
        converged = (
            self.steady_rounds and np.abs(step).max(initial=0.0) < _CONVERGED_STEP_SIZE
        )
        self.finished = bool(
            converged
            or self.steady_rounds >= _STABLE_ITERATIONS
            or self.iterations == self.max_iterations
        )

    def complete(self, partitions: Sequence[ModelPartition]) -> None:
        """Run the optimizer to completion on in-memory partitions."""
        with np.errstate(all="ignore"):
            while not self.finished:
                self.advance(
                    Moments.total(partition.moments(self) for partition in partitions)
                )

    def outcome(self) -> str:
        """Return the convergence status. Coefficients that keep changing at a stable deviance have no finite optimum."""
        if not self.steady_rounds:
            return "not_converged"
        return (
            "no_finite_maximum"
            if self._length(self.trial - self.point) > _DIVERGING_STEP_SIZE
            else "converged"
        )

    def estimates(self) -> np.ndarray:
        """Return the estimated coefficient of each term, with NaN for collinear terms."""
        return np.where(self.basis.any(axis=1), self.basis @ self.point, np.nan)


def advance_from_parts(row: dict) -> dict:
    """Run one optimizer step using the packed moments that other tasks computed, stored in ``parts``."""
    optimizer = NewtonOptimizer.from_row(row)
    with np.errstate(all="ignore"):
        optimizer.advance(Moments.total(map(Moments.unpack, row["parts"])))
    return row | vars(optimizer)

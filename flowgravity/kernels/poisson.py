"""Poisson regression with a log link: initialization, fit summaries and scoring."""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from flowgravity.kernels.ascent import (
    TINY,
    NewtonOptimizer,
    Moments,
    orthonormal_basis,
    triangular_factor,
)

# The conventional limit for generalised linear models. A fit that hits it before converging reports that in its status.
MAX_ITERATIONS = 25


def deviance(observed: np.ndarray, mean: np.ndarray) -> float:
    """Compute the Poisson deviance: twice the log-likelihood difference between the saturated and fitted models."""
    return 2 * float(
        np.sum(
            observed * np.log(np.where(observed > 0, observed / mean, 1.0))
            - (observed - mean)
        )
    )


def get_skip_reason(n_obs: int, n_terms: int, average: float) -> str | None:
    """Return the reason a group cannot be fitted, or None if it can."""
    if n_obs <= n_terms:
        return "too_few_rows"
    return None if average > 0 else "no_positive_value"


class PoissonPartition(NamedTuple):
    """One partition of a model's rows. The first column of the design matrix is the intercept."""

    design: np.ndarray
    observed: np.ndarray

    def profile(self) -> np.ndarray:
        """Return the row count, mean response, null deviance, each term's min and max, and the design's R factor."""
        average = self.observed.sum() / max(len(self.observed), 1)
        totals = [
            len(self.observed),
            average,
            deviance(self.observed, max(average, TINY)),
        ]
        bounds = self.design.min(axis=0, initial=np.inf), self.design.max(
            axis=0, initial=-np.inf
        )
        return np.concatenate([totals, *bounds, triangular_factor(self.design).ravel()])

    def moments(self, ascent: NewtonOptimizer) -> Moments:
        """Compute the moments. The initial means are halfway between each observation and the overall average."""
        features = self.design @ ascent.basis
        observed = self.observed
        if not ascent.aimed:
            initial_mean = (observed + np.exp(features @ ascent.point)) / 2
            weighted = features.T * initial_mean
            return Moments(
                0.0,
                0.0,
                weighted @ (np.log(initial_mean) + observed / initial_mean - 1),
                weighted @ features,
            )
        mean = np.maximum(np.exp(features @ ascent.trial), TINY)
        residuals = observed - mean
        return Moments(
            deviance(observed, mean),
            residuals @ (residuals / mean),
            residuals @ features,
            (features.T * mean) @ features,
        )


def filter_valid_rows(design: np.ndarray, observed: np.ndarray) -> PoissonPartition:
    """Keep the rows with finite regressors and a finite, non-negative response."""
    is_valid = np.isfinite(design.sum(axis=1) + observed) & (observed >= 0)
    return PoissonPartition(design[is_valid], observed[is_valid])


def begin(profiles: np.ndarray) -> tuple[np.ndarray, NewtonOptimizer]:
    """Combine the partition profiles into (row count, mean response, null deviance) and an initial optimizer."""
    n_columns = math.isqrt(profiles.shape[1] - 2) - 1
    totals, minima, maxima, r_factors = np.split(
        profiles, np.cumsum([3, n_columns, n_columns]), axis=1
    )
    (counts, averages, deviances), stacked = totals.T, r_factors.reshape(-1, n_columns)
    n_obs = counts.sum()
    average = counts @ averages / max(counts.sum(), 1)
    null_deviance = deviances.sum() + deviance(
        counts * averages, np.maximum(counts * average, TINY)
    )

    optimizer = NewtonOptimizer.at_origin(orthonormal_basis(stacked) * np.sqrt(n_obs))
    optimizer.max_iterations, optimizer.finished = MAX_ITERATIONS, bool(
        get_skip_reason(n_obs, optimizer.basis.shape[1], average)
    )
    if not optimizer.finished:
        optimizer.point = (
            stacked[:, 0] @ stacked @ optimizer.basis / n_obs * np.log(average)
        )
        optimizer.reach = (maxima.max(axis=0) - minima.min(axis=0)) / 2
    return np.array([n_obs, average, null_deviance]), optimizer


def describe(totals: np.ndarray, ascent: NewtonOptimizer) -> dict:
    """Summarize a finished optimizer as a row of the fit table."""
    (n_columns, n_terms), n_obs, (average, null_deviance) = (
        ascent.basis.shape,
        int(totals[0]),
        totals[1:],
    )
    skip_reason = get_skip_reason(n_obs, n_terms, average)
    row = {
        "n_obs": n_obs,
        "n_terms": n_terms,
        "fittable": skip_reason is None,
        "status": skip_reason or ascent.outcome(),
    }
    row |= {"n_rounds": ascent.iterations, "converged": ascent.steady_rounds > 0}
    if ascent.root is None:
        return row | {"deviance": None, "null_deviance": None}
    dispersion = ascent.pearson / (n_obs - n_terms)
    lower_factor = np.zeros((n_columns, n_columns))
    lower_factor[:, :n_terms] = np.linalg.qr((ascent.basis @ ascent.root).T, mode="r").T
    covariance = dispersion * lower_factor @ lower_factor.T
    return row | {
        "deviance": ascent.deviance,
        "null_deviance": null_deviance,
        "dispersion": dispersion,
        "estimates": ascent.estimates(),
        "std_errors": np.where(
            ascent.basis.any(axis=1), np.sqrt(np.diag(covariance)), np.nan
        ),
        "covariance": covariance,
        "inverse_root": lower_factor,
    }


def fit(design: np.ndarray, observed: np.ndarray) -> dict:
    """Fit one model in memory. The first column of the design matrix is the intercept."""
    partition = PoissonPartition(design, observed)
    totals, optimizer = begin(partition.profile()[None])
    optimizer.complete([partition])
    with np.errstate(all="ignore"):
        return describe(totals, optimizer)


def score(design: np.ndarray, model: Mapping) -> dict[str, np.ndarray]:
    """Return each row's linear predictor (log mean) and leverage, along with the model-level statistics."""
    linear_predictor = design @ np.nan_to_num(np.array(model["estimates"], dtype=float))
    leverage = np.exp(linear_predictor) * np.square(
        design @ np.array(model["inverse_root"], dtype=float)
    ).sum(axis=1)
    model_stats = {
        name: np.full(len(design), model[name])
        for name in ("deviance", "dispersion", "n_obs", "n_terms")
    }
    return {"fitted_log": linear_predictor, "leverage": leverage, **model_stats}

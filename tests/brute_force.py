"""Brute-force reference implementations for results that SQL cannot express: one dense solve per matrix or model."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd

from flowgravity.settings import AGREEMENTS, FLOW_KEY
from tests.support import run_sql_statement


def without(matrix: np.ndarray, nodes) -> np.ndarray:
    return np.delete(np.delete(matrix, nodes, axis=0), nodes, axis=1)


def max_real_eigenvalue(matrix: np.ndarray) -> float:
    return np.linalg.eigvals(matrix).real.max() if len(matrix) else math.nan


def leading_eigenvector(matrix: np.ndarray) -> np.ndarray:
    values, vectors = np.linalg.eig(matrix)
    tolerance, candidates = 1e-6 * max(abs(values), default=0), list(range(len(values)))
    for criterion in (abs(values), values.real, values.imag):
        candidates = [
            n
            for n in candidates
            if criterion[n] >= max(criterion[candidates]) - tolerance
        ]
    if len(candidates) != 1 or abs(values[candidates[0]]) < 1e-9:
        return np.full(len(matrix), math.nan)
    vector = vectors[:, candidates[0]]
    pivot = next(
        entry for entry in vector if abs(entry) >= max(abs(vector)) * (1 - 1e-6)
    )
    real = (vector * abs(pivot) / pivot).real
    return np.where(abs(real) < 1e-9, 0, real)


@cache
def share_matrices(
    data_dir: str, shares: str = "import_shares"
) -> tuple[list[str], dict[tuple, np.ndarray]]:
    """Return the sorted countries and the share matrix for each (year, product)."""
    countries = sorted(run_sql_statement("country_universe", data_dir).geo)
    networks = run_sql_statement("networks", data_dir).itertuples(
        index=False, name=None
    )
    matrices = {
        network: np.zeros((len(countries), len(countries))) for network in networks
    }
    for edge in run_sql_statement(shares, data_dir).itertuples():
        matrices[edge.year, edge.product][
            countries.index(edge.geo_from), countries.index(edge.geo_to)
        ] = edge.share
    return countries, matrices


@cache
def importance(data_dir: str) -> pd.DataFrame:
    countries, matrices = share_matrices(data_dir)
    scores = [
        (*network, geo, max_real_eigenvalue(without(matrix, node)))
        for network, matrix in matrices.items()
        for node, geo in enumerate(countries)
    ]
    return pd.DataFrame(scores, columns=["year", "product", "geo_omit", "ei"])


@cache
def centrality_shifts(data_dir: str, shares: str) -> pd.DataFrame:
    countries, matrices = share_matrices(data_dir, shares)
    records = []
    for network, matrix in matrices.items():
        full = leading_eigenvector(matrix)
        for node, omitted in enumerate(countries):
            reduced = np.insert(leading_eigenvector(without(matrix, node)), node, 0)
            records += [
                (*network, omitted, geo, full[n], reduced[n])
                for n, geo in enumerate(countries)
                if n != node
            ]
    shifts = pd.DataFrame(
        records, columns=["year", "product", "geo_omit", "geo", "ei_full", "ei_omitted"]
    )
    return shifts.assign(abs_ei_diff=shifts.ei_omitted - shifts.ei_full)


@cache
def directed_panel(data_dir: str) -> pd.DataFrame:
    return run_sql_statement("pair_covariates", data_dir).merge(
        importance(data_dir).rename(columns={"geo_omit": "geo_from"})
    )


@cache
def gravity_panel(data_dir: str) -> pd.DataFrame:
    return directed_panel(data_dir).merge(
        run_sql_statement("dominant_direction", data_dir)[FLOW_KEY]
    )


def build_numeric_features(panel: pd.DataFrame) -> pd.DataFrame:
    valid_df = panel[(panel.value >= 0) & (panel.distance_km > 0)]
    sizes = valid_df[["distance_km", "gdp_from", "gdp_to"]]
    spreads = valid_df[["ei", "spread_from", "spread_to"]]
    logs = np.log(sizes.where((sizes > 0) & np.isfinite(sizes))).rename(
        columns={"distance_km": "dist_log"}
    )
    flags = valid_df[list(AGREEMENTS)].astype(int)
    return pd.concat(
        [
            valid_df[[*FLOW_KEY, "value"]],
            logs,
            flags,
            spreads.where(np.isfinite(spreads)),
        ],
        axis=1,
    )


def t_test_p_value(statistic: float, dof: int) -> float:
    """Return the two-sided Student's t p-value, integrating the density with the substitution t = sqrt(dof) tan a."""
    angles = np.linspace(
        math.atan(abs(statistic) / math.sqrt(dof)), math.pi / 2, 20_001
    )
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        math.pi
    )
    return 2 * scale * np.trapezoid(np.cos(angles) ** (dof - 1), angles)


def poisson_deviances(observed: np.ndarray, mean: np.ndarray) -> np.ndarray:
    return 2 * (
        observed * np.log(np.maximum(observed, 1e-300) / mean) - observed + mean
    )


@dataclass
class PoissonFit:
    """Poisson regression fitted by iteratively reweighted least squares (IRLS) until the fitted means converge."""

    design: np.ndarray
    observed: np.ndarray

    def __post_init__(self):
        self.kept, residuals = [], self.design.T.copy()
        for term, column in enumerate(self.design.T):
            if np.linalg.norm(residuals[term]) > 1e-7 * np.linalg.norm(column):
                self.kept.append(term)
                unit_vector = residuals[term] / np.linalg.norm(residuals[term])
                residuals[term:] -= np.outer(
                    residuals[term:] @ unit_vector, unit_vector
                )
        self.n, self.p = len(self.observed), len(self.kept)
        self.fittable = bool(self.n > self.p and self.observed.any())
        self.estimates, self.std_errors = np.full((2, self.design.shape[1]), math.nan)
        self.deviance = self.null_deviance = self.dispersion = math.nan
        x, y = self.design[:, self.kept], self.observed
        # A finite MLE is guaranteed if the rows with a positive outcome have full column rank.
        self.settled = not self.fittable or np.linalg.matrix_rank(x[y > 0]) == self.p
        if not (self.fittable and self.settled):
            return
        mean = y + y.mean() / 10
        for _ in range(100):
            weighted = x * np.sqrt(mean)[:, None]
            self.estimates[self.kept] = np.linalg.lstsq(
                weighted, np.sqrt(mean) * (np.log(mean) + y / mean - 1)
            )[0]
            prev_mean = mean
            mean = np.exp(x @ self.estimates[self.kept])
            if np.allclose(prev_mean, mean, rtol=1e-10, atol=0):
                break
        self.mean, self.leverage = mean, (np.linalg.qr(weighted)[0] ** 2).sum(axis=1)
        self.deviance, self.null_deviance = (
            poisson_deviances(y, mean).sum(),
            poisson_deviances(y, y.mean()).sum(),
        )
        self.dispersion = ((y - mean) ** 2 / mean).sum() / (self.n - self.p)
        self.std_errors[self.kept] = np.linalg.norm(
            np.linalg.pinv(weighted), axis=1
        ) * math.sqrt(self.dispersion)

    def index(self, design: np.ndarray) -> np.ndarray:
        return (
            design @ np.nan_to_num(self.estimates)
            if self.fittable
            else np.full(len(design), math.nan)
        )


def build_design_matrix(df: pd.DataFrame, regressors: Sequence[str]) -> np.ndarray:
    return np.column_stack([np.ones(len(df)), df[list(regressors)].to_numpy(float)])


def fit_groups(
    df: pd.DataFrame, group_cols: Sequence[str], regressors: Sequence[str]
) -> Iterator[tuple]:
    """Yield each group's key, its rows with no missing regressors, and the model fitted to those rows."""
    for key, group in df.groupby(list(group_cols)):
        complete_df = group.dropna(subset=list(regressors))
        yield key, complete_df, PoissonFit(
            build_design_matrix(complete_df, regressors), complete_df.value.to_numpy()
        )


def fixed_effects(
    df: pd.DataFrame, terms: Sequence[str]
) -> Iterator[tuple[str, PoissonFit]]:
    """Yield one fit per product, with exporter-year and importer-year dummies preceding ``terms`` in the design."""
    for product, group in df.groupby("product"):
        exports, imports = (
            group.groupby(["year", col]).value.transform("sum")
            for col in ("geo_from", "geo_to")
        )
        valid_df = group[(exports > 0) & (imports > 0)]
        if len(valid_df):
            dummies = [
                pd.get_dummies(valid_df.year.astype(str) + valid_df[col])
                for col in ("geo_from", "geo_to")
            ]
            yield product, PoissonFit(
                np.column_stack([*dummies, valid_df[list(terms)]]).astype(float),
                valid_df.value.to_numpy(),
            )

"""Test cascades, communities and the no-agreement counterfactual against brute-force reference implementations."""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
import pytest

from flowgravity.kernels.communities import detect_communities
from flowgravity.operators.gravity import AGREEMENT_TERMS
from flowgravity.settings import NETWORK_KEY
from tests.support import run_sql_statement, start_jobs

JOBS = (
    "supply_shock_cascade",
    "trade_communities",
    "agreement_counterfactual",
    "gravity_fixed_effects",
)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return start_jobs(spark, JOBS, data_dir)


def iter_link_matrices(data_dir: str):
    for network, links in run_sql_statement("trade_links", data_dir).groupby(
        NETWORK_KEY
    ):
        geos = sorted({*links.geo_from, *links.geo_to})
        adjacency = links.pivot(
            index="geo_from", columns="geo_to", values="value"
        ).reindex(index=geos, columns=geos)
        yield network, geos, adjacency.fillna(0).to_numpy()


def community_modularity(flows: np.ndarray, member_mask: np.ndarray) -> float:
    internal_weight = flows[member_mask][:, member_mask].sum()
    weighted_degree = flows[member_mask].sum() + flows[:, member_mask].sum()
    return internal_weight / flows.sum() - (weighted_degree / (2 * flows.sum())) ** 2


def modularity(flows: np.ndarray, labels: np.ndarray) -> float:
    return sum(community_modularity(flows, labels == label) for label in set(labels))


@pytest.mark.parametrize("seed", range(10))
def test_detected_communities_have_near_optimal_modularity(seed):
    rng, n_nodes = np.random.default_rng(seed), 9
    flows = (
        rng.lognormal(0, 1, (n_nodes, n_nodes))
        * (rng.random((n_nodes, n_nodes)) < 0.3)
        * (1 - np.eye(n_nodes))
    )
    subset_scores = [
        community_modularity(flows, subset >> np.arange(n_nodes) & 1 == 1)
        for subset in range(2**n_nodes)
    ]

    @cache
    def max_modularity(remaining: int) -> float:
        candidates = (
            subset
            for subset in range(remaining + 1)
            if subset & remaining == subset and subset & remaining & -remaining
        )
        return max(
            (
                subset_scores[subset] + max_modularity(remaining - subset)
                for subset in candidates
            ),
            default=0.0,
        )

    assert detect_communities(flows)[1] >= max_modularity(2**n_nodes - 1) - 0.01

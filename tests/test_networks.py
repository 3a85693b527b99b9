"""Tests for network scores against known values and a dense eigendecomposition per omitted country."""

from __future__ import annotations

import math
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from flowgravity.kernels import spectra
from flowgravity.operators import networks
from flowgravity.operators.gravity import gravity_panel
from flowgravity.operators.panel import Panel
from tests import brute_force
from tests.support import assert_frames_equal, frame, rows, start_jobs

JOBS = (
    "country_importance",
    "approx_country_importance",
    "most_critical_countries",
    "successive_removal",
    "eigenvector_centrality",
    "centrality_shift",
    "removal_spillovers",
)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return start_jobs(spark, JOBS, data_dir)


def make_panel(spark, edges) -> Panel:
    schema = "year int, product string, geo_from string, geo_to string, value double"
    return Panel.from_flows(
        spark.createDataFrame(
            [(2000, "27", a, b, float(v)) for a, b, v in edges], schema
        ),
        [2000],
    )


@pytest.fixture(scope="module")
def triangle(spark) -> Panel:
    return make_panel(
        spark, zip("AABBCC", "BCACAB", (10, 30, 20, 10, 20, 30), strict=True)
    )


def test_triangle_has_closed_form_scores(triangle):
    scores = {
        row.geo_omit: row.ei
        for row in networks.leave_one_out_eigenvalue(triangle).collect()
    }
    cycle_weights = {"A": 0.25 * 0.75, "B": 0.75 * 0.5, "C": 0.25 * 0.5}
    assert scores == pytest.approx(
        {omitted: math.sqrt(weight) for omitted, weight in cycle_weights.items()}
    )


def test_triangle_has_known_centrality(triangle):
    centrality = {
        row.geo: row.ei_full for row in networks.supplier_centrality(triangle).collect()
    }
    assert centrality == pytest.approx(
        {"A": 0.602861, "B": 0.463739, "C": 0.649234}, abs=1e-6
    )


def test_distributed_eigenvalues_match_single_task_eigenvalues(triangle):
    single_task = frame(networks.leave_one_out_eigenvalue(triangle))
    assert_frames_equal(
        networks.leave_one_out_eigenvalue(triangle, countries_per_task=2), single_task
    )


def test_distributed_ranks_match_single_task_ranks(spark, monkeypatch):
    rng = np.random.default_rng(4)
    panel = make_panel(
        spark,
        [
            (*pair, rng.integers(0, 9) * (pair[0] != "A"))
            for pair in permutations("ABCDEFGH", 2)
        ],
    )
    single_task = frame(networks.rank_centrality_shift(panel))
    monkeypatch.setattr(networks, "SORTED_ROWS_PER_TASK", 10)
    assert_frames_equal(networks.rank_centrality_shift(panel), single_task)


def test_scores_are_joined_on_exporter_and_must_cover_all_panel_countries(triangle):
    scores = networks.leave_one_out_eigenvalue(triangle)
    joined_df = gravity_panel(triangle, importance=scores, directed=True)
    assert dict(rows(joined_df.select("geo_from", "ei"))) == pytest.approx(
        dict(rows(scores.select("geo_omit", "ei")))
    )
    with pytest.raises(SparkRuntimeException, match="not for the panel's countries"):
        gravity_panel(triangle, importance=scores.where("geo_omit != 'A'")).collect()


def test_single_country_network_has_no_leave_one_out_scores(spark):
    panel = make_panel(spark, [("A", "A", 5)])
    assert rows(networks.leave_one_out_eigenvalue(panel)) == [(2000, "27", "A", None)]
    assert rows(networks.supplier_centrality(panel)) == [(2000, "27", "A", 1.0)]
    for operator in (
        networks.remove_successively,
        networks.leave_one_out_centrality,
        networks.centrality_spillovers,
    ):
        assert rows(operator(panel)) == []


def test_network_with_only_world_aggregate_has_no_nodes(spark):
    assert (
        rows(networks.find_strong_components(make_panel(spark, [("WLD", "WLD", 5)])))
        == []
    )


@settings(max_examples=300)
@given(
    st.integers(0, 2**32),
    st.integers(2, 26),
    st.floats(0.05, 1),
    st.sampled_from([0, 0.1, 0.5]),
)
def test_iterative_solver_matches_dense_solver(
    seed, n_nodes, density, negative_fraction
):
    rng = np.random.default_rng(seed)
    signs = np.where(rng.random((n_nodes, n_nodes)) < negative_fraction, -1, 1)
    matrix = (
        rng.random((n_nodes, n_nodes))
        * (rng.random((n_nodes, n_nodes)) < density)
        * signs
    )
    nodes = np.arange(n_nodes)
    submatrices = [brute_force.without(matrix, node) for node in nodes]
    eigenvalues = [
        brute_force.max_real_eigenvalue(submatrix) for submatrix in submatrices
    ]
    eigenvectors = [
        np.insert(brute_force.leading_eigenvector(submatrix), node, np.nan)
        for node, submatrix in enumerate(submatrices)
    ]
    np.testing.assert_allclose(
        spectra.rightmost_eigenvalues(matrix, nodes), eigenvalues, atol=1e-9
    )
    np.testing.assert_allclose(
        spectra.leading_eigenvectors(matrix, nodes), eigenvectors, atol=1e-8
    )


@pytest.mark.parametrize("shape", ["two blocs", "five blocs", "bipartite", "cycle"])
def test_slowly_mixing_networks_converge_without_dense_fallback(monkeypatch, shape):
    rng = np.random.default_rng(0)
    nodes = np.arange(200)
    offsets = nodes[:, None] - nodes
    adjacency = {"bipartite": offsets % 2 == 1, "cycle": offsets % 5 == 1}
    adjacency |= {
        "two blocs": np.where(offsets % 2, 1e-4, 1),
        "five blocs": np.where(offsets % 5, 1e-3, 1),
    }
    flows = (
        rng.lognormal(0, 1, (200, 200))
        * rng.lognormal(0, 1, (200, 1))
        * adjacency[shape]
    )
    matrix = flows / flows.sum(axis=0)
    sample_nodes = [0, 1, 77]
    submatrices = [brute_force.without(matrix, node) for node in sample_nodes]
    eigenvectors = [
        np.insert(brute_force.leading_eigenvector(submatrix), node, np.nan)
        for node, submatrix in zip(sample_nodes, submatrices)
    ]

    for dense_helper in ("_without", "_dense_vector"):
        monkeypatch.delattr(spectra, dense_helper)
    eigenvalues = spectra.rightmost_eigenvalues(matrix, nodes)
    np.testing.assert_allclose(
        eigenvalues[sample_nodes],
        [brute_force.max_real_eigenvalue(submatrix) for submatrix in submatrices],
        atol=1e-9,
    )
    np.testing.assert_allclose(
        spectra.leading_eigenvectors(matrix, nodes)[sample_nodes],
        eigenvectors,
        atol=1e-7,
    )

"""Tests that thousands of spurious country codes neither break the jobs nor change the results for real countries."""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import col

from flowgravity.operators import networks
from flowgravity.plans.flows import current_panel, reporting_gaps
from flowgravity.plans.workspace import Workspace
from tests import brute_force
from tests.small_world import record, build_small_world
from tests.support import assert_frames_equal, run_sql_statement, frame, write_sources

TRADING_COUNTRIES = ["ALB", "BOR", "CIR", "DUN"]
EXTRA_COUNTRY_CODES = [f"B{number:04d}" for number in range(2_500)]
FLOWS = np.random.default_rng(7).integers(1, 100, (4, 4)) * ~np.eye(4, dtype=bool)


@pytest.fixture(scope="module")
def sparse_dir(tmp_path_factory) -> str:
    records = [
        record(2001, "Export", TRADING_COUNTRIES[a], TRADING_COUNTRIES[b], FLOWS[a, b])
        for a, b in permutations(range(4), 2)
    ]
    records += [
        record(2002 + i % 5, "Import", "ALB", partner, 1 + i)
        for i, partner in enumerate(EXTRA_COUNTRY_CODES)
    ]
    records += [
        record(2002, "Export", "ALB", partner, 1)
        for partner in EXTRA_COUNTRY_CODES[:600]
    ]
    return write_sources(
        tmp_path_factory.mktemp("sparse"),
        build_small_world() | {"trade_records": records},
    )


def test_reporting_gaps_match_sql_for_all_countries(spark, sparse_dir):
    assert_frames_equal(
        reporting_gaps(spark, sparse_dir),
        run_sql_statement("reporting_gaps", sparse_dir),
    )


def test_isolated_countries_do_not_affect_network_scores(spark, sparse_dir):
    panel = current_panel(Workspace(spark, sparse_dir))
    scores = frame(networks.leave_one_out_eigenvalue(panel))
    assert (
        len(scores) == len(scores.drop_duplicates(["year", "geo_omit"])) == 20 * 2_504
    )
    assert (scores.query("year != 2001").ei == 0).all()

    shares = FLOWS / FLOWS.sum(axis=0)
    expected = {
        geo: brute_force.max_real_eigenvalue(brute_force.without(shares, i))
        for i, geo in enumerate(TRADING_COUNTRIES)
    }
    actual = scores.query("year == 2001").set_index("geo_omit").ei.to_dict()
    assert actual == pytest.approx(dict.fromkeys(EXTRA_COUNTRY_CODES, 1) | expected)
    centrality = (
        frame(networks.supplier_centrality(panel.where(col("year") == 2001)))
        .set_index("geo")
        .ei_full.to_dict()
    )
    assert centrality == pytest.approx(
        dict.fromkeys(EXTRA_COUNTRY_CODES, 0)
        | dict(zip(TRADING_COUNTRIES, brute_force.leading_eigenvector(shares)))
    )

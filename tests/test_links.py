"""Tests for re-export origin tracing and trade link survival, using synthetic reports."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from flowgravity.kernels.origins import compute_origin_shares
from flowgravity.plans.flows import reexport_origin_tracing, trade_link_survival
from flowgravity.settings import FLOW_KEY, NETWORK_KEY
from tests.small_world import record
from tests.support import assert_frames_equal, run_sql_statement, rows, write_sources


def brute_force_trace_origins(data_dir: str) -> pd.DataFrame:
    flows = run_sql_statement("flow_panel_build", data_dir).merge(
        run_sql_statement("net_reports", data_dir), "left", FLOW_KEY
    )
    records = []
    for network_key, network_flows in flows.groupby(NETWORK_KEY):
        matrices = [
            network_flows.pivot(index="geo_from", columns="geo_to", values=column)
            for column in ("value", "re_export")
        ]
        direct, re_exports = (
            matrix.fillna(0).to_numpy().clip(0) * (1 - np.eye(len(matrix)))
            for matrix in matrices
        )
        supply = (direct + re_exports).sum(axis=0)
        shares, hops = (
            matrix / np.where(supply > 0, supply, 1) for matrix in (direct, re_exports)
        )
        for _ in range(30):
            shares, hops = shares + shares @ hops, hops @ hops
        routed, geos = shares @ re_exports, matrices[0].index
        records += [
            (*network_key, *geos[list(idx)], direct[idx], routed[idx], shares[idx])
            for idx in zip(*np.nonzero(routed))
        ]
    value_columns = ["direct_value", "routed_value", "origin_share"]
    return pd.DataFrame(
        records, columns=[*NETWORK_KEY, "geo_origin", "geo_to", *value_columns]
    )


def test_origin_tracing_matches_brute_force_and_is_idempotent(
    spark, data_dir, tmp_path
):
    reexport_origin_tracing(spark, data_dir, str(tmp_path))
    assert_frames_equal(
        reexport_origin_tracing(spark, data_dir, str(tmp_path)),
        brute_force_trace_origins(data_dir),
    )


def test_origin_shares_are_preserved_in_high_value_cycles_and_zero_in_closed_cycles():
    direct, re_exports = np.zeros((2, 7, 7))
    direct[0, 2], direct[1, 3], direct[0, 6] = 1, 3, 5
    re_exports[2, 3] = re_exports[3, 2] = 1e15
    re_exports[4, 5] = re_exports[5, 4] = re_exports[5, 6] = 15
    expected = np.zeros((7, 7))
    expected[:2, 2:4], expected[0, 6] = [[0.25], [0.75]], 0.25
    assert compute_origin_shares(direct, re_exports) == pytest.approx(
        expected, abs=1e-12
    )


def test_unreported_year_right_censors_a_spell_and_left_censors_the_next(
    spark, tmp_path
):
    records = [
        record(year, "Import", "A", "WLD", 0)
        for year in (2000, 2001, 2002, 2003, 2004, 2006, 2007, 2008)
    ]
    years_by_partner = {
        "B": [2000, 2001],
        "C": [2001],
        "D": [2001, 2002],
        "E": [2003, 2004, 2006],
        "F": [2001, 2002, 2003],
    }
    records += [
        record(year, "Export", "A", partner, 5)
        for partner, years in years_by_partner.items()
        for year in years
    ]
    assert rows(
        trade_link_survival(spark, write_sources(tmp_path, {"trade_records": records}))
    ) == [
        ("27", 1, 4, 1, 0, 0.75),
        ("27", 2, 3, 1, 1, 0.375),
        ("27", 3, 1, 1, 0, 0.0),
    ]

"""Test comparative advantage, complexity and opportunities on synthetic markets against dense-matrix and SQL references."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from flowgravity.operators.specialisation import (
    MARKET_KEY,
    compute_complexity_scores,
    rank_commodities_by_density,
)
from flowgravity.plans.commodities import (
    economic_complexity,
    export_opportunities,
    export_specialisation_build,
)
from flowgravity.sources.tables import Table
from tests.small_world import EDGE_CASE_AMOUNTS
from tests.support import (
    assert_frames_equal,
    run_sql_statement,
    frame,
    rows,
    write_sources,
)


def make_export_record(year, geo, code, value, **overrides) -> dict:
    fields = {
        "yr": str(year),
        "rg_desc": "Export",
        "rt3iso": geo,
        "pt3iso": "WLD",
        "cmd_code": code,
    }
    return fields | {"trade_value": value and str(value)} | overrides


@pytest.fixture(scope="module")
def markets_dir(tmp_path_factory) -> str:
    rng = np.random.default_rng(3)
    geo_code_pairs = [
        (f"G{geo}", code)
        for geo in range(9)
        for code in [*map(str, range(10, 22)), *map(str, range(100, 190))]
    ]
    regular = [
        make_export_record(2019, *pair, int(rng.lognormal(8, 2)) + 1)
        for pair in geo_code_pairs
        if rng.random() < 0.6
    ]
    edge_cases = [
        make_export_record(2019, "G1", f"9{i:02d}", amount)
        for i, amount in enumerate(EDGE_CASE_AMOUNTS)
    ]
    edge_cases += [
        make_export_record(2019, None, "10", 5),
        make_export_record(2019, "G1", None, 5),
        make_export_record(" 2019", "G1", "10", 5),
        None,
    ]
    edge_cases += [
        make_export_record(2019, "G1", "10", 5, rg_desc="EXPORT"),
        make_export_record(2019, "G1", "10", 5, pt3iso="G2"),
    ]
    single_exporter = [
        make_export_record(2017, "G0", code, 1 / 3) for code in ("é", "😀", "a")
    ]
    disconnected = [make_export_record(2018, f"G{i}", str(i), 7) for i in range(3)]
    revised = [regular[0] | {"trade_value": value} for value in ("2", "3", "3", "0")]
    chunks = enumerate(
        [
            ("all_data1", regular + edge_cases),
            ("all_data2", revised + single_exporter + disconnected),
            ("trial1", regular),
        ]
    )
    chunk_rows = [
        {"chunk_id": n, "file_name": name, "payload": {"records": records}}
        for n, (name, records) in chunks
    ]
    return write_sources(
        tmp_path_factory.mktemp("markets"), {"world_chunks": chunk_rows}
    )


def brute_force_complexity(data_dir: str) -> pd.DataFrame:
    score_rows = []
    for market, links in (
        run_sql_statement("export_specialisation_build", data_dir)
        .query("specialised")
        .groupby(MARKET_KEY)
    ):
        matrix = pd.crosstab(links.geo, links.cmd_code)
        diversity, ubiquity = matrix.sum(axis=1), matrix.sum(axis=0)
        eigenvalues, eigenvectors = np.linalg.eig(
            matrix.div(diversity, axis=0) @ (matrix / ubiquity).T
        )
        second_idx = np.argsort(-eigenvalues.real)[:2][-1]
        scores = np.full(len(eigenvalues), math.nan)
        if (
            len(eigenvalues) > 1
            and np.sum(np.abs(eigenvalues - eigenvalues[second_idx]) <= 1e-6) == 1
        ):
            scores = (
                eigenvectors[:, second_idx].real
                - eigenvectors[:, second_idx].real.mean()
            ) / eigenvectors[:, second_idx].real.std()
            scores *= np.sign(np.corrcoef(scores, diversity)[0, 1])
        score_rows += [
            (*market, "country", *row) for row in zip(matrix.index, diversity, scores)
        ]
        score_rows += [
            (*market, "commodity", *row)
            for row in zip(matrix.columns, ubiquity, scores @ matrix / ubiquity)
        ]
    return pd.DataFrame(
        score_rows, columns=[*MARKET_KEY, "kind", "code", "n_links", "complexity"]
    )


def test_exports_are_stored_without_duplicates_and_reused_downstream(
    spark, markets_dir, tmp_path
):
    for _ in range(2):
        exports = export_specialisation_build(spark, markets_dir, str(tmp_path))
    assert_frames_equal(
        exports, run_sql_statement("export_specialisation_build", markets_dir)
    )
    assert_frames_equal(
        export_opportunities(spark, markets_dir, str(tmp_path)),
        run_sql_statement("export_opportunities", markets_dir),
    )
    assert Table(spark, str(tmp_path / "export_specialisation")).latest().number == 2


def test_small_tiles_match_all_pairs_reference(spark, markets_dir):
    exports = export_specialisation_build(spark, markets_dir)
    expected = run_sql_statement("export_opportunities", markets_dir)
    assert_frames_equal(
        rank_commodities_by_density(exports, n=3, per_task=4),
        expected.query("place <= 3"),
    )
    scores = frame(compute_complexity_scores(exports, per_task=4))
    assert_frames_equal(scores, brute_force_complexity(markets_dir))
    assert (
        set(scores[scores.complexity.isna()].year) == {2017, 2018}
        and expected.place.max() == 20
    )


def test_sample_complexity_matches_brute_force(spark, sample_dir):
    assert_frames_equal(
        economic_complexity(spark, sample_dir),
        brute_force_complexity(sample_dir),
        atol=1e-7,
    )


def test_complexity_is_empty_without_valid_exports(spark, awkward_dir):
    assert rows(economic_complexity(spark, awkward_dir)) == []

"""Test that the study's large tables are generated in storage sort order and shuffled once for all models."""

from __future__ import annotations

import pytest

from flowgravity.operators import diagnostics, gravity
from flowgravity.operators.gravity import Specification
from flowgravity.operators.panel import Panel
from flowgravity.runtime import checkpoint
from tests.support import (
    assert_frames_equal,
    frame,
    sum_plan_metric,
    get_plan_nodes,
    rows,
)

MODELS = Specification("yearly", ("x",)), Specification("pooled", ("x",), pooled=True)


@pytest.fixture(scope="module")
def observations(spark):
    key_exprs = "int(2000 + id % 3) AS year", "string(id % 2) AS product"
    return checkpoint(
        spark.range(120).selectExpr(
            *key_exprs, "double(id % 7) AS value", "id % 11 / 4 AS x"
        )
    )


def select_slopes(fits):
    return diagnostics.with_fit_period(fits).selectExpr(
        *diagnostics.FIT_KEY, "n_obs", "estimates[1] AS slope"
    )


def test_gravity_panel_is_sorted_without_shuffling_zero_flows(spark):
    key_exprs = (
        "2001 AS year",
        "string(id % 4) AS product",
        "string(id) AS geo_from",
        "string(id + 1) AS geo_to",
    )
    panel = Panel.from_flows(
        checkpoint(spark.range(40).selectExpr(*key_exprs, "id + 1D AS value")),
        [2001, 2002],
    )
    scores = checkpoint(
        panel.nodes("geo_omit").selectExpr(
            "*", "double(hash(year, product, geo_omit)) AS ei"
        )
    )
    pairs = gravity.gravity_panel(panel, importance=scores, in_order=True)
    network_keys = [(row.product, row.year) for row in pairs.collect()]
    assert network_keys == sorted(network_keys)
    assert (
        0
        < sum_plan_metric(pairs, "Exchange", "shuffleRecordsWritten")
        < len(network_keys) / 10
    )
    assert rows(pairs) == rows(gravity.gravity_panel(panel, importance=scores))


def test_yearly_and_pooled_models_share_one_shuffle(observations):
    combined_fits = gravity.fit_specifications(observations, MODELS, pairs=20)
    yearly, pooled = (
        gravity.fit_specifications(observations, [model], pairs=20) for model in MODELS
    )
    assert get_plan_nodes(combined_fits).count("Exchange") == 1
    assert_frames_equal(
        select_slopes(combined_fits),
        frame(select_slopes(yearly.unionByName(pooled, allowMissingColumns=True))),
    )


@pytest.mark.parametrize("rows_per_task", [1, 1_000])
def test_refit_filters_yearly_fits_and_pools_all_years(
    spark, observations, monkeypatch, rows_per_task
):
    all_slopes = frame(
        select_slopes(gravity.fit_specifications(observations, MODELS, pairs=20))
    )
    monkeypatch.setattr(gravity, "ROWS_PER_TASK", rows_per_task)
    refits = gravity.fit_specifications(
        observations, MODELS, 20, spark.sql("SELECT 2001 AS year, '1' AS product")
    )
    assert_frames_equal(
        select_slopes(refits),
        all_slopes.query(
            "model == 'pooled' or (fit_period == '2001' and product == '1')"
        ),
    )

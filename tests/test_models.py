"""Tests for the Poisson estimators: known results, reference implementations, and single-task vs. distributed fits."""

from __future__ import annotations

import math
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression

from flowgravity.kernels import ascent, effects
from flowgravity.operators import diagnostics
from flowgravity.operators.fixed_effects import fit_fixed_effects, tidy_effects
from flowgravity.operators.gravity import Specification, score_specification
from flowgravity.operators.panel import Panel
from flowgravity.operators.ppml import fit_and_score, fit_ppml
from flowgravity.runtime import checkpoint
from tests import brute_force
from tests.support import assert_frames_equal, frame

MODEL = Specification(
    "toy", ("size", "constant", "flag", "opposite", "score"), pooled=True
)


def fit(df, model: Specification = MODEL, **options):
    return fit_ppml(df, model.by, {model.name: model.regressors}, **options)


@pytest.fixture(scope="module")
def groups(spark):
    """Build one regular group with two collinear terms, plus several edge-case groups."""
    rng, n = np.random.default_rng(1), 300
    pdf = pd.DataFrame(
        {"size": rng.normal(25, 2, n), "constant": 3.0, "flag": rng.integers(0, 2, n)}
    )
    pdf = pdf.assign(opposite=1 - pdf.flag, score=rng.uniform(0.97, 0.98, n))
    pdf["value"] = (
        np.exp(0.8 * pdf["size"] + pdf.flag)
        * rng.lognormal(0, 1, n)
        * (rng.random(n) < 0.7)
    )
    variants = {
        "regular": pdf,
        "small": pdf[:40],
        "no trade": pdf.assign(value=0.0),
        "no usable row": pdf.assign(score=math.inf),
        "too few rows": pdf.assign(score=pdf.score.where(pdf.index < 3)),
        "some negative": pdf.assign(value=pdf.value.where(pdf.index % 2 == 0, -1.0)),
    }
    return spark.createDataFrame(
        pd.concat(variant.assign(product=name) for name, variant in variants.items())
    ).cache()


def test_fit_matches_closed_form_solution(spark):
    data = [
        (2000, "p", "A", str(n), y, 0.0, float(n > 2))
        for n, y in enumerate([0.0, 2.0, 4.0, 3.0, 6.0, 9.0])
    ]
    df = spark.createDataFrame(
        data, ["year", "product", "geo_from", "geo_to", "value", "dist_log", "x"]
    )
    model = Specification("two means", ("dist_log", "x"), pooled=True)
    fits = fit(df, model)

    stats_by_term = {
        row.term: tuple(row)[2:]
        for row in diagnostics.tidy_coefficients(fits, model).collect()
    }
    assert stats_by_term["intercept"] == pytest.approx(
        (math.log(2), 0.540062, 1.283459, 0.268641), abs=1e-6
    )
    assert stats_by_term["x"] == pytest.approx(
        (math.log(3), 0.623610, 1.761699, 0.152913), abs=1e-6
    )
    assert stats_by_term["dist_log"] == (None,) * 4

    residuals = frame(
        diagnostics.augment_residuals(score_specification(df, checkpoint(fits), model))
    ).sort_values("geo_to")
    assert list(residuals.leverage) == pytest.approx([1 / 3] * 6)
    assert list(residuals.std_resid) == pytest.approx(
        [-1.851640, 0, 1.150842, -1.256225, 0, 1.054936], abs=1e-6
    )


def test_fit_matches_mllib_quasi_poisson(groups):
    regular_df = groups.where("product = 'regular'")
    ppml_fit = fit(regular_df).first()
    features = VectorAssembler(
        inputCols=["size", "flag", "score"], outputCol="features"
    ).transform(regular_df)
    estimator = GeneralizedLinearRegression(
        family="tweedie", variancePower=1, linkPower=0, labelCol="value", tol=1e-9
    )
    # MLlib initializes the mean to 0.1 for zero labels and diverges if the others are in the billions, so rescale.
    mllib_fit = estimator.fit(
        features.withColumn("value", features.value / 1e9).coalesce(1)
    )
    mllib_term_order = [1, 3, 5, 0]
    intercept = mllib_fit.intercept + math.log(1e9)
    assert [ppml_fit.estimates[n] for n in mllib_term_order] == pytest.approx(
        [*mllib_fit.coefficients, intercept]
    )
    assert [ppml_fit.std_errors[n] for n in mllib_term_order] == pytest.approx(
        mllib_fit.summary.coefficientStandardErrors
    )
    assert ppml_fit.dispersion == pytest.approx(mllib_fit.summary.dispersion * 1e9)


def test_degenerate_groups_report_status_without_failing_other_groups(groups):
    assert {
        row.product: (row.status, row.n_obs, row.n_terms)
        for row in fit(groups).collect()
    } == {
        "regular": ("converged", 300, 4),
        "small": ("converged", 40, 4),
        "no trade": ("no_positive_value", 300, 4),
        "no usable row": ("too_few_rows", 0, 0),
        "too few rows": ("too_few_rows", 3, 3),
        "some negative": ("converged", 150, 4),
    }


def test_distributed_fit_matches_single_task_fit(groups):
    single_task, distributed = (
        {row.product: row for row in fit(groups, rows_per_task=n).collect()}
        for n in (300, 100)
    )
    assert single_task.keys() == distributed.keys()
    for product, expected in single_task.items():
        actual = distributed[product]
        for column in ("terms", "status", "fittable", "n_obs", "n_terms", "converged"):
            assert actual[column] == expected[column]
        for column in (
            "deviance",
            "null_deviance",
            "dispersion",
            "estimates",
            "std_errors",
            "covariance",
        ):
            np.testing.assert_allclose(
                np.array(actual[column], float),
                np.array(expected[column], float),
                rtol=1e-6,
            )


def test_distributed_fit_matches_single_task_fit_with_nearly_collinear_terms(spark):
    x, noise, shock = np.random.default_rng(3).normal(size=(3, 400))
    pdf = pd.DataFrame({"x": x, "value": np.exp(x + shock)})
    variants = (
        pdf.assign(product=str(noise_scale), z=x + noise_scale * noise)
        for noise_scale in (5e-8, 5e-7, 5e-6)
    )
    df = spark.createDataFrame(pd.concat(variants))
    model = Specification("near", ("x", "z"), pooled=True)
    single_task, distributed = (
        fit(df, model, rows_per_task=n).orderBy("product").collect() for n in (400, 150)
    )
    assert (
        [row.n_terms for row in single_task]
        == [row.n_terms for row in distributed]
        == [3, 3, 2]
    )
    for single_task_fit, distributed_fit in zip(single_task, distributed, strict=True):
        for column in ("estimates", "std_errors"):
            np.testing.assert_allclose(
                np.array(single_task_fit[column], float),
                np.array(distributed_fit[column], float),
                rtol=1e-6,
            )


def test_distributed_scores_match_single_task_scores(groups):
    sliced_df = groups.selectExpr("*", "string(size) AS row_id", "int(size) AS slice")
    single_task, distributed = (
        frame(
            fit_and_score(
                sliced_df,
                ["product"],
                MODEL.regressors,
                ["product", "slice"],
                rows_per_task=n,
            )
        )
        for n in (300, 100)
    )
    assert_frames_equal(distributed, single_task, rtol=1e-6)
    leverage_sums = single_task.groupby("product").leverage.sum().to_dict()
    assert leverage_sums == pytest.approx(
        {"regular": 4, "small": 4, "some negative": 4}
    )


def test_separation_is_reported_as_no_finite_maximum(groups):
    separated_df = groups.where("product = 'regular'").withColumn(
        "value", groups.value * groups.opposite
    )
    (row,) = fit(separated_df).collect()
    assert row.n_rounds <= 25
    assert row.status == "no_finite_maximum"
    assert row.estimates[3] < -15


@pytest.fixture(scope="module")
def two_way():
    """Build flows with country fixed effects, which absorb ``origin_trait``. ``twice`` is collinear with ``cost``."""
    rng = np.random.default_rng(2)
    pairs = permutations("ABCDEFG", 2)
    keys = [
        (year, product, *pair)
        for pair in pairs
        for year in (2000, 2001, 2002)
        for product in "pq"
    ]
    pdf = pd.DataFrame(keys, columns=["year", "product", "geo_from", "geo_to"]).astype(
        {"year": "int32"}
    )
    pdf = pdf.assign(cost=rng.normal(8, 1, len(pdf)), flag=rng.integers(0, 2, len(pdf)))
    pdf = pdf.assign(origin_trait=pdf.geo_from.map(ord) / 2, twice=2 * pdf.cost)
    pdf["value"] = np.exp(pdf.origin_trait - pdf.cost + 4 * pdf.flag) * rng.poisson(
        2, len(pdf)
    )
    pdf.loc[
        (pdf.geo_from == "G") | ((pdf.year == 2002) & (pdf["product"] == "q")), "value"
    ] = 0.0
    return pd.concat(
        [pdf, pdf[pdf["product"] == "p"].assign(product="silent", value=0.0)],
        ignore_index=True,
    )


@pytest.mark.parametrize("rows_per_task", [1000, 10])
def test_fixed_effects_match_dummy_variable_fit(spark, two_way, rows_per_task):
    terms = ["cost", "origin_trait", "flag", "twice"]
    df = spark.createDataFrame(two_way)
    expected = [
        (product, term, estimate, dummy_fit.n)
        for product, dummy_fit in brute_force.fixed_effects(two_way, terms)
        for term, estimate in zip(terms, dummy_fit.estimates[-4:], strict=True)
    ]
    expected = pd.DataFrame(expected, columns=["product", "term", "estimate", "n_obs"])
    assert expected.estimate.count() == 4
    fits = checkpoint(
        fit_fixed_effects(df, Panel.from_flows(df), terms, rows_per_task=rows_per_task)
    )
    assert_frames_equal(tidy_effects(fits), expected, atol=1e-6)
    expected_statuses = {"p": "converged", "q": "converged", "silent": "no_free_term"}
    assert dict(fits.select("product", "status").collect()) == expected_statuses


def make_trade_year(
    rng: np.random.Generator, noise_scale: float
) -> effects.TradeMatrices:
    """Build flows among twelve countries with two terms: cost, and cost plus noise scaled by ``noise_scale``."""
    pairs = np.array(list(permutations(range(12), 2)))
    cost, noise, shock = rng.normal(size=(3, len(pairs)))
    return effects.TradeMatrices(
        np.column_stack(
            [pairs, np.exp(5 - cost + shock), cost, cost + noise_scale * noise]
        )
    )


@pytest.mark.parametrize(("nearness", "n_terms"), [(5e-8, 1), (5e-7, 2), (5e-6, 2)])
def test_fixed_effects_use_same_collinearity_threshold_as_other_models(
    nearness, n_terms
):
    fitted = effects.fit(
        [make_trade_year(np.random.default_rng(seed), nearness) for seed in range(3)]
    )
    assert np.isfinite(fitted["estimates"]).sum() == n_terms


def test_fixed_effects_iterate_until_convergence():
    matrices = make_trade_year(np.random.default_rng(0), 1.0)
    totals, solver = effects.begin(matrices.profile()[None])
    # Inflate the information matrix to shrink each Newton step to a tenth of its normal size.
    while not solver.finished:
        with np.errstate(all="ignore"):
            deviance, pearson, score, information = matrices.moments(solver)
        solver.advance(ascent.Moments(deviance, pearson, score, 10 * information))
    fitted = effects.describe(totals, solver)
    assert fitted["n_rounds"] > 50 and fitted["status"] == "converged"
    np.testing.assert_allclose(
        fitted["estimates"], effects.fit([matrices])["estimates"], atol=1e-4
    )


@pytest.mark.parametrize("seed", range(10))
def test_fixed_effects_handle_rare_indicators_with_large_coefficients(seed):
    rng = np.random.default_rng(seed)
    terms = ["cost", "one", "two"]
    pdf = pd.DataFrame(permutations(range(24), 2), columns=["geo_from", "geo_to"])
    # The six smallest countries form two blocs, so even large errors in the bloc coefficients barely affect deviance.
    blocs, sizes = pdf // 3, np.linspace(8, 12, 24)
    pdf = pdf.assign(
        cost=rng.normal(8, 1, len(pdf)),
        one=blocs.eq(0).all(axis=1),
        two=blocs.eq(1).all(axis=1),
    )
    linear_predictor = (
        sizes[pdf.geo_from] + sizes[pdf.geo_to] - pdf.cost + 3 * pdf.one + 4 * pdf.two
    )
    pdf["value"] = np.exp(linear_predictor + rng.normal(0, 0.5, len(pdf)))

    ((_, dummy_fit),) = brute_force.fixed_effects(
        pdf.astype({"geo_from": str, "geo_to": str}).assign(year=2000, product="p"),
        terms,
    )
    absorbed_fit = effects.fit(
        [
            effects.TradeMatrices(
                pdf[["geo_from", "geo_to", "value", *terms]].to_numpy(float)
            )
        ]
    )
    np.testing.assert_allclose(
        absorbed_fit["estimates"], dummy_fit.estimates[-3:], atol=1e-6
    )

"""Jobs that build the gravity panel, fit the gravity models and report diagnostics."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowgravity.operators import diagnostics, gravity, scenarios
from flowgravity.operators.covariates import as_lookup
from flowgravity.operators.fixed_effects import fit_fixed_effects, tidy_effects
from flowgravity.operators.gravity import FULL_POOLED, Specification
from flowgravity.operators.indicators import trade_links
from flowgravity.operators.networks import leave_one_out_eigenvalue
from flowgravity.operators.panel import Panel
from flowgravity.plans.commodities import LABELS
from flowgravity.plans.covariates import (
    AGREEMENT_FLAGS,
    CAPITAL_DISTANCES,
    GDP,
    SPREADS,
    inline_lookup,
    lookup,
)
from flowgravity.plans.flows import FLOW_PANEL, PANEL_AXES, current_panel, product_panel
from flowgravity.plans.networks import IMPORTANCE
from flowgravity.plans.workspace import Stage, Workspace
from flowgravity.runtime import cached, checkpoint, run_concurrently
from flowgravity.settings import AGREEMENTS, ALL_GOODS, LOOKUP_ORDER, NETWORK_KEY, YEARS

HOLDOUT_YEARS = 3

# Maps each panel covariate to its stage and the model terms derived from it.
_COVARIATES = {
    "agreements": (AGREEMENT_FLAGS, set(AGREEMENTS)),
    "gdp": (GDP, {"gdp_from", "gdp_to"}),
    "distances": (CAPITAL_DISTANCES, {"dist_log"}),
    "spreads": (SPREADS, {"spread_from", "spread_to"}),
}


def _build_panel_from_tables(
    cells: DataFrame, labels: DataFrame, importance: DataFrame, *covariates: DataFrame
) -> DataFrame:
    return gravity.gravity_panel(
        Panel.on_axes(cells, labels),
        *map(as_lookup, covariates),
        importance,
        in_order=True,
    )


GRAVITY_PANEL = Stage(
    "gravity_panel",
    _build_panel_from_tables,
    [
        FLOW_PANEL,
        PANEL_AXES,
        IMPORTANCE,
        AGREEMENT_FLAGS,
        GDP,
        CAPITAL_DISTANCES,
        SPREADS,
    ],
    cluster_by=LOOKUP_ORDER,
    presorted=True,
)


def _load_or_compute_importance(work: Workspace, panel: Panel) -> DataFrame:
    return (
        work.load(IMPORTANCE)
        if work.is_current(IMPORTANCE)
        else checkpoint(leave_one_out_eigenvalue(panel))
    )


def _build_panel_from_sources(
    work: Workspace,
    terms: Collection[str],
    directed: bool = False,
    product: str | None = None,
) -> tuple[DataFrame, Panel]:
    """Build the gravity panel with only the covariates required by ``terms``, without writing intermediate tables."""
    required_stages = {
        name: stage
        for name, (stage, stage_terms) in _COVARIATES.items()
        if stage_terms.intersection(terms)
    }
    panel_task = (
        partial(current_panel, work)
        if product is None
        else partial(product_panel, work, product)
    )
    lookup_tasks = (
        partial(inline_lookup, work, stage) for stage in required_stages.values()
    )
    panel, *lookups = run_concurrently(work.spark, panel_task, *lookup_tasks)
    lookups_by_name = dict(zip(required_stages, lookups, strict=True))
    importance = _load_or_compute_importance(work, panel) if "ei" in terms else None
    return (
        gravity.gravity_panel(
            panel, **lookups_by_name, importance=importance, directed=directed
        ),
        panel,
    )


class _ModelFrame(NamedTuple):
    """A model frame with an upper bound on its row count per year and product, if known."""

    rows: DataFrame
    pairs: int | None

    def fit(self, *models: Specification) -> DataFrame:
        return gravity.fit_specifications(self.rows, models, self.pairs)


def _get_model_frame(
    work: Workspace, models: Sequence[Specification], product: str | None = None
) -> _ModelFrame:
    """Build the model frame from the stored panel, or from the sources if it is not current or ``product`` is set."""
    if product is None and work.is_current(GRAVITY_PANEL):
        return _ModelFrame(gravity.build_model_frame(work.load(GRAVITY_PANEL)), None)
    gravity_df, panel = _build_panel_from_sources(
        work, {term for model in models for term in model.regressors}, product=product
    )
    return _ModelFrame(gravity.build_model_frame(gravity_df), math.comb(panel.side, 2))


def _store_coefficients(work: Workspace, model: Specification) -> DataFrame:
    fits = work.store(f"{model.name}_fits", _get_model_frame(work, [model]).fit(model))
    return work.store(model.name, diagnostics.tidy_coefficients(fits, model))


def _score_pooled_full_model(work: Workspace) -> DataFrame:
    frame = _get_model_frame(work, [FULL_POOLED])
    return gravity.fit_and_score_specification(frame.rows, FULL_POOLED, frame.pairs)


def _compute_residuals(work: Workspace) -> DataFrame:
    return diagnostics.augment_residuals(_score_pooled_full_model(work))


def gravity_panel_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join each pair's dominant flow with the stored importance scores and covariates, and write ``gravity_panel``."""
    return Workspace(spark, data_dir, out_dir).rebuild(GRAVITY_PANEL)


def directed_gravity_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return both directions of every pair with agreements, GDP, distance, credit spreads and exporter importance."""
    return _build_panel_from_sources(
        Workspace(spark, data_dir, out_dir), FULL_POOLED.regressors, directed=True
    )[0]


def gravity_model_frame(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the numeric model frame used to fit all five specifications."""
    return _get_model_frame(
        Workspace(spark, data_dir, out_dir), gravity.SPECIFICATIONS
    ).rows


def covariate_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the number of pairs and the trade value excluded from the models because of missing covariates."""
    gravity_df, _ = _build_panel_from_sources(
        Workspace(spark, data_dir, out_dir), {"dist_log", "gdp_from", "spread_from"}
    )
    return gravity.count_covariate_gaps(gravity_df)


def gravity_importance_yearly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write coefficients for distance, GDP, exporter importance and credit risk, per year and product."""
    return _store_coefficients(
        Workspace(spark, data_dir, out_dir), gravity.IMPORTANCE_YEARLY
    )


def gravity_importance_pooled(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write coefficients for distance, GDP, exporter importance and credit risk, per product with years pooled."""
    return _store_coefficients(
        Workspace(spark, data_dir, out_dir), gravity.IMPORTANCE_POOLED
    )


def gravity_agreements_yearly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write coefficients for six trade agreements, distance and GDP, per year and product."""
    return _store_coefficients(
        Workspace(spark, data_dir, out_dir), gravity.AGREEMENTS_YEARLY
    )


def gravity_full_yearly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write coefficients for the full model (agreements, importance, credit risk), per year and product."""
    return _store_coefficients(Workspace(spark, data_dir, out_dir), gravity.FULL_YEARLY)


def gravity_full_pooled(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write coefficients for the full model (agreements, importance, credit risk), per product with years pooled."""
    return _store_coefficients(Workspace(spark, data_dir, out_dir), FULL_POOLED)


def gravity_fit_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write fits and covariances for all five specifications to ``gravity_fits``; return sample sizes and fit metrics."""
    work = Workspace(spark, data_dir, out_dir)
    fits = work.store(
        "gravity_fits",
        _get_model_frame(work, gravity.SPECIFICATIONS).fit(*gravity.SPECIFICATIONS),
    )
    return diagnostics.summarize_fits(fits)


def coefficient_paths(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the yearly all-goods coefficients of the importance and agreements models."""
    models = (gravity.IMPORTANCE_YEARLY, gravity.AGREEMENTS_YEARLY)
    frame = _get_model_frame(Workspace(spark, data_dir, out_dir), models, ALL_GOODS)
    return diagnostics.get_yearly_coefficients(frame.fit(*models), ALL_GOODS)


def coefficient_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the pooled full model's slopes across labelled products, with 95% confidence intervals."""
    work = Workspace(spark, data_dir, out_dir)
    coefficients = diagnostics.tidy_coefficients(
        _get_model_frame(work, [FULL_POOLED]).fit(FULL_POOLED), FULL_POOLED
    )
    return diagnostics.compare_coefficients(coefficients, work.compute(LABELS))


def response_curves(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute response curves per regressor for the yearly importance model (levels) and yearly full model (logs)."""
    level_model = gravity.IMPORTANCE_YEARLY
    log_model = gravity.FULL_YEARLY
    frame = _get_model_frame(
        Workspace(spark, data_dir, out_dir), [level_model, log_model]
    )
    with cached(frame.rows) as cached_df:
        fits = checkpoint(frame.fit(level_model, log_model))
        profiles = (
            diagnostics.profile_regressors(cached_df, model)
            for model in (level_model, log_model)
        )
        level_profile, log_profile = run_concurrently(
            spark, *(partial(checkpoint, profile) for profile in profiles)
        )
    level_curves = diagnostics.sweep_regressors(level_profile, fits, level_model)
    return level_curves.unionByName(
        diagnostics.sweep_regressors(log_profile, fits, log_model, log=True)
    )


def gravity_residuals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each observation of the pooled full model with its fitted value, residuals, leverage and influence."""
    return _compute_residuals(Workspace(spark, data_dir, out_dir))


def residual_extremes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the observations with the five highest and five lowest pooled full model residuals per product."""
    return diagnostics.select_extreme_residuals(
        _compute_residuals(Workspace(spark, data_dir, out_dir))
    )


def residual_pair_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the country pairs with the most extreme residuals per labelled product to ``residual_pair_report``."""
    work = Workspace(spark, data_dir, out_dir)
    extremes = diagnostics.select_extreme_residuals(_compute_residuals(work))
    return work.store(
        "residual_pair_report",
        diagnostics.format_residual_pairs(extremes, work.compute(LABELS)),
    )


def trade_potential(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare actual trade over all years with the pooled full model's prediction, per product and country pair."""
    return diagnostics.compare_actual_to_expected(
        _score_pooled_full_model(Workspace(spark, data_dir, out_dir))
    )


def gravity_holdout_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the last three years with a pooled full model fitted on earlier years and written to ``holdout_fits``."""
    work = Workspace(spark, data_dir, out_dir)
    frame = _get_model_frame(work, [FULL_POOLED])
    is_holdout = col("year") >= YEARS[-HOLDOUT_YEARS]
    fits, holdout_df = run_concurrently(
        spark,
        lambda: work.store(
            "holdout_fits",
            frame._replace(rows=frame.rows.where(~is_holdout)).fit(FULL_POOLED),
        ),
        # Joining covariates and scoring in one stage would push the generated code past the JVM's compilation limit.
        lambda: checkpoint(frame.rows.where(is_holdout)),
    )
    return diagnostics.predict(holdout_df, fits, FULL_POOLED)


def gravity_forecast_accuracy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate the pooled full model's forecast accuracy by product and holdout year."""
    return diagnostics.compute_forecast_accuracy(
        gravity_holdout_forecast(spark, data_dir, out_dir)
    )


def gravity_clustered_errors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Test the significance of the pooled full model's coefficients with standard errors clustered by country pair."""
    frame = _get_model_frame(Workspace(spark, data_dir, out_dir), [FULL_POOLED])
    with cached(frame.rows) as cached_df:
        return checkpoint(
            diagnostics.pair_clustered_errors(
                cached_df, checkpoint(frame.fit(FULL_POOLED)), FULL_POOLED
            )
        )


def _fit_and_store_fixed_effects(work: Workspace) -> tuple[DataFrame, Panel]:
    terms = ("dist_log", *gravity.AGREEMENT_TERMS)
    gravity_df, panel = _build_panel_from_sources(work, terms, directed=True)
    fits = fit_fixed_effects(
        gravity.build_model_frame(gravity_df),
        panel,
        terms,
        len(YEARS) * math.perm(panel.side, 2),
    )
    return tidy_effects(work.store("fixed_effects_fits", fits)), panel


def gravity_fixed_effects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distance and agreement effects per product, with exporter-year and importer-year fixed effects.

    The fits, including their status and iteration count, are written to ``fixed_effects_fits``.
    """
    return _fit_and_store_fixed_effects(Workspace(spark, data_dir, out_dir))[0]


def agreement_counterfactual(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate removing the six modelled agreements: direct effects, and trade diversion with country totals fixed."""
    work = Workspace(spark, data_dir, out_dir)
    (effects, panel), flags = run_concurrently(
        spark,
        partial(_fit_and_store_fixed_effects, work),
        partial(lookup, work, AGREEMENT_FLAGS),
    )
    direct_flows = scenarios.remove_agreement_effects(
        trade_links(panel.flows), flags, effects, gravity.AGREEMENT_TERMS
    )
    return scenarios.rescale_to_marginals(
        direct_flows.repartition(panel.partitions, *NETWORK_KEY)
    )

"""End-to-end study pipeline, from raw reports and sheets to fitted models and report tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from flowgravity.operators import diagnostics
from flowgravity.operators.gravity import (
    FULL_POOLED,
    SPECIFICATIONS,
    fit_specifications,
    build_model_frame,
    score_specification,
)
from flowgravity.plans import covariates
from flowgravity.plans.commodities import LABELS, TOP_COMMODITIES
from flowgravity.plans.flows import FLOW_PANEL, TRADE_BALANCES
from flowgravity.plans.gravity import GRAVITY_PANEL
from flowgravity.plans.networks import IMPORTANCE
from flowgravity.plans.workspace import Stage, Workspace


def _build_pair_report(
    panel: DataFrame, fits: DataFrame, labels: DataFrame
) -> DataFrame:
    residuals_df = diagnostics.augment_residuals(
        score_specification(build_model_frame(panel), fits, FULL_POOLED)
    )
    return diagnostics.format_residual_pairs(
        diagnostics.select_extreme_residuals(residuals_df), labels
    )


FITS = Stage(
    "gravity_fits",
    lambda panel: fit_specifications(build_model_frame(panel), SPECIFICATIONS),
    [GRAVITY_PANEL],
)
COEFFICIENTS = [
    Stage(spec.name, partial(diagnostics.tidy_coefficients, model=spec), [FITS])
    for spec in SPECIFICATIONS
]
PAIR_REPORT = Stage(
    "residual_pair_report", _build_pair_report, [GRAVITY_PANEL, FITS, LABELS]
)

# Study outputs, keyed by the standalone job that builds each: (stage, column to sum for the control total).
RESULTS: dict[str, tuple[Stage, str | None]] = {
    "flow_panel_build": (FLOW_PANEL, "value"),
    "trade_balance_build": (TRADE_BALANCES, "import_value"),
    "gdp_by_country": (covariates.GDP, "gdp"),
    "cds_spreads": (covariates.SPREADS, "spread"),
    "annual_uncertainty": (covariates.UNCERTAINTY, "epu"),
    "risk_index_long": (covariates.RISK_INDEX, "gprc"),
    "centroid_distances": (covariates.CENTROID_DISTANCES, "distance_km"),
    "capital_distances": (covariates.CAPITAL_DISTANCES, "distance_km"),
    "membership_long": (covariates.MEMBERSHIP, None),
    "agreement_flags": (covariates.AGREEMENT_FLAGS, None),
    "country_importance": (IMPORTANCE, "ei"),
    "gravity_panel_build": (GRAVITY_PANEL, "value"),
    "top_export_commodities": (TOP_COMMODITIES, "export_billions"),
    **{stage.name: (stage, None) for stage in (*COEFFICIENTS, PAIR_REPORT)},
}


def _compute_control_totals(name: str, df: DataFrame, column: str | None) -> DataFrame:
    total = F.sum(column) if column else lit(None).cast("double")
    return df.agg(
        lit(name).alias("stage"), count("*").alias("n_rows"), total.alias("total")
    )


def study_end_to_end(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Materialize every study table and return the row count and control total of each.

    A rerun with the same ``out_dir`` reuses completed tables whose inputs have not changed.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    workspace.ensure(*(stage for stage, _ in RESULTS.values()))
    totals = (
        _compute_control_totals(name, workspace.table(stage).read(), column)
        for name, (stage, column) in RESULTS.items()
    )
    return reduce(DataFrame.union, totals)

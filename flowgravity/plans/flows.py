"""Jobs that reconcile exporter and importer reports (mirror flows) and build the flow panel."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowgravity.operators import links, mirror, panel, quality
from flowgravity.operators.panel import Panel
from flowgravity.operators.reports import (
    standardize_archive_records,
    with_net_flows,
    get_in_scope_reports,
)
from flowgravity.plans.workspace import Stage, Workspace
from flowgravity.runtime import checkpoint, run_concurrently
from flowgravity.settings import FLOW_KEY


def _build_axis_labels(paired: DataFrame) -> DataFrame:
    return panel.extract_axis_labels(
        paired.selectExpr("product", "geo_low AS geo_from", "geo_high AS geo_to")
    )


def _build_panel(paired: DataFrame, labels: DataFrame) -> Panel:
    return Panel.on_axes(
        panel.filter_non_zero_cells(mirror.reconcile_mirror_flows(paired)), labels
    )


def _build_flow_panel(paired: DataFrame, labels: DataFrame) -> DataFrame:
    return panel.complete_panel(_build_panel(paired, labels), in_order=True)


def _build_trade_balances(paired: DataFrame, labels: DataFrame) -> DataFrame:
    return panel.bilateral_balance(_build_panel(paired, labels), in_order=True)


PAIRED_REPORTS = Stage(
    "paired_reports",
    lambda records: mirror.pair_reports(get_in_scope_reports(records)),
    ["trade_records"],
)
REPORT_ISSUES = Stage(
    "report_issues",
    lambda records: quality.report_issues(standardize_archive_records(records)),
    ["trade_records"],
)
NET_REPORTS = Stage(
    "net_reports",
    lambda paired: with_net_flows(mirror.unpair_reports(paired)),
    [PAIRED_REPORTS],
)
PANEL_AXES = Stage("panel_axes", _build_axis_labels, [PAIRED_REPORTS])
FLOW_PANEL = Stage("flow_panel", _build_flow_panel, [PAIRED_REPORTS, PANEL_AXES])
TRADE_BALANCES = Stage(
    "trade_balances", _build_trade_balances, [PAIRED_REPORTS, PANEL_AXES]
)
TRACED_REEXPORTS = Stage("traced_reexports", links.trace_reexports, [PAIRED_REPORTS])


def _get_paired_reports(work: Workspace) -> DataFrame:
    return work.compute(PAIRED_REPORTS)


def _get_reconciled_flows(work: Workspace) -> DataFrame:
    return mirror.reconcile_mirror_flows(_get_paired_reports(work))


def get_non_zero_flows(work: Workspace) -> DataFrame:
    """Return the panel's non-zero cells, for callers that need neither the zero cells nor the axes."""
    return panel.filter_non_zero_cells(
        work.load(FLOW_PANEL)
        if work.is_current(FLOW_PANEL)
        else _get_reconciled_flows(work)
    )


def load_or_build_panel(work: Workspace) -> Panel:
    """Load the panel from its tables, building them first if they are missing or stale."""
    return Panel.on_axes(work.load(FLOW_PANEL), work.table(PANEL_AXES).read())


def current_panel(work: Workspace) -> Panel:
    """Return the stored panel if up to date, otherwise build a sparse one in a single pass over the archive."""
    if work.is_current(FLOW_PANEL):
        return load_or_build_panel(work)
    return Panel.from_flows(
        checkpoint(_get_reconciled_flows(work).select(*FLOW_KEY, "value"))
    )


def product_panel(work: Workspace, product: str) -> Panel:
    """Return the panel for one product. Other products only extend the country axis, so they are not reconciled."""
    product_filter = col("product") == product
    if work.is_current(FLOW_PANEL):
        return current_panel(work).where(product_filter)
    filtered_panel, full_panel = run_concurrently(
        work.spark,
        lambda: Panel.from_flows(
            checkpoint(_get_reconciled_flows(work).where(product_filter))
        ),
        lambda: Panel.from_flows(get_in_scope_reports(work.source("trade_records"))),
    )
    return replace(filtered_panel, countries=full_panel.countries, side=full_panel.side)


def mirror_flows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the exporter-reported and importer-reported values of each flow, and their mean."""
    return _get_reconciled_flows(Workspace(spark, data_dir, out_dir))


def mirror_flows_full(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return reconciled flows, filling in the exports of non-reporting countries from their partners' imports."""
    return mirror.recover_mirror_flows(
        _get_paired_reports(Workspace(spark, data_dir, out_dir))
    )


def flow_panel_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the dense panel of reconciled flows to ``flow_panel``.

    Also writes ``panel_axes``, ``net_reports`` and ``report_issues``, which counts dropped records and lists
    conflicts. That audit requires a separate scan, so only this job runs it.
    """
    work = Workspace(spark, data_dir, out_dir)
    work.ensure(FLOW_PANEL, NET_REPORTS, REPORT_ISSUES, force=True)
    return work.table(FLOW_PANEL).read()


def trade_balance_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write exports, imports and trade balance for every country and partner to ``trade_balances``."""
    return Workspace(spark, data_dir, out_dir).rebuild(TRADE_BALANCES)


def dominant_direction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the larger of the two directed flows for each year, product and country pair."""
    return panel.dominant_flows(current_panel(Workspace(spark, data_dir, out_dir)))


def mirror_discrepancy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure the discrepancy between exporter and importer reports of the same flows across years."""
    return quality.compare_mirror_sides(mirror_flows(spark, data_dir, out_dir))


def reporter_reliability(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score reporters by consistency with their partners' reports, to show where an unweighted mean is unreliable."""
    return quality.score_reporter_reliability(
        mirror.to_directed_flows(
            _get_paired_reports(Workspace(spark, data_dir, out_dir))
        )
    )


def reporting_gaps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the periods in which a country did not report a product, where zeros in the panel mean missing data."""
    directed_flows = checkpoint(
        mirror.to_directed_flows(
            _get_paired_reports(Workspace(spark, data_dir, out_dir))
        )
    )
    return quality.find_reporting_gaps(directed_flows, Panel.from_flows(directed_flows))


def reexport_origin_tracing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Trace the re-exports removed by netting back to their origins and write them to ``traced_reexports``."""
    return Workspace(spark, data_dir, out_dir).rebuild(TRACED_REEXPORTS)


def trade_link_survival(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate survival curves of new export relationships per product, without counting reporting gaps as exits."""
    return links.estimate_survival_curves(
        links.extract_export_spells(
            _get_paired_reports(Workspace(spark, data_dir, out_dir))
        )
    )

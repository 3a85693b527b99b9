"""Jobs that measure how much each trade network depends on each country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowgravity.operators import networks, scenarios
from flowgravity.operators.panel import Panel
from flowgravity.plans.flows import (
    FLOW_PANEL,
    PANEL_AXES,
    get_non_zero_flows,
    current_panel,
    load_or_build_panel,
)
from flowgravity.plans.workspace import Stage, Workspace
from flowgravity.runtime import checkpoint
from flowgravity.settings import LOOKUP_ORDER, SCORE_KEY


def _scores(cells: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute and checkpoint importance scores, so the sort's sampling pass does not solve each network again."""
    return checkpoint(networks.leave_one_out_eigenvalue(Panel.on_axes(cells, labels)))


IMPORTANCE = Stage(
    "country_importance",
    _scores,
    [FLOW_PANEL, PANEL_AXES],
    SCORE_KEY,
    cluster_by=LOOKUP_ORDER,
)


def import_shares(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each non-zero flow as a share of the importer's total imports for that product and year."""
    return networks.with_import_share(
        get_non_zero_flows(Workspace(spark, data_dir, out_dir))
    )


def pooled_import_shares(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each non-zero flow as a share of the importer's total imports for that product across all years."""
    return networks.with_pooled_import_share(
        get_non_zero_flows(Workspace(spark, data_dir, out_dir))
    )


def share_matrix_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each network's import shares as an adjacency matrix, one row per exporter."""
    return networks.build_adjacency_rows(
        current_panel(Workspace(spark, data_dir, out_dir))
    )


def leave_one_out_graphs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize the remaining edges, remaining weight and importers with no supplier after removing each country."""
    return networks.leave_one_out_summary(
        current_panel(Workspace(spark, data_dir, out_dir))
    )


def country_importance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute leave-one-out leading eigenvalues from the stored panel and write them to ``country_importance``."""
    return Workspace(spark, data_dir, out_dir).rebuild(IMPORTANCE)


def approx_country_importance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Approximate importance scores to about four decimal places, for screening large numbers of products."""
    return networks.screen_leave_one_out(
        current_panel(Workspace(spark, data_dir, out_dir))
    )


def most_critical_countries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the five countries whose removal weakens each network most, with their previous-year rank."""
    return networks.rank_critical_countries(
        current_panel(Workspace(spark, data_dir, out_dir))
    )


def successive_removal(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stress-test each network by removing its most important remaining country in each of three rounds."""
    return networks.remove_successively(
        current_panel(Workspace(spark, data_dir, out_dir))
    )


def eigenvector_centrality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each country's eigenvector centrality as a supplier, using shares pooled across years."""
    return networks.supplier_centrality(
        current_panel(Workspace(spark, data_dir, out_dir))
    )


def centrality_shift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank, per product, each country's centrality change when another is removed, using the stored panel."""
    return networks.rank_centrality_shift(
        load_or_build_panel(Workspace(spark, data_dir, out_dir))
    )


def removal_spillovers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the largest centrality gains and losses when each country is removed, using yearly shares."""
    return networks.centrality_spillovers(
        current_panel(Workspace(spark, data_dir, out_dir))
    )


def trade_components(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find each network's strongly connected components. Eigenvalue scores only reflect trade within these."""
    return networks.find_strong_components(
        current_panel(Workspace(spark, data_dir, out_dir))
    )


def trade_communities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect communities of countries that trade mostly with each other, regardless of trade agreements."""
    return networks.modular_communities(
        current_panel(Workspace(spark, data_dir, out_dir))
    )


def supply_shock_cascade(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate how a country's export stop cascades as importers that lose most of their supply also stop."""
    return scenarios.simulate_export_stop_cascades(
        current_panel(Workspace(spark, data_dir, out_dir))
    )

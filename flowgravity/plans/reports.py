"""Jobs that clean, net and audit the archive of trade reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowgravity.operators import quality, reports
from flowgravity.operators.ordering import aggregated_by_reporter
from flowgravity.plans.workspace import Workspace
from flowgravity.sources.inputs import read_source


def _read_complete_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.drop_incomplete(
        reports.standardize_archive_records(
            read_source(spark, data_dir, "trade_records")
        )
    )


def clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest report per year, product, direction, reporter and partner, breaking ties by largest value."""
    return aggregated_by_reporter(
        _read_complete_reports(spark, data_dir), reports.latest_reports
    ).drop("fetched_at")


def net_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trade per reporter and partner for in-scope products, gross and net of re-exports and re-imports."""
    in_scope_df = reports.get_in_scope_reports(
        read_source(spark, data_dir, "trade_records")
    )
    return reports.with_net_flows(
        aggregated_by_reporter(in_scope_df, reports.pivot_directions)
    )


def report_measures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpivot the netted reports to one row per measure and write them to ``report_measures``."""
    measures_df = reports.unpivot_measures(net_reports(spark, data_dir))
    return Workspace(spark, data_dir, out_dir).store("report_measures", measures_df)


def country_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the countries that form the nodes of every network, with the roles each appears in."""
    return reports.get_country_roles(
        reports.get_in_scope_reports(read_source(spark, data_dir, "trade_records"))
    )


def report_quality_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize cleaning outcomes per product and write rejected records to ``quarantine`` with the reason."""
    workspace = Workspace(spark, data_dir, out_dir)
    typed_df = reports.standardize_archive_records(
        workspace.source("trade_records"),
        ["response_id", "file_name", "yr", "trade_value"],
    )
    workspace.store("quarantine", quality.get_quarantined_reports(typed_df))
    return quality.summarize_record_outcomes(typed_df)


def report_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports with conflicting values in the archive, along with the value that deduplication keeps."""
    return quality.find_conflicting_reports(_read_complete_reports(spark, data_dir))


def world_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each reporter's declared world total against the sum over its individual partners."""
    return quality.compare_world_totals(clean_reports(spark, data_dir))

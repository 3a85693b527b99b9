"""Streaming jobs that incrementally update reports and reconciled flows as records and revisions arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from flowgravity.operators import mirror
from flowgravity.operators.ordering import aggregated_by_reporter
from flowgravity.operators.reports import (
    standardize_archive_records,
    drop_incomplete,
    latest_reports,
    get_in_scope_reports,
)
from flowgravity.plans.workspace import Workspace
from flowgravity.settings import FLOW_KEY, LOOKUP_ORDER, PAIR_KEY, REPORT_KEY
from flowgravity.sources.tables import Table
from flowgravity.streaming.sinks import CATCH_UP, Pace, follow, last_written, merge_into


def stream_latest_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain the latest value and the occurrence count of each report in ``latest_reports``."""
    workspace = Workspace(spark, data_dir, out_dir)
    latest_table = Table(
        spark, workspace.path("latest_reports"), REPORT_KEY, cluster_by=LOOKUP_ORDER
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        reports_df = drop_incomplete(standardize_archive_records(batch_df))
        updates_df = aggregated_by_reporter(
            reports_df, lambda df: latest_reports(df, count("*").alias("n_seen"))
        )
        merge_into(
            latest_table,
            updates_df,
            lambda df: latest_reports(df, F.sum("n_seen").alias("n_seen")),
            tag,
        )

    return follow(workspace, "trade_records", process_batch, latest_table, pace)


def stream_mirror_flows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain reconciled flows between countries in ``live_flows``, however late either side's report arrives.

    ``pair_filings`` stores what each country pair has reported so far. Each micro-batch updates the affected pairs,
    then upserts the flows in both directions, deleting any whose reconciled value is null.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    filings_table = Table(
        spark, workspace.path("pair_filings"), PAIR_KEY, cluster_by=LOOKUP_ORDER
    )
    flows_table = Table(spark, workspace.path("live_flows"), FLOW_KEY)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        filings_df = mirror.pair_filings(
            mirror.drop_world(get_in_scope_reports(batch_df))
        )
        merge_into(filings_table, filings_df, mirror.merge_filings, tag)
        updated_flows_df = mirror.reconcile_mirror_flows(
            mirror.pivot_filings(last_written(filings_table))
        )
        flows_table.upsert(updated_flows_df, tag, delete=col("value").isNull())

    return follow(workspace, "trade_records", process_batch, flows_table, pace)

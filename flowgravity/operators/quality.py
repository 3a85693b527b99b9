"""Data quality checks for dropped records, conflicting values, unallocated trade and missing reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    row_number,
    try_divide,
    when,
)

from flowgravity.functions.numeric import small_group_median, sum_where
from flowgravity.operators.mirror import drop_self_pairs, drop_world
from flowgravity.operators.panel import Panel
from flowgravity.operators.reports import latest_report
from flowgravity.settings import NETWORK_KEY, REPORT_KEY, WORLD

NO_PARTNER = "no_partner"
INCOMPLETE = "incomplete"
CONFLICT = "conflict"


def drop_reason() -> Column:
    """Return the reason a standardized report is invalid, or null if it is valid."""
    has_null_key = expr(" OR ".join(f"{column} IS NULL" for column in REPORT_KEY))
    return when(col("geo_to").isNull(), NO_PARTNER).when(has_null_key, INCOMPLETE)


def get_quarantined_reports(reports: DataFrame) -> DataFrame:
    """Return the standardized reports that cleaning drops, each with its ``reason``."""
    return reports.withColumn("reason", drop_reason()).where(col("reason").isNotNull())


def report_issues(reports: DataFrame) -> DataFrame:
    """Return the report keys that are dropped or have conflicting values, with the ``issue`` and record statistics."""
    min_max_aggs = F.min("value").alias("min_value"), F.max("value").alias("max_value")
    key_stats = reports.groupBy(*REPORT_KEY).agg(
        count("*").alias("n_rows"), *min_max_aggs
    )
    issue = coalesce(
        drop_reason(), when(col("min_value") != col("max_value"), CONFLICT)
    )
    return key_stats.withColumn("issue", issue).where(col("issue").isNotNull())


def summarize_record_outcomes(reports: DataFrame) -> DataFrame:
    """Count each product's records by cleaning outcome and total the trade value that has no partner."""
    key_stats = reports.groupBy(*REPORT_KEY).agg(
        count("*").alias("rows"),
        count_if("bad_value").alias("bad_values"),
        F.sum("value").alias("value"),
    )
    reason, row_count = col("reason"), col("rows")
    n_no_partner = F.sum(when(reason == NO_PARTNER, row_count).otherwise(0))
    return (
        key_stats.withColumn("reason", drop_reason())
        .groupBy("product")
        .agg(
            F.sum(row_count).alias("n_rows"),
            n_no_partner.alias("n_no_partner"),
            F.sum(when(reason == INCOMPLETE, row_count).otherwise(0)).alias(
                "n_incomplete"
            ),
            F.sum(when(reason.isNull(), row_count - 1).otherwise(0)).alias(
                "n_superseded"
            ),
            count_if(reason.isNull()).alias("n_kept"),
            F.sum("bad_values").alias("n_bad_value"),
            (n_no_partner / F.sum(row_count)).alias("no_partner_share"),
            sum_where(reason == NO_PARTNER, col("value")).alias("no_partner_value"),
        )
    )


def find_conflicting_reports(reports: DataFrame) -> DataFrame:
    """Return the report keys with multiple distinct values, along with the value that deduplication keeps."""
    distinct_values = reports.groupBy(*REPORT_KEY, "value").agg(
        count("*").alias("rows"), F.max("fetched_at").alias("fetched_at")
    )
    return (
        distinct_values.groupBy(*REPORT_KEY)
        .agg(
            F.sum("rows").alias("n_rows"),
            count("*").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum("value").alias("sum_value"),
            latest_report()["value"].alias("kept_value"),
        )
        .where(col("n_values") > 1)
    )


def compare_world_totals(clean_reports: DataFrame) -> DataFrame:
    """Compare each reporter's declared world total with the sum over its individual partners."""
    is_world = col("geo_to") == WORLD
    value = col("value")
    world_total = F.max(when(is_world, value))
    partner_sum = sum_where(~is_world, value)
    return clean_reports.groupBy("year", "product", "direction", "geo_from").agg(
        world_total.alias("world_value"),
        count_if(~is_world).alias("n_partners"),
        partner_sum.alias("partner_sum"),
        (world_total - partner_sum).alias("unallocated"),
        try_divide(partner_sum, world_total).alias("coverage"),
    )


def compare_mirror_sides(flows: DataFrame) -> DataFrame:
    """Measure the exporter-importer discrepancy per product and directed pair, over years where both are positive.

    The exact median is cheap because each group has one row per year.
    """
    exported = col("exporter_side")
    imported = col("importer_side")
    return (
        drop_self_pairs(drop_world(flows))
        .where((exported > 0) & (imported > 0))
        .groupBy("product", "geo_from", "geo_to")
        .agg(
            count("*").alias("n_years"),
            F.sum(exported).alias("exporter_total"),
            F.sum(imported).alias("importer_total"),
            small_group_median(imported / exported).alias("median_ratio"),
            (
                F.sum(F.abs(exported - imported)) / (F.sum(exported) + F.sum(imported))
            ).alias("disagreement"),
        )
    )


def score_reporter_reliability(mirror_sides: DataFrame) -> DataFrame:
    """Measure the share of reported trade that partners mirror, and how closely, per year, country and ``role``.

    Only positive values are included. ``bias`` is positive when the country reports more than its partners do.
    """
    reports_by_role = drop_self_pairs(drop_world(mirror_sides)).selectExpr(
        "year",
        """stack(2, geo_from, 'exporter', exporter_side, importer_side,
                    geo_to, 'importer', importer_side, exporter_side) AS (geo, role, own, other)""",
    )
    reported = col("own")
    mirror = when(col("other") > 0, col("other"))
    return (
        reports_by_role.where(reported > 0)
        .groupBy("year", "geo", "role")
        .agg(
            count("*").alias("n_reports"),
            count(mirror).alias("n_mirrored"),
            (sum_where(mirror.isNotNull(), reported) / F.sum(reported)).alias(
                "mirrored_share"
            ),
            (F.sum(reported - mirror) / F.sum(reported + mirror)).alias("bias"),
            (F.sum(F.abs(reported - mirror)) / F.sum(reported + mirror)).alias(
                "disagreement"
            ),
        )
    )


def find_reporting_gaps(mirror_sides: DataFrame, panel: Panel) -> DataFrame:
    """Find consecutive years in which a country did not report a product, with its partners' imports from it."""
    observed = mirror_sides.select(
        *NETWORK_KEY,
        col("geo_from").alias("geo"),
        col("exporter_filed").alias("filed"),
        when(col("geo_to") != WORLD, col("importer_side")).alias("received"),
    )
    expected = panel.nodes().withColumns(
        {"filed": lit(False), "received": lit(0.0), "expected": lit(True)}
    )
    missing_years = (
        observed.unionByName(expected, allowMissingColumns=True)
        .groupBy(*NETWORK_KEY, "geo")
        .agg(
            (bool_or("expected") & ~bool_or("filed")).alias("silent"),
            F.sum("received").alias("received"),
        )
        .where("silent")
    )
    gap_id = col("year") - row_number().over(
        Window.partitionBy("product", "geo").orderBy("year")
    )
    return (
        missing_years.withColumn("spell", gap_id)
        .groupBy("product", "geo", "spell")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            count("*").cast("int").alias("n_years"),
            F.sum("received").alias("partner_reported"),
        )
        .drop("spell")
    )

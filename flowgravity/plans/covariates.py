"""Jobs that prepare the model covariates: GDP, distance, trade agreements and risk."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flowgravity.operators import covariates
from flowgravity.plans.workspace import Stage, Workspace
from flowgravity.runtime import broadcast_if_small, checkpoint, run_concurrently
from flowgravity.sources.inputs import source_bytes

GDP = Stage(
    "gdp_by_country", covariates.prepare_gdp, ["gdp_indicator", "country_codes"]
)
SPREADS = Stage(
    "cds_spreads", covariates.prepare_spreads, ["cds_sheet", "country_codes"]
)
MEMBERSHIP = Stage(
    "membership_long", covariates.unpivot_membership, ["membership_sheet"]
)
AGREEMENT_FLAGS = Stage("agreement_flags", covariates.shared_agreements, [MEMBERSHIP])
LANDLOCKED = Stage("landlocked", covariates.landlocked_flags, [MEMBERSHIP])
UNCERTAINTY = Stage(
    "annual_uncertainty", covariates.yearly_uncertainty, ["epu_sheet", "country_codes"]
)
RISK_INDEX = Stage("risk_index_long", covariates.risk_readings, ["gpr_sheet"])
CAPITAL_DISTANCES = Stage(
    "capital_distances",
    covariates.distances_between_capitals,
    ["cities", "country_codes"],
)
CENTROID_DISTANCES = Stage(
    "centroid_distances",
    covariates.distances_between_centroids,
    ["centroids", "country_codes"],
)

# Sheets up to this size are coalesced to one partition, so aggregations and joins need no shuffle or extra Spark job.
UNSPLIT_SHEET_BYTES = 1024 * 1024


def inline_lookup(work: Workspace, stage: Stage) -> DataFrame:
    """Return a lazy, validated covariate lookup from its stored table if up to date, otherwise from the sources."""

    def build_plan(node: Stage | str) -> DataFrame:
        if isinstance(node, Stage):
            return (
                work.compute(node)
                if work.is_current(node)
                else node.build(*map(build_plan, node.inputs))
            )
        is_small = source_bytes(work.spark, work.data_dir, node) <= UNSPLIT_SHEET_BYTES
        return (
            work.source(node).coalesce(1).hint("merge")
            if is_small
            else work.source(node)
        )

    return covariates.as_lookup(build_plan(stage))


def lookup(work: Workspace, stage: Stage) -> DataFrame:
    """Return a validated, checkpointed covariate lookup, with a broadcast hint if it is small."""
    return broadcast_if_small(checkpoint(inline_lookup(work, stage)))


def gdp_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GDP for the study years, using three-letter codes for areas that are countries."""
    return Workspace(spark, data_dir).compute(GDP)


def cds_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one credit default swap spread per country and year."""
    return Workspace(spark, data_dir).compute(SPREADS)


def membership_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return agreement membership and landlocked status by country and year, in long format."""
    return Workspace(spark, data_dir).compute(MEMBERSHIP)


def agreement_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shared-agreement flags by country pair and year."""
    return Workspace(spark, data_dir).compute(AGREEMENT_FLAGS)


def monthly_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return economic policy uncertainty by country and month."""
    work = Workspace(spark, data_dir)
    return covariates.prepare_monthly_uncertainty(
        work.source("epu_sheet"), work.source("country_codes")
    ).drop("column_no")


def annual_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return economic policy uncertainty by country and year, from the January values of that year and the next."""
    return Workspace(spark, data_dir).compute(UNCERTAINTY)


def risk_index_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geopolitical risk index by country and month."""
    return Workspace(spark, data_dir).compute(RISK_INDEX)


def centroid_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise distances between area centroids."""
    return Workspace(spark, data_dir).compute(CENTROID_DISTANCES)


def capital_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise distances between capitals, the distance measure used by the models."""
    return Workspace(spark, data_dir).compute(CAPITAL_DISTANCES)


def covariate_store_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all covariate tables, validate those joined to the panel, and return an overview by country and year."""
    work = Workspace(spark, data_dir, out_dir)

    def rebuild_and_validate(stage: Stage) -> DataFrame:
        stored = work.rebuild(stage)
        covariates.as_lookup(stored).count()
        return stored

    (
        agreements,
        gdp,
        spreads,
        capitals,
        landlocked,
        uncertainty,
        risk_index,
        centroids,
    ) = run_concurrently(
        spark,
        *(
            partial(rebuild_and_validate, stage)
            for stage in (AGREEMENT_FLAGS, GDP, SPREADS, CAPITAL_DISTANCES)
        ),
        *(
            partial(work.rebuild, stage)
            for stage in (LANDLOCKED, UNCERTAINTY, RISK_INDEX, CENTROID_DISTANCES)
        ),
    )
    country_risks = covariates.build_country_risks(
        work.source("country_codes"), spreads, uncertainty, risk_index, landlocked
    )
    return covariates.build_country_overview(
        country_risks, gdp, agreements, capitals, centroids
    )

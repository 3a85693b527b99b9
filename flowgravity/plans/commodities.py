"""Commodity jobs: product labels, the export ranking used to select the studied chapters, and specialisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowgravity.operators import specialisation
from flowgravity.operators.commodities import (
    code_labels,
    top_commodities,
    total_exports,
)
from flowgravity.plans.workspace import Stage, Workspace
from flowgravity.sources.chunks import WORLD_FEED, flatten_payload, select_chunks
from flowgravity.sources.inputs import read_source


def _totals(chunks: DataFrame) -> DataFrame:
    return total_exports(
        flatten_payload(
            select_chunks(chunks, WORLD_FEED), ["rg_desc", "cmd_desc", "trade_value"]
        )
    )


def _build_specialisation(chunks: DataFrame) -> DataFrame:
    records = flatten_payload(
        select_chunks(chunks, WORLD_FEED), specialisation.RECORD_FIELDS
    )
    return specialisation.compute_revealed_advantage(records)


SPECIALISATION = Stage("export_specialisation", _build_specialisation, ["world_chunks"])
LABELS = Stage("product_labels", code_labels, ["trade_records"])
TOP_COMMODITIES = Stage(
    "top_export_commodities",
    lambda chunks: top_commodities(_totals(chunks)),
    ["world_chunks"],
)


def product_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a human-readable label for each requested commodity code."""
    return Workspace(spark, data_dir).compute(LABELS)


def world_chunk_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the world-partner feed into one row per record, with its request metadata."""
    return flatten_payload(
        select_chunks(read_source(spark, data_dir, "world_chunks"), WORLD_FEED)
    )


def export_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum world exports by commodity description, both accounting for and ignoring withheld values."""
    return _totals(read_source(spark, data_dir, "world_chunks"))


def top_export_commodities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 commodities by world exports."""
    return Workspace(spark, data_dir).compute(TOP_COMMODITIES)


def export_specialisation_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write exports and revealed comparative advantage by country and commodity to ``export_specialisation``."""
    return Workspace(spark, data_dir, out_dir).rebuild(SPECIALISATION)


def economic_complexity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute country and commodity complexity indices from export specialisation."""
    return specialisation.compute_complexity_scores(
        Workspace(spark, data_dir, out_dir).load(SPECIALISATION)
    )


def export_opportunities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each country's top 20 export opportunities, ranked by product-space density."""
    return specialisation.rank_commodities_by_density(
        Workspace(spark, data_dir, out_dir).load(SPECIALISATION)
    )

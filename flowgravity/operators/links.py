"""Re-export tracing and survival analysis of trade links. Both start from paired reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    inline,
    lit,
    product,
    sequence,
    sort_array,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from flowgravity.kernels import origins
from flowgravity.operators.mirror import (
    drop_self_pairs,
    drop_world,
    reconcile_mirror_flows,
    unpair_reports,
)
from flowgravity.settings import FLOW_KEY, NETWORK_KEY, YEARS


def trace_reexports(paired: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Compute the direct flow, routed flow and share of total supply for each origin and importer linked by re-exports.

    A country's re-exports inherit the origin mix of its own supply, through any number of hubs and cycles. Goods that
    cannot be traced to a direct flow have no origin, so an importer's shares may sum to less than 1. Only positive
    flows between different countries count. ``paired`` is scanned twice, and each network is traced in a single task.
    """
    direct = reconcile_mirror_flows(paired).selectExpr(
        *FLOW_KEY, "value AS direct", "0D AS passed_on"
    )
    reexports = unpair_reports(paired).selectExpr(*FLOW_KEY, "0D", "re_export")
    links = drop_self_pairs(drop_world(direct.union(reexports))).where(
        "direct > 0 OR passed_on > 0"
    )
    networks = links.where(col("year").isin(*years)).groupBy(*NETWORK_KEY)
    return networks.applyInArrow(
        origins.trace, from_arrow_schema(origins.ORIGIN_FLOWS_SCHEMA)
    )


def extract_export_spells(paired: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Return runs of consecutive years with a positive flow, each with its ``length`` and a ``censored`` flag.

    A year is observed if it is in ``years`` and the exporter filed any report for the product. Spells that follow an
    unobserved year are left-censored and dropped. Spells that precede one are flagged as right-censored.
    """
    flows = reconcile_mirror_flows(paired).where(col("year").isin(*years))
    # An exporter has only one row per partner and year. The aggregation and the window share this shuffle.
    pairs = flows.repartition("product", "geo_from").groupBy(
        "product", "geo_from", "geo_to"
    )
    active_years = sort_array(collect_list(when(col("value") > 0, col("year")))).alias(
        "trading"
    )
    observed_years = array_distinct(
        flatten(collect_set("filed").over(Window.partitionBy("product", "geo_from")))
    )
    histories = pairs.agg(
        active_years, sort_array(collect_list("year")).alias("filed")
    ).withColumn("seen", observed_years)

    def find_boundaries(offset: int) -> Column:
        return F.filter(
            "trading", lambda year: ~array_contains("trading", year + offset)
        )

    runs = inline(arrays_zip(find_boundaries(-1), find_boundaries(1))).alias(
        "first_year", "last_year"
    )
    spells = (
        drop_self_pairs(drop_world(histories))
        .select("*", runs)
        .where("array_contains(seen, first_year - 1)")
    )
    spell_exprs = (
        "last_year - first_year + 1 AS length",
        "NOT array_contains(seen, last_year + 1) AS censored",
    )
    return spells.selectExpr(
        "product", "geo_from", "geo_to", "first_year", *spell_exprs
    )


def estimate_survival_curves(spells: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier probability that a spell lasts longer than each duration, per product.

    A censored spell may or may not have survived its last observed year, so it is excluded from that year's risk set.
    """
    spell_counts = spells.groupBy("product", "length", "censored").count()
    durations = spell_counts.withColumn("duration", explode(sequence(lit(1), "length")))
    life_table = durations.groupBy("product", "duration").agg(
        F.sum("count").alias("n_reached"),
        expr("sum(if(length = duration AND NOT censored, count, 0)) AS n_ended"),
        expr("sum(if(length = duration AND censored, count, 0)) AS n_censored"),
    )
    survival_rate = 1 - zeroifnull(
        try_divide("n_ended", col("n_reached") - col("n_censored"))
    )
    return life_table.withColumn(
        "survival",
        product(survival_rate).over(Window.partitionBy("product").orderBy("duration")),
    )

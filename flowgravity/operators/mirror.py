"""Reconcile mirror flows: the exporter's and the importer's reports of the same trade.

All reports between two countries are grouped by an undirected pair key. A single aggregation, and
therefore a single shuffle, then deduplicates the records, pivots the directions and replaces the
self-join that would match each flow to its mirror.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from flowgravity.functions.geography import undirected_pair_key
from flowgravity.functions.numeric import mirror_mean, zero_to_null
from flowgravity.operators.reports import DIRECTIONS, latest_report
from flowgravity.settings import FLOW_KEY, NETWORK_KEY, PAIR_KEY, WORLD

_PAIR_SIDES = ("low", "high")
_OTHER_DIRECTION = len(DIRECTIONS) + 1
# A slot is a small signed integer: the magnitude encodes the direction and the sign encodes the reporting side.
_SLOTS = {
    sign * code: (side, direction)
    for side, sign in (("low", 1), ("high", -1))
    for code, direction in enumerate(DIRECTIONS, start=1)
}


def pair_filings(reports: DataFrame) -> DataFrame:
    """Aggregate to one row per pair, with whether each side filed and its latest report in each direction.

    Every aggregate is a maximum, so ``merge_filings`` can combine the results of separate batches.
    A country's reports on itself are assigned to the low side.
    """
    cases = " ".join(
        f"WHEN '{direction}' THEN {code}"
        for code, direction in enumerate(DIRECTIONS, start=1)
    )
    slot = expr(
        f"CASE direction {cases} ELSE {_OTHER_DIRECTION} END * if(geo_from <= geo_to, 1, -1)"
    ).alias("slot")
    latest_reports = (
        latest_report(col("slot") == code).alias(f"{side}_{DIRECTIONS[direction]}")
        for code, (side, direction) in _SLOTS.items()
    )
    return (
        reports.select(
            *NETWORK_KEY,
            *undirected_pair_key("geo_from", "geo_to"),
            slot,
            "fetched_at",
            "value",
        )
        .groupBy(*PAIR_KEY)
        .agg(
            (F.max("slot") > 0).alias("low_filed"),
            (F.min("slot") < 0).alias("high_filed"),
            *latest_reports,
        )
    )


def merge_filings(filings: DataFrame) -> DataFrame:
    """Merge a union of ``pair_filings`` results into one row per pair."""
    return filings.groupBy(*PAIR_KEY).agg(
        *(F.max(c).alias(c) for c in filings.columns if c not in PAIR_KEY)
    )


def pivot_filings(filings: DataFrame) -> DataFrame:
    """Return paired reports with one value per side and direction: 0 if missing, null if that side filed nothing."""
    value_exprs = (
        f"if({side}_filed, coalesce({side}_{column}.value, 0D), NULL) AS {side}_{column}"
        for side in _PAIR_SIDES
        for column in DIRECTIONS.values()
    )
    return filings.selectExpr(*PAIR_KEY, *value_exprs)


def pair_reports(reports: DataFrame) -> DataFrame:
    """Build paired reports from typed reports, which may include duplicates and revisions."""
    return pivot_filings(pair_filings(reports))


def _explode_pair_sides(paired: DataFrame, **columns: str) -> DataFrame:
    """Unpivot each pair to one row per side. ``columns`` are SQL templates with ``{own}`` and ``{other}`` side prefixes."""
    columns = {"geo_from": "geo_{own}", "geo_to": "geo_{other}", **columns}

    def format_side_exprs(own: str, other: str) -> str:
        return ", ".join(columns.values()).format(own=own, other=other)

    stack_args = f"true, {format_side_exprs('low', 'high')}, geo_low != geo_high, {format_side_exprs('high', 'low')}"
    stacked = paired.selectExpr(
        *NETWORK_KEY, f"stack(2, {stack_args}) AS (is_new_view, {', '.join(columns)})"
    )
    return stacked.where("is_new_view").drop("is_new_view")


def unpair_reports(paired: DataFrame) -> DataFrame:
    """Return one row per reporter and partner, matching ``pivot_directions`` without an extra shuffle."""
    sides = _explode_pair_sides(
        paired, **{column: f"{{own}}_{column}" for column in DIRECTIONS.values()}
    )
    return sides.where(col("export_value").isNotNull())


def to_directed_flows(paired: DataFrame) -> DataFrame:
    """Expand each pair into its directed flows. From this step on, ``geo_from`` is the exporter.

    A side is null if it is unreported or zero; ``value`` is the mean of the non-null sides.
    """
    own_import = "{own}_import_value - {own}_re_import"
    other_import = "{other}_import_value - {other}_re_import"
    net_flows = _explode_pair_sides(
        paired,
        sent="{own}_export_value - {own}_re_export",
        received=f"if(geo_low = geo_high, {own_import}, {other_import})",
    )
    sent, received = col("sent"), col("received")
    return net_flows.select(
        *FLOW_KEY,
        zero_to_null(sent).alias("exporter_side"),
        zero_to_null(received).alias("importer_side"),
        sent.isNotNull().alias("exporter_filed"),
        mirror_mean(sent, received).alias("value"),
    )


def drop_world(flows: DataFrame) -> DataFrame:
    """Drop flows to or from the world aggregate."""
    return flows.where((col("geo_from") != WORLD) & (col("geo_to") != WORLD))


def drop_self_pairs(flows: DataFrame) -> DataFrame:
    """Drop flows from a country to itself."""
    return flows.where(col("geo_from") != col("geo_to"))


def reconcile_mirror_flows(paired: DataFrame) -> DataFrame:
    """Return the flows whose exporter filed any report on the partner, with both sides and their mean."""
    return to_directed_flows(paired).where("exporter_filed").drop("exporter_filed")


def recover_mirror_flows(paired: DataFrame) -> DataFrame:
    """Return every flow reported by either country; ``recovered`` flags those whose exporter filed nothing."""
    basis = (
        when(col("exporter_side").isNull(), "importer")
        .when(col("importer_side").isNull(), "exporter")
        .otherwise("both")
    )
    reported = drop_world(to_directed_flows(paired)).where(col("value").isNotNull())
    return reported.select(
        *FLOW_KEY,
        "value",
        basis.alias("basis"),
        (~col("exporter_filed")).alias("recovered"),
    )

"""Standardize and deduplicate raw records, and compute net trade from the four reported directions.

In every table here ``geo_from`` is the reporter and ``geo_to`` is its partner, regardless of trade
direction. Deduplication uses aggregates rather than window functions, so duplicates of a hot key are
combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    lit,
    lower,
    posexplode,
    struct,
    substring,
    when,
)

from flowgravity.functions.text import parse_amount, parse_year
from flowgravity.operators.ordering import lookup_order
from flowgravity.settings import (
    ALL_GOODS,
    ALL_GOODS_CODE,
    FLOW_KEY,
    REPORT_KEY,
    STUDIED_CHAPTERS,
    WORLD,
)
from flowgravity.sources.chunks import TOTALS_FEED

# Maps each reported direction to its column in the pivoted reports.
DIRECTIONS = {
    "import": "import_value",
    "export": "export_value",
    "re-import": "re_import",
    "re-export": "re_export",
}


def standardize_reports(
    records: DataFrame, product: Column, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse raw records into typed reports, keeping all rows. An unparseable value becomes 0 and sets ``bad_value``."""
    amount = parse_amount(col("trade_value"))
    return records.select(
        parse_year(col("yr")).alias("year"),
        product.alias("product"),
        lower("rg_desc").alias("direction"),
        col("rt3iso").alias("geo_from"),
        col("pt3iso").alias("geo_to"),
        # Adding zero normalizes a reported "-0" to 0.
        (coalesce(amount, lit(0.0)) + 0.0).alias("value"),
        amount.isNull().alias("bad_value"),
        "fetched_at",
        *extra_cols,
    )


def standardize_archive_records(
    records: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Standardize the unioned archive feeds. The product is the requested code, or all goods for the totals feed."""
    product = when(col("file_name").contains(TOTALS_FEED), ALL_GOODS).otherwise(
        col("request_code")
    )
    return standardize_reports(records, product, extra_cols)


def standardize_response_records(records: DataFrame) -> DataFrame:
    """Standardize the records of newly decoded responses."""
    product = when(col("request_code") == ALL_GOODS_CODE, ALL_GOODS).otherwise(
        col("request_code")
    )
    return standardize_reports(records, product)


def drop_incomplete(reports: DataFrame) -> DataFrame:
    """Drop reports with a null in the partner or any other key column."""
    return reports.where(" AND ".join(f"{column} IS NOT NULL" for column in REPORT_KEY))


def is_in_scope(chapters: Sequence[str] = STUDIED_CHAPTERS) -> Column:
    """Return whether the product is the all-goods total or a code at any level within ``chapters``."""
    return (col("product") == ALL_GOODS) | substring("product", 1, 2).isin(*chapters)


def filter_products(
    reports: DataFrame, chapters: Sequence[str] = STUDIED_CHAPTERS
) -> DataFrame:
    """Keep the reports for in-scope products."""
    return reports.where(is_in_scope(chapters))


def get_in_scope_reports(
    records: DataFrame, chapters: Sequence[str] = STUDIED_CHAPTERS
) -> DataFrame:
    """Return the complete archive reports for in-scope products, including duplicates and revisions."""
    return filter_products(
        drop_incomplete(standardize_archive_records(records)), chapters
    )


def latest_report(condition: Column | None = None) -> Column:
    """Return an aggregate that selects the latest (fetched_at, value), breaking ties by the largest value."""
    report = struct("fetched_at", "value")
    return F.max(report if condition is None else when(condition, report))


def latest_reports(reports: DataFrame, *more: Column) -> DataFrame:
    """Deduplicate to the latest ``value`` and ``fetched_at`` per report key, adding any aggregates in ``more``.

    The selection is commutative and associative, so the same call can merge earlier results with new rows.
    """
    grouped = reports.groupBy(*lookup_order(REPORT_KEY)).agg(
        latest_report().alias("winner"), *more
    )
    return grouped.select(
        *REPORT_KEY,
        "winner.value",
        "winner.fetched_at",
        *grouped.columns[len(REPORT_KEY) + 1 :],
    )


def pivot_directions(reports: DataFrame) -> DataFrame:
    """Pivot the four directions into columns for each reporter and partner, filling missing ones with 0.

    The same aggregation selects the latest revision, so the reports need not be deduplicated first.
    """
    return reports.groupBy(*FLOW_KEY).agg(
        *(
            coalesce(
                latest_report(col("direction") == direction)["value"], lit(0.0)
            ).alias(column)
            for direction, column in DIRECTIONS.items()
        )
    )


def with_net_flows(pivoted_reports: DataFrame) -> DataFrame:
    """Add exports net of re-exports, imports net of re-imports, and the resulting trade balance."""
    net_export = col("export_value") - col("re_export")
    net_import = col("import_value") - col("re_import")
    return pivoted_reports.withColumns(
        {
            "net_export": net_export,
            "net_import": net_import,
            "net_trade": net_export - net_import,
        }
    )


def unpivot_measures(net_reports: DataFrame) -> DataFrame:
    """Unpivot net reports to long format, with a row for each of the four reported and three net measures."""
    renamed = net_reports.withColumnsRenamed(
        {"import_value": "import", "export_value": "export"}
    )
    return renamed.unpivot(FLOW_KEY, None, "measure", "value")


def get_country_roles(reports: DataFrame) -> DataFrame:
    """Return every country in the reports, flagging whether it appears as a reporter and as a partner."""
    endpoints = reports.select(
        posexplode(array("geo_from", "geo_to")).alias("end", "geo")
    )
    return (
        endpoints.where(col("geo") != WORLD)
        .groupBy("geo")
        .agg(
            bool_or(col("end") == 0).alias("is_reporter"),
            bool_or(col("end") == 1).alias("is_partner"),
        )
    )

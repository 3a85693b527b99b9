"""Parse the raw pages of the API's area and commodity code lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline

from flowgravity.settings import ALL_GOODS_CODE
from flowgravity.sources.documents import with_json_document

AREAS, COMMODITIES = "areas", "commodities"

_PAGE_SCHEMA = "struct<results: array<struct<id: string, text: string>>>"


def is_at_commodity_level(code: Column, length: int = 2) -> Column:
    """Return whether a code has the given length (2 for an HS chapter) or is an all-goods aggregate."""
    return (F.length(code) == length) | code.isin("ALL", ALL_GOODS_CODE)


def parse_code_lists(pages_df: DataFrame) -> DataFrame:
    """Parse pages into one row per list and ID, keeping the minimum text for duplicate IDs."""
    entries_df = with_json_document(pages_df, col("body"), _PAGE_SCHEMA).select(
        "list_name", inline("document.results")
    )
    return (
        entries_df.where(col("id").isNotNull())
        .groupBy("list_name", col("id").alias("entry_id"))
        .agg(F.min("text").alias("entry_text"))
        .withColumn(
            "top_level",
            (col("list_name") == COMMODITIES) & is_at_commodity_level(col("entry_id")),
        )
    )


def unreadable_pages(pages_df: DataFrame) -> DataFrame:
    """Return the pages that fail to parse and must be fetched again."""
    parsed_df = with_json_document(pages_df, col("body"), _PAGE_SCHEMA)
    return parsed_df.where(col("document").isNull()).drop("document")

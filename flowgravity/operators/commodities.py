"""Commodity labels and export rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count,
    count_if,
    desc_nulls_last,
    lit,
    raise_error,
    row_number,
    when,
)

from flowgravity.functions.text import normalize_code, parse_amount, split_code_label

BILLION = 1e9


def code_labels(requests: DataFrame) -> DataFrame:
    """Extract one label per commodity code from request texts of the form ``CODE - label``."""
    texts = (
        requests.select("request_text")
        .where(col("request_text").isNotNull())
        .distinct()
    )
    parsed = texts.select(split_code_label(col("request_text")).alias("entry")).select(
        "entry.*"
    )
    return parsed.groupBy("code").agg(F.min("label").alias("label"))


def label_products(df: DataFrame, labels: DataFrame, strict: bool = False) -> DataFrame:
    """Add each product's ``label``. An unmatched product gets null, or fails the job if ``strict``."""
    joined = df.join(labels, col("product") == col("code"), "left")
    if strict:
        unmatched_error = raise_error(concat(lit("no label for product "), "product"))
        joined = joined.withColumn(
            "label", when(col("code").isNull(), unmatched_error).otherwise(col("label"))
        )
    return joined.drop("code")


def label_product_numbers(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``product_no`` and its ``label``, joining on the numeric code so that ``01`` matches ``1``."""
    lookup = labels.groupBy(normalize_code(col("code")).alias("product_no")).agg(
        F.min("label").alias("label")
    )
    return df.withColumn("product_no", normalize_code(col("product"))).join(
        lookup, "product_no", "left"
    )


def total_exports(records: DataFrame) -> DataFrame:
    """Sum exports in billions per commodity description.

    ``known_billions`` ignores missing values, while ``export_billions`` is null if any value is missing.
    """
    exports = records.where(col("rg_desc") == "Export").withColumn(
        "amount", parse_amount(col("trade_value"))
    )
    n_missing = count_if(col("amount").isNull())
    known_billions = F.sum("amount") / BILLION
    return exports.groupBy("cmd_desc").agg(
        count("*").alias("n_records"),
        n_missing.alias("n_missing"),
        known_billions.alias("known_billions"),
        when(n_missing == 0, known_billions).alias("export_billions"),
    )


def top_commodities(
    totals: DataFrame, n: int = 20, measure: str = "export_billions"
) -> DataFrame:
    """Return the top ``n`` commodities by ``export_billions`` or ``known_billions``.

    Only the top ``n`` rows of each partition are merged.
    """
    sort_order = [desc_nulls_last(measure), asc_nulls_last("cmd_desc")]
    rank = row_number().over(Window.orderBy(*sort_order)).alias("place")
    return totals.orderBy(*sort_order).limit(n).select(rank, "cmd_desc", measure)

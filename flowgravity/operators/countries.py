"""Map country names and two-letter codes to three-letter codes using a lookup table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    get,
    lit,
    regexp_like,
    size,
    try_reflect,
    when,
)

from flowgravity.functions.literals import literal_array
from flowgravity.runtime import collect_bounded, with_pushdown_barrier

# The lookup table has one row per three-letter code.
MAX_DICTIONARY_ROWS = 26**3


def _name_patterns(codes: DataFrame) -> Column:
    """Return the lookup table's valid regexes as an array literal. They are validated in the JVM, where they run."""
    compiled = try_reflect(
        lit("java.util.regex.Pattern"), lit("compile"), col("name_pattern")
    )
    valid_df = codes.where(compiled.isNotNull()).select(
        "iso3", concat(lit("(?is)"), "name_pattern").alias("pattern")
    )
    rows = collect_bounded(valid_df, MAX_DICTIONARY_ROWS, "countries in the dictionary")
    return literal_array(
        (row.asDict() for row in rows), "struct<iso3: string, pattern: string>"
    )


def match_country_names(df: DataFrame, name_col: str, codes: DataFrame) -> DataFrame:
    """Add ``n_matches``, the number of patterns matching ``name_col``, and ``geo`` if exactly one matches.

    Every row is tested against every pattern, so this is intended for tables with distinct names.
    """
    matches = F.filter(
        _name_patterns(codes),
        lambda country: regexp_like(col(name_col), country["pattern"]),
    )
    geo = when(size("found") == 1, get("found", 0)["iso3"])
    matched_df = with_pushdown_barrier(df, "found", matches).withColumns(
        {"geo": geo, "n_matches": size("found").cast("long")}
    )
    return matched_df.drop("found")


def country_name_to_code(df: DataFrame, name_col: str, codes: DataFrame) -> DataFrame:
    """Add ``geo`` to a table of any size, matching each distinct name once. Unmatched or ambiguous names get null."""
    return df.join(
        match_country_names(df.select(name_col).distinct(), name_col, codes).drop(
            "n_matches"
        ),
        name_col,
        "left",
    )


def convert_country_code(df: DataFrame, iso2_col: str, codes: DataFrame) -> DataFrame:
    """Add ``geo``, the three-letter code for ``iso2_col``, or null unless exactly one lookup row matches."""
    geo = when(count("*") == 1, F.min("iso3")).alias("geo")
    return df.join(
        codes.groupBy(col("iso2").alias(iso2_col)).agg(geo), iso2_col, "left"
    )

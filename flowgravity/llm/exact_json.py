"""Round-trip JSON through variants without losing numeric precision or ignoring trailing content.

Variants round numbers that have an exponent or more than 38 digits, and the variant parser ignores anything after the
first value. Both are handled with a *sentinel*: a string that cannot occur in the text, such as a hash of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_replace,
    try_parse_json,
    try_variant_get,
    when,
)

from flowgravity.runtime import with_pushdown_barrier

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_EXACT_NUMBER_PATTERN = r"(?!-?(?:[0-9.]{39}|[0-9.]++[eE]))[-0-9.]++"
_NUMBER_PATTERN = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+"
_NEXT_INEXACT_PATTERN = rf'(?s)\G((?:[^"0-9-]++|{_STRING_PATTERN}|{_EXACT_NUMBER_PATTERN})*+)({_NUMBER_PATTERN})(?!\s*+:)'


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column, sentinel: Column
) -> DataFrame:
    """Parse ``text`` into a variant column, encoding numbers that would be rounded as sentinel-prefixed strings.

    The result is null unless the entire text is a single JSON value with no duplicate keys.
    """
    escaped = regexp_replace(
        text, lit(_NEXT_INEXACT_PATTERN), concat(lit('$1"'), sentinel, lit('$2"'))
    )
    parsed_df = with_pushdown_barrier(
        df,
        output_col,
        try_parse_json(concat(lit("["), escaped, lit(',"'), sentinel, lit('"]'))),
    )
    is_fully_parsed = try_variant_get(output_col, "$[1]", "string") == sentinel
    return with_pushdown_barrier(
        parsed_df,
        output_col,
        when(is_fully_parsed, try_variant_get(output_col, "$[0]", "variant")),
    )


def restore_numbers(serialized: Column, sentinel: Column) -> Column:
    """Restore the original number literals in text serialized from a ``with_parsed_json`` variant."""
    pattern = concat(lit('"'), sentinel, lit('([^"]*)"|^'), sentinel)
    return when(
        serialized.contains(sentinel), regexp_replace(serialized, pattern, lit("$1"))
    ).otherwise(serialized)

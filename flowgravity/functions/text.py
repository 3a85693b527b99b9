"""Parsers for years, amounts, codes and headers in string columns. Malformed input becomes null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    collect_list,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring,
    when,
)

from flowgravity.functions.numeric import finite_or_null
from flowgravity.settings import YEARS

_DECIMAL_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def _is_digit(character: Column) -> Column:
    return character.between("0", "9")


def parse_year(text: Column) -> Column:
    """Parse a year of exactly four digits. Values in ``YEARS`` skip the slower regex match."""
    return when(
        text.isin(*map(str, YEARS)) | text.rlike(r"^[0-9]{4}\z"), text.try_cast("int")
    )


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer written as digits with an optional sign."""
    return when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("long"))


def parse_amount(text: Column) -> Column:
    """Parse a finite decimal number. A plain cast would also accept ``NaN``, ``1d``, ``0x1p3`` and stray tabs.

    None of those both starts with 1-9 and ends in a digit, so most amounts can skip the regex match.
    """
    is_fast_path = (text >= "1") & (text < ":") & _is_digit(substring(text, -1, 1))
    return finite_or_null(
        when(is_fast_path | text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    )


def split_code_label(text: Column) -> Column:
    """Split text into a (code, label) struct: ``07 - Roots - dried`` becomes (``07``, ``Roots``)."""
    parts = split(text, " - ", 3)
    return struct(get(parts, 0).alias("code"), get(parts, 1).alias("label"))


def normalize_code(code: Column) -> Column:
    """Strip leading zeros from a numeric code of any length."""
    return when(code.rlike(r"^[0-9]+\z"), regexp_replace(code, r"^0+(?=[0-9])", ""))


def parse_header_name(heading: Column, column_name: Column) -> Column:
    """Parse a membership column's header into (year, attribute): ``is_eu_41`` under ``2004`` is (2004, ``eu``)."""
    attribute = regexp_extract(column_name, r"(?s)^is_(.+)_[0-9]+\z", 1)
    return struct(
        parse_year(substring(heading, 1, 4)).alias("year"),
        nullif(attribute, lit("")).alias("attribute"),
    )


def concat_ordered(text: Column, separator: str, *order_by: Column | str) -> Column:
    """Aggregate: concatenate the strings of a small group, sorted by ``order_by``."""
    sorted_items = sort_array(
        collect_list(struct(struct(*order_by).alias("rank"), text.alias("text")))
    )
    return array_join(sorted_items["text"], separator)

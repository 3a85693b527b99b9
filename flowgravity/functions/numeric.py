"""Numeric expressions and aggregates with the study's handling of null, zero and non-finite values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    get,
    lit,
    nanvl,
    shiftright,
    sort_array,
    try_divide,
    when,
)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number and propagates it through sums."""
    return nanvl(value, lit(None).cast("double"))


def finite_or_null(value: Column) -> Column:
    """Replace infinite and NaN values with null.

    Modulo infinity preserves finite values and maps the rest to NaN, so ``value`` is evaluated only once.
    """
    return nan_to_null(value % math.inf)


def zero_to_null(value: Column) -> Column:
    """Replace zero with null, since zero in a trade report means that nothing was reported."""
    return when(value != 0, value)


def mirror_mean(exporter_value: Column, importer_value: Column) -> Column:
    """Average the two mirror values, ignoring nulls and zeros but not negatives. Null if neither was reported."""
    exported = zero_to_null(exporter_value)
    imported = zero_to_null(importer_value)
    return coalesce((exported + imported) / 2, exported, imported)


def sum_where(condition: Column, value: Column) -> Column:
    """Aggregate: sum ``value`` over the rows that match the condition, or return 0 if none match."""
    return F.sum(when(condition, value).otherwise(0.0))


def small_group_median(value: Column) -> Column:
    """Aggregate: compute the exact median of a bounded group. Several times faster than ``median`` over many groups."""
    sorted_values = sort_array(collect_list(value))
    count = F.count(value)
    lower, upper = (
        get(sorted_values, shiftright(count - offset, 1).cast("int"))
        for offset in (1, 0)
    )
    return (lower + upper) / 2


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate: compute the weighted mean of the non-null values, or return null if there are none."""
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))

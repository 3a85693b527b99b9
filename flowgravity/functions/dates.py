"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, make_date, when


def month_start(year: Column, month: Column) -> Column:
    """Return the first day of the month, or null if the year or month is out of range."""
    is_valid = year.between(1, 9999) & month.between(1, 12)
    return make_date(when(is_valid, year), month, lit(1))

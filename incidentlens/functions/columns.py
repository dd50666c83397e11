"""Column expressions shared by the reports. All are Spark built-ins, so they stay in codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_int(col: Column | str) -> Column:
    """Turn a double into an integer by truncating toward zero (7.93 -> 7, never rounded)."""
    return F.col(col).cast("int") if isinstance(col, str) else col.cast("int")


def percent_of(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator * 100`` in doubles, dividing first; null when dividing by zero.

    Dividing first matters for truncated rates: 29 / 100 * 100 is 28.999... and truncates to 28.
    """
    return F.try_divide(_col(numerator), _col(denominator)) * F.lit(100)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double, null when the denominator is 0 or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator))


def month_index(year: Column | str, month: Column | str) -> Column:
    """Months since year 0, so consecutive calendar months differ by one across year ends."""
    return _col(year).cast("int") * F.lit(12) + _col(month).cast("int") - F.lit(1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c

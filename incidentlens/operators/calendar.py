"""Calendar-month windows over per-district monthly totals.

Windows are partitioned by district and ordered by a month index (months since year 0), so a
frame of twelve calendar months crosses year ends and skips nothing when a month has no row.
The input is a monthly aggregate (districts x months), never raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidentlens.functions.columns import month_index

MONTH_INDEX = "_month_index"


def valid_calendar_rows(counts: DataFrame) -> DataFrame:
    """Rows with a non-null year and a month from 1 to 12."""
    return counts.where(F.col("year").isNotNull() & F.col("month").between(1, 12))


def with_month_index(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH_INDEX, month_index("year", "month"))


def trailing_months(keys: Sequence[str], months: int):
    """Frame of the ``months`` calendar months ending with the current row's month."""
    return Window.partitionBy(*keys).orderBy(MONTH_INDEX).rangeBetween(-(months - 1), 0)


def previous_month(keys: Sequence[str]):
    """Frame holding only the calendar month just before the current one, if it has a row."""
    return Window.partitionBy(*keys).orderBy(MONTH_INDEX).rangeBetween(-1, -1)


def value_in_frame(col: str, frame) -> Column:
    """The one value in a frame of at most one row, null if the frame is empty."""
    return F.max(col).over(frame)

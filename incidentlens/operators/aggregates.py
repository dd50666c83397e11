"""Aggregation building blocks.

The central one is :func:`yearly_mean`: sum a measure per key and year, average those yearly
sums per key, truncate. Both steps are hash aggregations with a partial (map-side) phase, so
only one row per key, year and input partition crosses the first shuffle, however skewed the
keys are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens.functions.columns import truncate_to_int

YEARLY_SUM = "_yearly_sum"


def yearly_sums(df: DataFrame, keys: Sequence[str], period: str = "year", measure: str = "value") -> DataFrame:
    """Sum ``measure`` per key and period. Nulls add nothing; a group of only nulls sums to null."""
    return df.groupBy(*keys, period).agg(F.sum(measure).alias(YEARLY_SUM))


def mean_of_yearly_sums(yearly: DataFrame, keys: Sequence[str], name: str, wide: bool = False) -> DataFrame:
    """Average the yearly sums per key and truncate toward zero.

    Years whose sum is null (no non-null value) are not counted; a zero sum is. A null period
    is a period of its own. The result is null when every yearly sum is null.
    It is an int, which raises beyond 2,147,483,647, or a bigint if ``wide``.
    """
    mean = F.avg(YEARLY_SUM)
    return yearly.groupBy(*keys).agg((mean.cast("long") if wide else truncate_to_int(mean)).alias(name))


def yearly_mean(
    df: DataFrame,
    keys: Sequence[str],
    name: str,
    period: str = "year",
    measure: str = "value",
    wide: bool = False,
) -> DataFrame:
    """Mean yearly total of ``measure`` per key, truncated to an int (a bigint if ``wide``): columns ``keys + [name]``.

    It is computed from the rows, never from a finer report, so it can exceed the sum of its
    parts' truncated means. Labels group exactly as written and null keys form a group.
    """
    return mean_of_yearly_sums(yearly_sums(df, keys, period, measure), keys, name, wide)


def rollup_sum(report: DataFrame, key: str, measure: str, name: str) -> DataFrame:
    """Re-aggregate a finished report to a coarser key by summing its (already truncated) values."""
    return report.groupBy(key).agg(F.sum(measure).alias(name))


def group_total(df: DataFrame, keys: Sequence[str], name: str = "total", measure: str = "value") -> DataFrame:
    """Plain sum of ``measure`` per key; null when every value of the group is null."""
    return df.groupBy(*keys).agg(F.sum(measure).alias(name))

"""Shares of a total, over a whole report or within a group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlens.functions.columns import ratio


def with_share_of_total(report: DataFrame, measure: str, name: str = "share") -> DataFrame:
    """Add ``measure / sum(measure over the whole report)``.

    The grand total is a scalar subquery over the same aggregate; at run time Spark reuses the
    report's shuffle for it, so the input is scanned once and no row is moved to a single task.
    Null where the measure is null, and everywhere when the total is zero.
    """
    total = report.agg(F.sum(measure)).scalar()
    return report.withColumn(name, ratio(F.col(measure), total))


def with_share_within(report: DataFrame, measure: str, group: Sequence[str], name: str = "share") -> DataFrame:
    """Add ``measure / sum(measure)`` over the report rows of the same ``group``.

    The window is partitioned by the group, so each task holds one group's report rows
    (a handful of categories), never the input rows.
    """
    w = Window.partitionBy(*group)
    return report.withColumn(name, ratio(F.col(measure), F.sum(measure).over(w)))

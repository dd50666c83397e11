"""Orderings, top-k and ranks with a fixed tie order, so a cut at k is deterministic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_rows(df: DataFrame, order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k in a ``position`` column placed first.

    ``orderBy().limit()`` plans as a distributed top-k (each partition keeps its best k, then
    the partial results merge), so only k rows per partition move. Numbering then runs over
    at most k rows.
    """
    best = df.orderBy(*order).limit(k)
    numbered = best.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(position, *df.columns)


def top_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, position: str = "position"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k within the group.

    Spark plans the filter on ``row_number`` as a window group limit: every map task keeps at
    most k rows per group before the shuffle, so a hot group costs k rows, not all of its rows.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w).cast("int")).where(F.col(position) <= k)


def with_competition_rank(report: DataFrame, measure: str, name: str = "rank") -> DataFrame:
    """Rank rows by ``measure`` descending with ties sharing a rank (1, 1, 3); null measure, null rank.

    The report has one row per district, so the unpartitioned window sees a few dozen rows.
    """
    w = Window.orderBy(F.col(measure).desc_nulls_last())
    return report.withColumn(
        name, F.when(F.col(measure).isNotNull(), F.rank().over(w)).cast("int")
    )

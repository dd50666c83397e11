"""Months in which a district's incidents of an offence group moved to a lastingly other level."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.functions.columns import month_index
from incidentlens.plans.cleaning import clean_incident_counts
from incidentlens.session import new_scratch_path
from incidentlens.sources.tables import Tables

#: Months that a level lasts at least.
SHORTEST_RUN = 12


def _medians(values: list[int], start: int) -> Iterator[tuple[int, int, float]]:
    """(end, distance, median) of values[start:end] for every end; distance sums up the differences from the median."""
    ordered: list[int] = []
    distance = 0
    for end, value in enumerate(values[start:], start + 1):
        n = len(ordered)
        if n:
            # The sum grows by how far the value lies outside the middle of the others.
            low, high = ordered[(n - 1) // 2], ordered[n // 2]
            distance += max(low - value, value - high, 0)
        ordered.insert(bisect_left(ordered, value), value)
        yield end, distance, (ordered[n // 2] + ordered[(n + 1) // 2]) / 2


def best_cut(values: list[int], shortest: int = SHORTEST_RUN) -> list[tuple[int, float, float]]:
    """(start, median before, median after) of each run but the first, in the best cut of a series.

    Of n values cut at k places, with D the sum of all differences from the runs' medians, the best cut has
    the least ``n * ln(D) + 2 * k * ln(n)``. Both sides are compared as whole numbers, so that equal cuts tie:
    ties go to fewer shifts, then to the earlier ones.
    """
    n = len(values)
    runs = {(start, end): (distance, median) for start in range(n) for end, distance, median in _medians(values, start) if end - start >= shortest}
    # For each end, the best cut up to there with a given number of shifts.
    cuts = {end: (runs[0, end][0], ()) for end in range(shortest, n + 1)}
    best, score = (), None
    shifts = 0
    while n in cuts:
        distance, places = cuts[n]
        value = distance**n * n ** (2 * shifts)
        if score is None or value < score:
            best, score = places, value
        longer = {}
        for end in range(shortest, n + 1):
            options = [(cuts[at][0] + runs[at, end][0], (*cuts[at][1], at)) for at in range(shortest, end - shortest + 1) if at in cuts]
            if options:
                longer[end] = min(options)
        cuts, shifts = longer, shifts + 1
    bounds = [0, *best, n]
    medians = [runs[run][1] for run in zip(bounds, bounds[1:])] if n >= shortest else []
    return list(zip(best, medians, medians[1:]))


def _shifts(batches: Iterator[pa.RecordBatch], first: int, months: int) -> Iterator[pa.RecordBatch]:
    """(borough, major_category, year, month, before, after) of (borough, major_category, [(at, total)])."""
    names = ["borough", "major_category", "year", "month", "before", "after"]
    types = [pa.string(), pa.string(), pa.int32(), pa.int32(), pa.float64(), pa.float64()]
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            values = [0] * months
            for point in row["points"]:
                values[point["at"] - first] = point["total"]
            found += [(row["borough"], row["major_category"], (first + at) // 12, (first + at) % 12 + 1, before, after) for at, before, after in best_cut(values)]
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*found) if found else [[]] * 6, types)], names)


def level_shift_months(clean: DataFrame) -> DataFrame:
    """(borough, major_category, year, month, before, after) for each shift in the monthly sums of ``clean`` counts.

    Every series runs from the table's first month to its last, with 0 for months without rows. It is cut
    into runs of at least a year by :func:`best_cut`; ``before`` and ``after`` are the medians of the runs
    that meet in that month.
    """
    at = month_index("year", "month")
    span = clean.agg(F.min(at).alias("first"), F.max(at).alias("last")).first()
    first, months = (span.first, span.last - span.first + 1) if span.first is not None else (0, 0)
    monthly = clean.groupBy("borough", "major_category", at.alias("at")).agg(F.sum("value").alias("total"))
    # A series has one point for each calendar month.
    series = monthly.groupBy("borough", "major_category").agg(F.collect_list(F.struct("at", "total")).alias("points"))
    return series.mapInArrow(lambda batches: _shifts(batches, first, months), "borough string, major_category string, year int, month int, before double, after double")


def level_shift_months_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The level shifts of all districts and offence groups, on the clean table of counts."""
    return level_shift_months(clean_incident_counts(Tables(spark, tables_dir).counts, new_scratch_path(spark, "clean_counts"))[0])

"""Level shifts against a search through every cut of short series."""

from __future__ import annotations

import random
from itertools import combinations
from statistics import median

from incidentlens.plans.level_shifts import best_cut, level_shift_months

CLEAN = "borough string, major_category string, value int, year int, month int"


def every_cut(values: list[int], shortest: int) -> list[tuple[int, float, float]]:
    n, found = len(values), []
    for k in range(n // shortest):
        for places in combinations(range(1, n), k):
            runs = [values[a:b] for a, b in zip((0, *places), (*places, n))]
            if min(map(len, runs)) >= shortest:
                distance = sum(abs(2 * v - int(2 * median(run))) for run in runs for v in run) // 2
                found.append((distance**n * n ** (2 * k), k, places, [median(run) for run in runs]))
    _, _, places, medians = min(found, default=(0, 0, (), []))
    return list(zip(places, medians, medians[1:]))


def test_cuts_match_exhaustive_search():
    pick = random.Random(1)
    shifts = 0
    for _ in range(400):
        level, values = 5, []
        for _ in range(pick.randint(0, 16)):
            level = pick.choice([level] * 4 + [0, 9, 30])
            values.append(level + pick.randint(0, pick.choice([0, 1, 4])))
        found = best_cut(values, 3)
        shifts += len(found)
        assert found == every_cut(values, 3)
        assert best_cut([7 * v for v in values], 3) == [(at, 7 * a, 7 * b) for at, a, b in found]
    assert shifts > 100


def test_shifts_of_a_table(spark):
    # From 2014 to 2016: one district doubles in April 2015, another has no counts after 2014.
    rows = [("x", "m", 10 + month % 2 + 12 * ((year, month) >= (2015, 4)), year, month) for year in (2014, 2015, 2016) for month in range(1, 13)]
    rows += [("y", "m", 4, 2014, month) for month in range(1, 13)] * 2
    found = level_shift_months(spark.createDataFrame(rows, CLEAN)).collect()
    assert sorted(map(tuple, found)) == [("x", "m", 2015, 4, 11.0, 22.0), ("y", "m", 2015, 1, 8.0, 0.0)]
    assert level_shift_months(spark.createDataFrame([], CLEAN)).count() == 0
    assert level_shift_months(spark.createDataFrame(rows[:23], CLEAN)).count() == 0

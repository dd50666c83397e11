"""Concentration of incidents, against a plain count over sorted areas."""

from __future__ import annotations

from collections import defaultdict
from incidentlens.plans.concentration import incident_concentration


def expected(rows) -> set[tuple]:
    totals = defaultdict(lambda: defaultdict(int))
    for r in rows:
        totals[r.borough, r.year][r.lsoa_code] += r.value
    out = set()
    for (borough, year), areas in totals.items():
        incidents, taken, n = sum(areas.values()), 0, 0
        for total in sorted(areas.values(), reverse=True):
            if 2 * taken >= incidents:
                break
            taken, n = taken + total, n + 1
        out.add((borough, year, len(areas), incidents, n if incidents else None, n / len(areas) if incidents else None))
    return out


def test_hand_written_districts(spark):
    rows = [("N", 2014, "A", 5), ("N", 2014, "A", 1), ("N", 2014, "B", 3), ("N", 2014, "C", 3), ("N", 2014, "D", 0), ("S", 2014, "A", 0)]
    rows += [("E", 2015, area, 2) for area in "ABCDE"]
    found = {tuple(r) for r in incident_concentration(spark.createDataFrame(rows, "borough string, year int, lsoa_code string, value int")).collect()}
    assert found == {("N", 2014, 4, 12, 1, 0.25), ("S", 2014, 1, 0, None, None), ("E", 2015, 5, 10, 3, 0.6)}

"""Areas with incidents, estimated from sketches, against exact numbers."""

from __future__ import annotations

import random

from incidentlens.plans.spread import area_sketches, areas_seen_in_period

CLEAN = "lsoa_code string, major_category string, minor_category string, value int, year int, month int"


def test_estimates_are_close_for_any_span(spark):
    pick = random.Random(1)
    rows = [("A", "m", "rare", 0, 2014, 5)]
    for minor, areas in (("rare", 15), ("common", 4000)):
        for k in (0, 1, 2, 11, 12, 20):
            for _ in range(areas // 2):
                rows.append((f"E{pick.randrange(areas)}", "m", minor, pick.choice([0, 1, 9]), 2015 + k // 12, k % 12 + 1))
    sketches = area_sketches(spark.createDataFrame(rows, CLEAN)).cache()
    for months in (12, 3):
        found = areas_seen_in_period(sketches, months).collect()
        assert len(found) == 13
        for r in found:
            end = 12 * r.year + r.month
            for estimate, span in ((r.areas_month, 1), (r[f"areas_{months}_months"], months)):
                exact = len({x[0] for x in rows if x[2] == r.minor_category and x[3] > 0 and end - span < 12 * x[4] + x[5] <= end})
                assert abs(estimate - exact) <= 0.05 * exact

"""The protected release, attacked by trying all other values that hidden figures could have."""

from __future__ import annotations

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from incidentlens.plans.protected_release import hide_small_figures, protected_area_release, solvable_slices

AREAS = "major_category string, minor_category string, year int, borough string, lsoa_code string, incidents long"


def exposed(values: dict, hidden: set) -> bool:
    """Whether a hidden figure can be worked out: values by (borough, area), (borough, None) and (None, None).

    Where the sums leave any freedom, they also leave a change by one of one or two areas.
    """
    leaves = [k for k in values if k[1] and k in hidden]
    seen = {k: set() for k in hidden}
    for change in product((-1, 0, 1), repeat=len(leaves)):
        if sum(map(abs, change)) > 2:
            continue
        moved = values | {k: values[k] + c for k, c in zip(leaves, change)}
        for k in values:
            if k[0] and not k[1]:
                moved[k] = sum(v for (b, area), v in moved.items() if b == k[0] and area)
        moved[None, None] = sum(v for (b, area), v in moved.items() if b and not area)
        if min(moved.values()) >= 0 and all(moved[k] == values[k] for k in values if k not in hidden):
            for k in hidden:
                seen[k].add(moved[k])
    return any(len(s) == 1 for s in seen.values())


def made_up_areas() -> list[tuple]:
    pick = random.Random(1)
    rows = []
    for year in range(400):
        for district in range(pick.randint(1, 4)):
            for area in range(pick.randint(1, 3)):
                rows.append(("m", "n", year, f"d{district}", f"d{district}a{area}", pick.choice([0, 0, 0, 1, 4, 5, 9, 30][pick.randint(0, 5) :])))
    return rows


def test_no_hidden_figure_can_be_worked_out_and_none_is_hidden_needlessly(spark):
    figures = hide_small_figures(spark.createDataFrame(made_up_areas(), AREAS)).cache()
    assert solvable_slices(figures).isEmpty()
    slices: dict[int, list] = {}
    for r in figures.collect():
        slices.setdefault(r.year, []).append(r)
    assert len(slices) == 400
    for rows in slices.values():
        values = {(r.borough, r.lsoa_code): r.incidents for r in rows}
        hidden = {(r.borough, r.lsoa_code) for r in rows if r.hidden}
        small = {k for k, v in values.items() if 1 <= v <= 4}
        assert small <= hidden and not exposed(values, hidden)
        for k in hidden - small:
            assert exposed(values, hidden - {k})


def test_the_check_agrees_with_trying_all_values(spark):
    pick = random.Random(2)
    figures = hide_small_figures(spark.createDataFrame(made_up_areas(), AREAS)).collect()
    # Hide figures at random instead.
    rows = [(*r[:6], pick.random() < 0.4) for r in figures]
    frame = spark.createDataFrame(rows, AREAS + ", hidden boolean")
    found = {r.year for r in solvable_slices(frame).collect()}
    for year in range(400):
        own = [r for r in rows if r[2] == year]
        assert (year in found) == exposed({(r[3], r[4]): r[5] for r in own}, {(r[3], r[4]) for r in own if r[6]}), own


def test_release_holds_no_hidden_value(spark, tmp_path, monkeypatch):
    clean = spark.createDataFrame([("A", "x", "m", "n", 3, 2015), ("B", "x", "m", "n", 40, 2015), ("C", "y", "m", "n", 7, 2015)], "lsoa_code string, borough string, major_category string, minor_category string, value int, year int")
    released = protected_area_release(clean, f"{tmp_path}/release")
    assert {(r.borough, r.lsoa_code, r.incidents, r.hidden) for r in released.collect()} == {
        ("x", "A", None, True), ("x", "B", None, True), ("y", "C", 7, False), ("x", None, 43, False), ("y", None, 7, False), (None, None, 50, False),
    }
    careless = lambda areas: hide_small_figures(areas).withColumn("hidden", F.col("incidents") == 3)
    monkeypatch.setattr("incidentlens.plans.protected_release.hide_small_figures", careless)
    with pytest.raises(ValueError, match="worked out"):
        protected_area_release(clean, f"{tmp_path}/careless")
    assert not (tmp_path / "careless").exists()

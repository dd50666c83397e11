"""Areas grouped by their mix of offences, on a few hand-written rows."""

from __future__ import annotations

import tempfile

import numpy as np

from incidentlens.plans.offence_groups import group_areas

DDL = "lsoa_code string, major_category string, minor_category string, value int"


def test_like_mixes_share_a_group(spark):
    rows = []
    for kind in range(6):
        for n in range(1, 5):
            area = f"{kind}-{n}"
            rows += [(area, "Theft", f"type {kind}", 90 * n), (area, "Fraud", "Card", 10 * n + n % 2)]
    rows += [("empty", "Theft", "type 0", 0)]
    path = tempfile.mkdtemp(prefix="groups-") + "/t"
    found = {r.lsoa_code: r for r in group_areas(spark.createDataFrame(rows, DDL), path).collect()}
    assert len(found) == 24 and found["3-2"].incidents == 200
    groups = [{found[f"{kind}-{n}"].group_no for n in range(1, 5)} for kind in range(6)]
    assert all(len(g) == 1 for g in groups) and set().union(*groups) == {1, 2, 3, 4, 5, 6}
    means = spark.read.parquet(f"{path}/groups").collect()
    assert sorted(r.areas for r in means) == [4] * 6
    assert all(np.isclose(sum(x.share for x in r.mean_profile), 1) for r in means)


def test_no_incidents(spark):
    path = tempfile.mkdtemp(prefix="groups-") + "/t"
    assert group_areas(spark.createDataFrame([("A", "Theft", "Shop", 0)], DDL), path).collect() == []
    assert group_areas(spark.createDataFrame([], DDL), path + "2").collect() == []

"""Work on whole rows moves numbers in place of labels and stays exact."""

from __future__ import annotations

from datetime import datetime
from incidentlens.plans.audits import dedupe_counts, duplicate_fact_rows
from incidentlens.sources.tables import COUNT_COLUMNS

LOADED = datetime(2020, 2, 1)
ROWS = [
    ("A1", "North", "Theft", "Shop", 3, 2020, 1, LOADED),
    ("A1", "North", "Theft", "Shop", 3, 2020, 1, LOADED),
    ("A1", None, "Theft", "Shop", 3, 2020, 1, LOADED),
    ("A1", None, "Theft", "Shop", 3, 2020, 1, LOADED),
    (None, None, None, None, None, None, None, LOADED),
    (None, None, None, None, None, None, None, LOADED),
    ("A2", "North ", "Theft", "Other", 1, 2020, 13, LOADED),
]


def _schema(columns):
    return ", ".join(f"{name} {kind}" for name, kind in columns)


def _counts(spark):
    return spark.createDataFrame(ROWS, _schema(COUNT_COLUMNS))


def _shuffled_labels(df):
    """The shuffles by area in the plan of ``df`` whose rows still have a label."""
    lines = [line for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines() if "RepartitionByExpression" in line]
    assert lines
    return [line for line in lines if "borough" in line]


def test_equal_rows_are_found_with_nulls(spark):
    counts = _counts(spark)
    assert sorted(map(tuple, dedupe_counts(counts).collect()), key=str) == sorted(set(ROWS), key=str)
    found = {tuple(r)[:8]: r.copies for r in duplicate_fact_rows(counts).collect()}
    assert found == {ROWS[0]: 2, ROWS[2]: 2, ROWS[4]: 2}

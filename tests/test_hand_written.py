"""Reports on a few hand-written rows: gaps at a year's end, null labels, ties and all-null groups."""

from __future__ import annotations

from datetime import datetime

from incidentlens.plans import areas, audits, breakdowns, trends
from incidentlens.sources.tables import COUNT_COLUMNS, REVISION_COLUMNS

DDL, REVISION_DDL = (", ".join(f"{n} {t}" for n, t in columns) for columns in (COUNT_COLUMNS, REVISION_COLUMNS))
LOADED = datetime(2016, 3, 1)


def row(area, borough, value, year, month, major="Theft", minor="Shop"):
    return (area, borough, major, minor, value, year, month, LOADED)


def test_change_needs_the_month_before(spark):
    rows = [row("A", "North", 4, 2014, 12), row("A", "North", 6, 2015, 1), row("A", "North", 9, 2015, 3), row("A", None, None, 2015, 1)]
    found = {tuple(r) for r in trends.month_over_month_change(spark.createDataFrame(rows, DDL)).collect()}
    assert found == {
        ("North", 2014, 12, 4, None, None), ("North", 2015, 1, 6, 4, 2), ("North", 2015, 3, 9, None, None), (None, 2015, 1, None, None, None),
    }


def test_rollup_levels_and_null_labels(spark):
    rows = [row("A", "North", 3, 2014, 1), row("A", "North", 4, 2015, 1), row("A", "North", 2, 2015, 1, minor=None), row("A", "North", None, 2015, 1, "Fraud", "Card")]
    found = {tuple(r) for r in breakdowns.category_rollup(spark.createDataFrame(rows, DDL)).collect()}
    assert found == {
        ("type", "Theft", "Shop", 3), ("type", "Theft", None, 2), ("type", "Fraud", "Card", None),
        ("group", "Theft", None, 4), ("group", "Fraud", None, None), ("all", None, None, 4),
    }


def test_area_means(spark):
    rows = [row("A", "North", 3, 2014, 1), row("A", "North", 4, 2015, 1), row("A", None, 5, 2015, 2), row("B", "North", None, 2015, 1)]
    found = {tuple(r) for r in areas.area_yearly_avg(spark.createDataFrame(rows, DDL)).collect()}
    assert found == {("A", "North", 3), ("A", None, 5), ("B", "North", None)}


def test_label_variants_and_repeated_rows(spark):
    rows = [row("A", "North", 1, 2014, 1), row("A", "North", 1, 2014, 1), row("A", "north ", 1, 2014, 2), row("A", None, 1, 2014, 2)]
    counts = spark.createDataFrame(rows, DDL)
    assert {tuple(r) for r in audits.label_variants(counts).collect()} == {("borough", "North", "north", 2), ("borough", "north ", "north", 1)}
    assert [r.copies for r in audits.duplicate_fact_rows(counts).collect()] == [2]

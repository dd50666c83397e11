"""Core reports: exact results on a hand-made edge case, and agreement with DuckDB SQL."""

from __future__ import annotations

import pytest
from comparison import assert_same_rows

from incidentlens.plans import reports as r
from incidentlens.sources.tables import COUNT_COLUMNS, Tables

COUNT_DDL = ", ".join(f"{n} {t}" for n, t in COUNT_COLUMNS)

# Invented rows: duplicates, zero and null values, month 13, a null district, an area with no
# census row, a district with zero residents, and a census code listed twice.
EDGE_COUNTS = [
    ("A1", "North", "Theft", "Shop", 10, 2020, 1),
    ("A1", "North", "Theft", "Shop", 10, 2020, 1),
    ("A2", "North", "Theft", "Shop", 5, 2021, 2),
    ("A2", "North", "Theft", "Other", 4, 2021, 1),
    ("A1", "North", "Drugs", "Other", 3, 2020, 2),
    ("A1", "North", "Drugs", "Other", 0, 2021, 2),
    ("A3", "North", "Drugs", "Other", 0, 2021, 2),
    ("B1", "South", "Theft", "Shop", 29, 2020, 13),
    ("B1", "South", "Theft", "Shop", None, 2021, 1),
    ("B2", "South", "Theft", "Shop", 0, 2020, 1),
    ("C1", "East", "Drugs", "Other", 7, 2020, 3),
    ("C1", "East", "Fraud", "Card", None, 2020, 4),
    ("D1", "West", "Theft", "Shop", 2, 2021, 3),
    ("E1", None, "Theft", "Shop", 1, 2021, 3),
]
EDGE_CENSUS = [
    ("A1", "a", None, 40),
    ("A2", "a", None, 30),
    ("A3", "a", None, 10),
    ("A3", "a", None, 10),
    ("B1", "b", None, 100),
    ("C1", "c", None, 0),
    ("E1", "e", None, 50),
    ("Z9", "z", None, 999),
]
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August",
               "September", "October", "November", "December"]


@pytest.fixture(scope="module")
def edge(spark):
    counts = spark.createDataFrame([row + (None,) for row in EDGE_COUNTS], COUNT_DDL)
    census = spark.createDataFrame(EDGE_CENSUS, "area_code string, area_name string, residents_2001 int, residents_2011 int")
    months = spark.createDataFrame(list(enumerate(MONTH_NAMES, start=1)), "month_id int, month_name string")
    return counts, census, months


def test_borough_category_avg_edge(edge):
    counts, _, _ = edge
    assert_same_rows(r.borough_category_avg(counts), [
        ("East", "Drugs", 7), ("East", "Fraud", None), ("North", "Drugs", 1), ("North", "Theft", 14),
        ("South", "Theft", 29), ("West", "Theft", 2), (None, "Theft", 1)])


def test_category_means_edge(edge):
    counts, _, _ = edge
    assert_same_rows(r.major_category_avg(counts), [("Drugs", 5), ("Fraud", None), ("Theft", 30)])
    assert_same_rows(r.minor_category_avg(counts), [
        ("Drugs", "Other", 5), ("Fraud", "Card", None), ("Theft", "Other", 4), ("Theft", "Shop", 28)])
    assert_same_rows(r.borough_profile(counts, "North"), [("Drugs", 1), ("Theft", 14)])
    assert_same_rows(r.borough_category_drilldown(counts, "North", "Theft"), [("Other", 4), ("Shop", 12)])
    assert r.borough_profile(counts, "Nowhere").count() == 0
    assert r.borough_profile(counts, "Nowhere").columns == ["major_category", "avgPerYear"]


def test_months_edge(edge):
    counts, _, months = edge
    assert_same_rows(r.monthly_totals(counts, months), [
        (2020, 1, "January", 20), (2020, 2, "February", 3), (2020, 3, "March", 7), (2020, 4, "April", None),
        (2021, 1, "January", 4), (2021, 2, "February", 5), (2021, 3, "March", 3)])
    assert_same_rows(r.monthly_seasonality(counts, months), [
        (1, "January", 12), (2, "February", 4), (3, "March", 5), (4, "April", None)])


def test_population_and_rate_edge(edge):
    counts, census, _ = edge
    assert_same_rows(r.borough_population(counts, census), [("East", 0), ("North", 90), ("South", 100), (None, 50)])
    assert_same_rows(r.borough_rate(counts, census), [("East", 7, 0, None), ("North", 15, 90, 16), ("South", 29, 100, 28)])


def test_shares_edge(edge):
    counts, _, _ = edge
    rows = r.major_category_share(counts).collect()
    assert [x.major_category for x in rows if x.averagePerYear is not None] == ["Drugs", "Theft"]
    shares = {x.major_category: x.share for x in rows}
    assert shares["Fraud"] is None and abs(shares["Drugs"] - 5 / 35) < 1e-12
    minor = {(x.major_category, x.minor_category): x.share for x in r.minor_category_share(counts).collect()}
    assert abs(minor[("Theft", "Shop")] - 28 / 37) < 1e-12


def test_profile_equals_category_avg_restricted(spark, odd_dir):
    counts = Tables(spark, odd_dir).counts
    full = r.borough_category_avg(counts).where("borough = 'Kingsmere Central'").drop("borough")
    assert sorted(map(tuple, full.collect()), key=str) == sorted(map(tuple, r.borough_profile(counts).collect()), key=str)

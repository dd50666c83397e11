"""Invariants between the reports on seeded dense data, independence from partitioning, and
the shape of the physical plans."""

from __future__ import annotations

import random

import pytest

from incidentlens.plans import reports as r
from incidentlens.sources.tables import COUNT_COLUMNS, Tables

COUNT_DDL = ", ".join(f"{n} {t}" for n, t in COUNT_COLUMNS)
BOROUGHS = ["North", "South", "East"]
CATEGORIES = {"Theft": ["Shop", "Bike", "Other"], "Drugs": ["Supply", "Possession"], "Fraud": ["Card"]}
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August",
               "September", "October", "November", "December"]


@pytest.fixture(scope="module")
def dense(spark):
    """Made-up dense facts: every area, type, year and month present, non-negative values."""
    rnd = random.Random(11)
    rows = []
    for b, borough in enumerate(BOROUGHS):
        for area in range(3):
            for major, minors in CATEGORIES.items():
                for minor in minors:
                    for year in (2015, 2016, 2017):
                        for month in range(1, 13):
                            rows.append((f"{borough[0]}{area}", borough, major, minor, rnd.randint(0, 9), year, month, None))
    counts = spark.createDataFrame(rows, COUNT_DDL)
    census = spark.createDataFrame(
        [(f"{b[0]}{a}", "x", None, 300 + 17 * a + 5 * i) for i, b in enumerate(BOROUGHS) for a in range(3)],
        "area_code string, area_name string, residents_2001 int, residents_2011 int",
    )
    months = spark.createDataFrame(list(enumerate(MONTH_NAMES, start=1)), "month_id int, month_name string")
    return counts, census, months


def as_dict(df, n_keys):
    return {tuple(row[:n_keys]): row[n_keys] for row in df.collect()}


def test_profile_is_category_avg_restricted(dense):
    counts, _, _ = dense
    r1 = as_dict(r.borough_category_avg(counts), 2)
    r4 = as_dict(r.borough_profile(counts, "South"), 1)
    assert r4 == {(m,): v for (b, m), v in r1.items() if b == "South"}


def test_rate_sums_truncated_means_and_truncates_percent(dense):
    counts, census, _ = dense
    r1 = as_dict(r.borough_category_avg(counts), 2)
    for row in r.borough_rate(counts, census).collect():
        assert row.avgCrimesPerYear == sum(v for (b, _), v in r1.items() if b == row.borough)
        assert row.rate == int(row.avgCrimesPerYear / row.population * 100)


def test_parent_minus_children_within_truncation(dense):
    counts, _, _ = dense
    r2 = as_dict(r.major_category_avg(counts), 1)
    r3 = as_dict(r.minor_category_avg(counts), 2)
    for (major,), parent in r2.items():
        children = [v for (m, _), v in r3.items() if m == major]
        assert 0 <= parent - sum(children) <= len(children) - 1


def test_grand_totals_differ_only_by_truncation(dense):
    counts, _, months = dense
    totals = {
        "major": sum(as_dict(r.major_category_avg(counts), 1).values()),
        "minor": sum(as_dict(r.minor_category_avg(counts), 2).values()),
        "month": sum(as_dict(r.monthly_seasonality(counts, months), 2).values()),
    }
    assert totals["major"] >= totals["minor"]
    assert abs(totals["major"] - totals["month"]) <= 12


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    counts = Tables(spark, odd_dir).counts
    base = sorted(map(tuple, r.borough_category_avg(counts).collect()), key=str)
    for n in (1, 7):
        again = sorted(map(tuple, r.borough_category_avg(counts.repartition(n)).collect()), key=str)
        assert again == base


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    counts = Tables(spark, sf001).counts
    plan = executed_plan(r.borough_category_drilldown(counts))
    assert "EqualTo(borough,Kingsmere Central)" in plan
    assert "EqualTo(major_category,Property Theft)" in plan


@pytest.mark.parametrize("report", ["borough_rate", "monthly_seasonality", "major_category_share"])
def test_core_plans_have_no_python_or_cartesian_steps(spark, sf001, report):
    t = Tables(spark, sf001)
    df = {
        "borough_rate": lambda: r.borough_rate(t.counts, t.census),
        "monthly_seasonality": lambda: r.monthly_seasonality(t.counts, t.months),
        "major_category_share": lambda: r.major_category_share(t.counts),
    }[report]()
    plan = executed_plan(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_top_k_plans_keep_k_rows_per_task(spark, sf001):
    from incidentlens.plans import areas, rankings

    t = Tables(spark, sf001)
    assert "WindowGroupLimit" in executed_plan(areas.area_hotspots(t.counts, t.census))
    assert "TakeOrderedAndProject" in executed_plan(rankings.top_minor_categories(t.counts))


def test_yearly_mean_aggregates_before_each_shuffle(spark, sf001):
    plan = executed_plan(r.borough_category_avg(Tables(spark, sf001).counts))
    assert "partial_sum(value" in plan and "partial_avg(_yearly_sum" in plan

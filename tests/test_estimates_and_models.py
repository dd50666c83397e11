"""Estimates within their error bounds; forecast accuracy on held-out months; anomaly flags
against a brute-force computation."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from incidentlens.plans import areas, estimates, seasonal_models
from incidentlens.sources.tables import COUNT_COLUMNS, Tables

COUNT_DDL = ", ".join(f"{n} {t}" for n, t in COUNT_COLUMNS)


def test_distinct_area_estimate_within_ten_percent(spark, odd_dir):
    counts = Tables(spark, odd_dir).counts
    exact = {r.borough: r.areas for r in areas.area_count_by_borough(counts).collect()}
    for r in estimates.approx_area_count_by_borough(counts).collect():
        if exact[r.borough] == 0:
            assert r.areas_estimate == 0
        else:
            assert abs(r.areas_estimate - exact[r.borough]) <= 0.1 * exact[r.borough]


def test_quantiles_within_rank_tolerance(spark, odd_dir):
    counts = Tables(spark, odd_dir).counts
    means = areas.area_yearly_avg(counts).where("avgPerYear IS NOT NULL").toPandas()
    for r in estimates.approx_area_avg_quantiles(counts).collect():
        values = sorted(means[means.borough.isna()] .avgPerYear if r.borough is None
                        else means[means.borough == r.borough].avgPerYear)
        n = len(values)
        assert r.areas == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ok = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(pos - target) <= 0.01 * n + 1 for pos in ok)


def synthetic_counts(spark, years: range, seed: int = 7):
    """Made-up monthly counts for two districts with a seasonal shape and a slow trend."""
    rnd = random.Random(seed)
    rows = []
    for borough, level in (("North", 400.0), ("South", 150.0)):
        for y in years:
            for m in range(1, 13):
                season = 1 + 0.3 * math.sin(2 * math.pi * (m - 1) / 12)
                trend = 1 + 0.02 * (y - years.start)
                mean = level * season * trend
                for area in range(4):
                    rows.append((f"{borough[0]}{area}", borough, "Theft", "Shop",
                                 max(0, int(rnd.gauss(mean / 4, math.sqrt(mean / 4)))), y, m, None))
    return spark.createDataFrame(rows, COUNT_DDL)


def test_forecast_beats_repeating_the_year_before(spark):
    full = synthetic_counts(spark, range(2012, 2019))
    forecast = seasonal_models.monthly_count_forecast(full).toPandas()
    totals = full.groupBy("borough", "year", "month").agg(F.sum("value").alias("total")).toPandas()
    earlier = totals.assign(year=totals.year + 1).rename(columns={"total": "earlier"})
    merged = forecast.merge(totals, on=["borough", "year", "month"]).merge(earlier, on=["borough", "year", "month"])
    assert len(forecast) == 48 and len(merged) == 24 and (merged.year == 2018).all()
    assert abs(merged.forecast - merged.total).sum() <= abs(merged.earlier - merged.total).sum()


def test_all_districts_are_forecast_for_the_same_months(spark):
    rows = [("A", "North", "Theft", "Shop", 10 * y + m, y, m, None) for y in (2012, 2013, 2014, 2015, 2016) for m in range(1, 13)]
    rows += [("B", name, "Theft", "Shop", 5, 2012, m, None) for m in range(1, 13) for name in ("South", "south ")]
    found = seasonal_models.monthly_count_forecast(spark.createDataFrame(rows, COUNT_DDL)).collect()
    assert {(r.borough, r.year) for r in found} == {(b, y) for b in ("North", "South") for y in (2016, 2017)}
    assert all(r.forecast == 0 for r in found if r.borough == "South")


def test_old_history_affects_the_forecast(spark):
    counts = synthetic_counts(spark, range(2010, 2019))
    changed = counts.withColumn("value", F.expr("case when year < 2014 and month = 5 then value * 3 else value end"))
    before, after = (
        {(r.borough, r.year, r.month): r.forecast for r in seasonal_models.monthly_count_forecast(c).collect()} for c in (counts, changed)
    )
    assert before[("North", 2019, 5)] != after[("North", 2019, 5)]


def test_anomalies_match_hand_written_rows(spark):
    row = lambda area, value, year, month, minor="Shop": (area, "North", "Theft", minor, value, year, month, None)
    usual = [row("A1", 4, year, 2) for year in range(2012, 2018)]
    rows = [
        *usual, row("A1", 40, 2018, 2), row("A1", 40, 2018, 2),  # loaded twice: counts once
        row("A2", 3, 2018, 1), row("A2", 60, 2018, 2),  # only other months of the area to compare with
        row("A3", 90, 2018, 2), row("A4", 99, 2018, 2, "Rare"), row(None, 500, 2018, 2),
    ]
    found = {(r.lsoa_code, r.year, r.month): (r.value, r.baseline, r.basis) for r in seasonal_models.area_count_anomalies(spark.createDataFrame(rows, COUNT_DDL)).collect()}
    assert found == {
        ("A1", 2018, 2): (40, 4.0, "month"),
        ("A2", 2018, 2): (60, 3.0, "area"),
        ("A3", 2018, 2): (90, (6 * 4 + 40 + 3 + 60) / 9, "type"),
    }


def test_anomalies_go_through_the_counts_once(spark):
    rows = [(f"A{area}", "North", "Theft", "Shop", 900 if area == 3 else 1, 2018, 2, None) for area in range(40)]
    found = seasonal_models.area_count_anomalies(spark.createDataFrame(rows, COUNT_DDL))
    assert [(r.lsoa_code, r.baseline, r.basis) for r in found.collect()] == [("A3", 1.0, "type")]
    assert "RepartitionByExpression" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_one_year_of_counts_still_gives_held_out_months(spark):
    found = seasonal_models.monthly_count_forecast(synthetic_counts(spark, range(2018, 2019))).collect()
    assert len(found) == 48
    assert all(r.forecast == 0 for r in found if r.year == 2018) and all(r.forecast > 0 for r in found if r.year == 2019)

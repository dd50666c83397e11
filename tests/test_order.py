"""Row order of the ordered reports (the SQL comparisons ignore order, so it is checked here)."""

from __future__ import annotations

from incidentlens.plans import job_steps, rankings, reports
from incidentlens.sources.tables import Tables


def _key_desc_nulls_last(v):
    return (v is None, -(v or 0))


def test_sorted_reports(spark, odd_dir):
    t = Tables(spark, odd_dir)
    asc = [r.averagePerYear for r in job_steps.sort_ascending(t.counts).collect()]
    assert asc == sorted(asc, key=lambda v: (v is not None, v or 0))
    desc = [r.avgCrimesPerYear for r in job_steps.sort_descending(t.counts).collect()]
    assert desc == sorted(desc, key=_key_desc_nulls_last)
    chrono = [(r.year, r.month_id) for r in job_steps.sort_chronological(t.counts, t.months).collect()]
    assert chrono == sorted(chrono, key=lambda p: (p[0] is not None, p[0] or 0, p[1]))


def test_chart_data_smallest_first(spark, odd_dir):
    t = Tables(spark, odd_dir)
    for df, col in ((reports.major_category_share(t.counts), "averagePerYear"),
                    (reports.minor_category_share(t.counts), "averagePerYear")):
        values = [r[col] for r in df.collect() if r[col] is not None]
        assert values == sorted(values)


def test_ranked_lists_are_numbered_in_order(spark, odd_dir):
    t = Tables(spark, odd_dir)
    for df, col in ((rankings.top_borough_categories(t.counts), "avgCrimesPerYear"),
                    (rankings.top_minor_categories(t.counts), "averagePerYear"),
                    (rankings.borough_profile_ranked(t.counts), "avgPerYear")):
        rows = df.orderBy("position").collect()
        assert [r.position for r in rows] == list(range(1, len(rows) + 1))
        values = [r[col] for r in rows]
        assert values == sorted(values, key=_key_desc_nulls_last)
    months = [r.month_id for r in rankings.monthly_seasonality_ordered(t.counts, t.months).orderBy("position").collect()]
    assert months == sorted(months)


def test_rate_ranks_share_ties(spark, odd_dir):
    t = Tables(spark, odd_dir)
    rows = rankings.borough_rate_ranking(t.counts, t.census).collect()
    rates = [r.rate for r in rows if r.rate is not None]
    for r in rows:
        expected = None if r.rate is None else 1 + sum(1 for x in rates if x > r.rate)
        assert r.rank == expected

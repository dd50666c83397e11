"""Previews return at most their row count, and every row equals a row of the full report."""

from __future__ import annotations

from incidentlens.plans import job_steps, rankings, reports
from incidentlens.sources.tables import Tables


def test_borough_rate_preview(spark, odd_dir):
    t = Tables(spark, odd_dir)
    full = {tuple(r) for r in reports.borough_rate(t.counts, t.census).collect()}
    preview = [tuple(r) for r in rankings.borough_rate_preview(t.counts, t.census).collect()]
    assert len(preview) == min(rankings.PREVIEW_ROWS, len(full))
    assert len({r[0] for r in preview}) == len(preview)
    assert set(preview) <= full


def test_limit_rows(spark, odd_dir):
    counts = Tables(spark, odd_dir).counts
    full = {tuple(r) for r in reports.major_category_avg(counts).collect()}
    preview = [tuple(r) for r in job_steps.limit_rows(counts).collect()]
    assert len(preview) == min(job_steps.PREVIEW_ROWS, len(full))
    assert set(preview) <= full

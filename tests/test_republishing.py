"""Republished reports: nothing changes without corrections, and existing folders are left alone."""

from __future__ import annotations

import csv
import glob
import os
import tempfile

import pytest

from incidentlens.plans.batch_job import REPORT_NAMES
from incidentlens.plans.republishing import republish_reports
from incidentlens.sources.tables import Tables


def test_without_corrections_nothing_changes(spark, odd_dir):
    t = Tables(spark, odd_dir)
    out = tempfile.mkdtemp(prefix="republished-")
    assert republish_reports(t.counts, t.revisions.limit(0), t.months, t.census, out).collect() == []
    for name in REPORT_NAMES:
        (part,) = glob.glob(f"{out}/{name}/part-*.csv")
        with open(part, newline="") as lines:
            assert len(next(csv.reader(lines))) >= 2


def test_existing_report_stops_the_job_before_it_writes(spark, odd_dir):
    t = Tables(spark, odd_dir)
    out = tempfile.mkdtemp(prefix="republished-")
    os.mkdir(f"{out}/{REPORT_NAMES[-1]}")
    with pytest.raises(FileExistsError):
        republish_reports(t.counts, t.revisions, t.months, t.census, out)
    assert os.listdir(out) == [REPORT_NAMES[-1]]

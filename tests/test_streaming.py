"""Streaming jobs fed in small batches, stopped and restarted, end equal to the batch reports."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from comparison import assert_same_rows

from incidentlens.operators.aggregates import YEARLY_SUM
from incidentlens.plans import reports, uploads
from incidentlens.sources.tables import  Tables
from incidentlens.streaming.reports import (
    StreamingBoroughCategoryAvg,
    StreamingBoroughRate,
    StreamingMonthlyTotals,
    count_stream,
)


def write_chunks(table_path: str, folder: str, pieces: int, start: int, stop: int) -> None:
    """Write chunks ``start..stop-1`` of the table, split in stored order, as separate files."""
    table = pq.read_table(table_path)
    size = -(-table.num_rows // pieces)
    for i in range(start, stop):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        # Distinct modification times keep the files in stored order for the stream source.
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def stream_in_two_runs(table_path: str, make_stream, run, pieces: int = 6) -> None:
    """Feed half the chunks, stop, add the rest, restart from the same checkpoint."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    write_chunks(table_path, folder, pieces, 0, pieces // 2)
    run(make_stream(folder))
    write_chunks(table_path, folder, pieces, pieces // 2, pieces)
    run(make_stream(folder))


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def test_monthly_totals_stream(spark, tables_dir):
    t = Tables(spark, tables_dir)
    job = StreamingMonthlyTotals(spark, tempfile.mkdtemp(prefix="smt-"))
    stream_in_two_runs(f"{tables_dir}/incident_counts.parquet",
                       lambda d: count_stream(spark, d, max_files_per_trigger=1), lambda s: job.run(s, t.months))
    assert_same_rows(job.current(), [tuple(r) for r in reports.monthly_totals(t.counts, t.months).collect()])


def test_borough_category_avg_stream(spark, tables_dir):
    t = Tables(spark, tables_dir)
    job = StreamingBoroughCategoryAvg(spark, tempfile.mkdtemp(prefix="sbca-"))

    def run_then_compact(stream):
        job.run(stream)
        job.changelog.compact([YEARLY_SUM])

    stream_in_two_runs(f"{tables_dir}/incident_counts.parquet",
                       lambda d: count_stream(spark, d, max_files_per_trigger=2), run_then_compact)
    assert_same_rows(job.current(), [tuple(r) for r in reports.borough_category_avg(t.counts).collect()])


def test_borough_rate_stream(spark, tables_dir):
    t = Tables(spark, tables_dir)
    job = StreamingBoroughRate(spark, tempfile.mkdtemp(prefix="sbr-"))
    stream_in_two_runs(f"{tables_dir}/incident_counts.parquet",
                       lambda d: count_stream(spark, d, max_files_per_trigger=1), job.run)
    assert_same_rows(job.current(t.census), [tuple(r) for r in reports.borough_rate(t.counts, t.census).collect()])


def test_command_line_runs_catch_up(spark, sf001, capsys):
    from incidentlens.streaming import cli

    folder = tempfile.mkdtemp(prefix="cli-src-")
    write_chunks(f"{sf001}/incident_counts.parquet", folder, 4, 0, 2)
    state = tempfile.mkdtemp(prefix="cli-state-")
    args = ["borough-rate", "--input", folder, "--state", state, "--census", f"{sf001}/area_census.parquet",
            "--compact"]
    assert cli.main(args, spark=spark) == 0
    write_chunks(f"{sf001}/incident_counts.parquet", folder, 4, 2, 4)
    assert cli.main([*args, "--show", "3"], spark=spark) == 0
    t = Tables(spark, sf001)
    got = StreamingBoroughRate(spark, state).current(t.census)
    assert_same_rows(got, [tuple(r) for r in reports.borough_rate(t.counts, t.census).collect()])
    assert cli.main(["borough-rate", "--input", folder, "--state", state], spark=spark) == 2

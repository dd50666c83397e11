"""Run a streaming job once until it has caught up with its input, e.g. from a scheduler.

Each run resumes from the job's checkpoint under ``--state``, consumes the files that arrived
since the last run, updates the job's tables, and stops. ``--compact`` folds the change log
into a snapshot afterwards.

    python -m incidentlens.streaming.cli monthly-totals --input DIR --months PATH --state DIR
    python -m incidentlens.streaming.cli borough-category-avg --input DIR --state DIR
    python -m incidentlens.streaming.cli borough-rate --input DIR --census PATH --state DIR
    python -m incidentlens.streaming.cli upload-ingest --input DIR --state DIR
    python -m incidentlens.streaming.cli revision-upsert --input DIR --counts PATH --state DIR
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from incidentlens.operators.aggregates import YEARLY_SUM
from incidentlens.sources.csv_files import read_census, read_counts, read_months
from incidentlens.streaming.loads import StreamingRevisions, StreamingUploadTable, revision_stream, upload_stream
from incidentlens.streaming.reports import (
    StreamingBoroughCategoryAvg,
    StreamingBoroughRate,
    StreamingMonthlyTotals,
    count_stream,
)

JOBS = ["monthly-totals", "borough-category-avg", "borough-rate", "upload-ingest", "revision-upsert"]


def run_job(spark: SparkSession, opts: argparse.Namespace) -> DataFrame:
    """Run the chosen job until caught up and return its current result."""
    per_trigger = opts.max_files_per_trigger
    if opts.job == "monthly-totals":
        job = StreamingMonthlyTotals(spark, opts.state)
        job.run(count_stream(spark, opts.input, per_trigger), read_months(spark, opts.months))
        if opts.compact:
            job.changelog.compact(["month_name", "total"])
        return job.current()
    if opts.job == "borough-category-avg":
        job = StreamingBoroughCategoryAvg(spark, opts.state)
        job.run(count_stream(spark, opts.input, per_trigger))
        if opts.compact:
            job.changelog.compact([YEARLY_SUM])
        return job.current()
    if opts.job == "borough-rate":
        job = StreamingBoroughRate(spark, opts.state)
        job.run(count_stream(spark, opts.input, per_trigger))
        if opts.compact:
            job.changelog.compact(["value"])
        return job.current(read_census(spark, opts.census))
    if opts.job == "upload-ingest":
        job = StreamingUploadTable(spark, opts.state)
        job.run(upload_stream(spark, opts.input, per_trigger))
        return job.current()
    job = StreamingRevisions(spark, opts.state)
    job.run(revision_stream(spark, opts.input, per_trigger), read_counts(spark, opts.counts))
    return job.current()


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m incidentlens.streaming.cli")
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--input", required=True, help="folder (or file) the stream reads")
    parser.add_argument("--state", required=True, help="shared folder for checkpoint and tables")
    parser.add_argument("--months", help="month lookup (monthly-totals); English names if absent")
    parser.add_argument("--census", help="census table (borough-rate)")
    parser.add_argument("--counts", help="starting count table (revision-upsert)")
    parser.add_argument("--max-files-per-trigger", type=int)
    parser.add_argument("--compact", action="store_true")
    parser.add_argument("--show", type=int, default=0, help="print this many rows of the result")
    opts = parser.parse_args(sys.argv[1:] if argv is None else argv)
    if (opts.job == "borough-rate" and not opts.census) or (opts.job == "revision-upsert" and not opts.counts):
        parser.print_usage()
        return 2
    if spark is None:
        spark = SparkSession.builder.appName(f"incidents-{opts.job}").getOrCreate()
    result = run_job(spark, opts)
    if opts.show:
        result.show(opts.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

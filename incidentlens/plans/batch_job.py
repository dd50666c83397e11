"""The batch job: read counts, month names and census, build the seven published reports, and
write each as a folder holding one headed CSV file. Returns a manifest of rows written.

The counts are scanned twice in all: once to build a monthly summary per district, offence
group, type, year and month (written as a table in the shared scratch folder), from which six
reports are computed, and once for the two columns that tie areas to districts for the
residents. The summary has at most districts x types x months rows whatever the data size.

Run it from the command line::

    python -m incidentlens.plans.batch_job COUNTS_PATH OUTPUT_DIR --census PATH [--months PATH]
    python -m incidentlens.plans.batch_job UPLOADS_PATH OUTPUT_DIR --census PATH --from-uploads --state-dir DIR
"""

from __future__ import annotations

import argparse
import sys
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from incidentlens.operators.aggregates import rollup_sum
from incidentlens.plans import reports
from incidentlens.plans.breakdowns import monthly_summary
from incidentlens.plans.reports import DEFAULT_BOROUGH, DEFAULT_CENSUS_COLUMN, DEFAULT_MAJOR_CATEGORY
from incidentlens.plans.uploads import INCREMENTAL_UPLOAD_LOAD_SQL, UploadCountTable
from incidentlens.session import new_scratch_path, path_exists
from incidentlens.sinks.csv_report import write_report_csv, written_row_count
from incidentlens.sources.csv_files import read_any, read_census, read_counts, read_months
from incidentlens.sources.tables import UPLOAD_COLUMNS, Tables, conform

# Report file names of the published job, in the order it writes them.
REPORT_NAMES = [
    "crimeByBorough",
    "crimeByMajorCategoryAvg",
    "crimeByMinorCategoryAvg",
    "boroughMajorAvg",
    "boroughMinorAvg",
    "crimeByMonthAvg",
    "criminality",
]

USAGE = (
    "usage: python -m incidentlens.plans.batch_job INPUT_PATH OUTPUT_DIR --census PATH "
    "[--months PATH] [--borough NAME] [--major-category NAME] [--census-column NAME] "
    "[--census-code-column NAME] [--census-residents-column NAME] [--format parquet|csv] "
    "[--from-uploads --state-dir DIR] [--overwrite]\n"
    "INPUT_PATH holds the published counts, or with --from-uploads the delivered CSV lines."
)


def summary_as_counts(counts: DataFrame, scratch_path: str) -> DataFrame:
    """Write the monthly summary and return it shaped like the counts (its total as ``value``).

    Every report keyed on district, group, type, year or month sums ``value``; summing the
    summary's totals gives the same sums, null handling included.
    """
    monthly_summary(counts, with_areas=False).write.parquet(scratch_path)
    summary = counts.sparkSession.read.parquet(scratch_path)
    return summary.withColumnRenamed("total", "value")


def build_reports(
    counts: DataFrame,
    months: DataFrame,
    census: DataFrame,
    scratch_path: str,
    borough: str = DEFAULT_BOROUGH,
    major_category: str = DEFAULT_MAJOR_CATEGORY,
    census_column: str = DEFAULT_CENSUS_COLUMN,
) -> dict[str, DataFrame]:
    """The seven reports by file name, all but the residents computed from the monthly summary."""
    base = summary_as_counts(counts, scratch_path)
    means = reports.borough_category_avg(base)
    incidents = rollup_sum(means, "borough", "avgCrimesPerYear", "avgCrimesPerYear")
    population = reports.borough_population(counts, census, census_column)
    return {
        "crimeByBorough": means,
        "crimeByMajorCategoryAvg": reports.major_category_avg(base),
        "crimeByMinorCategoryAvg": reports.minor_category_avg(base),
        "boroughMajorAvg": reports.borough_profile(base, borough),
        "boroughMinorAvg": reports.borough_category_drilldown(base, borough, major_category),
        "crimeByMonthAvg": reports.monthly_seasonality(base, months),
        "criminality": reports.rate_per_hundred(incidents, population),
    }


def refuse_existing_reports(spark: SparkSession, output_dir: str) -> None:
    """Raise if one of the report folders exists, so that a job can stop before it writes anything."""
    out = output_dir.rstrip("/")
    taken = [name for name in REPORT_NAMES if path_exists(spark, f"{out}/{name}")]
    if taken:
        raise FileExistsError(f"nothing was written, as {out} already has {', '.join(taken)}")


def write_reports(built: dict[str, DataFrame], output_dir: str, overwrite: bool = False) -> DataFrame:
    """Write every report under ``output_dir``; return (report, rows) read back from the files."""
    spark = next(iter(built.values())).sparkSession
    out = output_dir.rstrip("/")
    if not overwrite:
        refuse_existing_reports(spark, out)
    # The reports are independent small jobs; submitting them together lets the scheduler run
    # their tasks side by side instead of paying each job's latency in turn.
    with ThreadPoolExecutor(max_workers=len(REPORT_NAMES)) as pool:
        writes = [pool.submit(write_report_csv, built[n], f"{out}/{n}", overwrite) for n in REPORT_NAMES]
        for done in writes:
            done.result()
    counted = [written_row_count(spark, f"{out}/{name}", name) for name in REPORT_NAMES]
    return reduce(DataFrame.unionByName, counted)


def run_reports(
    counts: DataFrame,
    months: DataFrame,
    census: DataFrame,
    output_dir: str,
    overwrite: bool = False,
    borough: str = DEFAULT_BOROUGH,
    major_category: str = DEFAULT_MAJOR_CATEGORY,
    census_column: str = DEFAULT_CENSUS_COLUMN,
) -> DataFrame:
    """Build and write the seven reports; return the manifest."""
    spark = counts.sparkSession
    built = build_reports(
        counts, months, census, new_scratch_path(spark, "monthly_summary"), borough, major_category, census_column
    )
    return write_reports(built, output_dir, overwrite)


def run_reports_from_uploads(
    uploads: DataFrame,
    months: DataFrame,
    census: DataFrame,
    output_dir: str,
    state_dir: str,
    overwrite: bool = False,
    **params,
) -> DataFrame:
    """Load the deliveries (latest per file, rejects quarantined) into ``state_dir``, then report."""
    table = UploadCountTable(uploads.sparkSession, state_dir)
    table.apply(uploads)
    return run_reports(table.current(), months, census, output_dir, overwrite, **params)


def crime_reports_batch_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the job on the tables of ``tables_dir``, writing under the shared scratch folder."""
    t = Tables(spark, tables_dir)
    return run_reports(t.counts, t.months, t.census, new_scratch_path(spark, "reports"))


def crime_reports_from_uploads_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the job from the raw deliveries of ``tables_dir``, writing under the scratch folder."""
    t = Tables(spark, tables_dir)
    return run_reports_from_uploads(
        t.uploads, t.months, t.census, new_scratch_path(spark, "reports"), new_scratch_path(spark, "upload_counts")
    )


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    """Command-line entry: with no input path, print usage and write nothing."""
    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) < 2 or args[0].startswith("-"):
        print(USAGE)
        return 2
    parser = argparse.ArgumentParser(usage=USAGE)
    parser.add_argument("counts")
    parser.add_argument("output_dir")
    parser.add_argument("--census", required=True)
    parser.add_argument("--months")
    parser.add_argument("--borough", default=DEFAULT_BOROUGH)
    parser.add_argument("--major-category", default=DEFAULT_MAJOR_CATEGORY)
    parser.add_argument("--census-column", default=DEFAULT_CENSUS_COLUMN)
    parser.add_argument("--census-code-column", default="area_code")
    parser.add_argument("--census-residents-column")
    parser.add_argument("--overwrite", action="store_true")
    parser.add_argument("--format", choices=["parquet", "csv"], help="input format; by default from the extension")
    parser.add_argument("--from-uploads", action="store_true")
    parser.add_argument("--state-dir")
    opts = parser.parse_args(args)
    if opts.from_uploads and not opts.state_dir:
        print(USAGE)
        return 2
    if spark is None:
        spark = SparkSession.builder.appName("incident-reports").getOrCreate()
    params = dict(borough=opts.borough, major_category=opts.major_category, census_column=opts.census_column)
    months = read_months(spark, opts.months, opts.format)
    census = read_census(
        spark, opts.census, opts.format, code_column=opts.census_code_column, residents_column=opts.census_residents_column
    )
    if opts.from_uploads:
        uploads = conform(read_any(spark, opts.counts, opts.format), UPLOAD_COLUMNS)
        manifest = run_reports_from_uploads(
            uploads, months, census, opts.output_dir, opts.state_dir, overwrite=opts.overwrite, **params
        )
    else:
        counts = read_counts(spark, opts.counts, opts.format)
        manifest = run_reports(counts, months, census, opts.output_dir, opts.overwrite, **params)
    for row in manifest.collect():
        print(f"{row.report}\t{row.rows}")
    return 0


def _count_sql(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS report, (SELECT COUNT(*) FROM ({sql})) AS rows"


CRIME_REPORTS_BATCH_SQL = " UNION ALL ".join(
    _count_sql(name, sql)
    for name, sql in zip(
        REPORT_NAMES,
        [
            reports.BOROUGH_CATEGORY_AVG_SQL,
            reports.MAJOR_CATEGORY_AVG_SQL,
            reports.MINOR_CATEGORY_AVG_SQL,
            reports.BOROUGH_PROFILE_SQL,
            reports.BOROUGH_CATEGORY_DRILLDOWN_SQL,
            reports.MONTHLY_SEASONALITY_SQL,
            reports.BOROUGH_RATE_SQL,
        ],
    )
)

CRIME_REPORTS_FROM_UPLOADS_SQL = CRIME_REPORTS_BATCH_SQL.replace(
    "incident_counts", f"({INCREMENTAL_UPLOAD_LOAD_SQL})"
)


if __name__ == "__main__":
    sys.exit(main())

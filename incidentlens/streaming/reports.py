"""Streaming versions of the monthly totals, the district and group yearly means, and the
district rate. Count rows arrive in any batch sizes; no watermark is set, so a row is never
dropped for being late, however late: it updates the total of its own month or year.

State is bounded by the calendar and the labels (months, district x group x year); the rate also
keeps them apart by area. After the stream has consumed the whole table,
each result equals its batch report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.operators.aggregates import YEARLY_SUM, mean_of_yearly_sums
from incidentlens.plans.reports import DEFAULT_CENSUS_COLUMN, borough_rate
from incidentlens.session import new_scratch_path
from incidentlens.sources.tables import COUNT_COLUMNS, Tables, conform, read_parquet_table
from incidentlens.streaming.common import ChangelogTable, read_parquet_stream, run_until_caught_up

COUNT_SCHEMA = ", ".join(f"{n} {t}" for n, t in COUNT_COLUMNS)
CATEGORY_YEAR = ["borough", "major_category", "year"]


def count_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The counts table (a file or a folder of files) as a stream, cast by name."""
    return conform(read_parquet_stream(spark, path, COUNT_SCHEMA, max_files_per_trigger), COUNT_COLUMNS)


@dataclass
class StreamingMonthlyTotals:
    """Monthly totals kept current from a stream of count rows (checkpoint + changelog under root)."""

    spark: SparkSession
    root: str

    @property
    def changelog(self) -> ChangelogTable:
        return ChangelogTable(self.spark, f"{self.root}/totals", ["year", "month_id"])

    def run(self, counts_stream: DataFrame, months: DataFrame) -> None:
        """Consume what is available; emits, per batch, the totals of the months it touched."""
        # A stream-static join: the month lookup is read once per batch and, being a few
        # hundred bytes on disk, planned as a broadcast by Spark's own size estimate.
        labelled = counts_stream.join(months, counts_stream["month"] == months["month_id"], "inner")
        totals = labelled.groupBy("year", "month_id", "month_name").agg(F.sum("value").alias("total"))
        run_until_caught_up(totals, f"{self.root}/checkpoint", self.changelog.write_batch)

    def current(self) -> DataFrame:
        return self.changelog.current(["month_name", "total"]).select("year", "month_id", "month_name", "total")


@dataclass
class StreamingBoroughCategoryAvg:
    """District and offence-group yearly means; the state holds one yearly sum per group and year."""

    spark: SparkSession
    root: str

    @property
    def changelog(self) -> ChangelogTable:
        return ChangelogTable(self.spark, f"{self.root}/yearly_sums", CATEGORY_YEAR)

    def run(self, counts_stream: DataFrame) -> None:
        sums = counts_stream.groupBy(*CATEGORY_YEAR).agg(F.sum("value").alias(YEARLY_SUM))
        run_until_caught_up(sums, f"{self.root}/checkpoint", self.changelog.write_batch)

    def current(self) -> DataFrame:
        yearly = self.changelog.current([YEARLY_SUM])
        return mean_of_yearly_sums(yearly, ["borough", "major_category"], "avgCrimesPerYear")


@dataclass
class StreamingBoroughRate:
    """District rates; one state of yearly sums per area gives both the incidents and the areas seen."""

    spark: SparkSession
    root: str

    @property
    def changelog(self) -> ChangelogTable:
        return ChangelogTable(self.spark, f"{self.root}/yearly_sums", ["lsoa_code", *CATEGORY_YEAR])

    def run(self, counts_stream: DataFrame) -> None:
        sums = counts_stream.groupBy("lsoa_code", *CATEGORY_YEAR).agg(F.sum("value").alias("value"))
        run_until_caught_up(sums, f"{self.root}/checkpoint", self.changelog.write_batch)

    def current(self, census: DataFrame, census_column: str = DEFAULT_CENSUS_COLUMN) -> DataFrame:
        return borough_rate(self.changelog.current(["value"]), census, census_column)


def _counts_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/incident_counts.parquet"


def stream_monthly_totals_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the counts table into a new state folder and returns the totals when caught up."""
    job = StreamingMonthlyTotals(spark, new_scratch_path(spark, "stream_monthly_totals"))
    months = conform(read_parquet_table(spark, tables_dir, "month_lookup"), [("month_id", "int"), ("month_name", "string")])
    job.run(count_stream(spark, _counts_path(tables_dir)), months)
    return job.current()


def stream_borough_category_avg_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the counts table and returns the district and group yearly means when caught up."""
    job = StreamingBoroughCategoryAvg(spark, new_scratch_path(spark, "stream_borough_category_avg"))
    job.run(count_stream(spark, _counts_path(tables_dir)))
    return job.current()


def stream_borough_rate_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the counts table and returns the district rates when caught up."""
    job = StreamingBoroughRate(spark, new_scratch_path(spark, "stream_borough_rate"))
    job.run(count_stream(spark, _counts_path(tables_dir)))
    return job.current(Tables(spark, tables_dir).census)

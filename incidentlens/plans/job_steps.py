"""The individual steps of the published report job, each runnable on its own over the tables:
reading CSV with and without inference, projections, renames, filters, the three joins, the
aggregation steps, the orderings and the two scalar steps. They show, and let a user check,
each intermediate table the reports are built from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.functions.columns import percent_of, truncate_to_int
from incidentlens.operators.aggregates import YEARLY_SUM, group_total, rollup_sum, yearly_mean, yearly_sums
from incidentlens.operators.ranking import top_rows
from incidentlens.plans import reports
from incidentlens.plans.reports import DEFAULT_BOROUGH, DEFAULT_CENSUS_COLUMN, DEFAULT_MAJOR_CATEGORY
from incidentlens.session import new_scratch_path
from incidentlens.sinks.csv_report import read_report_csv, write_report_csv
from incidentlens.sources.csv_files import read_counts, read_csv_inferred
from incidentlens.sources.tables import LABEL_COLUMNS, MONTH_COLUMNS, Tables, conform, read_parquet_table

PREVIEW_ROWS = 6


def export_counts_csv(counts: DataFrame, path: str) -> None:
    """Write the seven fact columns as headed, gzipped CSV files (one per task), labels unchanged."""
    write_report_csv(counts.select(*LABEL_COLUMNS), path, single_file=False, compression="gzip")


def csv_scan_inferred_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts exported to CSV, read back with a header and inferred column types."""
    path = new_scratch_path(spark, "counts_csv")
    export_counts_csv(Tables(spark, tables_dir).counts, path)
    return read_csv_inferred(spark, path)


def source_facts_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts exported to CSV, read back as text and cast by column name (no inference pass)."""
    path = new_scratch_path(spark, "counts_csv")
    export_counts_csv(Tables(spark, tables_dir).counts, path)
    return read_counts(spark, path, "csv").select(*LABEL_COLUMNS)


def source_months_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month lookup read by column name."""
    return conform(read_parquet_table(spark, tables_dir, "month_lookup"), MONTH_COLUMNS)


def source_population_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residents per area: the area code and the census column the rates use."""
    return Tables(spark, tables_dir).census.select("area_code", DEFAULT_CENSUS_COLUMN)


def csv_sink_single_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The district rate report written as one headed CSV file, then read back."""
    t = Tables(spark, tables_dir)
    path = new_scratch_path(spark, "criminality")
    write_report_csv(reports.borough_rate(t.counts, t.census), path)
    return read_report_csv(spark, path, "borough string, avgCrimesPerYear bigint, population bigint, rate int")


def project_columns(counts: DataFrame) -> DataFrame:
    """Group keys come out of the aggregation in one order and are reordered for the report."""
    means = yearly_mean(counts, ["major_category", "borough"], "avgCrimesPerYear")
    return means.select("borough", "major_category", "avgCrimesPerYear")


def rename_column(counts: DataFrame) -> DataFrame:
    """The offence-group means under the column name that the report publishes."""
    return yearly_mean(counts, ["major_category"], "mean").withColumnsRenamed({"mean": "averagePerYear"})


def derive_column(counts: DataFrame, census: DataFrame) -> DataFrame:
    """The rate column added as a double, then replaced in place by its truncation."""
    incidents = rollup_sum(reports.borough_category_avg(counts), "borough", "avgCrimesPerYear", "avgCrimesPerYear")
    joined = incidents.join(reports.borough_population(counts, census), "borough")
    with_rate = joined.withColumn("rate", percent_of("avgCrimesPerYear", "population"))
    return with_rate.withColumn("rate", F.col("rate").cast("int")).select(
        "borough", "avgCrimesPerYear", "population", "rate"
    )


def alias_qualified(counts: DataFrame, months: DataFrame) -> DataFrame:
    """Monthly totals with month names; aliases tell the columns of the joined tables apart."""
    totals = group_total(counts, ["year", "month"]).alias("totals")
    named = totals.join(months.alias("names"), F.col("totals.month") == F.col("names.month_id"))
    return named.select("totals.year", "names.month_id", "names.month_name", "totals.total")


def filter_equals(counts: DataFrame, borough: str = DEFAULT_BOROUGH) -> DataFrame:
    """Rows of one district, matched exactly."""
    return counts.where(F.col("borough") == borough)


def filter_conjunction(
    counts: DataFrame, borough: str = DEFAULT_BOROUGH, major_category: str = DEFAULT_MAJOR_CATEGORY
) -> DataFrame:
    """Rows of one district and one offence group."""
    return counts.where((F.col("borough") == borough) & (F.col("major_category") == major_category))


def join_month_lookup(counts: DataFrame, months: DataFrame) -> DataFrame:
    """Every count row labelled with its month name; rows with an unknown month drop out."""
    return counts.join(months, counts["month"] == months["month_id"], "inner")


def join_area_population(counts: DataFrame, census: DataFrame) -> DataFrame:
    """Each distinct (area, district) pair with every census row of its code."""
    areas = counts.select("lsoa_code", "borough").distinct()
    joined = areas.join(census, areas["lsoa_code"] == census["area_code"], "inner")
    return joined.select("lsoa_code", "borough", DEFAULT_CENSUS_COLUMN)


def join_aggregates(counts: DataFrame, census: DataFrame) -> DataFrame:
    """The two per-district aggregates, incidents and residents, joined on the district."""
    incidents = rollup_sum(reports.borough_category_avg(counts), "borough", "avgCrimesPerYear", "avgCrimesPerYear")
    return incidents.join(reports.borough_population(counts, census), "borough", "inner")


def group_sum(counts: DataFrame) -> DataFrame:
    """Yearly totals per district and offence group: the first step of the yearly mean."""
    return yearly_sums(counts, ["borough", "major_category"]).withColumnRenamed(YEARLY_SUM, "total")


def group_avg(counts: DataFrame) -> DataFrame:
    """Untruncated mean of the yearly totals per district and offence group."""
    return group_sum(counts).groupBy("borough", "major_category").agg(F.avg("total").alias("average"))


def group_count(counts: DataFrame) -> DataFrame:
    """Rows per (area, district) pair."""
    return counts.groupBy("lsoa_code", "borough").count()


def distinct_keys(counts: DataFrame) -> DataFrame:
    """The distinct (area, district) pairs."""
    return counts.select("lsoa_code", "borough").distinct()


def period_average(counts: DataFrame) -> DataFrame:
    """The yearly mean operator on district and offence group."""
    return yearly_mean(counts, ["borough", "major_category"], "avgCrimesPerYear")


def reaggregate_sum(counts: DataFrame) -> DataFrame:
    """The district and group report summed per district (its truncated means added up)."""
    return rollup_sum(reports.borough_category_avg(counts), "borough", "avgCrimesPerYear", "avgCrimesPerYear")


def sort_ascending(counts: DataFrame) -> DataFrame:
    """The offence-group report from least to most common, as the chart shows it."""
    return reports.major_category_avg(counts).orderBy(F.col("averagePerYear").asc_nulls_first(), "major_category")


def sort_descending(counts: DataFrame) -> DataFrame:
    """The district and group report from most to least common."""
    return reports.borough_category_avg(counts).orderBy(
        F.col("avgCrimesPerYear").desc_nulls_last(), F.col("borough").asc_nulls_first(),
        F.col("major_category").asc_nulls_first(),
    )


def sort_chronological(counts: DataFrame, months: DataFrame) -> DataFrame:
    """Monthly totals by year, then month."""
    return reports.monthly_totals(counts, months).orderBy(F.col("year").asc_nulls_first(), "month_id")


def limit_rows(counts: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """A preview: the first ``n`` rows of the unsorted offence-group report."""
    return reports.major_category_avg(counts).limit(n)


def top_k(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` district and group pairs with the highest yearly means."""
    order = [F.col("avgCrimesPerYear").desc_nulls_last(), F.col("borough").asc_nulls_first(),
             F.col("major_category").asc_nulls_first()]
    return top_rows(reports.borough_category_avg(counts), order, k)


def cast_truncate(counts: DataFrame) -> DataFrame:
    """The offence-group mean as a double beside its truncation toward zero."""
    yearly = yearly_sums(counts, ["major_category"])
    mean = yearly.groupBy("major_category").agg(F.avg(YEARLY_SUM).alias("mean"))
    return mean.withColumn("averagePerYear", truncate_to_int("mean"))


def percent_ratio(counts: DataFrame, census: DataFrame) -> DataFrame:
    """Incidents per 100 residents per district, divided first and not truncated."""
    joined = join_aggregates(counts, census)
    return joined.withColumn("percent", percent_of("avgCrimesPerYear", "population"))


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).counts


def project_columns_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_columns(_counts(spark, tables_dir))


def rename_column_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rename_column(_counts(spark, tables_dir))


def derive_column_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return derive_column(t.counts, t.census)


def alias_qualified_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return alias_qualified(t.counts, t.months)


def filter_equals_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_equals(_counts(spark, tables_dir))


def filter_conjunction_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_conjunction(_counts(spark, tables_dir))


def join_month_lookup_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return join_month_lookup(t.counts, t.months)


def join_area_population_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return join_area_population(t.counts, t.census)


def join_aggregates_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return join_aggregates(t.counts, t.census)


def group_sum_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return group_sum(_counts(spark, tables_dir))


def group_avg_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return group_avg(_counts(spark, tables_dir))


def group_count_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return group_count(_counts(spark, tables_dir))


def distinct_keys_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_keys(_counts(spark, tables_dir))


def period_average_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return period_average(_counts(spark, tables_dir))


def reaggregate_sum_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reaggregate_sum(_counts(spark, tables_dir))


def sort_ascending_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sort_ascending(_counts(spark, tables_dir))


def sort_descending_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sort_descending(_counts(spark, tables_dir))


def sort_chronological_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sort_chronological(t.counts, t.months)


def limit_rows_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return limit_rows(_counts(spark, tables_dir))


def top_k_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_k(_counts(spark, tables_dir))


def cast_truncate_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cast_truncate(_counts(spark, tables_dir))


def percent_ratio_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return percent_ratio(t.counts, t.census)


_FACTS = ", ".join(LABEL_COLUMNS)
_INCIDENTS = f"""
SELECT borough, CAST(SUM(a) AS BIGINT) AS avgCrimesPerYear FROM (
  SELECT borough, major_category, CAST(TRUNC(AVG(t)) AS INTEGER) AS a FROM (
    SELECT borough, major_category, year, SUM(value) AS t FROM incident_counts GROUP BY borough, major_category, year)
  GROUP BY borough, major_category)
GROUP BY borough
"""

CSV_SCAN_INFERRED_SQL = f"SELECT {_FACTS} FROM incident_counts"
SOURCE_FACTS_SQL = CSV_SCAN_INFERRED_SQL
SOURCE_MONTHS_SQL = "SELECT month_id, month_name FROM month_lookup"
SOURCE_POPULATION_SQL = f"SELECT area_code, {DEFAULT_CENSUS_COLUMN} FROM area_census"
CSV_SINK_SINGLE_SQL = reports.BOROUGH_RATE_SQL
PROJECT_COLUMNS_SQL = reports.BOROUGH_CATEGORY_AVG_SQL
RENAME_COLUMN_SQL = reports.MAJOR_CATEGORY_AVG_SQL
DERIVE_COLUMN_SQL = reports.BOROUGH_RATE_SQL
ALIAS_QUALIFIED_SQL = reports.MONTHLY_TOTALS_SQL
FILTER_EQUALS_SQL = f"SELECT * FROM incident_counts WHERE borough = '{DEFAULT_BOROUGH}'"
FILTER_CONJUNCTION_SQL = (
    f"SELECT * FROM incident_counts WHERE borough = '{DEFAULT_BOROUGH}' AND major_category = '{DEFAULT_MAJOR_CATEGORY}'"
)
JOIN_MONTH_LOOKUP_SQL = "SELECT c.*, m.month_id, m.month_name FROM incident_counts c JOIN month_lookup m ON c.month = m.month_id"
JOIN_AREA_POPULATION_SQL = f"""
SELECT a.lsoa_code, a.borough, c.{DEFAULT_CENSUS_COLUMN}
FROM (SELECT DISTINCT lsoa_code, borough FROM incident_counts) a JOIN area_census c ON c.area_code = a.lsoa_code
"""
JOIN_AGGREGATES_SQL = f"""
WITH i AS ({_INCIDENTS}), p AS ({reports.BOROUGH_POPULATION_SQL})
SELECT i.borough, i.avgCrimesPerYear, p.population FROM i JOIN p ON i.borough = p.borough
"""
GROUP_SUM_SQL = """
SELECT borough, major_category, year, CAST(SUM(value) AS BIGINT) AS total
FROM incident_counts GROUP BY borough, major_category, year
"""
GROUP_AVG_SQL = f"SELECT borough, major_category, AVG(total) AS average FROM ({GROUP_SUM_SQL}) GROUP BY borough, major_category"
GROUP_COUNT_SQL = "SELECT lsoa_code, borough, COUNT(*) AS count FROM incident_counts GROUP BY lsoa_code, borough"
DISTINCT_KEYS_SQL = "SELECT DISTINCT lsoa_code, borough FROM incident_counts"
PERIOD_AVERAGE_SQL = reports.BOROUGH_CATEGORY_AVG_SQL
REAGGREGATE_SUM_SQL = _INCIDENTS
SORT_ASCENDING_SQL = reports.MAJOR_CATEGORY_AVG_SQL
SORT_DESCENDING_SQL = reports.BOROUGH_CATEGORY_AVG_SQL
SORT_CHRONOLOGICAL_SQL = reports.MONTHLY_TOTALS_SQL
TOP_K_SQL = f"""
WITH r AS ({reports.BOROUGH_CATEGORY_AVG_SQL}),
n AS (SELECT *, ROW_NUMBER() OVER (ORDER BY avgCrimesPerYear DESC NULLS LAST, borough ASC NULLS FIRST,
                                         major_category ASC NULLS FIRST) AS position FROM r)
SELECT CAST(position AS INTEGER) AS position, borough, major_category, avgCrimesPerYear FROM n WHERE position <= 20
"""
CAST_TRUNCATE_SQL = """
SELECT major_category, AVG(t) AS mean, CAST(TRUNC(AVG(t)) AS INTEGER) AS averagePerYear FROM (
  SELECT major_category, year, SUM(value) AS t FROM incident_counts GROUP BY major_category, year)
GROUP BY major_category
"""
PERCENT_RATIO_SQL = f"""
WITH j AS ({JOIN_AGGREGATES_SQL})
SELECT *, CAST(avgCrimesPerYear AS DOUBLE) / NULLIF(population, 0) * 100 AS percent FROM j
"""

"""Breakdowns of the yearly means and totals: shares within a district or group, the full
offence hierarchy in one result, rates per district and group, zero-count shares, and the
shared monthly summary that the batch job reads instead of the raw counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.functions.columns import percent_of, ratio, truncate_to_int
from incidentlens.operators.aggregates import YEARLY_SUM, group_total, yearly_mean
from incidentlens.operators.shares import with_share_of_total, with_share_within
from incidentlens.plans.reports import borough_category_avg, borough_population, minor_category_avg
from incidentlens.session import new_scratch_path
from incidentlens.sources.tables import Tables

SUMMARY_KEYS = ["borough", "major_category", "minor_category", "year", "month"]


def borough_category_share(counts: DataFrame) -> DataFrame:
    """Each offence group's share of its district's summed yearly means."""
    return with_share_within(borough_category_avg(counts), "avgCrimesPerYear", ["borough"])


def minor_share_within_major(counts: DataFrame) -> DataFrame:
    """Each offence type's share of its own group's summed yearly means."""
    return with_share_within(minor_category_avg(counts), "averagePerYear", ["major_category"])


def borough_minor_avg(counts: DataFrame) -> DataFrame:
    """Mean yearly incidents per district, offence group and type."""
    return yearly_mean(counts, ["borough", "major_category", "minor_category"], "avgPerYear")


def category_rollup(counts: DataFrame) -> DataFrame:
    """Yearly means at the type, group and overall level, each computed from the rows.

    The rows are summed by year, group and type first; grouping sets then roll that small result
    up, and ``grouping_id`` tells a rolled-up label from a null label written in the data.
    """
    by_type = group_total(counts, ["year", "major_category", "minor_category"], name="value")
    yearly = by_type.groupingSets(
        [["year", "major_category", "minor_category"], ["year", "major_category"], ["year"]],
        "year", "major_category", "minor_category",
    ).agg(F.sum("value").alias(YEARLY_SUM), F.grouping_id().alias("_level_id"))
    means = yearly.groupBy("_level_id", "major_category", "minor_category").agg(
        truncate_to_int(F.avg(YEARLY_SUM)).alias("averagePerYear")
    )
    # grouping_id sets a bit per rolled-up column: 0 keeps both labels, 1 drops the type, 3 both.
    level = F.when(F.col("_level_id") == 0, "type").when(F.col("_level_id") == 1, "group").otherwise("all")
    return means.select(level.alias("level"), "major_category", "minor_category", "averagePerYear")


def borough_share_of_total(counts: DataFrame) -> DataFrame:
    """Each district's total and its share of all incidents."""
    return with_share_of_total(group_total(counts, ["borough"]), "total")


def zero_count_share(counts: DataFrame) -> DataFrame:
    """Per district: rows with a value, rows with value 0, and the share of zeros."""
    agg = counts.groupBy("borough").agg(
        F.count("value").alias("counted"), F.count(F.when(F.col("value") == 0, 1)).alias("zero_rows")
    )
    return agg.withColumn("zero_share", ratio(F.col("zero_rows"), F.col("counted")))


def borough_category_rate(counts: DataFrame, census: DataFrame) -> DataFrame:
    """Mean yearly incidents per 100 residents per district and offence group (untruncated)."""
    means = borough_category_avg(counts).where(F.col("borough").isNotNull())
    joined = means.join(borough_population(counts, census), "borough", "inner")
    return joined.select(
        "borough", "major_category", "avgCrimesPerYear", "population",
        percent_of("avgCrimesPerYear", "population").alias("rate"),
    )


def monthly_summary(counts: DataFrame, with_areas: bool = True) -> DataFrame:
    """Totals per district, offence group, type, year and month: total, rows and (optionally) areas.

    Summing ``total`` over any coarser key gives that key's plain sum over the counts, so
    every report keyed on these columns can read this summary instead of the raw rows. The
    distinct area count needs a shuffle at area grain; leave it out when only sums are needed.
    """
    aggs = [F.sum("value").alias("total"), F.count(F.lit(1)).alias("rows")]
    if with_areas:
        aggs.append(F.count_distinct("lsoa_code").alias("areas"))
    return counts.groupBy(*SUMMARY_KEYS).agg(*aggs)


def write_monthly_summary(counts: DataFrame, path: str) -> DataFrame:
    """Write :func:`monthly_summary` as a Parquet table at ``path`` and return the written table."""
    monthly_summary(counts).write.mode("errorifexists").parquet(path)
    return counts.sparkSession.read.parquet(path)


def borough_category_share_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return borough_category_share(Tables(spark, tables_dir).counts)


def minor_share_within_major_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return minor_share_within_major(Tables(spark, tables_dir).counts)


def borough_minor_avg_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return borough_minor_avg(Tables(spark, tables_dir).counts)


def category_rollup_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_rollup(Tables(spark, tables_dir).counts)


def borough_share_of_total_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return borough_share_of_total(Tables(spark, tables_dir).counts)


def zero_count_share_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zero_count_share(Tables(spark, tables_dir).counts)


def borough_category_rate_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return borough_category_rate(t.counts, t.census)


def base_monthly_aggregate_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the summary to a new folder under the shared scratch folder and returns it."""
    return write_monthly_summary(Tables(spark, tables_dir).counts, new_scratch_path(spark, "monthly_summary"))


_BCA = """
SELECT borough, major_category, CAST(TRUNC(AVG(t)) AS INTEGER) AS avgCrimesPerYear FROM (
  SELECT borough, major_category, year, SUM(value) AS t FROM incident_counts GROUP BY borough, major_category, year)
GROUP BY borough, major_category
"""

_MCA = """
SELECT major_category, minor_category, CAST(TRUNC(AVG(t)) AS INTEGER) AS averagePerYear FROM (
  SELECT major_category, minor_category, year, SUM(value) AS t FROM incident_counts
  GROUP BY major_category, minor_category, year)
GROUP BY major_category, minor_category
"""

BOROUGH_CATEGORY_SHARE_SQL = f"""
WITH r AS ({_BCA})
SELECT borough, major_category, avgCrimesPerYear,
       CAST(avgCrimesPerYear AS DOUBLE) / NULLIF(SUM(avgCrimesPerYear) OVER (PARTITION BY borough), 0) AS share
FROM r
"""

MINOR_SHARE_WITHIN_MAJOR_SQL = f"""
WITH r AS ({_MCA})
SELECT major_category, minor_category, averagePerYear,
       CAST(averagePerYear AS DOUBLE) / NULLIF(SUM(averagePerYear) OVER (PARTITION BY major_category), 0) AS share
FROM r
"""

BOROUGH_MINOR_AVG_SQL = """
SELECT borough, major_category, minor_category, CAST(TRUNC(AVG(t)) AS INTEGER) AS avgPerYear FROM (
  SELECT borough, major_category, minor_category, year, SUM(value) AS t FROM incident_counts
  GROUP BY borough, major_category, minor_category, year)
GROUP BY borough, major_category, minor_category
"""

CATEGORY_ROLLUP_SQL = f"""
SELECT 'type' AS level, major_category, minor_category, averagePerYear FROM ({_MCA})
UNION ALL
SELECT 'group', major_category, NULL, CAST(TRUNC(AVG(t)) AS INTEGER) FROM (
  SELECT major_category, year, SUM(value) AS t FROM incident_counts GROUP BY major_category, year)
GROUP BY major_category
UNION ALL
SELECT 'all', NULL, NULL, CAST(TRUNC(AVG(t)) AS INTEGER) FROM (
  SELECT year, SUM(value) AS t FROM incident_counts GROUP BY year)
"""

BOROUGH_SHARE_OF_TOTAL_SQL = """
SELECT borough, CAST(SUM(value) AS BIGINT) AS total,
       CAST(SUM(value) AS DOUBLE) / NULLIF((SELECT SUM(value) FROM incident_counts), 0) AS share
FROM incident_counts GROUP BY borough
"""

ZERO_COUNT_SHARE_SQL = """
SELECT borough, COUNT(value) AS counted, COUNT(*) FILTER (WHERE value = 0) AS zero_rows,
       CAST(COUNT(*) FILTER (WHERE value = 0) AS DOUBLE) / NULLIF(COUNT(value), 0) AS zero_share
FROM incident_counts GROUP BY borough
"""

BOROUGH_CATEGORY_RATE_SQL = f"""
WITH r AS ({_BCA}),
pop AS (
  SELECT a.borough, CAST(SUM(c.residents_2011) AS BIGINT) AS population
  FROM (SELECT DISTINCT lsoa_code, borough FROM incident_counts) a
  JOIN area_census c ON c.area_code = a.lsoa_code GROUP BY a.borough)
SELECT r.borough, r.major_category, r.avgCrimesPerYear, pop.population,
       CAST(r.avgCrimesPerYear AS DOUBLE) / NULLIF(pop.population, 0) * 100 AS rate
FROM r JOIN pop ON r.borough = pop.borough
"""

BASE_MONTHLY_AGGREGATE_SQL = """
SELECT borough, major_category, minor_category, year, month,
       CAST(SUM(value) AS BIGINT) AS total, COUNT(*) AS rows, COUNT(DISTINCT lsoa_code) AS areas
FROM incident_counts GROUP BY borough, major_category, minor_category, year, month
"""

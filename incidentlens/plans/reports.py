"""The core reports: yearly means by district and category, drill-downs, monthly totals and
seasonality, residents and the incident rate per district, and the two chart datasets.

Each report is a lazy function of DataFrames. ``*_from_dir(spark, tables_dir)`` runs it on
the Parquet tables of one folder. Each ``*_SQL`` constant states the same report in DuckDB SQL
over tables registered under their names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.functions.columns import percent_of, truncate_to_int
from incidentlens.operators.aggregates import group_total, rollup_sum, yearly_mean
from incidentlens.operators.shares import with_share_of_total
from incidentlens.sources.tables import Tables

# The district and offence group the published drill-downs look at: the busiest district.
DEFAULT_BOROUGH = "Kingsmere Central"
DEFAULT_MAJOR_CATEGORY = "Property Theft"
# Census column that gives the residents of an area.
DEFAULT_CENSUS_COLUMN = "residents_2011"


# --------------------------------------------------------------------------- yearly means


def borough_category_avg(counts: DataFrame) -> DataFrame:
    """Mean yearly incidents per district and offence group (borough, major_category, avgCrimesPerYear)."""
    return yearly_mean(counts, ["borough", "major_category"], "avgCrimesPerYear").select(
        "borough", "major_category", "avgCrimesPerYear"
    )


def major_category_avg(counts: DataFrame) -> DataFrame:
    """Mean yearly incidents per offence group (major_category, averagePerYear)."""
    return yearly_mean(counts, ["major_category"], "averagePerYear")


def minor_category_avg(counts: DataFrame) -> DataFrame:
    """Mean yearly incidents per offence group and type (major_category, minor_category, averagePerYear)."""
    return yearly_mean(counts, ["major_category", "minor_category"], "averagePerYear")


def borough_profile(counts: DataFrame, borough: str = DEFAULT_BOROUGH) -> DataFrame:
    """Mean yearly incidents per offence group within one district, matched exactly."""
    return yearly_mean(counts.where(F.col("borough") == borough), ["major_category"], "avgPerYear")


def borough_category_drilldown(
    counts: DataFrame, borough: str = DEFAULT_BOROUGH, major_category: str = DEFAULT_MAJOR_CATEGORY
) -> DataFrame:
    """Mean yearly incidents per offence type within one district and offence group."""
    chosen = counts.where((F.col("borough") == borough) & (F.col("major_category") == major_category))
    return yearly_mean(chosen, ["minor_category"], "avgPerYear")


# --------------------------------------------------------------------------- months


def monthly_totals(counts: DataFrame, months: DataFrame) -> DataFrame:
    """Incidents per year and calendar month, labelled with the month name.

    Rows whose month matches no month_id are dropped here only. The counts are summed per
    (year, month) before the lookup join, so the join sees a few hundred rows; with month_id
    unique this equals joining every row first.
    """
    totals = group_total(counts, ["year", "month"])
    return totals.join(months, totals["month"] == months["month_id"], "inner").select(
        "year", "month_id", "month_name", "total"
    )


def monthly_seasonality(counts: DataFrame, months: DataFrame) -> DataFrame:
    """Mean of each calendar month's yearly totals, truncated (month_id, month_name, average)."""
    return (
        monthly_totals(counts, months)
        .groupBy("month_id", "month_name")
        .agg(truncate_to_int(F.avg("total")).alias("average"))
    )


# --------------------------------------------------------------------------- residents and rates


def borough_population(
    counts: DataFrame, census: DataFrame, census_column: str = DEFAULT_CENSUS_COLUMN
) -> DataFrame:
    """Residents per district over the distinct (area, district) pairs seen in the counts.

    Census rows are summed per code first (a code listed twice counts twice), so the join
    matches one row per code and a repeated code cannot multiply join output.
    """
    areas = counts.select("lsoa_code", "borough").distinct()
    residents = census.groupBy("area_code").agg(F.sum(census_column).alias("_residents"))
    matched = areas.join(residents, areas["lsoa_code"] == residents["area_code"], "inner")
    return matched.groupBy("borough").agg(F.sum("_residents").alias("population"))


def borough_rate(
    counts: DataFrame, census: DataFrame, census_column: str = DEFAULT_CENSUS_COLUMN
) -> DataFrame:
    """Mean yearly incidents per 100 residents per district, truncated to whole percent.

    avgCrimesPerYear sums the district's already truncated per-category means, so the value
    is truncated twice, as in the published report.
    """
    incidents = rollup_sum(borough_category_avg(counts), "borough", "avgCrimesPerYear", "avgCrimesPerYear")
    return rate_per_hundred(incidents, borough_population(counts, census, census_column))


def rate_per_hundred(incidents: DataFrame, population: DataFrame) -> DataFrame:
    """Join per-district incidents and residents; rate = incidents / residents * 100, truncated."""
    joined = incidents.join(population, "borough", "inner")
    return joined.select(
        "borough",
        "avgCrimesPerYear",
        "population",
        truncate_to_int(percent_of("avgCrimesPerYear", "population")).alias("rate"),
    )


# --------------------------------------------------------------------------- chart data


def major_category_share(counts: DataFrame) -> DataFrame:
    """Each offence group's share of the sum of all groups' means, smallest first."""
    shared = with_share_of_total(major_category_avg(counts), "averagePerYear")
    return shared.orderBy(F.col("averagePerYear").asc_nulls_first(), "major_category")


def minor_category_share(counts: DataFrame) -> DataFrame:
    """Each offence type's share of the sum of all types' means (not of its group), smallest first."""
    shared = with_share_of_total(minor_category_avg(counts), "averagePerYear")
    return shared.orderBy(F.col("averagePerYear").asc_nulls_first(), "major_category", "minor_category")


# --------------------------------------------------------------------------- runners


def borough_category_avg_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return borough_category_avg(Tables(spark, tables_dir).counts)


def major_category_avg_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return major_category_avg(Tables(spark, tables_dir).counts)


def minor_category_avg_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return minor_category_avg(Tables(spark, tables_dir).counts)


def borough_profile_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return borough_profile(Tables(spark, tables_dir).counts)


def borough_category_drilldown_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return borough_category_drilldown(Tables(spark, tables_dir).counts)


def monthly_totals_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return monthly_totals(t.counts, t.months)


def monthly_seasonality_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return monthly_seasonality(t.counts, t.months)


def borough_population_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return borough_population(t.counts, t.census)


def borough_rate_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return borough_rate(t.counts, t.census)


def major_category_share_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return major_category_share(Tables(spark, tables_dir).counts)


def minor_category_share_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return minor_category_share(Tables(spark, tables_dir).counts)


# --------------------------------------------------------------------------- the same reports in DuckDB SQL

BOROUGH_CATEGORY_AVG_SQL = """
WITH yearly AS (
  SELECT borough, major_category, year, SUM(value) AS t
  FROM incident_counts GROUP BY borough, major_category, year)
SELECT borough, major_category, CAST(TRUNC(AVG(t)) AS INTEGER) AS avgCrimesPerYear
FROM yearly GROUP BY borough, major_category
"""

MAJOR_CATEGORY_AVG_SQL = """
WITH yearly AS (
  SELECT major_category, year, SUM(value) AS t FROM incident_counts GROUP BY major_category, year)
SELECT major_category, CAST(TRUNC(AVG(t)) AS INTEGER) AS averagePerYear
FROM yearly GROUP BY major_category
"""

MINOR_CATEGORY_AVG_SQL = """
WITH yearly AS (
  SELECT major_category, minor_category, year, SUM(value) AS t
  FROM incident_counts GROUP BY major_category, minor_category, year)
SELECT major_category, minor_category, CAST(TRUNC(AVG(t)) AS INTEGER) AS averagePerYear
FROM yearly GROUP BY major_category, minor_category
"""

BOROUGH_PROFILE_SQL = f"""
WITH yearly AS (
  SELECT major_category, year, SUM(value) AS t FROM incident_counts
  WHERE borough = '{DEFAULT_BOROUGH}' GROUP BY major_category, year)
SELECT major_category, CAST(TRUNC(AVG(t)) AS INTEGER) AS avgPerYear
FROM yearly GROUP BY major_category
"""

BOROUGH_CATEGORY_DRILLDOWN_SQL = f"""
WITH yearly AS (
  SELECT minor_category, year, SUM(value) AS t FROM incident_counts
  WHERE borough = '{DEFAULT_BOROUGH}' AND major_category = '{DEFAULT_MAJOR_CATEGORY}'
  GROUP BY minor_category, year)
SELECT minor_category, CAST(TRUNC(AVG(t)) AS INTEGER) AS avgPerYear
FROM yearly GROUP BY minor_category
"""

MONTHLY_TOTALS_SQL = """
SELECT c.year, m.month_id, m.month_name, CAST(SUM(c.value) AS BIGINT) AS total
FROM incident_counts c JOIN month_lookup m ON c.month = m.month_id
GROUP BY c.year, m.month_id, m.month_name
"""

MONTHLY_SEASONALITY_SQL = f"""
WITH totals AS ({MONTHLY_TOTALS_SQL})
SELECT month_id, month_name, CAST(TRUNC(AVG(total)) AS INTEGER) AS average
FROM totals GROUP BY month_id, month_name
"""


def _population_sql(census_column: str) -> str:
    return f"""
SELECT a.borough, CAST(SUM(c.{census_column}) AS BIGINT) AS population
FROM (SELECT DISTINCT lsoa_code, borough FROM incident_counts) a
JOIN area_census c ON c.area_code = a.lsoa_code
GROUP BY a.borough
"""


def _rate_sql(census_column: str) -> str:
    return f"""
WITH r1 AS ({BOROUGH_CATEGORY_AVG_SQL}),
incidents AS (
  SELECT borough, CAST(SUM(avgCrimesPerYear) AS BIGINT) AS avgCrimesPerYear FROM r1 GROUP BY borough),
pop AS ({_population_sql(census_column)})
SELECT i.borough, i.avgCrimesPerYear, p.population,
       CAST(TRUNC(CAST(i.avgCrimesPerYear AS DOUBLE) / NULLIF(p.population, 0) * 100) AS INTEGER) AS rate
FROM incidents i JOIN pop p ON i.borough = p.borough
"""


BOROUGH_POPULATION_SQL = _population_sql(DEFAULT_CENSUS_COLUMN)
BOROUGH_RATE_SQL = _rate_sql(DEFAULT_CENSUS_COLUMN)
BOROUGH_RATE_CENSUS_2001_SQL = _rate_sql("residents_2001")

MAJOR_CATEGORY_SHARE_SQL = f"""
WITH r AS ({MAJOR_CATEGORY_AVG_SQL})
SELECT major_category, averagePerYear,
       CAST(averagePerYear AS DOUBLE) / NULLIF(SUM(averagePerYear) OVER (), 0) AS share
FROM r
"""

MINOR_CATEGORY_SHARE_SQL = f"""
WITH r AS ({MINOR_CATEGORY_AVG_SQL})
SELECT major_category, minor_category, averagePerYear,
       CAST(averagePerYear AS DOUBLE) / NULLIF(SUM(averagePerYear) OVER (), 0) AS share
FROM r
"""


def borough_rate_census_2001(counts: DataFrame, census: DataFrame) -> DataFrame:
    """:func:`borough_rate` with residents from the 2001 census."""
    return borough_rate(counts, census, census_column="residents_2001")


def borough_rate_census_2001_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return borough_rate_census_2001(t.counts, t.census)


def census_rate_change(counts: DataFrame, census: DataFrame) -> DataFrame:
    """Per district: the rate with 2001 residents, the rate with 2011 residents, and the change.

    Districts present on both sides of either rate appear; a rate missing on one side is null.
    """
    r01 = borough_rate(counts, census, "residents_2001").select("borough", F.col("rate").alias("rate_2001"))
    r11 = borough_rate(counts, census, "residents_2011").select("borough", F.col("rate").alias("rate_2011"))
    both = r01.join(r11, "borough", "full_outer")
    return both.withColumn("change", F.col("rate_2011") - F.col("rate_2001"))


def census_rate_change_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return census_rate_change(t.counts, t.census)


CENSUS_RATE_CHANGE_SQL = f"""
WITH a AS ({BOROUGH_RATE_CENSUS_2001_SQL}), b AS ({BOROUGH_RATE_SQL})
SELECT COALESCE(a.borough, b.borough) AS borough, a.rate AS rate_2001, b.rate AS rate_2011,
       b.rate - a.rate AS change
FROM a FULL OUTER JOIN b ON a.borough = b.borough
"""

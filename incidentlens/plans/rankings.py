"""Ordered views of the reports: top-k lists with positions, month order, and rate ranks.

Ties are broken on the group labels (code point order, null first) so that which rows make a
cut is fixed. Top-k lists plan as a distributed take-ordered: each partition keeps its best k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.operators.ranking import top_rows, with_competition_rank
from incidentlens.plans.reports import (
    DEFAULT_BOROUGH,
    DEFAULT_MAJOR_CATEGORY,
    borough_category_avg,
    borough_category_drilldown,
    borough_profile,
    borough_rate,
    major_category_avg,
    minor_category_avg,
    monthly_seasonality,
    monthly_totals,
)
from incidentlens.sources.tables import Tables

PREVIEW_ROWS = 30


def top_borough_categories(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` district and offence-group pairs with the highest yearly means, most first."""
    order = [F.col("avgCrimesPerYear").desc_nulls_last(), F.col("borough").asc_nulls_first(),
             F.col("major_category").asc_nulls_first()]
    return top_rows(borough_category_avg(counts), order, k)


def major_category_ranking(counts: DataFrame, k: int = 20) -> DataFrame:
    """Offence groups from most to least common by yearly mean, numbered by position."""
    order = [F.col("averagePerYear").desc_nulls_last(), F.col("major_category").asc_nulls_first()]
    return top_rows(major_category_avg(counts), order, k)


def top_minor_categories(counts: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most common offence types by yearly mean; spelling variants rank separately."""
    order = [F.col("averagePerYear").desc_nulls_last(), F.col("major_category").asc_nulls_first(),
             F.col("minor_category").asc_nulls_first()]
    return top_rows(minor_category_avg(counts), order, k)


def borough_profile_ranked(counts: DataFrame, borough: str = DEFAULT_BOROUGH, k: int = 20) -> DataFrame:
    """Offence groups of one district from most to least common."""
    order = [F.col("avgPerYear").desc_nulls_last(), F.col("major_category").asc_nulls_first()]
    return top_rows(borough_profile(counts, borough), order, k)


def borough_drilldown_ranked(
    counts: DataFrame, borough: str = DEFAULT_BOROUGH, major_category: str = DEFAULT_MAJOR_CATEGORY, k: int = 20
) -> DataFrame:
    """Offence types of one district and group from most to least common."""
    order = [F.col("avgPerYear").desc_nulls_last(), F.col("minor_category").asc_nulls_first()]
    return top_rows(borough_category_drilldown(counts, borough, major_category), order, k)


def monthly_totals_chronological(counts: DataFrame, months: DataFrame, k: int = 36) -> DataFrame:
    """The first ``k`` monthly totals in calendar order (three years by default)."""
    order = [F.col("year").asc_nulls_first(), F.col("month_id").asc()]
    return top_rows(monthly_totals(counts, months), order, k)


def monthly_seasonality_ordered(counts: DataFrame, months: DataFrame) -> DataFrame:
    """Seasonality January to December; one row per calendar month, so k = 12 keeps all."""
    return top_rows(monthly_seasonality(counts, months), [F.col("month_id").asc()], 12)


def borough_rate_preview(counts: DataFrame, census: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Up to ``n`` rows of the district rate report, in no particular order."""
    return borough_rate(counts, census).limit(n)


def borough_rate_ranking(counts: DataFrame, census: DataFrame) -> DataFrame:
    """Districts ranked by rate, highest first; ties share a rank and the next rank skips."""
    return with_competition_rank(borough_rate(counts, census), "rate")


def top_borough_categories_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_borough_categories(Tables(spark, tables_dir).counts)


def major_category_ranking_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return major_category_ranking(Tables(spark, tables_dir).counts)


def top_minor_categories_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_minor_categories(Tables(spark, tables_dir).counts)


def borough_profile_ranked_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return borough_profile_ranked(Tables(spark, tables_dir).counts)


def borough_drilldown_ranked_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return borough_drilldown_ranked(Tables(spark, tables_dir).counts)


def monthly_totals_chronological_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return monthly_totals_chronological(t.counts, t.months)


def monthly_seasonality_ordered_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return monthly_seasonality_ordered(t.counts, t.months)


def borough_rate_preview_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return borough_rate_preview(t.counts, t.census)


def borough_rate_ranking_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return borough_rate_ranking(t.counts, t.census)


def _ranked_sql(inner: str, order: str, columns: str, k: int) -> str:
    return f"""
WITH r AS ({inner}), n AS (SELECT *, ROW_NUMBER() OVER (ORDER BY {order}) AS position FROM r)
SELECT CAST(position AS INTEGER) AS position, {columns} FROM n WHERE position <= {k}
"""


def _mean_sql(keys: str, name: str, where: str = "") -> str:
    return f"""
SELECT {keys}, CAST(TRUNC(AVG(t)) AS INTEGER) AS {name} FROM (
  SELECT {keys}, year, SUM(value) AS t FROM incident_counts {where} GROUP BY {keys}, year)
GROUP BY {keys}
"""


TOP_BOROUGH_CATEGORIES_SQL = _ranked_sql(
    _mean_sql("borough, major_category", "avgCrimesPerYear"),
    "avgCrimesPerYear DESC NULLS LAST, borough ASC NULLS FIRST, major_category ASC NULLS FIRST",
    "borough, major_category, avgCrimesPerYear", 20)

MAJOR_CATEGORY_RANKING_SQL = _ranked_sql(
    _mean_sql("major_category", "averagePerYear"),
    "averagePerYear DESC NULLS LAST, major_category ASC NULLS FIRST",
    "major_category, averagePerYear", 20)

TOP_MINOR_CATEGORIES_SQL = _ranked_sql(
    _mean_sql("major_category, minor_category", "averagePerYear"),
    "averagePerYear DESC NULLS LAST, major_category ASC NULLS FIRST, minor_category ASC NULLS FIRST",
    "major_category, minor_category, averagePerYear", 50)

BOROUGH_PROFILE_RANKED_SQL = _ranked_sql(
    _mean_sql("major_category", "avgPerYear", f"WHERE borough = '{DEFAULT_BOROUGH}'"),
    "avgPerYear DESC NULLS LAST, major_category ASC NULLS FIRST",
    "major_category, avgPerYear", 20)

BOROUGH_DRILLDOWN_RANKED_SQL = _ranked_sql(
    _mean_sql("minor_category", "avgPerYear",
              f"WHERE borough = '{DEFAULT_BOROUGH}' AND major_category = '{DEFAULT_MAJOR_CATEGORY}'"),
    "avgPerYear DESC NULLS LAST, minor_category ASC NULLS FIRST",
    "minor_category, avgPerYear", 20)

_MONTHLY_TOTALS = """
SELECT c.year, m.month_id, m.month_name, CAST(SUM(c.value) AS BIGINT) AS total
FROM incident_counts c JOIN month_lookup m ON c.month = m.month_id GROUP BY c.year, m.month_id, m.month_name
"""

MONTHLY_TOTALS_CHRONOLOGICAL_SQL = _ranked_sql(
    _MONTHLY_TOTALS, "year ASC NULLS FIRST, month_id ASC", "year, month_id, month_name, total", 36)

MONTHLY_SEASONALITY_ORDERED_SQL = _ranked_sql(
    f"SELECT month_id, month_name, CAST(TRUNC(AVG(total)) AS INTEGER) AS average FROM ({_MONTHLY_TOTALS}) "
    "GROUP BY month_id, month_name",
    "month_id ASC", "month_id, month_name, average", 12)

BOROUGH_RATE_RANKING_SQL = """
WITH r1 AS (
  SELECT borough, major_category, CAST(TRUNC(AVG(t)) AS INTEGER) AS a FROM (
    SELECT borough, major_category, year, SUM(value) AS t FROM incident_counts GROUP BY borough, major_category, year)
  GROUP BY borough, major_category),
inc AS (SELECT borough, CAST(SUM(a) AS BIGINT) AS avgCrimesPerYear FROM r1 GROUP BY borough),
pop AS (
  SELECT a.borough, CAST(SUM(c.residents_2011) AS BIGINT) AS population
  FROM (SELECT DISTINCT lsoa_code, borough FROM incident_counts) a
  JOIN area_census c ON c.area_code = a.lsoa_code GROUP BY a.borough),
rate AS (
  SELECT i.borough, i.avgCrimesPerYear, p.population,
         CAST(TRUNC(CAST(i.avgCrimesPerYear AS DOUBLE) / NULLIF(p.population, 0) * 100) AS INTEGER) AS rate
  FROM inc i JOIN pop p ON i.borough = p.borough)
SELECT borough, avgCrimesPerYear, population, rate,
       CASE WHEN rate IS NULL THEN NULL
            ELSE CAST(1 + (SELECT COUNT(*) FROM rate o WHERE o.rate > rate.rate) AS INTEGER) END AS rank
FROM rate
"""

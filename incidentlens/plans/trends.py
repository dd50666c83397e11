"""How incidents change over time: yearly totals and changes, seasonality per district and
offence group, rolling and year-to-date totals, month-on-month change, and rates per year.

Every window here runs over an aggregate whose size is fixed by districts, labels and the
calendar (a few thousand rows), not over the incident rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentlens.functions.columns import percent_of, ratio, truncate_to_int
from incidentlens.operators.aggregates import group_total
from incidentlens.operators.calendar import (
    MONTH_INDEX,
    previous_month,
    trailing_months,
    valid_calendar_rows,
    value_in_frame,
    with_month_index,
)
from incidentlens.plans.reports import borough_population, monthly_seasonality
from incidentlens.sources.tables import Tables


def borough_yearly_totals(counts: DataFrame) -> DataFrame:
    """Total incidents per district and year (borough, year, total)."""
    return group_total(counts, ["borough", "year"])


def category_yearly_totals(counts: DataFrame) -> DataFrame:
    """Total incidents per offence group, type and year."""
    return group_total(counts, ["major_category", "minor_category", "year"])


def borough_year_over_year(counts: DataFrame) -> DataFrame:
    """Yearly totals per district and offence group against the previous calendar year."""
    totals = group_total(counts.where(F.col("year").isNotNull()), ["borough", "major_category", "year"])
    last_year = Window.partitionBy("borough", "major_category").orderBy("year").rangeBetween(-1, -1)
    with_prev = totals.withColumn("previous", value_in_frame("total", last_year))
    change = F.col("total") - F.col("previous")
    return with_prev.select(
        "borough", "major_category", "year", "total", "previous",
        change.alias("change"), ratio(change, F.col("previous")).alias("pct_change"),
    )


def yearly_rate_trend(counts: DataFrame, census: DataFrame) -> DataFrame:
    """Incidents per 100 residents per district and year, truncated to whole percent."""
    known = counts.where(F.col("borough").isNotNull() & F.col("year").isNotNull())
    totals = group_total(known, ["borough", "year"])
    joined = totals.join(borough_population(counts, census), "borough", "inner")
    return joined.select(
        "borough", "year", "total", "population",
        truncate_to_int(percent_of("total", "population")).alias("rate"),
    )


def _seasonality_by(counts: DataFrame, months: DataFrame, key: str) -> DataFrame:
    totals = group_total(counts, [key, "year", "month"])
    labelled = totals.join(months, totals["month"] == months["month_id"], "inner")
    return labelled.groupBy(key, "month_id", "month_name").agg(truncate_to_int(F.avg("total")).alias("average"))


def borough_seasonality(counts: DataFrame, months: DataFrame) -> DataFrame:
    """Mean of each calendar month's yearly totals per district."""
    return _seasonality_by(counts, months, "borough")


def category_seasonality(counts: DataFrame, months: DataFrame) -> DataFrame:
    """Mean of each calendar month's yearly totals per offence group."""
    return _seasonality_by(counts, months, "major_category")


def seasonal_index(counts: DataFrame, months: DataFrame) -> DataFrame:
    """Each calendar month's mean divided by the mean of all months' means."""
    season = monthly_seasonality(counts, months)
    typical = season.agg(F.avg("average")).scalar()
    return season.withColumn("index", ratio(F.col("average"), typical))


def peak_month_by_borough(counts: DataFrame, months: DataFrame) -> DataFrame:
    """The calendar month with the highest mean per district; ties go to the earliest month."""
    season = borough_seasonality(counts, months).where(F.col("average").isNotNull())
    best = season.groupBy("borough").agg(
        F.max(F.struct("average", (-F.col("month_id")).alias("neg_month"), "month_id", "month_name")).alias("b")
    )
    return best.select("borough", "b.month_id", "b.month_name", "b.average")


def _monthly_by_borough(counts: DataFrame) -> DataFrame:
    return with_month_index(group_total(valid_calendar_rows(counts), ["borough", "year", "month"]))


def rolling_12_month_totals(counts: DataFrame) -> DataFrame:
    """Monthly totals per district with the total of the twelve calendar months ending there."""
    monthly = _monthly_by_borough(counts)
    rolled = monthly.withColumn("rolling_total", F.sum("total").over(trailing_months(["borough"], 12)))
    return rolled.select("borough", "year", "month", "total", "rolling_total")


def year_to_date_totals(counts: DataFrame) -> DataFrame:
    """Monthly totals per district with the cumulative total from January of the same year."""
    monthly = _monthly_by_borough(counts)
    ytd = Window.partitionBy("borough", "year").orderBy("month").rangeBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("ytd_total", F.sum("total").over(ytd)).select(
        "borough", "year", "month", "total", "ytd_total"
    )


def month_over_month_change(counts: DataFrame) -> DataFrame:
    """Monthly totals per district against the calendar month just before."""
    monthly = _monthly_by_borough(counts)
    with_prev = monthly.withColumn("previous", value_in_frame("total", previous_month(["borough"])))
    return with_prev.select(
        "borough", "year", "month", "total", "previous", (F.col("total") - F.col("previous")).alias("change")
    ).drop(MONTH_INDEX)


def borough_yearly_totals_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return borough_yearly_totals(Tables(spark, tables_dir).counts)


def category_yearly_totals_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_yearly_totals(Tables(spark, tables_dir).counts)


def borough_year_over_year_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return borough_year_over_year(Tables(spark, tables_dir).counts)


def yearly_rate_trend_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return yearly_rate_trend(t.counts, t.census)


def borough_seasonality_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return borough_seasonality(t.counts, t.months)


def category_seasonality_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return category_seasonality(t.counts, t.months)


def seasonal_index_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return seasonal_index(t.counts, t.months)


def peak_month_by_borough_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return peak_month_by_borough(t.counts, t.months)


def rolling_12_month_totals_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_12_month_totals(Tables(spark, tables_dir).counts)


def year_to_date_totals_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return year_to_date_totals(Tables(spark, tables_dir).counts)


def month_over_month_change_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return month_over_month_change(Tables(spark, tables_dir).counts)


BOROUGH_YEARLY_TOTALS_SQL = """
SELECT borough, year, CAST(SUM(value) AS BIGINT) AS total FROM incident_counts GROUP BY borough, year
"""

CATEGORY_YEARLY_TOTALS_SQL = """
SELECT major_category, minor_category, year, CAST(SUM(value) AS BIGINT) AS total
FROM incident_counts GROUP BY major_category, minor_category, year
"""

BOROUGH_YEAR_OVER_YEAR_SQL = """
WITH t AS (
  SELECT borough, major_category, year, CAST(SUM(value) AS BIGINT) AS total
  FROM incident_counts WHERE year IS NOT NULL GROUP BY borough, major_category, year)
SELECT cur.borough, cur.major_category, cur.year, cur.total, prev.total AS previous,
       cur.total - prev.total AS change,
       CAST(cur.total - prev.total AS DOUBLE) / NULLIF(prev.total, 0) AS pct_change
FROM t cur LEFT JOIN t prev
  ON cur.borough IS NOT DISTINCT FROM prev.borough
 AND cur.major_category IS NOT DISTINCT FROM prev.major_category
 AND prev.year = cur.year - 1
"""

YEARLY_RATE_TREND_SQL = """
WITH t AS (
  SELECT borough, year, CAST(SUM(value) AS BIGINT) AS total FROM incident_counts
  WHERE borough IS NOT NULL AND year IS NOT NULL GROUP BY borough, year),
pop AS (
  SELECT a.borough, CAST(SUM(c.residents_2011) AS BIGINT) AS population
  FROM (SELECT DISTINCT lsoa_code, borough FROM incident_counts) a
  JOIN area_census c ON c.area_code = a.lsoa_code GROUP BY a.borough)
SELECT t.borough, t.year, t.total, pop.population,
       CAST(TRUNC(CAST(t.total AS DOUBLE) / NULLIF(pop.population, 0) * 100) AS INTEGER) AS rate
FROM t JOIN pop ON t.borough = pop.borough
"""


def _seasonality_sql(key: str) -> str:
    return f"""
WITH t AS (
  SELECT c.{key}, c.year, m.month_id, m.month_name, SUM(c.value) AS total
  FROM incident_counts c JOIN month_lookup m ON c.month = m.month_id
  GROUP BY c.{key}, c.year, m.month_id, m.month_name)
SELECT {key}, month_id, month_name, CAST(TRUNC(AVG(total)) AS INTEGER) AS average
FROM t GROUP BY {key}, month_id, month_name
"""


BOROUGH_SEASONALITY_SQL = _seasonality_sql("borough")
CATEGORY_SEASONALITY_SQL = _seasonality_sql("major_category")

SEASONAL_INDEX_SQL = """
WITH t AS (
  SELECT c.year, m.month_id, m.month_name, SUM(c.value) AS total
  FROM incident_counts c JOIN month_lookup m ON c.month = m.month_id
  GROUP BY c.year, m.month_id, m.month_name),
s AS (SELECT month_id, month_name, CAST(TRUNC(AVG(total)) AS INTEGER) AS average FROM t GROUP BY month_id, month_name)
SELECT month_id, month_name, average,
       CAST(average AS DOUBLE) / NULLIF(AVG(average) OVER (), 0) AS "index"
FROM s
"""

PEAK_MONTH_BY_BOROUGH_SQL = f"""
WITH s AS ({BOROUGH_SEASONALITY_SQL}),
n AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY borough ORDER BY average DESC, month_id ASC) AS k
  FROM s WHERE average IS NOT NULL)
SELECT borough, month_id, month_name, average FROM n WHERE k = 1
"""

_MONTHLY_BY_BOROUGH_SQL = """
SELECT borough, year, month, CAST(SUM(value) AS BIGINT) AS total, year * 12 + month - 1 AS mi
FROM incident_counts WHERE year IS NOT NULL AND month BETWEEN 1 AND 12
GROUP BY borough, year, month
"""

ROLLING_12_MONTH_TOTALS_SQL = f"""
WITH m AS ({_MONTHLY_BY_BOROUGH_SQL})
SELECT a.borough, a.year, a.month, a.total, CAST(SUM(b.total) AS BIGINT) AS rolling_total
FROM m a JOIN m b
  ON a.borough IS NOT DISTINCT FROM b.borough AND b.mi BETWEEN a.mi - 11 AND a.mi
GROUP BY a.borough, a.year, a.month, a.total
"""

YEAR_TO_DATE_TOTALS_SQL = f"""
WITH m AS ({_MONTHLY_BY_BOROUGH_SQL})
SELECT a.borough, a.year, a.month, a.total, CAST(SUM(b.total) AS BIGINT) AS ytd_total
FROM m a JOIN m b
  ON a.borough IS NOT DISTINCT FROM b.borough AND b.year = a.year AND b.month <= a.month
GROUP BY a.borough, a.year, a.month, a.total
"""

MONTH_OVER_MONTH_CHANGE_SQL = f"""
WITH m AS ({_MONTHLY_BY_BOROUGH_SQL})
SELECT a.borough, a.year, a.month, a.total, b.total AS previous, a.total - b.total AS change
FROM m a LEFT JOIN m b ON a.borough IS NOT DISTINCT FROM b.borough AND b.mi = a.mi - 1
"""

"""Reports at the grain of a small census area: yearly means, rates, hot spots and counts.

The number of areas grows with the data, so every step here is a keyed aggregation or a
keyed join that Spark partitions by area; nothing is broadcast by assumption.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.functions.columns import percent_of
from incidentlens.operators.aggregates import yearly_mean
from incidentlens.operators.ranking import top_per_group, top_rows
from incidentlens.plans.reports import DEFAULT_CENSUS_COLUMN
from incidentlens.sources.tables import Tables

HOTSPOTS_PER_DISTRICT = 10
TOP_AREAS = 20


def area_yearly_avg(counts: DataFrame) -> DataFrame:
    """Mean yearly incidents per (area, district) pair, truncated (lsoa_code, borough, avgPerYear)."""
    return yearly_mean(counts, ["lsoa_code", "borough"], "avgPerYear")


def residents_per_area(census: DataFrame, census_column: str = DEFAULT_CENSUS_COLUMN) -> DataFrame:
    """Residents per area code; a code listed twice counts twice, null if all values are null."""
    return census.groupBy("area_code").agg(F.sum(census_column).alias("residents"))


def area_rate(counts: DataFrame, census: DataFrame, census_column: str = DEFAULT_CENSUS_COLUMN) -> DataFrame:
    """Mean yearly incidents per 100 residents per area, as an untruncated double."""
    areas = area_yearly_avg(counts)
    residents = residents_per_area(census, census_column)
    joined = areas.join(residents, areas["lsoa_code"] == residents["area_code"], "inner")
    return joined.select(
        "lsoa_code", "borough", "avgPerYear", "residents", percent_of("avgPerYear", "residents").alias("rate")
    )


def area_hotspots(counts: DataFrame, census: DataFrame, k: int = HOTSPOTS_PER_DISTRICT) -> DataFrame:
    """The ``k`` areas with the highest rate in each district, numbered by position."""
    rated = area_rate(counts, census).where(F.col("borough").isNotNull() & F.col("rate").isNotNull())
    best = top_per_group(rated, ["borough"], [F.col("rate").desc(), F.col("lsoa_code").asc()], k)
    return best.select("borough", "position", "lsoa_code", "avgPerYear", "residents", "rate")


def area_count_by_borough(counts: DataFrame) -> DataFrame:
    """Distinct non-null area codes and count rows per district (borough, areas, rows)."""
    return counts.groupBy("borough").agg(
        F.count_distinct("lsoa_code").alias("areas"), F.count(F.lit(1)).alias("rows")
    )


def top_areas_overall(counts: DataFrame, k: int = TOP_AREAS) -> DataFrame:
    """The ``k`` (area, district) pairs with the highest mean yearly incidents."""
    ranked = area_yearly_avg(counts).where(F.col("avgPerYear").isNotNull())
    order = [F.col("avgPerYear").desc(), F.col("lsoa_code").asc_nulls_first(), F.col("borough").asc_nulls_first()]
    return top_rows(ranked, order, k).select("position", "lsoa_code", "borough", "avgPerYear")


def area_yearly_avg_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return area_yearly_avg(Tables(spark, tables_dir).counts)


def area_rate_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return area_rate(t.counts, t.census)


def area_hotspots_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return area_hotspots(t.counts, t.census)


def area_count_by_borough_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return area_count_by_borough(Tables(spark, tables_dir).counts)


def top_areas_overall_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_areas_overall(Tables(spark, tables_dir).counts)


AREA_YEARLY_AVG_SQL = """
WITH yearly AS (
  SELECT lsoa_code, borough, year, SUM(value) AS t FROM incident_counts GROUP BY lsoa_code, borough, year)
SELECT lsoa_code, borough, CAST(TRUNC(AVG(t)) AS INTEGER) AS avgPerYear
FROM yearly GROUP BY lsoa_code, borough
"""

AREA_RATE_SQL = f"""
WITH a AS ({AREA_YEARLY_AVG_SQL}),
res AS (SELECT area_code, CAST(SUM(residents_2011) AS BIGINT) AS residents FROM area_census GROUP BY area_code)
SELECT a.lsoa_code, a.borough, a.avgPerYear, res.residents,
       CAST(a.avgPerYear AS DOUBLE) / NULLIF(res.residents, 0) * 100 AS rate
FROM a JOIN res ON res.area_code = a.lsoa_code
"""

AREA_HOTSPOTS_SQL = f"""
WITH r AS ({AREA_RATE_SQL}),
n AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY borough ORDER BY rate DESC, lsoa_code ASC) AS position
  FROM r WHERE borough IS NOT NULL AND rate IS NOT NULL)
SELECT borough, CAST(position AS INTEGER) AS position, lsoa_code, avgPerYear, residents, rate
FROM n WHERE position <= {HOTSPOTS_PER_DISTRICT}
"""

AREA_COUNT_BY_BOROUGH_SQL = """
SELECT borough, COUNT(DISTINCT lsoa_code) AS areas, COUNT(*) AS rows
FROM incident_counts GROUP BY borough
"""

TOP_AREAS_OVERALL_SQL = f"""
WITH a AS ({AREA_YEARLY_AVG_SQL}),
n AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY avgPerYear DESC, lsoa_code ASC NULLS FIRST, borough ASC NULLS FIRST) AS position
  FROM a WHERE avgPerYear IS NOT NULL)
SELECT CAST(position AS INTEGER) AS position, lsoa_code, borough, avgPerYear FROM n WHERE position <= {TOP_AREAS}
"""

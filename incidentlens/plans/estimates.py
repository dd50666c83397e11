"""Cheap estimates in one pass: distinct areas per district (HyperLogLog++) and quantiles of
the areas' yearly means per district (a mergeable quantile sketch). Both aggregate with a
per-partition sketch that is merged after the shuffle, so a district holding a third of the
rows costs one sketch, not a third of the rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.plans.areas import area_yearly_avg
from incidentlens.sources.tables import Tables

# Relative standard deviation of the distinct-count sketch: 1% keeps every district well
# inside a 10% error bound.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_area_count_by_borough(counts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct non-null area codes per district (0 stays 0)."""
    return counts.groupBy("borough").agg(
        F.approx_count_distinct("lsoa_code", rsd).cast("double").alias("areas_estimate")
    )


def approx_area_avg_quantiles(counts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per district: the number of areas with a yearly mean, and its estimated median and 90th percentile."""
    means = area_yearly_avg(counts).where(F.col("avgPerYear").isNotNull())
    agg = means.groupBy("borough").agg(
        F.count(F.lit(1)).alias("areas"),
        F.percentile_approx("avgPerYear", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select("borough", "areas", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))


def approx_area_count_by_borough_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_area_count_by_borough(Tables(spark, tables_dir).counts)


def approx_area_avg_quantiles_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_area_avg_quantiles(Tables(spark, tables_dir).counts)

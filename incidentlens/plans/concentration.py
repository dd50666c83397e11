"""How concentrated incidents are: the share of a district's areas that has half of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentlens.plans.cleaning import clean_incident_counts
from incidentlens.session import new_scratch_path
from incidentlens.sources.tables import Tables


def incident_concentration(clean: DataFrame) -> DataFrame:
    """(borough, year, areas, incidents, areas_for_half, share) from clean counts.

    ``areas_for_half`` is the smallest number of areas that together have at least half of the
    district's incidents in that year; it and ``share`` are null where there are no incidents.
    Areas with equal totals are counted together, so the windows see one row for each distinct total.
    """
    district = ["borough", "year"]
    areas = clean.groupBy(*district, "lsoa_code").agg(F.sum("value").alias("total"))
    levels = areas.groupBy(*district, "total").agg(F.count(F.lit(1)).alias("n"))
    larger = Window.partitionBy(*district).orderBy(F.desc("total")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(*district)
    placed = (
        levels.withColumn("incidents", F.sum(F.col("total") * F.col("n")).over(everything))
        .withColumn("areas_before", F.coalesce(F.sum("n").over(larger), F.lit(0)))
        .withColumn("sum_before", F.coalesce(F.sum(F.col("total") * F.col("n")).over(larger), F.lit(0)))
    )
    # Whole areas of this level that are needed to get from the larger ones to half of all incidents.
    needed = F.expr("(incidents - 2 * sum_before + 2 * total - 1) div (2 * total)")
    reaches = (F.col("total") > 0) & (2 * F.col("sum_before") < F.col("incidents")) & (needed <= F.col("n"))
    found = placed.groupBy(*district).agg(
        F.sum("n").alias("areas"), F.first("incidents").alias("incidents"), F.max(F.when(reaches, F.col("areas_before") + needed)).alias("areas_for_half")
    )
    return found.withColumn("share", F.col("areas_for_half") / F.col("areas"))


def incident_concentration_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The concentration of incidents per district and year, on the clean table of counts."""
    return incident_concentration(clean_incident_counts(Tables(spark, tables_dir).counts, new_scratch_path(spark, "clean_counts"))[0])

"""How widespread offence types are, from stored sketches of the areas with incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentlens.functions.columns import month_index
from incidentlens.plans.cleaning import clean_incident_counts
from incidentlens.session import new_scratch_path
from incidentlens.sources.tables import Tables

OFFENCE_MONTH = ["major_category", "minor_category", "year", "month"]
#: 2 ** 14 cells give a standard error of 0.8 %, in at most 16 KB for an offence type and month.
SKETCH_BITS = 14


def area_sketches(clean: DataFrame) -> DataFrame:
    """(*OFFENCE_MONTH, areas): a mergeable sketch of the areas with at least one incident."""
    return clean.groupBy(*OFFENCE_MONTH).agg(F.hll_sketch_agg(F.when(F.col("value") > 0, F.col("lsoa_code")), SKETCH_BITS).alias("areas"))


def areas_seen_in_period(sketches: DataFrame, months: int = 12) -> DataFrame:
    """(*OFFENCE_MONTH, areas_month, areas_<months>_months): distinct areas in a month and in the months up to it.

    An area counts once in a period. The number of sketches is that of offence types and months, however
    many areas and counts there are, and no count is read again.
    """
    up_to = Window.partitionBy("major_category", "minor_category").orderBy(month_index("year", "month")).rangeBetween(1 - months, 0)
    return sketches.select(
        *OFFENCE_MONTH,
        F.hll_sketch_estimate("areas").alias("areas_month"),
        F.hll_sketch_estimate(F.hll_union_agg("areas").over(up_to)).alias(f"areas_{months}_months"),
    )


def areas_seen_in_period_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the counts, store the sketches and answer from those alone."""
    clean = clean_incident_counts(Tables(spark, tables_dir).counts, new_scratch_path(spark, "clean_counts"))[0]
    path = new_scratch_path(spark, "area_sketches")
    area_sketches(clean).write.parquet(path)
    return areas_seen_in_period(spark.read.parquet(path))

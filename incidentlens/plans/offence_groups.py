"""Small areas sorted into groups with a similar mix of offences, so that like is compared with like."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.plans.cleaning import clean_incident_counts
from incidentlens.session import new_scratch_path
from incidentlens.sources.tables import Tables

GROUPS = 6
#: K-means ends in a local optimum that depends on its start; the cheapest of so many starts is taken.
STARTS = 8
OFFENCE = ["major_category", "minor_category"]


def offence_profiles(counts: DataFrame) -> tuple[DataFrame, list[tuple[str, str]]]:
    """(lsoa_code, incidents, shares) for areas with incidents, and the offence types that the shares are of.

    The types are a short list of labels, whatever the number of rows.
    """
    types = sorted((tuple(r) for r in counts.select(*OFFENCE).distinct().collect()), key=str)
    of_type = [F.sum(F.when(F.col(OFFENCE[0]).eqNullSafe(a) & F.col(OFFENCE[1]).eqNullSafe(b), F.col("value"))) for a, b in types]
    sums = counts.groupBy("lsoa_code").agg(F.sum("value").alias("incidents"), F.array(*[F.coalesce(s, F.lit(0)) for s in of_type]).alias("sums"))
    shares = F.transform("sums", lambda x: x / F.col("incidents"))
    return sums.where("incidents > 0").select("lsoa_code", "incidents", shares.alias("shares")), types


def group_areas(counts: DataFrame, path: str, groups: int = GROUPS, starts: int = STARTS) -> DataFrame:
    """(lsoa_code, incidents, group_no): areas grouped by the mix of their offences, all of equal weight.

    Writes under ``path`` the areas' profiles and, as ``groups``, each group's number of areas and
    mean profile. Without any incidents the result is empty.
    """
    spark = counts.sparkSession
    profiles, types = offence_profiles(counts)
    profiles.write.parquet(f"{path}/profiles")
    profiles = spark.read.schema(profiles.schema).parquet(f"{path}/profiles")
    if profiles.isEmpty():
        grouped = profiles.withColumn("group_no", F.lit(1))
    else:
        points = profiles.withColumn("features", array_to_vector("shares"))
        models = [KMeans(k=groups, seed=seed, maxIter=50).fit(points) for seed in range(starts)]
        best = min(models, key=lambda model: model.summary.trainingCost)
        grouped = best.transform(points).withColumn("group_no", F.col("prediction") + 1)
    means = [F.struct(F.lit(a).alias(OFFENCE[0]), F.lit(b).alias(OFFENCE[1]), F.avg(F.col("shares")[i]).alias("share")) for i, (a, b) in enumerate(types)]
    grouped.groupBy("group_no").agg(F.count("*").alias("areas"), F.array(*means).alias("mean_profile")).write.parquet(f"{path}/groups")
    return grouped.select("lsoa_code", "incidents", "group_no")


def area_offence_groups_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups the areas of the clean table of counts; the tables go to the shared scratch folder."""
    clean, _ = clean_incident_counts(Tables(spark, tables_dir).counts, new_scratch_path(spark, "clean_counts"))
    return group_areas(clean, new_scratch_path(spark, "area_groups"))

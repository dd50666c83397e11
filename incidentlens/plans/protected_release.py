"""Yearly counts per small area for publication, with small counts hidden beyond recovery.

A slice is one offence type in one year. Its figures form a tree: areas add up to their district and
districts to the overall figure. Hiding only the small figures would not do, as a lone hidden
figure is the difference between a total and its published parts. So a second figure is hidden
where one would stand alone, and nowhere else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentlens.plans.cleaning import clean_incident_counts
from incidentlens.session import new_scratch_path
from incidentlens.sources.tables import Tables

SLICE = ["major_category", "minor_category", "year"]
RELEASE = [*SLICE, "borough", "lsoa_code", "incidents", "hidden"]
#: Figures from 1 up to this one could point to single people.
LARGEST_SMALL = 4


def _small(figure: str) -> Column:
    return F.col(figure).between(1, LARGEST_SMALL)


def hide_small_figures(areas: DataFrame) -> DataFrame:
    """Every figure of (*SLICE, borough, lsoa_code, incidents) rows and its totals, with ``hidden``.

    ``incidents`` still has the hidden values. Totals have no lsoa_code, the overall figure no borough.

    A small area alone in a published district is joined by the district's smallest other area. A small
    district alone in its slice is joined by another district: if possible by one with a single
    small area, which then needs no second area, or else by one with several. A district without any
    also hides its smallest area.
    """
    spare = F.min(F.when(~_small("incidents"), F.struct("incidents", "lsoa_code"))).alias("spare")
    districts = areas.groupBy(*SLICE, "borough").agg(F.count_if(_small("incidents")).alias("small_areas"), spare, F.sum("incidents").alias("incidents"))
    in_slice = Window.partitionBy(*SLICE)
    cost = F.when(F.col("small_areas") == 1, 0).when(F.col("small_areas") > 1, 1).otherwise(2)
    districts = (
        districts.withColumn("overall", F.sum("incidents").over(in_slice))
        .withColumn("alone", (F.sum(_small("incidents").cast("int")).over(in_slice) == 1) & ~_small("overall"))
        .withColumn("partner", F.min(F.when(~_small("incidents"), F.struct(cost, "incidents", "borough"))).over(in_slice))
        .withColumn("joins", F.col("alone") & ~_small("incidents") & (F.col("borough") == F.col("partner.borough")))
        .withColumn("hidden", _small("incidents") | F.col("joins"))
        .withColumn("hides_spare", F.when(F.col("hidden"), F.col("joins") & (F.col("small_areas") == 0)).otherwise(F.col("small_areas") == 1))
    )
    chosen = districts.where("hides_spare").select(*SLICE, "borough", F.col("spare.lsoa_code").alias("lsoa_code"), F.lit(True).alias("chosen"))
    marked = areas.join(chosen, [*SLICE, "borough", "lsoa_code"], "left").withColumn("hidden", _small("incidents") | F.col("chosen").isNotNull())
    overall = districts.groupBy(*SLICE).agg(F.sum("incidents").alias("incidents")).withColumn("hidden", _small("incidents"))
    none = F.lit(None).cast("string")
    return (
        marked.select(*RELEASE)
        .union(districts.withColumn("lsoa_code", none).select(*RELEASE))
        .union(overall.withColumn("borough", none).withColumn("lsoa_code", none).select(*RELEASE))
    )


def solvable_slices(figures: DataFrame) -> DataFrame:
    """Slices of (*RELEASE) figures in which some hidden figure can have one value only.

    Judged by what a reader knows: the published figures, the sums, and that counts are whole and
    not negative. In a published district, hidden areas must be several and have incidents to share. A
    hidden district needs a hidden area to vary with, and, unless the overall figure is
    hidden too, another such district.
    """
    is_area = F.col("lsoa_code").isNotNull()
    hidden, value = F.col("hidden"), F.col("incidents")
    districts = figures.where(F.col("borough").isNotNull()).groupBy(*SLICE, "borough").agg(
        F.count_if(is_area & hidden).alias("areas"), F.coalesce(F.sum(F.when(is_area & hidden, value)), F.lit(0)).alias("slack"), F.bool_or(~is_area & hidden).alias("hidden")
    )
    known = ~F.col("hidden") & (F.col("areas") > 0) & ((F.col("areas") == 1) | (F.col("slack") == 0))
    fixed = F.col("hidden") & (F.col("areas") == 0)
    slices = districts.groupBy(*SLICE).agg(F.bool_or(known | fixed).alias("solved"), F.count_if("hidden").alias("districts"), F.coalesce(F.sum(F.when(F.col("hidden"), F.col("slack"))), F.lit(0)).alias("slack"))
    overall = figures.where("borough is null").select(*SLICE, F.col("hidden").alias("overall_hidden"))
    too_few = F.when(F.col("overall_hidden"), F.col("districts") == 0).otherwise((F.col("districts") == 1) | ((F.col("districts") > 1) & (F.col("slack") == 0)))
    return slices.join(overall, SLICE).where(F.col("solved") | too_few).select(*SLICE)


def protected_area_release(clean: DataFrame, path: str) -> DataFrame:
    """Write the release of ``clean`` counts to ``path`` and return it as written.

    One row for each area, district and overall figure of a slice; ``incidents`` is null where
    ``hidden``. Raises ValueError, and writes no release, if a hidden figure could be worked out.
    """
    spark = clean.sparkSession
    areas_path, figures_path = (new_scratch_path(spark, name) for name in ("area_figures", "marked_figures"))
    clean.groupBy(*SLICE, "borough", "lsoa_code").agg(F.sum("value").alias("incidents")).write.parquet(areas_path)
    hide_small_figures(spark.read.parquet(areas_path)).write.parquet(figures_path)
    figures = spark.read.parquet(figures_path)
    exposed = solvable_slices(figures).first()
    if exposed:
        raise ValueError(f"hidden figures can be worked out, for example in {exposed.asDict()}")
    figures.withColumn("incidents", F.when(~F.col("hidden"), F.col("incidents"))).write.parquet(path)
    return spark.read.parquet(path)


def protected_area_release_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the counts and release them per area under the shared scratch folder."""
    clean = clean_incident_counts(Tables(spark, tables_dir).counts, new_scratch_path(spark, "clean_counts"))[0]
    return protected_area_release(clean, new_scratch_path(spark, "protected_release"))

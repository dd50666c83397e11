"""Seasonal models of monthly counts: a forecast per district with a held-out year to check it,
and flags for area counts far above what is usual for the area, offence type and season.

Both work on aggregates of the counts and use the whole history; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentlens.functions.columns import month_index
from incidentlens.operators.calendar import valid_calendar_rows
from incidentlens.plans.audits import split_quarantine
from incidentlens.plans.cleaning import canonical_labels, coded_counts, each_once, with_canonical_labels
from incidentlens.session import new_scratch_path
from incidentlens.sources.tables import Tables

HORIZON_MONTHS = 12
# Share of the latest year in a district's level; the rest comes from the year before it.
LATEST_YEAR_WEIGHT = 0.7
# A count is flagged when it exceeds its baseline by this many times sqrt(baseline + 1).
FLAG_DEVIATIONS = 5


def _district_months(counts: DataFrame) -> DataFrame:
    """(borough, last, mi, total): every month from the first to the last of the table, for each district."""
    rows = valid_calendar_rows(counts).where(F.col("borough").isNotNull() & F.col("value").isNotNull())
    written = rows.groupBy("borough", month_index("year", "month").alias("mi")).agg(
        F.sum("value").alias("total"), F.count(F.lit(1)).alias("rows")
    )
    monthly = with_canonical_labels(written, canonical_labels(written, ["borough"]), ["borough"])
    merged = monthly.groupBy("borough", "mi").agg(F.sum("total").alias("total"))
    districts = merged.groupBy("borough").agg(F.min("mi").alias("first"), F.max("mi").alias("last"))
    # This window sees one row per district.
    table = Window.partitionBy()
    spans = districts.select("borough", F.min("first").over(table).alias("first"), F.max("last").over(table).alias("last"))
    months = spans.select("borough", "last", F.explode(F.sequence("first", "last")).alias("mi"))
    return months.join(merged, ["borough", "mi"], "left").select("borough", "last", "mi", F.coalesce("total", F.lit(0)).alias("total"))


def _forecast_after(history: DataFrame, end: str) -> DataFrame:
    """Forecasts for the twelve months after month number ``end``, from the months up to it.

    A district's seasonal shape is the median of each calendar month over all years. Its level
    is how far the months of the latest two years lie from that shape, again by medians, so
    that single outliers move neither.
    """
    known = history.withColumn("end", F.expr(end)).where("mi <= end").withColumn("month", F.col("mi") % 12)
    shape = known.groupBy("borough", "month").agg(F.median("total").alias("usual"))
    ratio = F.col("total") / F.when(F.col("usual") > 0, F.col("usual"))
    levels = known.where(F.col("mi") > F.col("end") - 24).join(shape, ["borough", "month"]).groupBy("borough", "end").agg(
        F.median(F.when(F.col("mi") > F.col("end") - 12, ratio)).alias("latest"),
        F.median(F.when(F.col("mi") <= F.col("end") - 12, ratio)).alias("before"),
    )
    latest = F.coalesce("latest", F.lit(1.0))
    level = LATEST_YEAR_WEIGHT * latest + (1 - LATEST_YEAR_WEIGHT) * F.coalesce("before", latest)
    # A district without incidents in the whole latest year has stopped reporting.
    scaled = levels.select("borough", "end", F.when(latest > 0, level).otherwise(0.0).alias("level"))
    # Also districts without any month up to ``end`` get their forecasts, of 0.
    ends = history.groupBy("borough").agg(F.max("last").alias("last")).select("borough", F.expr(end).alias("end"))
    ahead = ends.join(scaled, ["borough", "end"], "left").select("*", F.explode(F.sequence(F.col("end") + 1, F.col("end") + HORIZON_MONTHS)).alias("mi"))
    joined = ahead.withColumn("month", F.col("mi") % 12).join(shape, ["borough", "month"], "left")
    return joined.select(
        "borough", F.floor(F.col("mi") / 12).cast("int").alias("year"), (F.col("mi") % 12 + 1).cast("int").alias("month"),
        F.greatest(F.coalesce(F.col("usual") * F.col("level"), F.lit(0.0)), F.lit(0.0)).alias("forecast"),
    )


def monthly_count_forecast(counts: DataFrame) -> DataFrame:
    """Each district's expected monthly incidents: the latest twelve months and the next twelve.

    The table's latest month is the same for all districts. The twelve months up to it are held
    out: they are forecast from earlier months alone, to be compared with what was recorded. The
    twelve months after it are forecast from the whole history. Spellings of one district count
    as one, and months without rows as 0.
    """
    history = _district_months(counts)
    return _forecast_after(history, "last - 12").unionByName(_forecast_after(history, "last"))


AREA_TYPE = ["lsoa_code", "major_category", "minor_category"]


def area_count_anomalies(counts: DataFrame) -> DataFrame:
    """Area counts that are unusually high for their area, offence type and calendar month.

    Clean rows are summed per area, type and month. A count's baseline is the mean of the counts
    of the same area, type and calendar month in other years; failing that, of the area's other
    counts of the type; failing that, of other areas' counts of the type. ``basis`` tells which.
    The count itself is never in its baseline, and only a type's single count has none.
    """
    spark = counts.sparkSession
    coded, codes = coded_counts(split_quarantine(counts)[0])
    # The smallest number of an offence type's labels stands for the type.
    offences = codes.withColumn("offence", F.min("labels").over(Window.partitionBy("major_category", "minor_category")))
    clean = each_once(coded.join(F.broadcast(offences.select("labels", "offence")), "labels"), "offence")
    # All windows go by the order that the clean rows have. The rows of one month and year are peers.
    area, season = Window.partitionBy("lsoa_code", "offence"), Window.partitionBy("lsoa_code", "offence", "month")
    in_order = area.orderBy("month", "year")
    observed = clean.select(
        "lsoa_code", "offence", "year", "month", F.sum("value").over(in_order.rangeBetween(Window.currentRow, Window.currentRow)).alias("value"),
        (F.rank().over(in_order) == F.row_number().over(in_order)).alias("is_first_row"),
    ).where("is_first_row")
    compared = observed.select(
        "*",
        F.count("*").over(season).alias("in_season"), F.sum("value").over(season).alias("of_season"),
        F.count("*").over(area).alias("in_area"), F.sum("value").over(area).alias("of_area"),
        (month_index("year", "month") == F.min(month_index("year", "month")).over(area)).alias("is_first"),
    )

    def others(level: str) -> Column:
        return F.try_divide(F.col(f"of_{level}") - F.col("value"), F.col(f"in_{level}") - 1)

    high = F.col("value") > F.col("baseline") + FLAG_DEVIATIONS * F.sqrt(F.col("baseline") + 1)
    judged = compared.withColumn("baseline", F.coalesce(others("season"), others("area")))
    # One count of each area and type goes along for the sums of the types, so all counts are gone through once.
    kept = judged.where(high | F.col("baseline").isNull() | F.col("is_first"))
    path = new_scratch_path(spark, "judged_counts")
    kept.join(F.broadcast(offences.where("labels = offence").select("offence", *AREA_TYPE[1:])), "offence").write.parquet(path)
    stored = spark.read.parquet(path)
    types = stored.where("is_first").groupBy(*AREA_TYPE[1:]).agg(F.sum("in_area").alias("in_type"), F.sum("of_area").alias("of_type"))
    basis = F.when(F.col("in_season") > 1, "month").when(F.col("in_area") > 1, "area").otherwise("type")
    found = stored.join(types, AREA_TYPE[1:]).withColumn("baseline", F.coalesce("baseline", others("type"))).withColumn("basis", basis)
    return found.where(high).select(*AREA_TYPE, "year", "month", "value", "baseline", "basis")


def monthly_count_forecast_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_count_forecast(Tables(spark, tables_dir).counts)


def area_count_anomalies_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return area_count_anomalies(Tables(spark, tables_dir).counts)

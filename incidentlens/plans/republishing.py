"""The published reports written anew from corrected counts, with a list of the figures that changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.plans import reports
from incidentlens.plans.batch_job import REPORT_NAMES, build_reports, refuse_existing_reports, write_reports
from incidentlens.plans.revisions import APPLY_COUNT_REVISIONS_SQL, apply_count_revisions
from incidentlens.session import new_scratch_path
from incidentlens.sources.tables import Tables

# Columns that identify a row of any report; a report lacks those it isn't broken down by.
ROW_KEY = ["borough", "major_category", "minor_category", "month_id"]
# The published figure of each report.
FIGURES = {
    "crimeByBorough": "avgCrimesPerYear",
    "crimeByMajorCategoryAvg": "averagePerYear",
    "crimeByMinorCategoryAvg": "averagePerYear",
    "boroughMajorAvg": "avgPerYear",
    "boroughMinorAvg": "avgPerYear",
    "crimeByMonthAvg": "average",
    "criminality": "rate",
}
_KEY_TYPES = {"month_id": "int"}


def report_figures(built: dict[str, DataFrame]) -> DataFrame:
    """(report, *ROW_KEY, figure) for every row of the seven reports."""
    def figures(name: str) -> DataFrame:
        report = built[name]
        keys = [(F.col(k) if k in report.columns else F.lit(None)).cast(_KEY_TYPES.get(k, "string")).alias(k) for k in ROW_KEY]
        return report.select(F.lit(name).alias("report"), *keys, F.col(FIGURES[name]).alias("figure"))

    return reduce(DataFrame.unionByName, [figures(name) for name in REPORT_NAMES])


def changed_figures(before: DataFrame, after: DataFrame) -> DataFrame:
    """(report, *ROW_KEY, change, before, after) for rows that only one side has or that differ.

    Labels are compared as written and null equals null; a null figure differs from any number.
    """
    sides = before.withColumn("revised", F.lit(False)).unionByName(after.withColumn("revised", F.lit(True)))
    rows = sides.groupBy("report", *ROW_KEY).agg(
        F.max(F.when(~F.col("revised"), F.col("figure"))).alias("before"),
        F.max(F.when(F.col("revised"), F.col("figure"))).alias("after"),
        F.min("revised").alias("is_new"),
        F.max("revised").alias("remains"),
    )
    change = (
        F.when(F.col("is_new"), "added")
        .when(~F.col("remains"), "removed")
        .when(~F.col("before").eqNullSafe(F.col("after")), "changed")
    )
    return rows.withColumn("change", change).where("change is not null").select("report", *ROW_KEY, "change", "before", "after")


def republish_reports(
    counts: DataFrame, revisions: DataFrame, months: DataFrame, census: DataFrame, output_dir: str, overwrite: bool = False, **params
) -> DataFrame:
    """Write the seven reports on corrected counts under ``output_dir``; return the changed figures.

    Fails before anything is written if one of the report folders exists, unless ``overwrite``.
    ``params`` are those of :func:`build_reports`.
    """
    spark = counts.sparkSession
    if not overwrite:
        refuse_existing_reports(spark, output_dir)

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = new_scratch_path(spark, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    published = build_reports(counts, months, census, new_scratch_path(spark, "monthly_summary"), **params)
    corrected = stored(apply_count_revisions(counts, revisions), "revised_counts")
    revised = build_reports(corrected, months, census, new_scratch_path(spark, "monthly_summary"), **params)
    # The rates alone need the counts once more; they are written out and compared from one run.
    revised["criminality"] = stored(revised["criminality"], "revised_rates")
    write_reports(revised, output_dir, overwrite)
    return changed_figures(report_figures(published), report_figures(revised))


def republish_revised_reports_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Republishes under the shared scratch folder and returns the figures that changed."""
    t = Tables(spark, tables_dir)
    return republish_reports(t.counts, t.revisions, t.months, t.census, new_scratch_path(spark, "revised_reports"))


_REPORT_SQL = {
    "crimeByBorough": reports.BOROUGH_CATEGORY_AVG_SQL,
    "crimeByMajorCategoryAvg": reports.MAJOR_CATEGORY_AVG_SQL,
    "crimeByMinorCategoryAvg": reports.MINOR_CATEGORY_AVG_SQL,
    "boroughMajorAvg": reports.BOROUGH_PROFILE_SQL,
    "boroughMinorAvg": reports.BOROUGH_CATEGORY_DRILLDOWN_SQL,
    "crimeByMonthAvg": reports.MONTHLY_SEASONALITY_SQL,
    "criminality": reports.BOROUGH_RATE_SQL,
}
_REPORT_KEYS = {
    "crimeByBorough": ["borough", "major_category"],
    "crimeByMajorCategoryAvg": ["major_category"],
    "crimeByMinorCategoryAvg": ["major_category", "minor_category"],
    "boroughMajorAvg": ["major_category"],
    "boroughMinorAvg": ["minor_category"],
    "crimeByMonthAvg": ["month_id"],
    "criminality": ["borough"],
}


def _figures_sql(name: str) -> str:
    keys = ", ".join(k if k in _REPORT_KEYS[name] else f"NULL AS {k}" for k in ROW_KEY)
    return f"SELECT '{name}' AS report, {keys}, {FIGURES[name]} AS figure, TRUE AS here FROM ({_REPORT_SQL[name]})"


_FIGURES_SQL = " UNION ALL ".join(_figures_sql(name) for name in REPORT_NAMES)
_SAME = " AND ".join(f"b.{k} IS NOT DISTINCT FROM a.{k}" for k in ["report", *ROW_KEY])

REPUBLISH_REVISED_REPORTS_SQL = f"""
WITH b AS ({_FIGURES_SQL}), a AS ({_FIGURES_SQL.replace("incident_counts", f"({APPLY_COUNT_REVISIONS_SQL})")})
SELECT {", ".join(f"CASE WHEN a.here THEN a.{k} ELSE b.{k} END AS {k}" for k in ["report", *ROW_KEY])},
       CASE WHEN b.here IS NULL THEN 'added' WHEN a.here IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.figure AS before, a.figure AS after
FROM b FULL OUTER JOIN a ON {_SAME}
WHERE b.here IS NULL OR a.here IS NULL OR b.figure IS DISTINCT FROM a.figure
"""

"""CSV and Parquet inputs given by path, and the month-name lookup.

CSV files are read with their header and then cast by column name, so reordered columns and
extra columns are harmless. Type inference is available but costs a full pass over the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.sources.tables import CENSUS_COLUMNS, COUNT_COLUMNS, MONTH_COLUMNS, conform

# Options that keep labels exactly as written: no trimming of leading or trailing spaces, and
# quotes doubled inside quoted fields, as standard CSV has them, instead of Spark's backslashes.
# A quoted field may hold line breaks, so a file is read by one task; for large files without any,
# pass multiLine="false", which lets Spark split them.
CSV_READ_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "escape": '"',
    "encoding": "UTF-8",
}


def read_csv_inferred(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read a headed CSV file and infer column types from the values (one extra pass)."""
    return spark.read.options(**CSV_READ_OPTIONS | options).option("inferSchema", "true").csv(path)


def read_csv_text(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read a headed CSV file with every column as text (no inference pass)."""
    return spark.read.options(**CSV_READ_OPTIONS | options).csv(path)


def read_any(spark: SparkSession, path: str, file_format: str | None = None, **csv_options: str) -> DataFrame:
    """Read Parquet or CSV; the format comes from ``file_format`` or the path's extension."""
    fmt = file_format or ("csv" if path.rstrip("/").lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        return read_csv_text(spark, path, **csv_options)
    return spark.read.parquet(path)


def read_counts(spark: SparkSession, path: str, file_format: str | None = None, **csv_options: str) -> DataFrame:
    """Published counts from a file or folder, cast by name; ``loaded_at`` may be missing."""
    return conform(read_any(spark, path, file_format, **csv_options), COUNT_COLUMNS, optional=("loaded_at",))


def read_census(
    spark: SparkSession,
    path: str,
    file_format: str | None = None,
    code_column: str = "area_code",
    residents_column: str | None = None,
) -> DataFrame:
    """Residents per area from a file or folder.

    ``code_column`` names the area code column and ``residents_column`` (if given) the column
    holding 2011 residents, for census sheets laid out differently, e.g. a ``Codes`` column and
    a column named ``2011``.
    """
    df = read_any(spark, path, file_format)
    if code_column != "area_code":
        df = df.withColumnRenamed(code_column, "area_code")
    if residents_column and residents_column != "residents_2011":
        df = df.withColumnRenamed(residents_column, "residents_2011")
    return conform(df, CENSUS_COLUMNS, optional=("area_name", "residents_2001", "residents_2011"))


def read_months(spark: SparkSession, path: str | None = None, file_format: str | None = None) -> DataFrame:
    """Month names from a file, or the twelve English month names when no path is given."""
    if path:
        return conform(read_any(spark, path, file_format), MONTH_COLUMNS)
    return english_months(spark)


def english_months(spark: SparkSession) -> DataFrame:
    """month_id 1..12 with its full English name (January ... December)."""
    ids = spark.range(1, 13).select(F.col("id").cast("int").alias("month_id"))
    return ids.select(
        "month_id", F.date_format(F.make_date(F.lit(2000), F.col("month_id"), F.lit(1)), "MMMM").alias("month_name")
    )

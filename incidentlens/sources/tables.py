"""Readers for the tables the reports consume.

Each table is read by column name and cast to its documented type, so column order is free
and extra columns are ignored. A missing column raises an error that names it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column name and Spark type of each input table.
COUNT_COLUMNS = [
    ("lsoa_code", "string"),
    ("borough", "string"),
    ("major_category", "string"),
    ("minor_category", "string"),
    ("value", "int"),
    ("year", "int"),
    ("month", "int"),
    ("loaded_at", "timestamp_ntz"),
]
LABEL_COLUMNS = ["lsoa_code", "borough", "major_category", "minor_category", "value", "year", "month"]
CENSUS_COLUMNS = [
    ("area_code", "string"),
    ("area_name", "string"),
    ("residents_2001", "int"),
    ("residents_2011", "int"),
]
MONTH_COLUMNS = [("month_id", "int"), ("month_name", "string")]
UPLOAD_COLUMNS = [
    ("upload_id", "bigint"),
    ("source_file", "string"),
    ("delivered_at", "timestamp_ntz"),
    ("line_no", "int"),
    ("line", "string"),
]
REVISION_COLUMNS = [
    ("revision_id", "bigint"),
    ("lsoa_code", "string"),
    ("borough", "string"),
    ("major_category", "string"),
    ("minor_category", "string"),
    ("year", "int"),
    ("month", "int"),
    ("value", "int"),
    ("revised_at", "timestamp_ntz"),
]


def conform(df: DataFrame, columns: list[tuple[str, str]], optional: tuple[str, ...] = ()) -> DataFrame:
    """Select ``columns`` by name and cast them; names in ``optional`` may be absent (null)."""
    present = set(df.columns)
    missing = [name for name, _ in columns if name not in present and name not in optional]
    if missing:
        raise ValueError(f"input lacks column(s) {missing}; it has {sorted(present)}")
    return df.select(
        *[
            (F.col(f"`{name}`") if name in present else F.lit(None)).cast(dtype).alias(name)
            for name, dtype in columns
        ]
    )


def read_parquet_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """The input tables of one data set, read lazily.

    Stored as ``<dir>/<name>.parquet`` by default, or as headed CSV ``<dir>/<name>.csv`` (a file
    or a folder of part files) with ``file_format="csv"``; CSV is read as text and cast by
    column name, so no inference pass is made.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, file_format: str = "parquet"):
        if file_format not in ("parquet", "csv"):
            raise ValueError(f"file_format must be 'parquet' or 'csv', not {file_format!r}")
        self.spark = spark
        self.tables_dir = tables_dir
        self.file_format = file_format

    def _read(self, name: str) -> DataFrame:
        if self.file_format == "csv":
            return self.spark.read.options(
                header="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false", multiLine="true", escape='"'
            ).csv(f"{self.tables_dir.rstrip('/')}/{name}.csv")
        return read_parquet_table(self.spark, self.tables_dir, name)

    @cached_property
    def counts(self) -> DataFrame:
        """Published counts: one row per area, offence type, year and month as loaded."""
        return conform(self._read("incident_counts"), COUNT_COLUMNS, optional=("loaded_at",))

    @cached_property
    def census(self) -> DataFrame:
        """Residents per small area at the 2001 and 2011 censuses."""
        return conform(self._read("area_census"), CENSUS_COLUMNS, optional=("area_name", "residents_2001"))

    @cached_property
    def months(self) -> DataFrame:
        """Month number to English month name."""
        return conform(self._read("month_lookup"), MONTH_COLUMNS)

    @cached_property
    def uploads(self) -> DataFrame:
        """Raw lines of the delivered CSV files."""
        return conform(self._read("incident_uploads"), UPLOAD_COLUMNS)

    @cached_property
    def revisions(self) -> DataFrame:
        """Corrections to published counts."""
        return conform(self._read("count_revisions"), REVISION_COLUMNS)

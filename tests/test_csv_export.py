"""Exported counts take little space and read back whole."""

from __future__ import annotations

import gzip
from pathlib import Path

from incidentlens.plans.job_steps import export_counts_csv
from incidentlens.sources.csv_files import read_csv_inferred
from incidentlens.sources.tables import COUNT_COLUMNS

ROWS = [("A1", "North", "Theft", "Shop", 3, 2020, 1, None), ("A2", "East, outer ", "Theft", None, 1, 2020, 13, None)]


def test_exported_counts_are_compressed(spark, tmp_path):
    counts = spark.createDataFrame(ROWS, ", ".join(f"{name} {kind}" for name, kind in COUNT_COLUMNS))
    export_counts_csv(counts, f"{tmp_path}/counts")
    files = list(Path(f"{tmp_path}/counts").glob("part-*"))
    assert files and all(gzip.decompress(f.read_bytes()).startswith(b"lsoa_code,borough,") for f in files)
    assert read_csv_inferred(spark, f"{tmp_path}/counts").count() == len(ROWS)

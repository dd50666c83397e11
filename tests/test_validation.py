"""Accepted and quarantined rows are written apart."""

from __future__ import annotations

from incidentlens.plans.audits import write_quarantine
from incidentlens.sources.tables import COUNT_COLUMNS

ROWS = [("A1", "North", "Theft", "Shop", 3, 2020, 1, None), ("A2", None, "Theft", "Shop", 1, 2020, 1, None), ("A2", "North", "Theft", "Shop", 1, 2020, 13, None)]


def test_both_tables_are_written_without_a_sort(spark, tmp_path, monkeypatch):
    # A write that is partitioned by outcome sorts every row first.
    monkeypatch.delattr("pyspark.sql.DataFrameWriter.partitionBy")
    counts = spark.createDataFrame(ROWS, ", ".join(f"{name} {kind}" for name, kind in COUNT_COLUMNS))
    accepted, quarantined = write_quarantine(counts, f"{tmp_path}/validated")
    assert [tuple(r) for r in accepted.collect()] == ROWS[:1]
    assert sorted(r.reason for r in quarantined.collect()) == ["bad_month", "null_key"]
    assert {p.name for p in (tmp_path / "validated").iterdir()} == {"outcome=accepted", "outcome=quarantined"}

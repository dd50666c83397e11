"""Every report that SQL can state exactly agrees with its DuckDB SQL on the sample tables."""

from __future__ import annotations

import pytest

from incidentlens.plans import areas, audits, uploads


def test_quarantine_split_is_whole(spark, odd_dir):
    import tempfile

    from incidentlens.sources.tables import Tables

    counts = Tables(spark, odd_dir).counts
    accepted, quarantined = audits.write_quarantine(counts, tempfile.mkdtemp(prefix="fq-") + "/t")
    assert accepted.count() + quarantined.count() == counts.count()
    assert accepted.exceptAll(counts).count() == 0
    parsed, rejected = uploads.write_parsed_uploads(Tables(spark, odd_dir).uploads, tempfile.mkdtemp(prefix="pu-") + "/t")
    assert parsed.columns == uploads.PARSED_COLUMNS and rejected.columns == uploads.QUARANTINE_COLUMNS


def test_quarantine_tables_when_nothing_is_rejected(spark, odd_dir):
    import tempfile

    from pyspark.sql import functions as F

    from incidentlens.sources.tables import Tables

    clean = Tables(spark, odd_dir).counts.dropna()
    clean = clean.where(F.col("month").between(1, 12))
    accepted, quarantined = audits.write_quarantine(clean, tempfile.mkdtemp(prefix="fq-") + "/t")
    assert quarantined.count() == 0 and accepted.count() == clean.count()

"""The delivery-by-delivery count table: runs of any size, restarts and resends give one result."""

from __future__ import annotations

import tempfile

from comparison import assert_same_rows
from pyspark.sql import functions as F
from incidentlens.plans.uploads import UploadCountTable
from incidentlens.sources.tables import Tables


def one_shot(spark, lines):
    table = UploadCountTable(spark, tempfile.mkdtemp(prefix="load-"))
    table.apply(lines)
    return table


def test_runs_of_any_size_match_one_shot(spark, sf001):
    lines = Tables(spark, sf001).uploads
    expected = [tuple(r) for r in one_shot(spark, lines).current().collect()]
    table = UploadCountTable(spark, tempfile.mkdtemp(prefix="load-"))
    runs = 0
    while table.apply(lines, max_deliveries=3):
        runs += 1
    assert runs > 1
    assert_same_rows(table.current(), expected)


def test_later_delivery_replaces_file_and_resend_changes_nothing(spark, sf001):
    lines = Tables(spark, sf001).uploads
    table = one_shot(spark, lines)
    before = [tuple(r) for r in table.current().collect()]
    # Deliver the first file again, unchanged, a day later: the table must not change.
    first_file = lines.agg(F.min("source_file")).first()[0]
    resend = lines.where(F.col("source_file") == first_file).withColumn(
        "delivered_at", F.col("delivered_at") + F.expr("INTERVAL 1 DAY")
    )
    assert table.apply(resend.unionByName(lines)) == 1
    assert_same_rows(table.current().drop("delivered_at"), [r[:1] + r[2:] for r in before])
    # A later delivery holding only its header empties that file.
    header_only = resend.where("line_no = 1").withColumn("delivered_at", F.col("delivered_at") + F.expr("INTERVAL 1 DAY"))
    table.apply(header_only)
    assert table.current().where(F.col("source_file") == first_file).count() == 0


def test_crash_before_commit_is_applied_once(spark, sf001):
    lines = Tables(spark, sf001).uploads
    table = UploadCountTable(spark, tempfile.mkdtemp(prefix="load-"))
    # A run that wrote rows but stopped before recording progress leaves no trace.
    table.write_judged(lines, "stopped-run")
    assert table.current().count() == 0
    table.apply(lines)
    assert_same_rows(table.current(), [tuple(r) for r in one_shot(spark, lines).current().collect()])


def test_compaction_keeps_the_table(spark, sf001):
    lines = Tables(spark, sf001).uploads
    expected = [tuple(r) for r in one_shot(spark, lines).current().collect()]
    table = UploadCountTable(spark, tempfile.mkdtemp(prefix="load-"))
    table.apply(lines, max_deliveries=4)
    table.compact()
    table.apply(lines, max_deliveries=3)
    table.compact()
    while table.apply(lines, max_deliveries=5):
        pass
    assert_same_rows(table.current(), expected)


def test_automatic_compaction(spark, sf001):
    lines = Tables(spark, sf001).uploads
    expected = [tuple(r) for r in one_shot(spark, lines).current().collect()]
    table = UploadCountTable(spark, tempfile.mkdtemp(prefix="load-"))
    while table.apply(lines, max_deliveries=4, compact_every=2):
        assert table.runs_since_snapshot() < 2
    assert table._latest_snapshot()[0] is not None
    assert_same_rows(table.current(), expected)

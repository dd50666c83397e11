"""Loading the raw monthly CSV deliveries: parse each line by its own file's header, quarantine
the rejected lines with a reason, audit each delivery, and keep a count table current where a
newer delivery of a file replaces that file's rows.

A delivery is the set of lines sharing ``source_file`` and ``delivered_at``; line 1 is its
header. Every line is judged once into one status: header, empty, good or rejected.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentlens.functions.csv_fields import (
    drop_one_trailing_cr,
    field_value,
    has_unclosed_quote,
    is_int32_text,
    split_fields,
)
from incidentlens.session import new_scratch_path, path_exists
from incidentlens.sources.tables import Tables

DELIVERY = ["source_file", "delivered_at"]
TEXT_FIELDS = ["lsoa_code", "borough", "major_category", "minor_category"]
NUMBER_FIELDS = ["value", "year", "month"]
STANDARD_FIELDS = TEXT_FIELDS + NUMBER_FIELDS
PARSED_COLUMNS = ["source_file", "delivered_at", "line_no", *STANDARD_FIELDS]
QUARANTINE_COLUMNS = ["source_file", "delivered_at", "line_no", "line", "reason"]


def delivery_headers(lines: DataFrame) -> DataFrame:
    """One row per delivery: its header's field count and the position of each standard field.

    A few integers per delivery, so the table stays small however many lines a delivery has.
    """
    header = lines.where(F.col("line_no") == 1).select(*DELIVERY, drop_one_trailing_cr(F.col("line")).alias("text"))
    names = split_fields(F.col("text"))
    named = header.select(*DELIVERY, names.alias("names"))
    return named.select(
        *DELIVERY,
        F.size("names").alias("header_fields"),
        *[F.array_position("names", f).cast("int").alias(f"pos_{f}") for f in STANDARD_FIELDS],
    )


def judge_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Every line with its status ('header', 'empty', 'good', 'rejected'), reason and fields.

    ``headers`` defaults to the headers found among ``lines``; a stream passes the headers of
    all deliveries seen so far, since a header can arrive in an earlier batch than its lines.
    """
    if headers is None:
        headers = delivery_headers(lines)
    text = drop_one_trailing_cr(F.col("line"))
    prepared = lines.select(*DELIVERY, "line_no", text.alias("line"))
    data = prepared.where((F.col("line_no") != 1) & (F.col("line") != "")).select(
        "*", split_fields(F.col("line")).alias("_fields"), has_unclosed_quote(F.col("line")).alias("_unclosed")
    )
    bound = data.join(headers, DELIVERY, "left")
    # Extract each field once; the checks below then read plain columns, which keeps the
    # generated code small and evaluates every field a single time.
    count_ok = (~F.col("_unclosed")) & F.col("header_fields").isNotNull() & (F.size("_fields") == F.col("header_fields"))
    extracted = bound.select(
        *DELIVERY, "line_no", "line", count_ok.alias("_count_ok"),
        *[field_value(F.col("_fields"), F.col(f"pos_{f}")).alias(f) for f in STANDARD_FIELDS],
    )
    numbers_ok = is_int32_text(F.col(NUMBER_FIELDS[0]))
    for name in NUMBER_FIELDS[1:]:
        numbers_ok = numbers_ok & is_int32_text(F.col(name))
    with_reason = extracted.withColumn(
        "reason", F.when(~F.col("_count_ok"), F.lit("field_count")).when(~numbers_ok, F.lit("bad_number"))
    )
    judged_data = with_reason.select(
        *DELIVERY, "line_no", "line",
        F.when(F.col("reason").isNull(), F.lit("good")).otherwise(F.lit("rejected")).alias("status"),
        "reason",
        *TEXT_FIELDS,
        *[F.col(f).try_cast("int").alias(f) for f in NUMBER_FIELDS],
    )
    others = prepared.where((F.col("line_no") == 1) | (F.col("line") == "")).select(
        *DELIVERY, "line_no", "line",
        F.when(F.col("line_no") == 1, F.lit("header")).otherwise(F.lit("empty")).alias("status"),
        F.lit(None).cast("string").alias("reason"),
        *[F.lit(None).cast("string").alias(f) for f in TEXT_FIELDS],
        *[F.lit(None).cast("int").alias(f) for f in NUMBER_FIELDS],
    )
    return judged_data.unionByName(others)


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Typed count rows from every good line of every delivery, repeats included."""
    return judge_lines(uploads).where(F.col("status") == "good").select(*PARSED_COLUMNS)


def quarantine_uploads(uploads: DataFrame) -> DataFrame:
    """Rejected lines with their reason: 'field_count' or 'bad_number'."""
    return judge_lines(uploads).where(F.col("status") == "rejected").select(*QUARANTINE_COLUMNS)


def delivery_summary(uploads: DataFrame) -> DataFrame:
    """Per delivery: its number among the file's deliveries and line counts by status."""
    judged = judge_lines(uploads)
    per_delivery = judged.groupBy(*DELIVERY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status") == "good").alias("good"),
        F.count_if(F.col("status") == "rejected").alias("rejected"),
        F.count_if(F.col("status") == "empty").alias("empty"),
    )
    order = Window.partitionBy("source_file").orderBy("delivered_at")
    return per_delivery.select(
        *DELIVERY, F.dense_rank().over(order).cast("int").alias("delivery_no"), "lines", "good", "rejected", "empty"
    )


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """The latest (greatest delivered_at) delivery of each file."""
    return deliveries.groupBy("source_file").agg(F.max("delivered_at").alias("delivered_at"))


def latest_delivery_rows(parsed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Parsed rows of each file's latest delivery; a later delivery with no good rows empties the file."""
    return parsed.join(latest_deliveries(deliveries), DELIVERY, "left_semi")


# --------------------------------------------------------------------------- incremental load

RUN_ID = "run_id"
JUDGED_COLUMNS = [*DELIVERY, "line_no", "line", "status", "reason", *STANDARD_FIELDS]
JUDGED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("delivered_at", T.TimestampNTZType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
        *[T.StructField(f, T.StringType()) for f in TEXT_FIELDS],
        *[T.StructField(f, T.IntegerType()) for f in NUMBER_FIELDS],
        T.StructField(RUN_ID, T.StringType()),
    ]
)
APPLIED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("delivered_at", T.TimestampNTZType()),
        T.StructField(RUN_ID, T.StringType()),
    ]
)
# The judged-lines table as written by write_parsed_uploads: status is its partition column.
_OUTCOME_SCHEMA = T.StructType(
    [f for f in JUDGED_SCHEMA.fields if f.name not in ("status", RUN_ID)] + [T.StructField("status", T.StringType())]
)
SNAPSHOT_LOG_SCHEMA = T.StructType([T.StructField("snapshot_id", T.StringType()), T.StructField("seq", T.LongType())])


@dataclass
class UploadCountTable:
    """A count table kept current from file deliveries, stored under one folder.

    - ``judged/run_id=R/``: the good and rejected lines of the deliveries run R applied, each
      line parsed once and written once per run.
    - ``applied/``: one small file per run listing the deliveries it applied. Writing it is the
      commit: readers only see lines of committed runs, so a run that stops before its commit
      leaves no trace, and the next run judges the same deliveries again under a new id.

    - ``snapshots/S/``: written by :meth:`compact`, the table as it stood plus the runs it
      covers; committed by a row in ``snapshot_log/``. Reads start from the latest snapshot and
      add only the runs after it, so the log of runs never has to be read whole again.

    The current table is the good rows of each file's latest applied delivery, so a newer
    delivery replaces all of an older one's rows, lines it dropped included, and an unchanged
    resend changes nothing. Reading it joins on the small applied list, so Spark prunes the
    ``run_id`` partitions of uncommitted runs. One writer at a time is assumed.
    """

    spark: SparkSession
    root: str

    @property
    def judged_path(self) -> str:
        return f"{self.root}/judged"

    @property
    def applied_path(self) -> str:
        return f"{self.root}/applied"

    def _read_or_empty(self, path: str, schema: T.StructType) -> DataFrame:
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def applied(self) -> DataFrame:
        return self._read_or_empty(self.applied_path, APPLIED_SCHEMA)

    def pending(self, uploads: DataFrame) -> DataFrame:
        """Deliveries in ``uploads`` that no committed run has applied."""
        deliveries = uploads.select(*DELIVERY).distinct()
        return deliveries.join(self.applied().select(*DELIVERY), DELIVERY, "left_anti")

    def apply(self, uploads: DataFrame, max_deliveries: int | None = None, compact_every: int | None = None) -> int:
        """Apply pending deliveries in delivered_at order (ties by file); return how many.

        ``max_deliveries`` bounds one run; the rest wait for the next run. With
        ``compact_every`` = N, a snapshot is taken once N committed runs have accumulated since
        the last one, so reads never scan more than N runs of judged lines.
        """
        pending = self.pending(uploads)
        if max_deliveries is not None:
            pending = pending.orderBy("delivered_at", "source_file").limit(max_deliveries)
        run_id = uuid.uuid4().hex
        chosen_path = f"{self.root}/runs/{run_id}"
        pending.write.parquet(chosen_path)
        chosen = self.spark.read.parquet(chosen_path)
        n = chosen.count()
        if n == 0:
            return 0
        self.write_judged(uploads.join(chosen, DELIVERY, "left_semi"), run_id)
        chosen.withColumn(RUN_ID, F.lit(run_id)).coalesce(1).write.mode("append").parquet(self.applied_path)
        if compact_every is not None and self.runs_since_snapshot() >= compact_every:
            self.compact()
        return n

    def runs_since_snapshot(self) -> int:
        """Committed runs whose lines are not yet folded into a snapshot."""
        runs = self.applied().select(RUN_ID).distinct()
        snapshot, _ = self._latest_snapshot()
        if snapshot is not None:
            covered = self.spark.read.parquet(f"{self.root}/snapshots/{snapshot}/runs")
            runs = runs.join(covered, RUN_ID, "left_anti")
        return runs.count()

    def write_judged(self, lines: DataFrame, run_id: str) -> None:
        """Parse and judge ``lines`` once; write the good and rejected ones for run ``run_id``."""
        judged = judge_lines(lines).where(F.col("status").isin("good", "rejected"))
        # The raw text is kept for rejected lines only; good lines are stored as parsed fields.
        judged = judged.withColumn("line", F.when(F.col("status") == "rejected", F.col("line"))).select(*JUDGED_COLUMNS)
        judged.write.mode("errorifexists").parquet(f"{self.judged_path}/{RUN_ID}={run_id}")

    def _committed(self, status: str, after_snapshot: str | None = None) -> DataFrame:
        committed = self.applied()
        if after_snapshot is not None:
            covered = self.spark.read.parquet(f"{self.root}/snapshots/{after_snapshot}/runs")
            committed = committed.join(covered, RUN_ID, "left_anti")
        lines = self._read_or_empty(self.judged_path, JUDGED_SCHEMA).where(F.col("status") == status)
        return lines.join(committed.select(*DELIVERY, RUN_ID), [*DELIVERY, RUN_ID], "left_semi")

    def _latest_snapshot(self) -> tuple[str | None, int]:
        """(id, seq) of the latest committed snapshot; one row of metadata read on the driver."""
        log = self._read_or_empty(f"{self.root}/snapshot_log", SNAPSHOT_LOG_SCHEMA)
        row = log.orderBy(F.col("seq").desc()).select("snapshot_id", "seq").first()
        return (row.snapshot_id, row.seq) if row else (None, -1)

    def current(self) -> DataFrame:
        """The count table: good rows of each file's latest applied delivery."""
        snapshot, _ = self._latest_snapshot()
        rows = self._committed("good", snapshot).select(*PARSED_COLUMNS)
        if snapshot is not None:
            rows = self.spark.read.parquet(f"{self.root}/snapshots/{snapshot}/rows").unionByName(rows)
        return rows.join(latest_deliveries(self.applied()), DELIVERY, "left_semi").select(*PARSED_COLUMNS)

    def compact(self) -> str:
        """Write the current table as a snapshot and commit it; returns the snapshot id."""
        _, seq = self._latest_snapshot()
        snapshot = uuid.uuid4().hex
        covered = self.applied().select(RUN_ID).distinct()
        covered.write.parquet(f"{self.root}/snapshots/{snapshot}/runs")
        self.current().write.parquet(f"{self.root}/snapshots/{snapshot}/rows")
        entry = self.spark.createDataFrame([(snapshot, seq + 1)], SNAPSHOT_LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/snapshot_log")
        return snapshot

    def quarantined(self) -> DataFrame:
        """Rejected lines of every applied delivery, with their reason."""
        return self._committed("rejected").select(*QUARANTINE_COLUMNS)


def write_parsed_uploads(uploads: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Judge every line once and write the outcome; return (parsed rows, quarantined lines).

    One table partitioned by status: ``status=good`` holds the typed rows and
    ``status=rejected`` the quarantine with its reasons, so the deliveries are read and parsed
    a single time for both.
    """
    judged = judge_lines(uploads).where(F.col("status").isin("good", "rejected"))
    judged = judged.withColumn("line", F.when(F.col("status") == "rejected", F.col("line")))
    judged.select(*[c for c in JUDGED_COLUMNS if c != "status"], "status").write.partitionBy("status").parquet(path)
    written = uploads.sparkSession.read.schema(_OUTCOME_SCHEMA).parquet(path)
    parsed = written.where(F.col("status") == "good").select(*PARSED_COLUMNS)
    quarantined = written.where(F.col("status") == "rejected").select(*QUARANTINE_COLUMNS)
    return parsed, quarantined


def parse_incident_uploads_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parses every delivery, writing rows and quarantine under the shared scratch folder."""
    parsed, _ = write_parsed_uploads(Tables(spark, tables_dir).uploads, new_scratch_path(spark, "parsed_uploads"))
    return parsed


def upload_quarantine_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parses every delivery and returns the quarantine table it wrote."""
    _, quarantined = write_parsed_uploads(Tables(spark, tables_dir).uploads, new_scratch_path(spark, "parsed_uploads"))
    return quarantined


def upload_delivery_summary_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: its number among the file's deliveries and line counts by status."""
    return delivery_summary(Tables(spark, tables_dir).uploads)


def incremental_upload_load_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads every delivery into a new table under the shared scratch folder and returns it."""
    table = UploadCountTable(spark, new_scratch_path(spark, "upload_counts"))
    table.apply(Tables(spark, tables_dir).uploads)
    return table.current()


_LINES = """
SELECT source_file, delivered_at, line_no,
       CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS line
FROM incident_uploads
"""

_FIELDS = """regexp_extract_all(',' || {t}, ',((?:[^,"]+|"[^"]*")*)', 1)"""

JUDGED_LINES_SQL = f"""
WITH l AS ({_LINES}),
h AS (
  SELECT source_file, delivered_at, {_FIELDS.format(t="line")} AS names FROM l WHERE line_no = 1),
d AS (
  SELECT l.*, h.names,
         length(l.line) - length(replace(l.line, '"', '')) AS quotes,
         list_transform({_FIELDS.format(t="l.line")},
           lambda f: NULLIF(CASE WHEN length(f) >= 2 AND f[1] = '"' AND f[-1] = '"'
                            THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS vals
  FROM l LEFT JOIN h ON l.source_file = h.source_file AND l.delivered_at = h.delivered_at
  WHERE l.line_no <> 1 AND l.line <> ''),
b AS (
  SELECT *,
    CASE WHEN list_position(names, 'lsoa_code') > 0 THEN vals[list_position(names, 'lsoa_code')] END AS lsoa_code,
    CASE WHEN list_position(names, 'borough') > 0 THEN vals[list_position(names, 'borough')] END AS borough,
    CASE WHEN list_position(names, 'major_category') > 0 THEN vals[list_position(names, 'major_category')] END AS major_category,
    CASE WHEN list_position(names, 'minor_category') > 0 THEN vals[list_position(names, 'minor_category')] END AS minor_category,
    CASE WHEN list_position(names, 'value') > 0 THEN vals[list_position(names, 'value')] END AS v,
    CASE WHEN list_position(names, 'year') > 0 THEN vals[list_position(names, 'year')] END AS y,
    CASE WHEN list_position(names, 'month') > 0 THEN vals[list_position(names, 'month')] END AS m
  FROM d),
j AS (
  SELECT *,
    CASE WHEN quotes % 2 = 1 OR names IS NULL OR len(vals) <> len(names) THEN 'field_count'
         WHEN NOT ((v IS NULL OR (regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL))
               AND (y IS NULL OR (regexp_full_match(y, '[+-]?[0-9]+') AND TRY_CAST(y AS INTEGER) IS NOT NULL))
               AND (m IS NULL OR (regexp_full_match(m, '[+-]?[0-9]+') AND TRY_CAST(m AS INTEGER) IS NOT NULL)))
           THEN 'bad_number' END AS reason
  FROM b)
SELECT * FROM j
"""

PARSE_INCIDENT_UPLOADS_SQL = f"""
WITH j AS ({JUDGED_LINES_SQL})
SELECT source_file, delivered_at, line_no, lsoa_code, borough, major_category, minor_category,
       CAST(v AS INTEGER) AS value, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month
FROM j WHERE reason IS NULL
"""

UPLOAD_QUARANTINE_SQL = f"""
WITH j AS ({JUDGED_LINES_SQL})
SELECT source_file, delivered_at, line_no, line, reason FROM j WHERE reason IS NOT NULL
"""

UPLOAD_DELIVERY_SUMMARY_SQL = f"""
WITH j AS ({JUDGED_LINES_SQL}),
l AS ({_LINES}),
per AS (
  SELECT l.source_file, l.delivered_at, COUNT(*) AS lines,
         COUNT(*) FILTER (WHERE l.line_no <> 1 AND l.line = '') AS empty
  FROM l GROUP BY l.source_file, l.delivered_at),
st AS (
  SELECT source_file, delivered_at, COUNT(*) FILTER (WHERE reason IS NULL) AS good,
         COUNT(*) FILTER (WHERE reason IS NOT NULL) AS rejected
  FROM j GROUP BY source_file, delivered_at)
SELECT per.source_file, per.delivered_at,
       CAST(DENSE_RANK() OVER (PARTITION BY per.source_file ORDER BY per.delivered_at) AS INTEGER) AS delivery_no,
       per.lines, COALESCE(st.good, 0) AS good, COALESCE(st.rejected, 0) AS rejected, per.empty
FROM per LEFT JOIN st ON per.source_file = st.source_file AND per.delivered_at = st.delivered_at
"""

INCREMENTAL_UPLOAD_LOAD_SQL = f"""
WITH p AS ({PARSE_INCIDENT_UPLOADS_SQL}),
latest AS (SELECT source_file, MAX(delivered_at) AS delivered_at FROM incident_uploads GROUP BY source_file)
SELECT p.* FROM p JOIN latest ON p.source_file = latest.source_file AND p.delivered_at = latest.delivered_at
"""

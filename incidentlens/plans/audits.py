"""Data-quality audits of the published counts and the census, and the two cleaning jobs that
act on them: validation into accepted and quarantined rows, and de-duplication.

Audits never change a label: they report what is there. Audits with few groups are aggregations
with a map-side partial phase, so a hot key collapses before the shuffle. Whole rows hardly ever
repeat, so those are shuffled first and compared only then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.functions.columns import ratio
from incidentlens.functions.labels import normalized_label
from incidentlens.operators.label_codes import CODED, label_codes, with_codes, with_labels
from incidentlens.session import new_scratch_path
from incidentlens.sources.tables import COUNT_COLUMNS, Tables

COUNT_NAMES = [name for name, _ in COUNT_COLUMNS]
LABEL_NAMES = ["borough", "major_category", "minor_category"]
LATE_AFTER_DAYS = 90


def _by_area_and_month(rows: DataFrame) -> DataFrame:
    """``rows`` dealt so that equal ones meet in one task, before any are held in memory to be compared.

    Rows loaded together stay neighbours, which compresses well.
    """
    return rows.repartition("lsoa_code", "year", "month")


def duplicate_fact_rows(counts: DataFrame) -> DataFrame:
    """Rows that occur more than once, equal in every column (null equal to null), with copies."""
    codes = label_codes(counts)
    coded = _by_area_and_month(with_codes(counts.select(*COUNT_NAMES), codes))
    grouped = coded.groupBy(*coded.columns).agg(F.count(F.lit(1)).alias("copies"))
    return with_labels(grouped.where(F.col("copies") > 1), codes).select(*COUNT_NAMES, "copies")


def dedupe_counts(counts: DataFrame) -> DataFrame:
    """One row per distinct row over all columns; rows differing anywhere (loaded_at too) all stay."""
    codes = label_codes(counts)
    coded = _by_area_and_month(with_codes(counts, codes))
    once = coded.dropDuplicates(["labels", *[name for name in COUNT_NAMES if name not in CODED]])
    return with_labels(once, codes).select(*counts.columns)


def column_null_profile(counts: DataFrame) -> DataFrame:
    """Null count per column and the total row count, in one pass."""
    totals = counts.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in counts.columns], F.count(F.lit(1)).alias("_rows")
    )
    pairs = ", ".join(f"'{c}', `{c}`" for c in counts.columns)
    return totals.selectExpr(f"stack({len(counts.columns)}, {pairs}) AS (column_name, nulls)", "_rows AS rows")


def label_counts(counted: DataFrame, columns: list[str] = LABEL_NAMES) -> DataFrame:
    """(column_name, label, rows): how many rows have each label, from counts per combination of labels."""
    labels = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("label")) for c in columns]))
    pairs = counted.select(labels.alias("l"), "rows").where(F.col("l.label").isNotNull())
    return pairs.groupBy("l.column_name", "l.label").agg(F.sum("rows").alias("rows"))


def label_variants(counts: DataFrame) -> DataFrame:
    """Labels written in several ways (case, outer spaces, Unicode form) within one column.

    Rows are counted per combination of labels first, so all else runs on a small table.
    """
    per_label = label_counts(counts.groupBy(*LABEL_NAMES).agg(F.count(F.lit(1)).alias("rows")))
    normalized = per_label.withColumn("normalized", normalized_label("label"))
    spellings = normalized.groupBy("column_name", "normalized").agg(F.count(F.lit(1)).alias("_spellings"))
    variants = normalized.join(spellings.where(F.col("_spellings") > 1), ["column_name", "normalized"], "inner")
    return variants.select("column_name", "label", "normalized", "rows")


def area_borough_conflicts(counts: DataFrame) -> DataFrame:
    """Areas seen under two or more district labels, with rows and years per label."""
    known = counts.where(F.col("lsoa_code").isNotNull() & F.col("borough").isNotNull())
    per_label = known.groupBy("lsoa_code", "borough").agg(
        F.count(F.lit(1)).alias("rows"), F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )
    conflicted = per_label.groupBy("lsoa_code").agg(F.count(F.lit(1)).alias("_labels")).where("_labels > 1")
    return per_label.join(conflicted.select("lsoa_code"), "lsoa_code", "left_semi")


def category_mapping_conflicts(counts: DataFrame) -> DataFrame:
    """Offence types seen under two or more offence groups, with rows per group."""
    known = counts.where(F.col("major_category").isNotNull() & F.col("minor_category").isNotNull())
    per_group = known.groupBy("minor_category", "major_category").agg(F.count(F.lit(1)).alias("rows"))
    conflicted = per_group.groupBy("minor_category").agg(F.count(F.lit(1)).alias("_groups")).where("_groups > 1")
    return per_group.join(conflicted.select("minor_category"), "minor_category", "left_semi")


def census_coverage_gaps(counts: DataFrame, census: DataFrame) -> DataFrame:
    """Codes with counts but no census row ('no_census') and census codes without counts ('no_incidents')."""
    seen = counts.select(F.col("lsoa_code").alias("code")).where(F.col("code").isNotNull()).distinct()
    listed = census.select(F.col("area_code").alias("code")).where(F.col("code").isNotNull()).distinct()
    no_census = seen.join(listed, "code", "left_anti").withColumn("side", F.lit("no_census"))
    no_incidents = listed.join(seen, "code", "left_anti").withColumn("side", F.lit("no_incidents"))
    return no_census.unionByName(no_incidents)


def census_duplicate_codes(census: DataFrame) -> DataFrame:
    """Census codes listed more than once: copies, and how many distinct versions of the row."""
    versions = census.groupBy("area_code", "area_name", "residents_2001", "residents_2011").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_code = versions.groupBy("area_code").agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"))
    return per_code.where(F.col("copies") > 1)


def late_arrivals_audit(counts: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per year and month: rows, rows loaded more than ``days`` after the month ended, and their share."""
    valid = counts.where(F.col("year").isNotNull() & F.col("month").between(1, 12))
    month_end = F.add_months(F.make_date(F.col("year"), F.col("month"), F.lit(1)), 1)
    deadline = F.date_add(month_end, days).cast("timestamp_ntz")
    agg = valid.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("loaded_at") > deadline).alias("late_rows")
    )
    return agg.withColumn("late_share", ratio(F.col("late_rows"), F.col("rows")))


def year_coverage(counts: DataFrame) -> DataFrame:
    """Per district and year: distinct calendar months reported, and rows."""
    known = counts.where(F.col("year").isNotNull())
    return known.groupBy("borough", "year").agg(
        F.count_distinct(F.when(F.col("month").between(1, 12), F.col("month"))).cast("int").alias("months"),
        F.count(F.lit(1)).alias("rows"),
    )


# Validation rules in the order they are checked; a row gets the first one it breaks.
QUARANTINE_RULES = [
    ("null_key", "lsoa_code IS NULL OR borough IS NULL OR major_category IS NULL OR minor_category IS NULL"),
    ("null_year", "year IS NULL"),
    ("bad_month", "month IS NULL OR month < 1 OR month > 12"),
    ("null_value", "value IS NULL"),
]


def with_quarantine_reason(counts: DataFrame) -> DataFrame:
    reason = F.lit(None).cast("string")
    for name, condition in reversed(QUARANTINE_RULES):
        reason = F.when(F.expr(condition), F.lit(name)).otherwise(reason)
    return counts.withColumn("reason", reason)


def split_quarantine(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows unchanged, quarantined rows with the first rule they break)."""
    judged = with_quarantine_reason(counts)
    accepted = judged.where(F.col("reason").isNull()).drop("reason")
    return accepted, judged.where(F.col("reason").isNotNull())


def write_quarantine(counts: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write accepted and quarantined rows under ``path``; return both tables as written.

    ``outcome=accepted`` is the accepted table (the input columns, unchanged) and
    ``outcome=quarantined`` the quarantine (the input columns plus the reason). Each is written
    by a scan of its own: one write of both would have to sort all rows by outcome.
    """
    accepted, quarantined = split_quarantine(counts)

    def stored(rows: DataFrame, outcome: str) -> DataFrame:
        rows.write.parquet(f"{path}/outcome={outcome}")
        return counts.sparkSession.read.schema(rows.schema).parquet(f"{path}/outcome={outcome}")

    return stored(accepted.select(*COUNT_NAMES), "accepted"), stored(quarantined.select(*COUNT_NAMES, "reason"), "quarantined")


def duplicate_fact_rows_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_fact_rows(Tables(spark, tables_dir).counts)


def dedupe_incident_counts_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the de-duplicated copy under the shared scratch folder and returns it."""
    path = new_scratch_path(spark, "incident_counts_deduped")
    dedupe_counts(Tables(spark, tables_dir).counts).write.parquet(path)
    return spark.read.parquet(path)


def column_null_profile_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_null_profile(Tables(spark, tables_dir).counts)


def label_variants_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_variants(Tables(spark, tables_dir).counts)


def area_borough_conflicts_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return area_borough_conflicts(Tables(spark, tables_dir).counts)


def category_mapping_conflicts_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_mapping_conflicts(Tables(spark, tables_dir).counts)


def census_coverage_gaps_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return census_coverage_gaps(t.counts, t.census)


def census_duplicate_codes_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return census_duplicate_codes(Tables(spark, tables_dir).census)


def late_arrivals_audit_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arrivals_audit(Tables(spark, tables_dir).counts)


def year_coverage_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return year_coverage(Tables(spark, tables_dir).counts)


def fact_quarantine_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes accepted and quarantined tables under the shared scratch folder; returns the quarantine."""
    _, quarantined = write_quarantine(Tables(spark, tables_dir).counts, new_scratch_path(spark, "fact_validation"))
    return quarantined


_ALL = ", ".join(COUNT_NAMES)

DUPLICATE_FACT_ROWS_SQL = f"""
SELECT {_ALL}, COUNT(*) AS copies FROM incident_counts GROUP BY {_ALL} HAVING COUNT(*) > 1
"""

DEDUPE_INCIDENT_COUNTS_SQL = f"SELECT DISTINCT {_ALL} FROM incident_counts"

COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS nulls, COUNT(*) AS rows FROM incident_counts"
    for c in COUNT_NAMES
)

LABEL_VARIANTS_SQL = """
WITH labels AS (
  SELECT 'borough' AS column_name, borough AS label FROM incident_counts
  UNION ALL SELECT 'major_category', major_category FROM incident_counts
  UNION ALL SELECT 'minor_category', minor_category FROM incident_counts),
per_label AS (
  SELECT column_name, label, COUNT(*) AS rows, trim(lower(nfc_normalize(label))) AS normalized
  FROM labels WHERE label IS NOT NULL GROUP BY column_name, label)
SELECT column_name, label, normalized, rows FROM per_label p
WHERE (SELECT COUNT(*) FROM per_label q WHERE q.column_name = p.column_name AND q.normalized = p.normalized) > 1
"""

AREA_BOROUGH_CONFLICTS_SQL = """
WITH per_label AS (
  SELECT lsoa_code, borough, COUNT(*) AS rows, MIN(year) AS first_year, MAX(year) AS last_year
  FROM incident_counts WHERE lsoa_code IS NOT NULL AND borough IS NOT NULL GROUP BY lsoa_code, borough)
SELECT * FROM per_label
WHERE lsoa_code IN (SELECT lsoa_code FROM per_label GROUP BY lsoa_code HAVING COUNT(*) > 1)
"""

CATEGORY_MAPPING_CONFLICTS_SQL = """
WITH per_group AS (
  SELECT minor_category, major_category, COUNT(*) AS rows FROM incident_counts
  WHERE minor_category IS NOT NULL AND major_category IS NOT NULL GROUP BY minor_category, major_category)
SELECT * FROM per_group
WHERE minor_category IN (SELECT minor_category FROM per_group GROUP BY minor_category HAVING COUNT(*) > 1)
"""

CENSUS_COVERAGE_GAPS_SQL = """
SELECT DISTINCT lsoa_code AS code, 'no_census' AS side FROM incident_counts
WHERE lsoa_code IS NOT NULL AND lsoa_code NOT IN (SELECT area_code FROM area_census WHERE area_code IS NOT NULL)
UNION ALL
SELECT DISTINCT area_code, 'no_incidents' FROM area_census
WHERE area_code IS NOT NULL AND area_code NOT IN (SELECT lsoa_code FROM incident_counts WHERE lsoa_code IS NOT NULL)
"""

CENSUS_DUPLICATE_CODES_SQL = """
SELECT area_code, COUNT(*) AS copies,
       COUNT(DISTINCT (area_name, residents_2001, residents_2011)) AS versions
FROM area_census GROUP BY area_code HAVING COUNT(*) > 1
"""

LATE_ARRIVALS_AUDIT_SQL = f"""
SELECT year, month, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE loaded_at > make_date(year, month, 1) + INTERVAL 1 MONTH + INTERVAL {LATE_AFTER_DAYS} DAY) AS late_rows,
       CAST(COUNT(*) FILTER (WHERE loaded_at > make_date(year, month, 1) + INTERVAL 1 MONTH + INTERVAL {LATE_AFTER_DAYS} DAY) AS DOUBLE)
         / COUNT(*) AS late_share
FROM incident_counts WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 GROUP BY year, month
"""

YEAR_COVERAGE_SQL = """
SELECT borough, year, CAST(COUNT(DISTINCT CASE WHEN month BETWEEN 1 AND 12 THEN month END) AS INTEGER) AS months,
       COUNT(*) AS rows
FROM incident_counts WHERE year IS NOT NULL GROUP BY borough, year
"""

FACT_QUARANTINE_SQL = f"""
SELECT {_ALL},
  CASE WHEN lsoa_code IS NULL OR borough IS NULL OR major_category IS NULL OR minor_category IS NULL THEN 'null_key'
       WHEN year IS NULL THEN 'null_year'
       WHEN month IS NULL OR month < 1 OR month > 12 THEN 'bad_month'
       WHEN value IS NULL THEN 'null_value' END AS reason
FROM incident_counts
WHERE lsoa_code IS NULL OR borough IS NULL OR major_category IS NULL OR minor_category IS NULL
   OR year IS NULL OR month IS NULL OR month < 1 OR month > 12 OR value IS NULL
"""

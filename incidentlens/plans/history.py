"""What the count table held at any past instant, from late loads and corrections.

Every state of a count becomes a row with the span of time in which it held. A question about an
instant is then a filter on spans, and many instants are answered in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentlens.plans.revisions import COUNT_KEY, COUNT_NAMES, keyed_revisions, with_corrections
from incidentlens.session import new_scratch_path
from incidentlens.sources.tables import Tables

#: The start of each year from 2012 to 2022.
YEAR_STARTS = [f"{year}-01-01 00:00:00" for year in range(2012, 2023)]


def count_history(counts: DataFrame, revisions: DataFrame) -> DataFrame:
    """(*COUNT_NAMES, valid_from, valid_to): each count as loaded or corrected, and when it held.

    A state holds from ``valid_from`` up to, but not at, ``valid_to``, which is null for the states that
    hold to this day. A published count ends at its first correction, and one that was loaded only after
    that never held. Withdrawn counts have no state.
    """
    # Of corrections issued at one instant the one with the greatest id wins, so a key has one row for each instant.
    states = keyed_revisions(revisions).groupBy(*COUNT_KEY, "revised_at").agg(F.max(F.struct("revision_id", "value")).alias("w"))
    following = F.lead("revised_at").over(Window.partitionBy(*COUNT_KEY).orderBy("revised_at"))
    corrected = states.select(*COUNT_KEY, "w.value", F.col("revised_at").alias("loaded_at"), F.col("revised_at").alias("valid_from"), following.alias("valid_to")).where("value is not null")
    first = states.groupBy(*COUNT_KEY).agg(F.min("revised_at").alias("correction"))
    ended = with_corrections(counts, first).withColumnRenamed("correction", "valid_to")
    loaded = ended.withColumn("valid_from", F.col("loaded_at")).where("valid_to is null or valid_from < valid_to")
    names = [*COUNT_NAMES, "valid_from", "valid_to"]
    return loaded.select(*names).union(corrected.select(*names))


def monthly_totals_at(history: DataFrame, instants: Sequence[str] = YEAR_STARTS) -> DataFrame:
    """(as_of, year, month, counts, total): how many counts each month had at each instant, and their sum."""
    at = [F.lit(instant).cast("timestamp_ntz") for instant in instants]
    held = [(F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))) for t in at]
    sums = [F.struct(t.alias("as_of"), F.count_if(h).alias("counts"), F.sum(F.when(h, F.col("value"))).alias("total")) for t, h in zip(at, held)]
    found = history.groupBy("year", "month").agg(F.array(*sums).alias("found")).select("year", "month", F.explode("found").alias("f"))
    return found.where("f.counts > 0").select("f.as_of", "year", "month", "f.counts", "f.total")


def count_history_at_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history of all counts and return the monthly totals at the start of each year from it."""
    t = Tables(spark, tables_dir)
    path = new_scratch_path(spark, "count_history")
    count_history(t.counts, t.revisions).write.parquet(path)
    return monthly_totals_at(spark.read.parquet(path))


_KEY = ", ".join(COUNT_KEY)

COUNT_HISTORY_AT_SQL = f"""
WITH instants AS (SELECT make_timestamp(y, 1, 1, 0, 0, 0) AS as_of FROM range(2012, 2023) t(y)),
w AS (
  SELECT as_of, {_KEY}, arg_max(struct_pack(v := value), struct_pack(revised_at, revision_id)).v AS value
  FROM count_revisions JOIN instants ON revised_at <= as_of
  WHERE {" AND ".join(f"{k} IS NOT NULL" for k in COUNT_KEY)} GROUP BY ALL),
held AS (
  SELECT i.as_of, c.year, c.month, c.value FROM incident_counts c JOIN instants i ON c.loaded_at <= i.as_of
  LEFT JOIN w ON w.as_of = i.as_of AND {" AND ".join(f"w.{k} = c.{k}" for k in COUNT_KEY)}
  WHERE w.as_of IS NULL
  UNION ALL SELECT as_of, year, month, value FROM w WHERE value IS NOT NULL)
SELECT as_of, year, month, COUNT(*) AS counts, CAST(SUM(value) AS BIGINT) AS total FROM held GROUP BY as_of, year, month
"""

"""What each redelivered file corrects: the counts that differ from its previous delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentlens.plans.revisions import COUNT_KEY
from incidentlens.plans.uploads import PARSE_INCIDENT_UPLOADS_SQL, write_parsed_uploads
from incidentlens.session import new_scratch_path
from incidentlens.sources.tables import Tables


def delivery_corrections(parsed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """(source_file, delivered_at, *COUNT_KEY, change, before, after) for every count that a delivery corrects.

    ``parsed`` holds the good rows of all deliveries, ``deliveries`` each one's source_file and
    delivered_at, also of those without a good row. Rows of one count add up within a delivery. A count is
    'added', 'withdrawn' or 'changed' against the file's previous delivery; first deliveries correct nothing.
    """
    # This window sees one row per delivery.
    of_file = Window.partitionBy("source_file").orderBy("delivered_at")
    order = deliveries.select("source_file", "delivered_at").distinct().select(
        "*", F.lag("delivered_at").over(of_file).alias("previous"), F.lead("delivered_at").over(of_file).alias("next")
    )
    counted = parsed.groupBy("source_file", "delivered_at", *COUNT_KEY).agg(F.sum("value").alias("total")).join(order, ["source_file", "delivered_at"])
    # Each count is the later side of its own delivery and the earlier side of the next, so that one
    # aggregation compares all neighbours, null keys included.
    later = F.when(F.col("previous").isNotNull(), F.struct(F.col("delivered_at").alias("at"), F.lit(True).alias("later")))
    earlier = F.when(F.col("next").isNotNull(), F.struct(F.col("next").alias("at"), F.lit(False).alias("later")))
    sides = counted.select("source_file", *COUNT_KEY, "total", F.explode(F.array_compact(F.array(later, earlier))).alias("side"))
    both = sides.groupBy("source_file", F.col("side.at").alias("delivered_at"), *COUNT_KEY).agg(
        F.max(F.when(~F.col("side.later"), F.col("total"))).alias("before"), F.max(F.when(F.col("side.later"), F.col("total"))).alias("after"),
        F.bool_or(~F.col("side.later")).alias("was"), F.bool_or("side.later").alias("is"),
    )
    change = F.when(~F.col("was"), "added").when(~F.col("is"), "withdrawn").when(~F.col("before").eqNullSafe(F.col("after")), "changed")
    return both.withColumn("change", change).where("change is not null").select("source_file", "delivered_at", *COUNT_KEY, "change", "before", "after")


def delivery_corrections_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse all deliveries, write what each corrects as a table, and return that table."""
    uploads = Tables(spark, tables_dir).uploads
    parsed, _ = write_parsed_uploads(uploads, new_scratch_path(spark, "parsed_uploads"))
    path = new_scratch_path(spark, "delivery_corrections")
    delivery_corrections(parsed, uploads).write.parquet(path)
    return spark.read.parquet(path)


_KEY = ", ".join(COUNT_KEY)
_SAME_COUNT = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in ["source_file", "delivered_at", *COUNT_KEY])

DELIVERY_CORRECTIONS_SQL = f"""
WITH p AS ({PARSE_INCIDENT_UPLOADS_SQL}),
d AS (
  SELECT *, LAG(delivered_at) OVER w AS previous, LEAD(delivered_at) OVER w AS next
  FROM (SELECT DISTINCT source_file, delivered_at FROM incident_uploads) WINDOW w AS (PARTITION BY source_file ORDER BY delivered_at)),
c AS (
  SELECT source_file, delivered_at, previous, next, {_KEY}, CAST(SUM(value) AS BIGINT) AS total
  FROM p JOIN d USING (source_file, delivered_at) GROUP BY ALL),
a AS (SELECT * FROM c WHERE previous IS NOT NULL),
b AS (SELECT * REPLACE (next AS delivered_at) FROM c WHERE next IS NOT NULL),
f AS (
  SELECT a.source_file, a.delivered_at, {", ".join("a." + c for c in COUNT_KEY)},
         CASE WHEN b.source_file IS NULL THEN 'added' ELSE 'changed' END AS change, b.total AS before, a.total AS after
  FROM a LEFT JOIN b ON {_SAME_COUNT} WHERE b.source_file IS NULL OR a.total IS DISTINCT FROM b.total)
SELECT * FROM f UNION ALL
SELECT source_file, delivered_at, {_KEY}, 'withdrawn', total, NULL FROM b WHERE NOT EXISTS (SELECT 1 FROM a WHERE {_SAME_COUNT})
"""

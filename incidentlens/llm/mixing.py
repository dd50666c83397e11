"""Mixing sources to target weights with Pareto order sampling.

Every source gets a target in words. Documents are first taken in as many whole copies as the
target allows all of them. The rest of the target is a sample with unequal probabilities: within a
source, preferred documents are more likely to be in it. It is filled in the order of Pareto
sampling, by random odds divided by inclusion odds, until its size is reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from incidentlens.llm.linking import written

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: Size of the mix, and the most that is taken of one source, as multiples of what there is.
MIX_SHARE, MOST_COPIES = 1.5, 2
#: Words of a document that has half of the highest preference; longer ones are preferred.
HALF_PREFERRED_WORDS = 500
#: Parts into which each source's ranking is cut, so that no task ranks a whole source.
SLICES = 1024


def source_targets(sized: DataFrame) -> DataFrame:
    """(source, source_size, target) for (doc_id, source, size) rows.

    Targets follow the weights but stop at ``MOST_COPIES`` times a source's size; what is cut off
    goes to the other sources by weight. The windows see one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    weight = F.element_at(F.array(*[F.lit(float(x)) for x in WEIGHTS]), F.pmod(place - 1, F.lit(len(WEIGHTS))) + 1)
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    most = MOST_COPIES * F.col("source_size")
    # If the sources that fill up first stop at their limit, the others share the rest. The right
    # number of stopped sources is the one that leaves the largest unit for a weight of 1.
    by_limit = Window.orderBy(most / F.col("weight"), F.asc_nulls_last("source"))
    stopped = F.coalesce(F.sum(most).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sharing = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    unit = (MIX_SHARE * F.sum("source_size").over(everything) - stopped) / sharing
    return sources.withColumn("unit", unit).select(
        "source", "source_size", F.least(most.cast("double"), F.max("unit").over(everything) * F.col("weight")).alias("target")
    )


def _uniform(seed: int) -> Column:
    """A reproducible number in (0, 1) for each document."""
    return (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(2**53)


def _odds(p: Column) -> Column:
    return p / (1 - p)


def mix_sources(docs: DataFrame, seed: int = 1, preference: Column | None = None) -> DataFrame:
    """(doc_id, size, source_size, target, expected, copies, taken) for each row of ``docs`` (doc_id, text, source, ...).

    Sizes are words between ASCII white space. ``copies`` is how often the mix has the document,
    0 to 2 times, ``expected`` its mean over all seeds, and ``taken`` its words in the mix. The
    words taken from a source differ from its target by half a document at most.

    ``preference``, from 0 to 1, says which documents of a source are more likely to get one copy
    more than others; by default it grows with their length. Null counts as 0. Null and empty texts
    have a size of 0, a null source is a source of its own and comes last, rows that repeat a doc_id
    are documents of their own, and equal seeds give equal mixes.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    if preference is None:
        preference = size / (size + HALF_PREFERRED_WORDS)
    # Whole thousandths, so that sums don't depend on the order of rows.
    liked = F.coalesce(F.least(F.lit(1000), F.greatest(F.lit(0), F.floor(1000 * preference))), F.lit(0)).cast("long")
    sized = written(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), size.alias("size"), liked.alias("liked")), "sizes")
    usual = sized.groupBy(F.col("source").alias("of")).agg((F.sum(F.col("size") * F.col("liked")) / F.sum("size")).alias("usual"))
    targets = source_targets(sized).join(usual, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plans = targets.withColumn("whole", F.floor(share)).withColumn("mean", share - F.col("whole"))
    # Preferences weighted by size cancel out within a source, so its expected words are its target;
    # and as they differ from the usual one by less than 1, every chance is between 0 and 1.
    chance = F.col("mean") * (1 + (1 - F.col("mean")) * (F.col("liked") - F.col("usual")) / 1000)
    rows = sized.withColumnRenamed("source", "from").join(plans, F.col("from").eqNullSafe(F.col("source"))).withColumn("chance", F.when(F.col("mean") > 0, chance).otherwise(0.0))
    # The rank times the source's mean odds keeps the order and is spread like the odds of u.
    rank = F.when(F.col("mean") > 0, _odds(_uniform(seed)) / _odds(F.col("chance")) * _odds(F.col("mean"))).otherwise(_odds(_uniform(seed)))
    ranked = rows.withColumn("rank", rank).withColumn("slice", F.floor(F.col("rank") / (1 + F.col("rank")) * SLICES))
    in_order = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        ranked.groupBy("source", "slice")
        .agg(F.sum("size").alias("slice_size"))
        .select(F.col("source").alias("in"), F.col("slice").alias("part"), F.coalesce(F.sum("slice_size").over(in_order), F.lit(0)).alias("earlier"))
    )
    in_slice = Window.partitionBy("source", "slice").orderBy("rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranked.join(slices, F.col("source").eqNullSafe(F.col("in")) & (F.col("slice") == F.col("part")))
    before = F.col("earlier") + F.coalesce(F.sum("size").over(in_slice), F.lit(0))
    rest = F.col("target") - F.col("whole") * F.col("source_size")
    copies = F.col("whole") + F.when((F.col("chance") > 0) & (before + F.col("size") / 2 <= rest), 1).otherwise(0)
    found = placed.withColumn("copies", copies).withColumn("expected", F.col("whole") + F.col("chance"))
    return found.select("doc_id", "size", "source_size", "target", "expected", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the training mix takes from each document, by source weights."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet")).select("doc_id", "size", "source_size", "target", "taken")

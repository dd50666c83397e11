"""The corpus pipeline: from raw documents to a mix of clean, distinct texts for training.

Each stage gets what the one before kept and decides by ``doc_id``; rows without one can't be told
apart and are left in. All stages but the last return the columns of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from incidentlens.llm.benchmark_overlap import benchmark_overlap, contaminated
from incidentlens.llm.exact_duplicates import exact_duplicates
from incidentlens.llm.language_id import UNDETERMINED, fit_languages, predict_languages
from incidentlens.llm.linking import written
from incidentlens.llm.mixing import mix_sources
from incidentlens.llm.near_duplicates import near_duplicates


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    gone = rejected.select(F.col("doc_id").alias("gone_id"))
    return docs.join(gone, docs["doc_id"] == gone["gone_id"], "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: null texts and texts without a letter.

    Without any labelled text no language is learned, and the same documents are dropped.
    """
    filters = fit_languages(docs)
    if not filters.languages:
        return _without(docs, docs.where(~F.coalesce(F.col("text").cast("string").rlike(r"\p{L}"), F.lit(False))))
    return _without(docs, predict_languages(docs, filters).where(F.col("lang_pred") == UNDETERMINED))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of equal texts, and one row for each id."""
    kept = _without(docs, written(exact_duplicates(docs).where("not kept").select("doc_id"), "copies"))
    # Only the rows of repeated ids, rather than all texts, are shuffled to find one of each.
    repeated = written(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    rows = kept.join(repeated, kept["doc_id"] == repeated["doc_id"], "left_semi")
    return _without(kept, repeated).union(rows.dropDuplicates(["doc_id"]))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar texts."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth repeats benchmark texts."""
    return _without(docs, benchmark_overlap(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")).where(contaminated()))


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the training mix, with the number of copies that it has of each.

    Rows with the same id, or without one, get the same number. A column ``copies`` of the input
    gives way to the new one.
    """
    mix = mix_sources(docs).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    rest = docs.drop("copies")
    return rest.join(mix, rest["doc_id"].eqNullSafe(mix["doc_id"])).select(rest["*"], mix["copies"])


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark copies", drop_benchmark_copies),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is written and read back."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

"""Every corpus tool and the pipeline on empty tables and on rows with nulls, ties and clashing columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from incidentlens.llm.main_text import main_text
from incidentlens.llm.quality import fit_quality, score_quality
from incidentlens.llm.web_archive import read_archives, write_archives
from incidentlens.session import new_scratch_path

#: The input's columns, then some that the tools also use for results of their own.
SCHEMA = "doc_id long, text string, lang string, source string, copies string, size string, kept string, item string, repeated string, score string, `a.b` int"
LONG = " ".join(f"word{k}" for k in range(60_000))
TEXTS = [(1, "one two three four five six"), (1, "one two three four five six"), (2, "one two three four five six"), (3, None), (4, ""), (None, "a text without an id"), (None, None), (5, LONG), (6, LONG + " end"), (7, "�\u0000 é 漢字 \n\n"), (8, "12 34")]


@pytest.fixture
def odd(spark):
    return spark.createDataFrame([(k, text, "en" if k else None, None if k == 2 else "a", *"cskirs", 1) for k, text in TEXTS], SCHEMA)


def quality(docs):
    labels = docs.selectExpr("doc_id", "cast(null as int) as quality", "text")
    return score_quality(docs, fit_quality(docs, labels))


def test_pages_with_nulls_repeats_and_long_texts(spark):
    rows = [(1, None, None, "x"), (2, "u", f"<p>{LONG}</p>", "x"), (2, "u", f"<p>{LONG}</p>", "x"), (None, "u", "<div><div>", "x"), (3, "", "", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert sorted(r.page_id or 0 for r in main_text(pages).collect()) == [0, 1, 2, 2, 3]
    folder = new_scratch_path(spark, "archives")
    assert sorted(r.page_id or 0 for r in read_archives(write_archives(pages, folder), folder).collect()) == [0, 1, 2, 2, 3]


@pytest.fixture
def tables_dir(spark, odd, tmp_path):
    odd.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark = [("q1", "the answer to this question is that nobody knows the answer to this question"), (None, None)]
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_stages_of_the_pipeline(spark, odd, tables_dir):
    kept = {}
    docs = odd
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables_dir)
        assert docs.schema == odd.schema
        kept[name] = sorted((r.doc_id or 0 for r in docs.collect()))
    # Rows without an id stay; 3, 4 and 8 have no letter; 2 and a row of 1 are copies; 6 resembles 5.
    assert kept == {
        "language": [0, 0, 1, 1, 2, 5, 6, 7],
        "exact duplicates": [0, 0, 1, 5, 6, 7],
        "near duplicates": [0, 0, 1, 5, 7],
        "benchmark copies": [0, 0, 1, 5, 7],
    }


def test_documents_without_any_language_label_stay(spark, odd, tables_dir):
    unlabelled = odd.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, unlabelled, tables_dir)
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, 1, 1, 2, 5, 6, 7]


def test_the_whole_pipeline(spark, odd, tables_dir):
    mix = corpus_pipeline.run(spark, tables_dir)
    assert mix.columns == [*[c for c in odd.columns if c != "copies"], "copies"]
    assert {r.doc_id: r.copies for r in mix.collect()}[5] in (1, 2)


def test_the_pipeline_on_an_empty_table(spark, odd, tables_dir, tmp_path):
    odd.where("false").write.parquet(f"{tmp_path}/none/documents.parquet")
    spark.read.parquet(f"{tables_dir}/benchmark.parquet").write.parquet(f"{tmp_path}/none/benchmark.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0

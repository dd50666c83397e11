"""Language identification with language-bitmask n-gram filters.

A bit-sliced Bloom filter answers, for any character n-gram, which languages know it: every slot
holds one bit per language, and the slots of an n-gram are combined with AND. A text is given the
language whose bit is set for most of its n-grams, after correcting each count for the filter's
own rate of false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from incidentlens.llm.text_batches import ORDER, ANY_CASE, mix, text_slices

#: Bytes in an n-gram, with one blank for anything between words.
GRAM_BYTES = 4
#: Labelled texts that each language is learned from, about, if it has more.
TEXTS_PER_LANGUAGE = 1500
#: N-grams that each language's filter holds, at most, and the share of texts that must have one.
GRAMS_PER_LANGUAGE, MIN_TEXT_SHARE = 20_000, 0.004
FILTER_BITS, PROBES = 19, 3
UNDETERMINED = "und"

_BYTES = np.arange(256)
_LETTER = ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_VALUES = np.where(_LETTER, ANY_CASE, ANY_CASE[32])


class LanguageFilters(NamedTuple):
    """Languages, most frequent first, and their filter: a row of packed language bits per slot."""

    languages: list[str]
    slots: np.ndarray
    false_positives: np.ndarray


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of letters, and each text's first one (one more entry at the end)."""
    letter = _LETTER[data]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # one blank after each word
    keep[begins] = True  # and one before the first
    values = _VALUES[data[keep]]
    firsts = np.concatenate(([0], np.cumsum(keep)))[offsets]
    n = max(0, len(values) - GRAM_BYTES + 1)
    total = np.zeros(n, np.uint64)
    for k in range(GRAM_BYTES):
        total += values[k : k + n] * ORDER[k]
    inside = np.ones(n, bool)
    for k in range(1, GRAM_BYTES):
        across = firsts[1:-1] - k
        inside[across[(across >= 0) & (across < n)]] = False
    return mix(total[inside]), np.concatenate(([0], np.cumsum(inside)))[np.minimum(firsts, n)]


def _probe(slots: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """For each n-gram, the packed bits of the languages that know it."""
    known = None
    for k in range(PROBES):
        bits = slots[(grams >> np.uint64(k * FILTER_BITS)).astype(np.int64) & ((1 << FILTER_BITS) - 1)]
        known = bits if known is None else known & bits
    return known


def _text_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, gram) once for each text with the n-gram."""
    for batch in batches:
        for row, offsets, data in text_slices(batch.column(1)):
            grams, firsts = _grams(data, offsets)
            for k in range(len(offsets) - 1):
                found = np.unique(grams[firsts[k] : firsts[k + 1]]).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.repeat(batch.column(0)[row + k], len(found)), pa.array(found)], ["lang", "gram"])


def fit_languages(labelled: DataFrame) -> LanguageFilters:
    """Learn filters from ``labelled`` (doc_id, text, lang) rows; those without a label don't count.

    Of a language with more than ``TEXTS_PER_LANGUAGE`` texts about so many are used, chosen by a
    hash of doc_id.
    """
    rows = labelled.where("lang is not null and text is not null")
    totals = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(totals, key=lambda x: (-totals[x], x))
    of_language = lambda values: F.create_map([F.lit(x) for pair in values.items() for x in pair])[F.col("lang")] if values else F.lit(1.0)
    part = {x: min(1.0, TEXTS_PER_LANGUAGE / n) for x, n in totals.items()}
    texts = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < of_language(part) * (1 << 20)).select("lang", F.col("text").cast("string"))
    counts = texts.mapInArrow(_text_grams, "lang string, gram long").groupBy("lang", "gram").count()
    share = F.col("count") / of_language({x: float(min(n, TEXTS_PER_LANGUAGE)) for x, n in totals.items()})
    common = counts.withColumn("share", share).where(F.col("share") >= MIN_TEXT_SHARE)
    # An n-gram that is much more common elsewhere says little about a language.
    telling = common.withColumn("most", F.max("share").over(Window.partitionBy("gram"))).where("share >= 0.3 * most")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("share"), "gram"))
    known = telling.withColumn("place", place).where(F.col("place") <= GRAMS_PER_LANGUAGE).groupBy("lang").agg(F.collect_list("gram").alias("grams")).collect()
    bits = np.zeros((1 << FILTER_BITS, max(1, -(-len(languages) // 8))), np.uint8)
    for lang, grams in known:
        number = languages.index(lang)
        hashes = np.array(grams, np.int64).view(np.uint64)
        for k in range(PROBES):
            bits[(hashes >> np.uint64(k * FILTER_BITS)).astype(np.int64) & ((1 << FILTER_BITS) - 1), number // 8] |= 128 >> number % 8
    filled = np.unpackbits(bits, axis=1)[:, : len(languages)].mean(axis=0)
    return LanguageFilters(languages, bits, filled**PROBES)


def _predict(batches: Iterator[pa.RecordBatch], filters: tuple) -> Iterator[pa.RecordBatch]:
    languages, slots, false_positives = filters
    names = np.array([*languages, UNDETERMINED], object)
    for batch in batches:
        for row, offsets, data in text_slices(batch.column(1)):
            n = len(offsets) - 1
            grams, firsts = _grams(data, offsets)
            total = np.maximum(1, np.diff(firsts))
            counts = np.zeros((n, len(languages)))
            known = _probe(slots, grams)
            for k in range(len(languages)):
                hits = np.concatenate(([0], np.cumsum((known[:, k // 8] >> (7 - k % 8)) & 1, dtype=np.int64)))
                counts[:, k] = hits[firsts[1:]] - hits[firsts[:-1]]
            shares = np.clip((counts / total[:, None] - false_positives) / (1 - false_positives), 0, 1)
            has_letter = batch.column(2).slice(row, n).fill_null(False).to_numpy(zero_copy_only=False) & (len(languages) > 0)
            best = np.where(has_letter, shares.argmax(axis=1) if len(languages) else 0, -1)
            score = np.where(has_letter, shares.max(axis=1, initial=0), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, n), pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"]
            )


def predict_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """(doc_id, lang_pred, score) for each row of ``docs`` (doc_id, text, ...).

    ``score`` is the share of the text's n-grams that the language knows. A text that is null or
    has no letter gets ``und`` and 0, as all do if no language was learned. Ties, such as texts
    without a single known n-gram, go to the language with more labelled texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(filters))
    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"), text.rlike(r"\p{L}").alias("has_letter")).mapInArrow(
        lambda batches: _predict(batches, shared.value), "doc_id long, lang_pred string, score double"
    )


def held_out(folds: int, fold: int) -> Column:
    """True for the documents of one fold, by the CRC-32 of their ids."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def document_languages_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of two thirds of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    filters = fit_languages(docs.where(~held_out(3, 1)))
    return predict_languages(docs, filters).select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score")

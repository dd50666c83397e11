"""A text quality classifier on learned word and character n-gram vectors.

Each text is the mean of the vectors of its words, word pairs and character n-grams, all hashed
into one table, and a softmax layer turns the mean into a probability. Vectors and layer are
trained together by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from incidentlens.llm.language_id import held_out
from incidentlens.llm.text_batches import ORDER, EXACT_CASE, NOT_BLANK, mix, span_hashes, text_slices, word_bounds

#: Labelled texts used for training, at most; chosen by a hash of doc_id.
TRAINING_TEXTS = 3000
TABLE_BITS, DIMENSIONS, EPOCHS, BATCH, RATE = 16, 8, 5, 32, 0.5
GRAM_BYTES = 3
#: Probability from which a text is taken for good.
GOOD_FROM = 0.3


class QualityModel(NamedTuple):
    """The trained network, folded into one weight for each hashed feature and a bias."""

    weights: np.ndarray
    bias: float


def _within_texts(features: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Only those features of ``size`` consecutive parts that lie in one text, with each text's first one."""
    whole = np.ones(len(features), bool)
    for k in range(1, size):
        across = firsts[1:] - k
        whole[across[(across >= 0) & (across < len(whole))]] = False
    before = np.concatenate(([0], np.cumsum(whole)))
    return features[whole], before[np.minimum(firsts, len(whole))]


def _features(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers by kind, each with every text's first one (one more entry at the end).

    A word pair is hashed by the exclusive or of its words, so all immediate repetitions of a
    word, whatever the word, share one feature.
    """
    starts, ends, firsts = word_bounds(data, offsets, NOT_BLANK)
    words = span_hashes(data, starts, ends, EXACT_CASE)
    slot = lambda hashes: (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int32)
    n = max(0, len(data) - GRAM_BYTES + 1)
    grams = np.zeros(n, np.uint64)
    for k in range(GRAM_BYTES):
        grams += EXACT_CASE[data[k : k + n]] * ORDER[k]
    pairs = mix((words[1:] ^ words[:-1]) + ORDER[9])
    return [(slot(words), firsts), _within_texts(slot(pairs), firsts, 2), _within_texts(slot(mix(grams)), offsets, GRAM_BYTES)]


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(quality, features, counts) for each text."""
    for batch in batches:
        for row, offsets, data in text_slices(batch.column(1)):
            kinds = _features(data, offsets)
            for k in range(len(offsets) - 1):
                found, counts = np.unique(np.concatenate([x[at[k] : at[k + 1]] for x, at in kinds]), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row + k, 1), pa.array([found], pa.list_(pa.int32())), pa.array([counts.astype(np.float32)], pa.list_(pa.float32()))],
                    ["quality", "features", "counts"],
                )


def train(labels: np.ndarray, features: list[np.ndarray], counts: list[np.ndarray], seed: int = 1) -> QualityModel:
    """Stochastic gradient descent over texts given by their distinct features and counts."""
    random = np.random.Generator(np.random.PCG64(seed))
    vectors = random.normal(0, 0.1, (1 << TABLE_BITS, DIMENSIONS)).astype(np.float32)
    layer = random.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    share = min(max(float(np.mean(labels)), 0.01), 0.99) if len(labels) else 0.5
    bias = np.log(np.array([1 - share, share], np.float32))
    shares = [c / c.sum() if len(c) else c for c in counts]
    target = np.eye(2, dtype=np.float32)[labels]
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        order = random.permutation(len(labels))
        for at in range(0, len(order), BATCH):
            chosen = order[at : at + BATCH]
            sizes = [len(features[k]) for k in chosen]
            ids, weight = np.concatenate([features[k] for k in chosen]), np.concatenate([shares[k] for k in chosen])
            text = np.repeat(np.arange(len(chosen)), sizes)
            weighted = vectors[ids] * weight[:, None]
            mean = np.stack([np.bincount(text, weighted[:, d], len(chosen)) for d in range(DIMENSIONS)], axis=1)
            logits = mean @ layer + bias
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = chance / chance.sum(axis=1, keepdims=True) - target[chosen]
            back = (error @ layer.T).astype(np.float32)
            layer -= (rate / len(chosen) * (mean.T @ error)).astype(np.float32)
            bias -= (rate / len(chosen) * error.sum(axis=0)).astype(np.float32)
            # The means spread over many features, so vectors need larger steps than the layer.
            np.subtract.at(vectors, ids, rate * 10 * weight[:, None] * back[text])
    # Only the difference of the two outputs matters, and it is linear in the mean.
    return QualityModel(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on documents that have a 0 or 1 in ``quality`` of ``labels`` (doc_id, quality, ...)."""
    chosen = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS)
    texts = docs.select("doc_id", F.col("text").cast("string")).join(chosen, "doc_id").select("quality", "text")
    rows = texts.mapInArrow(_training_rows, "quality int, features array<int>, counts array<float>").toArrow()
    lists = [[x.values.to_numpy() for x in rows[name]] for name in ("features", "counts")]
    # In an order that does not depend on how Spark dealt out the rows.
    marks = [(int(q), len(f), float(c.sum()), int(f.sum())) for q, f, c in zip(rows["quality"].to_pylist(), *lists)]
    order = sorted(range(len(marks)), key=marks.__getitem__)
    return train(np.array([marks[k][0] for k in order], np.int64), [lists[0][k] for k in order], [lists[1][k] for k in order])


def _score(batches: Iterator[pa.RecordBatch], model: tuple) -> Iterator[pa.RecordBatch]:
    weights, bias = model
    for batch in batches:
        for row, offsets, data in text_slices(batch.column(1)):
            n = len(offsets) - 1
            total, size = np.zeros(n), np.zeros(n)
            for features, firsts in _features(data, offsets):
                sums = np.concatenate(([0.0], np.cumsum(weights[features], dtype=np.float64)))
                total += sums[firsts[1:]] - sums[firsts[:-1]]
                size += np.diff(firsts)
            score = 1 / (1 + np.exp(-np.clip(bias + total / np.maximum(size, 1), -50, 50)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, n), pa.array(score)], ["doc_id", "score"])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) for each row of ``docs`` (doc_id, text, ...): the probability of good text.

    Null and empty texts get the score of a text without features, which is near the share of
    good texts in training.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        lambda batches: _score(batches, shared.value), "doc_id long, score double"
    )


def document_quality_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labels of four fifths of them."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    model = fit_quality(docs, labels.where(~held_out(5, 0)))
    return score_quality(docs, model).select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))

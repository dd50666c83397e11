"""Near-duplicate documents by MinHash over word shingles.

One-permutation hashing with optimal densification gives each document a signature, bands of the
signature choose its buckets, and each bucket proposes star-shaped candidate pairs, which are
then confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from incidentlens.llm import minhash
from incidentlens.llm.linking import link_by_stars, shared_buckets, written
from incidentlens.llm.text_batches import NOT_BLANK, shingles, span_hashes, text_slices, word_bounds

SHINGLE_WORDS = 5
#: Similarity, in percent, from which two documents are linked.
MIN_SIMILARITY = 75
#: 42 bands of 6 minima find a pair with a similarity of 0.75 with a probability of 0.9997.
BIN_BITS, BAND_ROWS, BANDS = 8, 6, 42
_OWNER_BITS = 12


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """For runs of rows of (doc_id, text): ids, packed shingles and set sizes."""
    for batch in batches:
        for row, offsets, data in text_slices(batch.column(1)):
            starts, ends, firsts = word_bounds(data, offsets, NOT_BLANK)
            owner, hashes = shingles(span_hashes(data, starts, ends), firsts, SHINGLE_WORDS)
            keys = minhash.distinct_items(owner, hashes, _OWNER_BITS)
            yield batch.column(0).slice(row, len(offsets) - 1), keys, minhash.set_sizes(keys, len(offsets) - 1, _OWNER_BITS)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, keys, sizes in _shingle_sets(batches):
        bands = minhash.band_keys(minhash.signatures(keys, len(sizes), _OWNER_BITS, BIN_BITS), BAND_ROWS, BANDS)
        first, second = minhash.set_hashes(keys, sizes, _OWNER_BITS)
        filled = sizes > 0
        ends = np.concatenate(([0], np.cumsum(np.where(filled, BANDS, 0)))).astype(np.int32)
        buckets = pa.ListArray.from_arrays(pa.array(ends), pa.array(bands[filled].ravel().view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(sizes), pa.array(first.view(np.int64)), pa.array(second.view(np.int64)), buckets],
            ["doc_id", "n_shingles", "set_a", "set_b", "buckets"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, keys, sizes in _shingle_sets(batches):
        ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
        items = pa.ListArray.from_arrays(pa.array(ends), pa.array((keys << np.uint64(_OWNER_BITS)).view(np.int64)))
        yield pa.RecordBatch.from_arrays([ids, items], ["item", "shingles"])


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs`` (doc_id, text, ...).

    Words are runs of anything but white space, with A-Z in lower case. Documents are linked when
    at least 75 % of their distinct five-word shingles are shared; one with fewer words has a
    single shingle of all its words. ``component_id`` is the smallest doc_id that can be reached
    over links, and that document is kept.

    Null and empty texts have no shingles, are linked with nothing and are kept. Rows with equal
    shingles always share a component. Rows without a doc_id are returned as never kept. Further
    columns are ignored, and an empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = written(docs.mapInArrow(_sketch, "doc_id long, n_shingles long, set_a long, set_b long, buckets array<long>"), "sketches")
    # Equal sets stand for one another: from here on only their smallest document is compared.
    owners = written(sketches.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("owner")), "owners")
    distinct = sketches.join(owners.withColumnRenamed("owner", "doc_id"), ["set_a", "set_b", "doc_id"], "left_semi")
    members = written(shared_buckets(distinct.select(F.explode("buckets").alias("key"), F.col("doc_id").alias("item"))), "members")
    compared = docs.join(members.select(F.col("item").alias("doc_id")).distinct(), "doc_id", "left_semi")
    sets = written(compared.mapInArrow(_sets, "item long, shingles array<long>"), "shingles")

    def confirmed(pairs: DataFrame) -> DataFrame:
        of_a = sets.select(F.col("item").alias("a"), F.col("shingles").alias("in_a"))
        of_b = sets.select(F.col("item").alias("b"), F.col("shingles").alias("in_b"))
        both = pairs.join(of_a, "a").join(of_b, "b")
        common = F.size(F.array_intersect("in_a", "in_b"))
        return both.where(100 * common >= MIN_SIMILARITY * (F.size("in_a") + F.size("in_b") - common)).select("a", "b")

    components = link_by_stars(members, confirmed, lambda items: sets.join(items, "item", "left_semi"), MIN_SIMILARITY)
    labels = owners.join(components.withColumnRenamed("item", "owner"), "owner", "left").select("set_a", "set_b", F.coalesce("component", "owner").alias("component"))
    component = F.coalesce("component", "doc_id")
    return sketches.join(labels, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept")
    )


def near_duplicates_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, with the one document that each group keeps."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))

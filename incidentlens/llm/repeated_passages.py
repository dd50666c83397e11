"""Long passages that repeat anywhere in a corpus, byte by byte, by suffix sorting.

Sorting every suffix of a corpus would shuffle many times its size. Here each position is first tied
to an anchor near it, which depends only on the text there, so that equal passages have the same
anchors. Hashes around the anchors settle whole ranges of positions at once: nothing returns, or
everything does. Only around the ends of repeated passages are suffixes sorted, in groups of
pieces that share almost all of their text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from incidentlens.llm.linking import written
from incidentlens.llm.suffix_order import suffix_order
from incidentlens.llm.text_batches import EXACT_CASE, mix, span_hashes, text_slices

#: Bytes from which a repeated string counts.
PASSAGE_BYTES = 400
#: Positions that may share an anchor: 2 ** 8.
REACH_BITS = 8
#: Positions that are settled together in the second pass.
BLOCK = 16
_SORTED_BYTES = 8 << 20
_LOW = np.uint64(2**32 - 1)


def _packed(first: np.ndarray, anchor: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A range of positions and its anchor in one number; the parts are less than 256 apart."""
    return (first << 16) | ((anchor - first) << 8) | (last - first)


def _unpacked(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    first = spans >> 16
    return first, first + ((spans >> 8) & 255), first + (spans & 255)


def anchored_ranges(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, first, anchor, last) for all positions of ``length`` bytes, by the anchor that they share.

    The anchor of a position is the place with the smallest hash of eight bytes among the next 256
    places, and of equal ones the last.
    """
    counts = np.maximum(0, np.diff(offsets) - length + 1)
    text = np.repeat(np.arange(len(counts)), counts)
    if not len(text):
        return text, text, text, text
    position = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + offsets[:-1][text]
    eight = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), 0, (1,))
    smallest = (mix(eight) & ~_LOW) | (_LOW - np.arange(len(eight), dtype=np.uint64))
    for k in range(REACH_BITS):
        smallest = np.minimum(smallest[: -(1 << k)], smallest[1 << k :])
    anchor = (_LOW - (smallest[position] & _LOW)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]))))
    last = np.concatenate((first[1:], [len(text)])) - 1
    return text[first], position[first], anchor[first], position[last]


def _ranges(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """(row, span, core, whole) of (row, text): ``core`` hashes what all strings of a range hold, ``whole`` all their text."""
    for batch in batches:
        rows = batch.column(0).to_numpy()
        for row, offsets, data in text_slices(batch.column(1)):
            text, first, anchor, last = anchored_ranges(data, offsets, length)
            core = span_hashes(data, anchor, anchor + length - (1 << REACH_BITS) + 1, EXACT_CASE)
            whole = span_hashes(data, first, last + length, EXACT_CASE)
            begin = offsets[text]
            yield _as_rows(rows[row + text], _packed(first - begin, anchor - begin, last - begin), core, whole)


def _as_rows(rows: np.ndarray, spans: np.ndarray, core: np.ndarray, whole: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(rows), pa.array(spans), pa.array(core.view(np.int64)), pa.array(whole.view(np.int64))], ["row", "span", "core", "whole"])


def _blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The same for blocks of positions at equal distances from their anchor, of (row, text, spans)."""
    for batch in batches:
        rows = batch.column(0).to_numpy()
        for row, offsets, data in text_slices(batch.column(1)):
            spans = batch.column(2).slice(row, len(offsets) - 1)
            text = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy(zero_copy_only=False))
            first, anchor, last = _unpacked(spans.flatten().to_numpy())
            nearest, furthest = (anchor - last) // BLOCK, (anchor - first) // BLOCK
            which = np.repeat(np.arange(len(text)), furthest - nearest + 1)
            block = np.arange(len(which)) - np.repeat(np.cumsum(furthest - nearest + 1) - (furthest - nearest + 1), furthest - nearest + 1) + nearest[which]
            end = anchor[which] - BLOCK * block
            low, high = np.maximum(first[which], end - BLOCK + 1), np.minimum(last[which], end)
            begin = offsets[text[which]]
            core = span_hashes(data, begin + end, begin + end - BLOCK + 1 + length, EXACT_CASE)
            whole = span_hashes(data, begin + low, begin + high + length, EXACT_CASE)
            yield _as_rows(rows[row + text[which]], _packed(low, low, high), core, whole)


def _compared(rows: DataFrame, name: str) -> DataFrame:
    """(row, span, core, returns, wanted) for those ranges whose core is found elsewhere.

    Where all text of a range is found elsewhere, each of its strings ``returns``. The others are
    ``wanted`` for a closer look, with one range of each repeated text that they may overlap.
    """
    place = F.xxhash64("row", "span")
    lowest, highest = F.min(place).alias("lowest"), F.max(place).alias("highest")
    # Written keys are joined by a shuffle of their own, in which Spark can split a frequent key.
    shared = written(rows.groupBy("core").agg(lowest, highest).where("lowest < highest").select("core"), f"{name}-shared")
    met = written(rows.join(shared, "core", "left_semi"), f"{name}-met")
    texts = met.groupBy("core", "whole").agg(lowest, highest)
    judged = written(met.join(texts, ["core", "whole"]).select("row", "span", "core", (F.col("lowest") < F.col("highest")).alias("returns"), (place == F.col("lowest")).alias("stands")), f"{name}-judged")
    disputed = written(judged.where("not returns").select("core", F.lit(True).alias("disputed")).distinct(), f"{name}-disputed")
    wanted = ~F.col("returns") | (F.col("stands") & F.coalesce("disputed", F.lit(False)))
    return judged.join(disputed, "core", "left").select("row", "span", "core", "returns", wanted.alias("wanted"))


def _pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """(core, row, span, open, piece) of (row, text, ranges): the text that each range's strings cover."""
    for batch in batches:
        for row, text, ranges in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary()).to_pylist(), batch.column(2).to_pylist()):
            spans = [r["span"] for r in ranges]
            pieces = [text[s >> 16 : (s >> 16) + (s & 255) + length] for s in spans]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r["core"] for r in ranges], pa.int64()), pa.array([row] * len(spans), pa.int64()), pa.array(spans, pa.int64()), pa.array([not r["returns"] for r in ranges]), pa.array(pieces, pa.binary())],
                ["core", "row", "span", "open", "piece"],
            )


def _sorted_pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """(row, span) of the strings that return, from pieces in the order of their core."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= _SORTED_BYTES:
            rows = pa.concat_batches(held)
            core = rows.column(0).to_numpy()
            whole = int(np.searchsorted(core, core[-1]))  # the last core may go on in the next batch
            if whole:
                yield _returning(rows.slice(0, whole), length)
            held = [rows.slice(whole)]
    if held:
        yield _returning(pa.concat_batches(held), length)


def _returning(rows: pa.RecordBatch, length: int) -> pa.RecordBatch:
    pieces = rows.column(4).to_pylist()
    sizes = np.array([len(p) for p in pieces], np.int64)
    counts = sizes - length + 1
    piece = np.repeat(np.arange(len(pieces)), counts)
    within = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    order, repeats = suffix_order(np.frombuffer(b"".join(pieces), np.uint8), (np.cumsum(sizes) - sizes)[piece] + within, length)
    returns = np.zeros(len(order), bool)
    returns[order[repeats]] = True
    returns[order[:-1][repeats[1:]]] = True
    found = np.flatnonzero(returns & rows.column(3).to_numpy(zero_copy_only=False)[piece])
    first = (rows.column(2).to_numpy() >> 16)[piece[found]] + within[found]
    return pa.RecordBatch.from_arrays([rows.column(1).take(pa.array(piece[found])), pa.array(_packed(first, first, first))], ["row", "span"])


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """(row, spans, kept_sha256) of (row, text, known, found)."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        spans, hashes = [], []
        for text, known, found in zip(batch.column(1).cast(pa.large_binary()).to_pylist(), batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            kept, merged = hashlib.sha256(), []
            for s in sorted(known + (found or [])):
                start, end = s >> 16, (s >> 16) + (s & 255) + length
                if merged and start <= merged[-1]["end"]:
                    merged[-1]["end"] = max(end, merged[-1]["end"])
                else:
                    merged.append({"start": start, "end": end})
            for start, end in zip([0] + [m["end"] for m in merged], [m["start"] for m in merged] + [len(text)]):
                kept.update(text[start:end])
            spans.append(merged)
            hashes.append(kept.hexdigest())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind), pa.array(hashes, pa.string())], ["row", "spans", "kept_sha256"])


def repeated_passages(docs: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """(doc_id, n_bytes, spans, kept_sha256) for each row of ``docs`` (doc_id, text, ...).

    ``spans`` has the start and end of each stretch of bytes covered by strings of ``length`` bytes that
    also start anywhere else, in the same text or in another; ``kept_sha256`` hashes the bytes
    outside. Strings never reach over the end of a text, and are judged on the texts as given.

    A null text counts as empty, and neither has spans; nor has a text of fewer than ``length``
    bytes, which is 272 at least. Rows may lack a doc_id or repeat one; a row that appears twice repeats
    itself. Further columns are ignored, and an empty table gives an empty result.
    """
    if length < (1 << REACH_BITS) + 16:
        raise ValueError(f"passages need {(1 << REACH_BITS) + 16} bytes at least")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long"), text.alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    rows, kind = texts.select("row", "text"), "row long, span long, core long, whole long"
    ranges = _compared(rows.where(F.octet_length("text") >= length).mapInArrow(partial(_ranges, length=length), kind), "ranges")
    by_row = ranges.groupBy("row").agg(F.collect_list(F.when(F.col("returns"), F.col("span"))).alias("known"), F.collect_list(F.when(F.col("wanted"), F.col("span"))).alias("wanted"))
    known = written(rows.join(by_row, "row"), "texts-with-repeats")

    blocks = written(_compared(known.where(F.size("wanted") > 0).select("row", "text", "wanted").mapInArrow(partial(_blocks, length=length), kind), "blocks"), "blocks")
    closer = blocks.where("wanted").groupBy("row").agg(F.collect_list(F.struct("core", "span", "returns")).alias("ranges"))
    pieces = known.select("row", "text").join(closer, "row").mapInArrow(partial(_pieces, length=length), "core long, row long, span long, open boolean, piece binary")
    strings = pieces.repartition("core").sortWithinPartitions("core").mapInArrow(partial(_sorted_pieces, length=length), "row long, span long")

    found = blocks.where("returns").select("row", "span").union(strings).groupBy("row").agg(F.collect_list("span").alias("found"))
    cut = known.select("row", "text", "known").join(found, "row", "left").mapInArrow(
        partial(_cut, length=length), "row long, spans array<struct<start: long, end: long>>, kept_sha256 string"
    ).dropDuplicates(["row"])
    twice = texts.groupBy("row").agg((F.count("*") > 1).alias("twice"))
    size = F.octet_length("text").cast("long")
    whole = F.col("twice") & (F.col("n_bytes") >= length)
    marked = texts.select("doc_id", "row", size.alias("n_bytes"), F.sha2("text", 256).alias("text_sha256")).join(twice, "row").join(cut, "row", "left")
    none, all_of_it = F.array().cast("array<struct<start: long, end: long>>"), F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end")))
    return marked.select(
        "doc_id", "n_bytes", F.when(whole, all_of_it).otherwise(F.coalesce("spans", none)).alias("spans"),
        F.when(whole, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "text_sha256")).alias("kept_sha256"),
    )


def repeated_passages_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in long passages that repeat in the corpus, and a hash of the rest."""
    found = repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256")

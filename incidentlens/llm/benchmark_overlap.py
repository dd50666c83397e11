"""Finding benchmark passages in documents with Wu-Manber multi-pattern search.

The search runs over words instead of characters. A table of shifts, keyed by blocks of two
words, skips positions where no benchmark window can end; where the shift is zero, a bucket of
the windows with that last block is compared directly, hashes first and then the words
themselves. Many cursors advance together, so the work is vectorised.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from incidentlens.llm.text_batches import ORDER, ALPHANUMERIC, mix, span_hashes, text_slices, word_bounds

WINDOW_WORDS = 13
#: Benchmark words in one set of search tables; larger benchmarks are searched for in turns.
TABLE_WORDS = 1_000_000
_CURSOR_WORDS = 256
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


class SearchTables(NamedTuple):
    """Shift table and suffix buckets for windows of one length."""

    length: int
    shifts: np.ndarray
    suffixes: np.ndarray  # sorted hashes of the windows' last blocks
    windows: np.ndarray  # where each of those windows starts in the benchmark's words
    items: np.ndarray  # and its item


class Patterns(NamedTuple):
    """Windows of a bounded number of benchmark items, ready to search for."""

    ids: list[str | None]
    words: list[bytes]
    hashes: np.ndarray
    tables: list[SearchTables]


def _blocks(hashes: np.ndarray, length: int) -> np.ndarray:
    """For each word, a hash of the block that it ends: two words, or one where windows have one."""
    blocks = hashes * ORDER[0]
    if length > 1:
        blocks[1:] += hashes[:-1] * ORDER[1]
    return mix(blocks)


def build_patterns(items: list[tuple[str | None, list[bytes]]], window: int = WINDOW_WORDS) -> Patterns:
    """Search tables for (id, words) items; an item with fewer words than a window is one window."""
    words = [w for _, item in items for w in item]
    ends = np.cumsum([len(item) for _, item in items])
    data = np.frombuffer(b"".join(words), np.uint8)
    stops = np.cumsum([len(w) for w in words])
    hashes = span_hashes(data, stops - [len(w) for w in words], stops) if words else np.zeros(0, np.uint64)
    by_length: dict[int, list[tuple[int, int]]] = {}
    for k, (_, item) in enumerate(items):
        length = min(window, len(item))
        if length:
            by_length.setdefault(length, []).extend((start, k) for start in range(ends[k] - len(item), ends[k] - length + 1))
    tables = []
    for length, found in sorted(by_length.items()):
        starts, owner = np.array(found).T
        blocks, block_words = _blocks(hashes, length), min(2, length)
        bits = min(24, max(12, int(len(starts) * length * 8).bit_length()))
        shifts = np.full(1 << bits, length - block_words + 1, np.uint8)
        for k in range(block_words - 1, length):
            np.minimum.at(shifts, (blocks[starts + k] >> np.uint64(64 - bits)).astype(np.int64), length - 1 - k)
        suffixes = blocks[starts + length - 1]
        order = np.argsort(suffixes, kind="stable")
        tables.append(SearchTables(length, shifts, suffixes[order], starts[order], owner[order]))
    return Patterns([x for x, _ in items], words, hashes, tables)


def _occurrences(tables: SearchTables, patterns: Patterns, hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Last word of each occurrence and the number of its window, by hashes."""
    counts = np.diff(firsts) - tables.length + 1
    spans = np.maximum(0, -(-counts // _CURSOR_WORDS))
    text = np.repeat(np.arange(len(counts)), spans)
    part = np.arange(len(text)) - np.repeat(np.cumsum(spans) - spans, spans)
    at = firsts[text] + tables.length - 1 + part * _CURSOR_WORDS
    stop = np.minimum(at + _CURSOR_WORDS, firsts[text + 1])
    blocks = _blocks(hashes, tables.length)
    slots = (blocks >> np.uint64(65 - len(tables.shifts).bit_length())).astype(np.int64)
    candidates = [np.zeros(0, np.int64)]
    while len(at):
        shift = tables.shifts[slots[at]]
        candidates.append(at[shift == 0])
        at = at + np.maximum(shift, 1)
        at, stop = at[at < stop], stop[at < stop]
    ends = np.concatenate(candidates)
    low, high = (np.searchsorted(tables.suffixes, blocks[ends], side) for side in ("left", "right"))
    ends = np.repeat(ends, high - low)
    window = np.arange(len(ends)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + np.repeat(low, high - low)
    for k in range(tables.length):
        same = hashes[ends - tables.length + 1 + k] == patterns.hashes[tables.windows[window] + k]
        ends, window = ends[same], window[same]
    return ends, window


def _loaded(blocks: list[Broadcast]) -> Iterator[Patterns]:
    """The benchmark's blocks in turn; of several, only one is in memory at a time."""
    for block in blocks:
        ids, words, hashes, tables = block.value
        yield Patterns(ids, words, hashes, [SearchTables(*x) for x in tables])
        if len(blocks) > 1:
            del block._value


def _search(batches: Iterator[pa.RecordBatch], patterns: list[Broadcast]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, offsets, data in text_slices(batch.column(1)):
            starts, ends, firsts = word_bounds(data, offsets, ALPHANUMERIC)
            hashes = span_hashes(data, starts, ends)
            hits = np.zeros(len(starts) + 1, np.int64)
            items: list[set] = [set() for _ in range(len(offsets) - 1)]

            def word(k: int) -> bytes:
                return data[starts[k] : ends[k]].tobytes().lower()

            for known in _loaded(patterns):
                for tables in known.tables:
                    found, window = _occurrences(tables, known, hashes, firsts)
                    text = np.searchsorted(firsts, found, side="right") - 1
                    for end, k, owner in zip(found.tolist(), window.tolist(), text.tolist()):
                        first, begin = end - tables.length + 1, int(tables.windows[k])
                        if all(word(first + j) == known.words[begin + j] for j in range(tables.length)):
                            hits[first] += 1
                            hits[end + 1] -= 1
                            items[owner].add(known.ids[tables.items[k]])
            inside = np.concatenate(([0], np.cumsum(np.cumsum(hits)[:-1] > 0)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(row, len(offsets) - 1),
                    pa.array(np.diff(firsts)),
                    pa.array(inside[firsts[1:]] - inside[firsts[:-1]]),
                    pa.array([sorted(x - {None}) for x in items], pa.list_(pa.string())),
                ],
                ["doc_id", "n_words", "n_hit", "item_ids"],
            )


def _pattern_blocks(benchmark: DataFrame) -> Iterator[Patterns]:
    """The benchmark, a bounded number of words at a time."""
    items, size = [], 0
    for item_id, text in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator():
        words = _WORD.findall((text or "").encode().lower())
        items.append((item_id, words))
        size += len(words)
        if size >= TABLE_WORDS:
            yield build_patterns(items)
            items, size = [], 0
    yield build_patterns(items)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids) for each row of ``docs`` (doc_id, text, ...).

    Words are runs of letters and digits, A-Z in lower case; every byte outside ASCII counts as a
    letter. Each run of 13 words of a ``benchmark`` (item_id, text, ...) text is a window; a text
    of fewer words is one window. ``n_hit`` counts the document's words inside any occurrence of
    a window, ``item_ids`` lists the items with occurring windows.

    Null and empty texts have no words on either side. Items without an id are found but not
    listed, repeated items are listed once, and empty tables are allowed.
    """
    context = docs.sparkSession.sparkContext
    # Plain tuples, as executors may lack this package.
    patterns = [context.broadcast((*block[:3], [tuple(x) for x in block.tables])) for block in _pattern_blocks(benchmark)]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        lambda batches: _search(batches, patterns), "doc_id long, n_words long, n_hit long, item_ids array<string>"
    )


def contaminated() -> Column:
    """True where benchmark windows cover at least a twentieth of a document's words."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_overlap_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark texts, and whether that contaminates it."""
    found = benchmark_overlap(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("item_ids"), ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )

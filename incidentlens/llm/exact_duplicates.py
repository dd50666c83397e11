"""Exact duplicate texts, owned by compressed radix tries.

Texts are dealt out by length and content hash. Each partition inserts the full byte strings into
a Patricia trie, whose terminal nodes keep the smallest document id and the number of copies, so
two texts share an owner only if all their bytes are equal.
"""

from __future__ import annotations

import hashlib
import pickle
import re
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

#: Bytes of text that a trie holds before it moves its largest subtree to disk.
TRIE_BYTES = 128 << 20

_BLANKS = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")


def normalised(text: str | None) -> bytes:
    """The text in UTF-8 with each run of ASCII white space replaced by one space."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(_BLANKS)
    return re.sub(rb"  +", b" ", data) if b"  " in data else data


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by bisection over slices."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class PatriciaTrie:
    """Byte strings in a radix trie; each terminal holds [smallest id, copies, payload]."""

    def __init__(self) -> None:
        self.root: list = [b"", {}, None]
        self.held = 0

    def insert(self, text: bytes, owner: int | None, copies: int, payload: bytes) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node[1].get(text[at])
            if child is None:
                child = node[1][text[at]] = [text[at:], {}, None]
                self.held += len(text) - at
                node, at = child, len(text)
            elif text.startswith(child[0], at):
                node, at = child, at + len(child[0])
            else:
                shared = _common(child[0], text[at : at + len(child[0])])
                upper = [child[0][:shared], {child[0][shared]: child}, None]
                child[0] = child[0][shared:]
                node[1][text[at]] = upper
                node, at = upper, at + shared
        if node[2] is None:
            node[2] = [owner, copies, payload]
        else:
            found = node[2]
            found[0] = owner if found[0] is None else found[0] if owner is None else min(found[0], owner)
            found[1] += copies

    def terminals(self, start: int | None = None) -> Iterator[tuple[bytes, int | None, int, bytes]]:
        """All strings with what their terminals hold; of one branch below the root, if given."""
        stack = [(b"", self.root)] if start is None else [(b"", self.root[1][start])]
        while stack:
            before, node = stack.pop()
            text = before + node[0]
            if node[2] is not None:
                yield text, *node[2]
            stack.extend((text, child) for child in node[1].values())

    def cut(self, start: int) -> None:
        """Forget one branch below the root."""
        stack = [self.root[1].pop(start)]
        while stack:
            node = stack.pop()
            self.held -= len(node[0])
            stack.extend(node[1].values())


def owners(rows: Iterable[tuple[bytes, int | None, int, bytes]], limit: int = TRIE_BYTES, depth: int = 0) -> Iterator[tuple[int | None, int, bytes]]:
    """(smallest id, copies, payload) for each distinct text of (text, id, copies, payload) rows.

    A trie above ``limit`` bytes moves its largest subtree to a temporary file, where later texts
    of that subtree follow. Each file is then worked off the same way from the byte where its
    texts first differ. ``depth`` leading bytes are equal in all rows.
    """
    trie, spilled = PatriciaTrie(), {}

    def put_away(key: int, row: tuple) -> None:
        entry = spilled[key]
        entry[1] = row[0] if entry[1] is None else entry[1]
        entry[2] = min(entry[2], _common(entry[1], row[0]))
        pickle.dump(row, entry[0])

    prefix = b""
    for text, owner, copies, payload in rows:
        prefix = text[:depth]
        if len(text) > depth and text[depth] in spilled:
            put_away(text[depth], (text, owner, copies, payload))
            continue
        trie.insert(text[depth:], owner, copies, payload)
        if trie.held > limit and len(trie.root[1]) > 0:
            several = [key for key in trie.root[1] if sum(1 for _ in zip(range(2), trie.terminals(key))) == 2]
            if several:
                sizes = {key: sum(len(x[0]) for x in trie.terminals(key)) for key in several}
                key = max(sizes, key=sizes.get)
                spilled[key] = [tempfile.TemporaryFile(), None, 2**62]
                for tail, *rest in trie.terminals(key):
                    put_away(key, (prefix + tail, *rest))
                trie.cut(key)
    for _, *found in trie.terminals():
        yield tuple(found)
    del trie
    for file, _, shared in spilled.values():
        with file:
            file.seek(0)
            yield from owners(_unpickled(file), limit, shared)


def _unpickled(file) -> Iterator[tuple]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [normalised(x.as_py()) for x in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array((hashlib.sha256(x).digest() for x in texts), pa.binary())],
            ["doc_id", "n_bytes", "digest"],
        )


def _local_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each distinct text of a partition, or of as much of it as a trie may hold."""
    trie = PatriciaTrie()

    def rows() -> Iterator[pa.RecordBatch]:
        texts, ids, copies, digests, size = [], [], [], [], 0
        for text, owner, n, digest in trie.terminals():
            texts.append(text), ids.append(owner), copies.append(n), digests.append(digest)
            size += len(text)
            if size > 8 << 20:
                yield _text_batch(texts, ids, copies, digests)
                texts, ids, copies, digests, size = [], [], [], [], 0
        yield _text_batch(texts, ids, copies, digests)

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            data = normalised(text.as_py())
            trie.insert(data, doc_id, 1, hashlib.sha256(data).digest())
            if trie.held > TRIE_BYTES:
                yield from rows()
                trie = PatriciaTrie()
    yield from rows()


def _text_batch(texts: list, ids: list, copies: list, digests: list) -> pa.RecordBatch:
    lengths = pa.array(map(len, texts), pa.int64())
    return pa.RecordBatch.from_arrays(
        [lengths, pa.array(digests, pa.binary()), pa.array(texts, pa.binary()), pa.array(ids, pa.int64()), pa.array(copies, pa.int64())],
        ["n_bytes", "digest", "body", "owner", "copies"],
    )


def _owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for batch in batches:
            digests, bodies, ids, copies = (batch.column(k) for k in range(1, 5))
            for k in range(len(batch)):
                yield bodies[k].as_py(), ids[k].as_py(), copies[k].as_py(), digests[k].as_py()

    found: list[tuple] = []

    def batch() -> pa.RecordBatch:
        ids, copies, digests = zip(*found) if found else ((), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(digests, pa.binary()), pa.array(ids, pa.int64()), pa.array(copies, pa.int64())], ["digest", "keep_id", "group_size"]
        )

    for row in owners(rows()):
        found.append(row)
        if len(found) == 10_000:
            yield batch()
            found.clear()
    yield batch()


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for each row of ``docs`` (doc_id, text, ...).

    Texts are equal when they are identical after each run of ASCII white space is replaced by
    one space; null counts as empty. Of equal texts the smallest doc_id is kept. Rows without a
    doc_id count as copies but are never kept, rows that repeat a kept doc_id are all marked
    kept, further columns are ignored, and an empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    local = docs.mapInArrow(_local_copies, "n_bytes long, digest binary, body binary, owner long, copies long")
    classes = local.repartition("n_bytes", "digest").mapInArrow(_owners, "digest binary, keep_id long, group_size long")
    rows = docs.mapInArrow(_digests, "doc_id long, n_bytes long, digest binary")
    return rows.join(classes, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_duplicates_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts over all documents, with the document that each group keeps."""
    return exact_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))

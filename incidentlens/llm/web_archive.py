"""WARC archives with a two-level capture index.

Pages are written in the order of their reversed-host URL keys. Each archive file has an index
file beside it: lines of key and place, in compressed blocks of a bounded size. The directory, with
one row for each block, is the sparse upper level; each archive also has its part of it as a file.
A lookup finds archive and blocks by bisecting the directory, then bisects each block, and reads
just the bytes of the records it needs.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from incidentlens.llm.linking import written
from incidentlens.session import new_scratch_path

#: Captures, and bytes of compressed records, after which an index block ends.
BLOCK_CAPTURES, BLOCK_BYTES = 1000, 4 << 20

#: Bytes of compressed records that one task reads back, about.
READ_BYTES = 16 << 20

_DIRECTORY = "archive string, first_key string, last_key string, captures long, index_at long, index_bytes long, record_bytes long"
_WANTED = "archive string, index_at long, index_bytes long, record_bytes long, keys array<string>"
_CAPTURE = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload string"


def url_key(url: Column) -> Column:
    """Sortable form of a URL: ``com,example,www)/path?query`` in lower case, without scheme and port."""
    host = F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://)?(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rest = F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://)?[^/?#]*([^#]*)", 1))
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest), F.lit(""))


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri("file://" + uri.removeprefix("file:") if uri.startswith("file:/") and not uri.startswith("file://") else uri)


def _record(row: dict, date: str) -> bytes:
    """One record: the page as an HTTP response, or only its headers if it revisits another page."""
    payload = b"" if row["refers_to"] is not None else (row["html"] or "").encode("utf-8", "surrogatepass")
    digest = "sha1:" + base64.b32encode(bytes.fromhex(row["sha1"])).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode() + payload
    fields = {
        "WARC-Type": "response" if row["refers_to"] is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{row['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if row["url"] is None else quote(row["url"], safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": digest,
        "WARC-Refers-To": None if row["refers_to"] is None else f"<urn:page:{row['refers_to']}>",
        "WARC-Profile": None if row["refers_to"] is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(http)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return head.encode() + http + b"\r\n\r\n"


def _packed(lines: list[tuple]) -> bytes:
    return zlib.compress("\n".join(json.dumps(x, ensure_ascii=False) for x in lines).encode("utf-8", "surrogatepass"))


def _unpacked(data: bytes) -> list[tuple]:
    return [tuple(json.loads(x)) for x in zlib.decompress(data).decode("utf-8", "surrogatepass").split("\n")]


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str, block_captures: int) -> Iterator[pa.RecordBatch]:
    """Write one archive and its index; the directory rows name files of finished tasks only."""
    store, path = _open(folder)
    name = f"pages-{uuid.uuid4().hex}"
    directory, lines, block_bytes, at, index_at = [], [], 0, 0, 0
    archive = index = None

    def end_block() -> None:
        nonlocal lines, block_bytes, index_at
        data = _packed(lines)
        index.write(data)
        directory.append((name, lines[0][0], lines[-1][0], len(lines), index_at, len(data), block_bytes))
        index_at += len(data)
        lines, block_bytes = [], 0

    for batch in batches:
        for k in range(len(batch)):
            row = {c: batch.column(c)[k].as_py() for c in batch.schema.names}
            if archive is None:
                store.create_dir(path, recursive=True)
                archive, index = (store.open_output_stream(f"{path}/{name}.{kind}", compression=None) for kind in ("warc.gz", "cdx.z"))
            record = gzip.compress(_record(row, date), 4, mtime=0)
            archive.write(record)
            lines.append((row["key"], at, len(record)))
            at, block_bytes = at + len(record), block_bytes + len(record)
            if len(lines) == block_captures or block_bytes >= BLOCK_BYTES:
                end_block()
    if archive is not None:
        if lines:
            end_block()
        archive.close()
        index.close()
        with store.open_output_stream(f"{path}/{name}.dir.z", compression=None) as blocks:
            blocks.write(_packed(directory))
    columns = list(zip(*directory)) or [()] * 7
    kinds = [pa.string()] * 3 + [pa.int64()] * 4
    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, kinds)], [x.split()[0] for x in _DIRECTORY.split(", ")])


def write_archives(pages: DataFrame, folder: str, captured_at: datetime | None = None, least_revisit_bytes: int = 0, block_captures: int = BLOCK_CAPTURES) -> DataFrame:
    """Write ``pages`` (page_id, url, html, ...) as WARC files to ``folder``; returns the index directory.

    ``folder`` must be on storage that all executors share. Of pages with equal payloads of at
    least ``least_revisit_bytes`` bytes, the one with the largest page_id is stored and the others
    refer to it; smaller payloads are always stored. A null html is an empty payload, a null url is
    left out, and a page without a page_id is always stored and refers to nothing. An index block
    ends after ``block_captures`` captures.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    keyed = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"), F.sha1(payload).alias("sha1"),
        F.octet_length(payload).cast("long").alias("payload_bytes"), url_key(F.col("url").cast("string")).alias("key"),
    )
    originals = (
        keyed.where((F.col("payload_bytes") >= least_revisit_bytes) & F.col("page_id").isNotNull())
        .groupBy("sha1")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    small = keyed.where(F.col("payload_bytes") >= least_revisit_bytes).select("page_id", "sha1")
    # Written first, so that Spark knows its size and can spare the pages a shuffle if it is small.
    revisits = written(small.join(originals, "sha1").where("page_id < original").distinct().withColumnRenamed("original", "refers_to"), "revisits")
    rows = keyed.join(revisits, ["page_id", "sha1"], "left")
    lean = rows.withColumn("html", F.when(F.col("refers_to").isNull(), F.col("html")))
    date = (captured_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    ordered = lean.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return written(ordered.mapInArrow(lambda batches: _write(batches, folder, date, block_captures), _DIRECTORY), "capture-directory")


def _parse(record: bytes) -> tuple:
    """A row of ``_CAPTURE`` from one record, its digest checked against the payload."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2].split(b"\r\n")[0])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    page = lambda uri: None if uri is None or uri == "<urn:page:None>" else int(uri[len("<urn:page:") : -1])
    if fields["WARC-Type"] == "response":
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest or len(payload) != size:
            raise ValueError(f"{fields['WARC-Record-ID']}: the payload is damaged")
        text = payload.decode("utf-8", "surrogatepass")
    else:
        text = None
    return page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), size, digest, fields["WARC-Type"], page(fields.get("WARC-Refers-To")), text


def _index_lines(store: fs.FileSystem, path: str, block: dict) -> list[tuple[str, int, int]]:
    with store.open_input_file(f"{path}/{block['archive']}.cdx.z") as index:
        index.seek(block["index_at"])
        return _unpacked(index.read(block["index_bytes"]))


def _captures(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 7
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, kinds)], [x.split()[0] for x in _CAPTURE.split(", ")])


def _among(key: str, rows: list[tuple], first: int, last: int) -> list[tuple]:
    """The rows, sorted by both their first and their last key, between which ``key`` lies."""
    return rows[bisect_left(rows, key, key=lambda r: r[last]) : bisect_right(rows, key, key=lambda r: r[first])]


def _locate(batches: Iterator[pa.RecordBatch], folder: str, archives: list[tuple]) -> Iterator[pa.RecordBatch]:
    """The index blocks that can hold the sorted wanted keys, each with those keys."""
    store, path = _open(folder)
    name, blocks, wanted = None, [], {}
    for batch in batches:
        for key in batch.column(0).to_pylist():
            for archive, _, _ in _among(key, archives, 1, 2):
                if archive != name:
                    with store.open_input_file(f"{path}/{archive}.dir.z") as directory:
                        name, blocks = archive, _unpacked(directory.read())
                for block in _among(key, blocks, 1, 2):
                    wanted.setdefault((archive, *block[4:7]), []).append(key)
        yield pa.RecordBatch.from_arrays(
            [*(pa.array([x[k] for x in wanted], t) for k, t in enumerate([pa.string()] + [pa.int64()] * 3)), pa.array(list(wanted.values()), pa.list_(pa.string()))],
            [x.split()[0] for x in _WANTED.split(", ")],
        )
        wanted = {}


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """The captures of the wanted keys of each index block, or all of them if its keys are null."""
    store, path = _open(folder)
    for batch in batches:
        for block in batch.to_pylist():
            lines = _index_lines(store, path, block)
            if block["keys"] is not None:
                lines = [x for key in block["keys"] for x in _among(key, lines, 0, 0)]
            spans: list[list[int]] = []  # records that lie side by side are read at once
            for _, at, size in lines:
                if spans and spans[-1][1] == at:
                    spans[-1][1] += size
                else:
                    spans.append([at, at + size])
            found, sizes = [], iter(lines)
            with store.open_input_file(f"{path}/{block['archive']}.warc.gz") as archive:
                for start, end in spans:
                    archive.seek(start)
                    data, at = archive.read(end - start), 0
                    while at < len(data):
                        size = next(sizes)[2]
                        found.append(_parse(gzip.decompress(data[at : at + size])))
                        at += size
            yield _captures(found)


def _read_blocks(blocks: DataFrame, folder: str) -> DataFrame:
    # A row stands for megabytes of records, so the number of tasks follows from those.
    stored = blocks.agg(F.sum("record_bytes")).first()[0] or 0
    return blocks.repartition(1 + stored // READ_BYTES).mapInArrow(lambda batches: _read(batches, folder), _CAPTURE)


def read_archives(directory: DataFrame, folder: str) -> DataFrame:
    """Every capture in the archives: (page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload).

    Size and digest are those of the full payload also for a revisit, whose own payload is null.
    """
    return _read_blocks(directory.select("archive", "index_at", "index_bytes", "record_bytes", F.lit(None).cast("array<string>").alias("keys")), folder)


def find_captures(directory: DataFrame, folder: str, urls: DataFrame) -> DataFrame:
    """The captures of the URLs in the column ``url`` of ``urls``, with the columns of :func:`read_archives`.

    URLs are equal here if their keys are (see :func:`url_key`); a null stands for pages without a
    URL. Each capture is returned once, however often its URL is asked for; URLs without a capture
    and empty archives give no rows. Every task gets one row for each archive file, with its first
    and last key. A URL with very many captures is looked up once, and its blocks are read by many tasks.
    """
    archives = directory.groupBy("archive").agg(F.min("first_key").alias("first_key"), F.max("last_key").alias("last_key"))
    fences = sorted((tuple(r) for r in archives.collect()), key=lambda r: (r[1], r[2]))
    keys = urls.select(url_key(F.col("url").cast("string")).alias("key")).distinct().repartitionByRange("key").sortWithinPartitions("key")
    return _read_blocks(written(keys.mapInArrow(lambda batches: _locate(batches, folder, fences), _WANTED), "wanted-blocks"), folder)


def archived_pages_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives and report what looking up their URLs there returns."""
    folder = new_scratch_path(spark, "archives")
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return find_captures(write_archives(pages, folder), folder, pages).drop("payload", "url")

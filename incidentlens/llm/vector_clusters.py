"""Centroid clustering of vectors over a vector-approximation file.

Every vector is stored twice: as whole numbers, and as a few bits for each dimension that name the
cell it lies in. From the cells alone, small lookup tables give the least and the greatest distance
that a vector can have to each centroid. Only centroids whose intervals overlap are compared with
the full vector, so the result is that of comparing every vector with every centroid.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from incidentlens.llm.linking import written

DIMENSIONS, CLUSTERS, ROUNDS = 64, 16, 3
#: Vectors are compared in steps of 1 / 64.
STEPS = 64
#: Components of this size or more would take squared distances beyond 64 bits.
TOO_LARGE = 2.0**20
#: Two dimensions share a byte.
CELL_BITS = 4
_CELLS = 1 << CELL_BITS
_CHUNK = 2048


def _whole_numbers(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[pa.RecordBatch]:
    """(vec_id, vector) for the rows of (vec_id, embedding) that have a usable vector."""
    for batch in batches:
        sized = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch.column(1)), dimensions), False))
        flat = pc.fill_null(sized.column(1).flatten().cast(pa.float64()), float("nan")).to_numpy(zero_copy_only=False)
        values = flat.reshape(len(sized), dimensions)
        usable = (np.abs(values) < TOO_LARGE).all(axis=1)
        numbers = np.floor(values[usable] * STEPS).astype(np.int32)
        ends = np.arange(len(numbers) + 1, dtype=np.int32) * dimensions
        yield pa.RecordBatch.from_arrays([sized.column(0).filter(pa.array(usable)), pa.ListArray.from_arrays(pa.array(ends), pa.array(numbers.ravel()))], ["vec_id", "vector"])


def _vectors(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), dimensions).astype(np.int64)


def _ranges(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[pa.RecordBatch]:
    """(dimension, low, high) over all vectors of a task."""
    low, high = np.full(dimensions, 2**31 - 1), np.full(dimensions, -(2**31))
    for batch in batches:
        if len(batch):
            vectors = _vectors(batch.column(0), dimensions)
            low, high = np.minimum(low, vectors.min(axis=0)), np.maximum(high, vectors.max(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(dimensions, dtype=np.int32)), pa.array(low), pa.array(high)], ["dimension", "low", "high"])


def _with_cells(batches: Iterator[pa.RecordBatch], edges: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Adds the packed cells: cell c of a dimension holds the numbers from edges[c] up to the next edge."""
    for batch in batches:
        vectors = _vectors(batch.column(1), len(edges))
        cells = np.zeros((len(vectors), len(edges) + len(edges) % 2), np.uint8)
        for d, own in enumerate(edges):
            cells[:, d] = np.searchsorted(own[1:-1], vectors[:, d], side="right")
        packed = cells[:, ::2] | (cells[:, 1::2] << CELL_BITS)
        ends = np.arange(len(packed) + 1, dtype=np.int32) * packed.shape[1]
        binary = pa.Array.from_buffers(pa.binary(), len(packed), [None, pa.py_buffer(ends), pa.py_buffer(packed.tobytes())])
        yield pa.RecordBatch.from_arrays([*batch.columns, binary], ["vec_id", "vector", "cells"])


def approximation_file(vectors: DataFrame, dimensions: int = DIMENSIONS) -> tuple[DataFrame, np.ndarray]:
    """The stored file (vec_id, vector, cells) of ``vectors`` (vec_id, embedding, ...) and its cell edges.

    Rows without a vector of ``dimensions`` finite components are left out, as are those with a
    component of a million or more in size. The cells of a dimension divide its range evenly.
    """
    numbers = written(
        vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(partial(_whole_numbers, dimensions=dimensions), "vec_id long, vector array<int>"),
        "vectors",
    )
    ranges = numbers.select("vector").mapInArrow(partial(_ranges, dimensions=dimensions), "dimension int, low long, high long")
    found = ranges.groupBy("dimension").agg(F.min("low").alias("low"), F.max("high").alias("high")).orderBy("dimension").collect()
    edges = np.array([[r.low + (r.high + 1 - r.low) * c // _CELLS for c in range(_CELLS + 1)] for r in found] or np.zeros((dimensions, _CELLS + 1)), np.int64)
    return numbers.mapInArrow(partial(_with_cells, edges=edges), "vec_id long, vector array<int>, cells binary"), edges


def nearest(cells: np.ndarray, vectors: np.ndarray, centroids: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest centroid of each vector, the squared distance, and how many distances were computed.

    ``cells`` has one cell number for each dimension. Of equally near centroids the first wins.
    """
    low, high, centre = edges[:, :-1], edges[:, 1:] - 1, centroids[:, :, None]
    least = np.maximum(0, np.maximum(low - centre, centre - high)) ** 2
    most = np.maximum(np.abs(centre - low), np.abs(centre - high)) ** 2
    place = cells + np.arange(len(edges)) * _CELLS
    bounds = [table.reshape(len(centroids), -1)[:, place].sum(axis=2) for table in (least, most)]
    row, centroid = np.nonzero((bounds[0] <= bounds[1].min(axis=0)).T)
    distance = ((vectors[row] - centroids[centroid]) ** 2).sum(axis=1)
    order = np.lexsort((centroid, distance, row))
    first = order[np.concatenate(([True], row[order][1:] != row[order][:-1]))] if len(row) else order
    return centroid[first], distance[first], len(row)


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, edges: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, vectors, clusters, distances) for runs of rows of the file."""
    for batch in batches:
        for at in range(0, len(batch), _CHUNK):
            rows = batch.slice(at, _CHUNK)
            packed = np.frombuffer(b"".join(rows.column(2).to_pylist()), np.uint8).reshape(len(rows), -1)
            cells = np.stack((packed & (_CELLS - 1), packed >> CELL_BITS), axis=2).reshape(len(rows), -1)[:, : len(edges)]
            vectors = _vectors(rows.column(1), len(edges))
            yield rows.column(0), vectors, *nearest(cells, vectors, centroids, edges)[:2]


def _sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, edges: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(cluster, size, distance, total) over all vectors of a task."""
    size, inertia, total = np.zeros(len(centroids), np.int64), np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
    for _, vectors, clusters, distances in _assigned(batches, centroids, edges):
        np.add.at(size, clusters, 1)
        np.add.at(inertia, clusters, distances)
        np.add.at(total, clusters, vectors)
    number = pa.array(np.arange(len(centroids), dtype=np.int32))
    yield pa.RecordBatch.from_arrays([number, pa.array(size), pa.array(inertia), pa.array(list(total), pa.list_(pa.int64()))], ["cluster", "size", "distance", "total"])


def _rows(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, edges: np.ndarray) -> Iterator[pa.RecordBatch]:
    for ids, _, clusters, distances in _assigned(batches, centroids, edges):
        yield pa.RecordBatch.from_arrays([ids, pa.array(clusters.astype(np.int32)), pa.array(distances)], ["vec_id", "cluster", "distance"])


def cluster_vectors(
    vectors: DataFrame, dimensions: int = DIMENSIONS, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 1
) -> tuple[DataFrame, list[list[int]], list[int]]:
    """Assign each row of ``vectors`` (vec_id, embedding, ...) to one of a few centroids.

    Returns (vec_id, cluster, distance) rows, the final centroids and the sum of the distances of each
    cluster. Components count in whole steps of 1 / 64, rounded down, and distances are squared. The
    first centroids are vectors chosen by a hash of ``seed`` and vec_id; each round assigns all
    vectors and moves every centroid that has any to their mean, rounded down.

    Rows without a usable vector (see :func:`approximation_file`) are left out. Rows without a vec_id
    are assigned, but start as a centroid only when there are too few others; repeated rows count
    as often as they appear. With fewer vectors than ``clusters`` each starts a cluster, and an empty
    table gives an empty result. Further columns are ignored.
    """
    cells, edges = approximation_file(vectors, dimensions)
    file = written(cells, "vector-cells")
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = file.select("vector", "vec_id").orderBy(mark.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in starts], np.int64).reshape(len(starts), dimensions)

    def totals() -> list:
        sums = file.mapInArrow(partial(_sums, centroids=centroids, edges=edges), "cluster int, size long, distance long, total array<long>")
        of_all: list[Column] = [F.sum(F.col("total")[d]) for d in range(dimensions)]
        return sums.groupBy("cluster").agg(F.sum("size").alias("size"), F.sum("distance").alias("distance"), F.array(*of_all).alias("total")).orderBy("cluster").collect()

    inertia: list[int] = []
    if starts:
        for _ in range(rounds):
            for r in totals():
                if r.size:
                    centroids[r.cluster] = [t // r.size for t in r.total]
        inertia = [r.distance for r in totals()]
    rows = file.where(F.lit(bool(starts))).mapInArrow(partial(_rows, centroids=centroids, edges=edges), "vec_id long, cluster int, distance long")
    return rows, centroids.tolist(), inertia


def vector_clusters_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every vector, with the spread of its cluster and a hash of the cluster's centroid."""
    rows, centroids, inertia = cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    known = [(k, inertia[k], sum(inertia), ",".join(map(str, c))) for k, c in enumerate(centroids)]
    clusters = spark.createDataFrame(known, "cluster int, cluster_inertia long, inertia long, centroid string")
    # One row for each of the few clusters.
    return rows.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"))

"""Centroid clustering against a version that compares every vector with every centroid."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from incidentlens.llm.vector_clusters import cluster_vectors, nearest, vector_clusters_from_dir

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string"


def made_up_vectors(n: int, seed: int) -> list[tuple]:
    pick = random.Random(seed)
    centres = [[pick.gauss(0, 0.3) for _ in range(64)] for _ in range(9)]
    return [(k, [float(np.float32(x + pick.gauss(0, 0.1))) for x in pick.choice(centres)], 1, "x") for k in range(n)]


def brute_force(rows: list[tuple]) -> tuple[dict, list, list]:
    points = {k: [math.floor(64 * x) for x in v] for k, v, *_ in rows}
    order = sorted(points, key=lambda k: hashlib.sha256(f"1:{k}".encode()).hexdigest())
    centroids = [points[k] for k in order[:16]]
    away = lambda p, c: sum((a - b) ** 2 for a, b in zip(p, c))
    assign = lambda: {k: min((away(p, c), n) for n, c in enumerate(centroids)) for k, p in points.items()}
    for _ in range(3):
        members = assign()
        for n in range(len(centroids)):
            own = [points[k] for k in points if members[k][1] == n]
            if own:
                centroids[n] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    return {k: (n, d) for k, (d, n) in found.items()}, centroids, [sum(d for d, m in found.values() if m == n) for n in range(len(centroids))]


def test_clusters_match_brute_force(spark, tmp_path):
    rows = made_up_vectors(400, 1)
    unusable = [(900, None, 1, "x"), (901, [0.5] * 63, 1, "x"), (902, [0.5] * 63 + [None], 1, "x"), (903, [float("nan")] * 64, 1, "x"), (904, [float("-inf")] * 64, 1, "x"), (905, [], 1, "x")]
    spark.createDataFrame(rows + unusable, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    expected, centroids, inertia = brute_force(rows)
    found = {r.vec_id: r for r in vector_clusters_from_dir(spark, str(tmp_path)).collect()}
    assert {k: (r.cluster, r.distance) for k, r in found.items()} == expected
    for r in found.values():
        assert (r.cluster_inertia, r.inertia) == (inertia[r.cluster], sum(inertia))
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_few_repeated_and_unnamed_vectors(spark):
    far = [1000.0] * 64
    rows, centroids, inertia = cluster_vectors(spark.createDataFrame([(1, far, 1, "x"), (None, [0.0] * 64, 1, "x"), (None, [0.0] * 64, 1, "x")], SCHEMA))
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in rows.collect()) == [(0, 1, 0), (0, 1, 0), (1, 0, 0)]
    assert [c[0] for c in centroids] == [64000, 0, 0] and inertia == [0, 0, 0]
    none, centroids, inertia = cluster_vectors(spark.createDataFrame([], SCHEMA))
    assert none.count() == 0 and centroids == inertia == []


def test_intervals_leave_few_distances_to_compute():
    pick = np.random.Generator(np.random.PCG64(2))
    centroids = pick.integers(-40, 40, (16, 64))
    vectors = centroids[pick.integers(0, 16, 500)] + pick.integers(-6, 6, (500, 64))
    edges = np.tile(np.linspace(-48, 48, 17).astype(np.int64), (64, 1))
    cells = (vectors + 48) // 6
    clusters, distances, computed = nearest(cells, vectors, centroids, edges)
    every = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (clusters == every.argmin(axis=1)).all() and (distances == every.min(axis=1)).all()
    assert computed < 0.1 * every.size

"""Clusters against a plain comparison of all vectors with all centroids."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from kestrel.llm.clustering import cluster_vectors, embedding_clusters, hilbert_keys, nearest


def plain_clusters(rows, clusters, rounds, dimensions, seed=2):
    """id -> (cluster, distance), and the final centroids, in Python integers."""
    kept = [
        (i, [math.floor(256 * x) for x in v]) for i, v in rows
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    ]
    digest = lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()
    centroids = [v for _, v in sorted(kept, key=lambda r: digest(r[0]))[:clusters]]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    assign = lambda: [min((distance(v, c), k) for k, c in enumerate(centroids)) for _, v in kept]
    for _ in range(rounds):
        own = [[] for _ in centroids]
        for (_, k), (_, v) in zip(assign(), kept):
            own[k].append(v)
        centroids = [[sum(x) // len(vs) for x in zip(*vs)] if vs else c for vs, c in zip(own, centroids)]
    return {i: (k, d) for (i, _), (d, k) in zip(kept, assign())}, centroids


def test_clusters_match_plain_comparison(spark):
    rng = random.Random(3)
    middles = [[rng.uniform(-2, 2) for _ in range(6)] for _ in range(5)]
    rows = [(i, [m + rng.gauss(0, 0.3) for m in rng.choice(middles)]) for i in range(400)]
    rows += [(1000 + i, [0.5] * 6) for i in range(50)]  # ties and equal vectors
    rows += [(2000, None), (2001, [0.0] * 5), (2002, [0.0, None, 0.0, 0.0, 0.0, 0.0]), (2003, [float("nan")] * 6)]
    rows += [(2004, [float("inf")] * 6), (2005, [-1e5] * 6), (2006, [])]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster string")
    got = cluster_vectors(df, clusters=7, rounds=3, dimensions=6).collect()
    want, centroids = plain_clusters(rows, 7, 3, 6)
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == want and len(got) == len(want)
    assert all(r.centroid == centroids[r.cluster] for r in got)
    assert {r.inertia for r in got} == {sum(d for _, d in want.values())}
    for r in got:
        assert r.cluster_inertia == sum(d for k, d in want.values() if k == r.cluster)


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert cluster_vectors(spark.createDataFrame([(1, [1.0])], schema)).count() == 0
    found = cluster_vectors(spark.createDataFrame([(1, [1.0]), (2, [9.0]), (None, [8.0])], schema), dimensions=1).collect()
    assert len({r.cluster for r in found}) == 2 and len(found) == 3


def test_the_curve_visits_neighbouring_cells():
    cells = np.indices((8, 8, 8)).reshape(3, -1).T
    keys = hilbert_keys(cells, 3)
    path = cells[sorted(range(len(keys)), key=keys.__getitem__)]
    assert len(set(keys)) == 512
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_boxes_lose_no_centroid():
    rng = np.random.default_rng(5)
    for scale in (3, 1000, 1 << 27):
        x = rng.integers(-scale, scale + 1, (200, 8))
        centroids = rng.integers(-scale, scale + 1, (30, 8))
        cluster, distance = nearest(x, x.min(axis=0), x.max(axis=0), centroids)
        all_distances = np.square(x[:, None] - centroids[None]).sum(axis=2)
        assert (cluster == all_distances.argmin(axis=1)).all() and (distance == all_distances.min(axis=1)).all()


def test_clusters_of_the_test_tables(spark, data_root):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_root}/sf0.001/embeddings.parquet").collect()]
    want, centroids = plain_clusters(rows, 40, 5, 64)
    got = embedding_clusters(spark, f"{data_root}/sf0.001").collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == want
    digest = lambda c: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
    assert all(r.centroid_sha256 == digest(centroids[r.cluster]) for r in got)

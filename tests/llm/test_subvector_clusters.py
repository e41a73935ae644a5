"""Clustering by subvector dictionaries against plain k-means over whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from medrecon.llm.subvector_clusters import Chunk, cluster_vectors

VECTORS = "vec_id long, embedding array<double>, cluster string, ids string"


def brute_force(rows, k=8, rounds=10):
    vectors = np.array([[math.floor(1024 * x) for x in v] for _, v in rows])
    order = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"3:{rows[i][0]}".encode()).hexdigest())
    centroids = vectors[order[:k]]
    for step in range(rounds + 1):
        distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if step < rounds:
            found = [vectors[nearest == c] for c in range(len(centroids))]
            centroids = np.array([f.sum(axis=0) // len(f) if len(f) else c for f, c in zip(found, centroids, strict=True)])
    best = distances.min(axis=1)
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return sorted(
        (rows[i][0], int(c), int(best[i]), int(best[nearest == c].sum()), int(best.sum()), names[c])
        for i, c in enumerate(nearest)
    )


def test_clusters_equal_brute_force(spark):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(i % 5, 0.1) for _ in range(64)]) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(1000, 1200)] + [(2000, [-0.5] * 64), (2001, [1.0] * 64)]
    odd = [None, [], [1.0] * 63, [1.0] * 65, [1.0] * 63 + [None], [math.nan] * 64, [0.0] * 63 + [math.inf]]
    every = rows + [(3000 + i, v) for i, v in enumerate(odd)]
    frame = spark.createDataFrame([(i, v, "c", None) for i, v in every], VECTORS).repartition(5)
    assert sorted(tuple(r) for r in cluster_vectors(frame).collect()) == brute_force(rows)


def test_few_or_no_vectors(spark):
    rows = [(1, [0.25] * 64), (2, [0.25] * 64), (3, [0.5] * 64)]
    frame = spark.createDataFrame([(i, v, "c", "i") for i, v in rows], VECTORS)
    assert sorted(tuple(r) for r in cluster_vectors(frame).collect()) == brute_force(rows)
    assert cluster_vectors(frame.limit(0)).count() == 0


def test_blocks_widen_where_subvectors_repeat():
    rng = np.random.default_rng(3)
    vectors = np.hstack([np.repeat(rng.integers(0, 99, (4, 8)), 250, axis=0), rng.integers(0, 10**6, (1000, 2))])
    chunk = Chunk.encode(None, vectors)
    assert [b.shape[1] for b in chunk.blocks] == [8, 1, 1]
    assert (np.hstack([b[c] for b, c in zip(chunk.blocks, chunk.codes, strict=True)]) == vectors).all()

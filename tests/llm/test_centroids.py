"""Centroid clustering against a plain search over all centroids, in whole numbers."""

from __future__ import annotations

import hashlib

import numpy as np

from ioclake.llm import centroids


def plain_clusters(points, ids, k, rounds):
    """Cluster and squared distance of every point, and the centroids, by comparing with every centroid."""
    order = sorted(range(len(ids)), key=lambda n: hashlib.sha256(f"2:{ids[n]}".encode()).hexdigest())
    middles = points[order[:k]].copy()
    for step in range(rounds + 1):
        distances = ((points[:, None] - middles[None]) ** 2).sum(2)
        nearest = distances.argmin(1)
        for c in range(len(middles)) if step < rounds else ():
            if (nearest == c).any():
                middles[c] = points[nearest == c].sum(0) // (nearest == c).sum()
    return nearest, distances.min(1), middles


def test_search_equals_comparing_with_every_centroid():
    random = np.random.default_rng(5)
    for spread in (2, 300, 1 << 26):  # many ties, usual vectors, vectors near the limit
        points = random.integers(-spread, spread, (400, 8))
        middles = random.integers(-spread, spread, (30, 8))
        middles[7] = middles[3]
        which, distance = centroids.nearest(points, middles)
        distances = ((points[:, None] - middles[None]) ** 2).sum(2)
        assert (which == distances.argmin(1)).all() and (distance == distances.min(1)).all()


def test_clusters_equal_plain_rounds_and_skip_unusable_vectors(spark):
    random = np.random.default_rng(6)
    vectors = random.normal(0, 0.2, (300, 4)).round(3)
    vectors[100:140] = vectors[0]  # copies of one vector
    rows = [(n, v.tolist(), "x") for n, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [0.1, 0.2], "x"), (902, [0.1, None, 0.2, 0.3], "x"),
           (903, [float("nan"), 0.0, 0.0, 0.0], "x"), (904, [float("inf"), 0.0, 0.0, 0.0], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cluster string").repartition(5)
    got = {r.vec_id: r for r in centroids.cluster(table, k=12, dimensions=4).collect()}
    nearest, distance, middles = plain_clusters(np.floor(vectors * 256).astype(np.int64), range(300), 12, 5)
    assert set(got) == set(range(300))
    for n, row in got.items():
        assert (row.cluster, row.distance) == (nearest[n], distance[n])
        assert row.cluster_inertia == distance[nearest == nearest[n]].sum() and row.inertia == distance.sum()
        text = ",".join(map(str, middles[nearest[n]].tolist()))
        assert row.centroid_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_few_repeated_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    twice = spark.createDataFrame([(1, [0.5, 1.0])] * 2 + [(None, [3.0, 3.0])], schema)
    rows = centroids.cluster(twice, dimensions=2).collect()
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in rows) == [(0, 2, 0), (1, 0, 0), (1, 0, 0)]
    assert centroids.cluster(spark.createDataFrame([], schema), dimensions=2).count() == 0

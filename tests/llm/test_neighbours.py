"""Nearest neighbours against exact search."""

from __future__ import annotations

import numpy as np

from ioclake.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, part string"


def exact(rows, query_id, vector, k=10):
    near = sorted((float(np.sqrt(((np.array(v, float) - vector) ** 2).sum())), i) for i, v, _ in rows if i != query_id)
    return near[:k]


def test_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(3)
    x = (rng.normal(0, 3, (12, 16))[rng.integers(0, 12, 1_500)] + rng.normal(0, 1, (1_500, 16))).astype(np.float32)
    rows = [(i, v.tolist(), "") for i, v in enumerate(x)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = {}
    for r in neighbours.search(vectors, vectors.where("vec_id % 50 = 0")).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.score, r.vec_id)
    hits = 0
    for q in range(0, 1_500, 50):
        assert sorted(found[q]) == list(range(1, 11)) and [found[q][k] for k in range(1, 11)] == sorted(found[q].values())
        hits += len({i for _, i in exact(rows, q, x[q].astype(float))} & {i for _, i in found[q].values()})
    assert hits / 300 >= 0.9


def test_odd_vectors_and_ties(spark):
    rows = [(0, [1.0, 0.0], ""), (1, None, ""), (2, [0.0, 0.0], ""), (3, [float("nan"), 1.0], ""), (4, [None, 1.0], ""),
            (5, [float("inf"), 1.0], ""), (6, [1.0, 2.0, 3.0], ""), (100, [0.0, 1.0], ""), (None, [1.0, 1.0], "")]
    rows += [(i, [1.0, 0.5], "") for i in range(40, 10, -1)] + [(11, [1.0, 0.5], "")] * 12  # a repeated row counts once
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = neighbours.search(vectors, vectors.where("vec_id % 100 = 0")).collect()
    near = {q: [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] for q in (0, 100)}
    assert near == {0: list(range(11, 21)), 100: list(range(11, 21))}
    assert neighbours.search(spark.createDataFrame([], SCHEMA), vectors).count() == 0

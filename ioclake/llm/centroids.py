"""Centroid clustering of embeddings in whole numbers, with an exact nearest-centroid search that skips most centroids.

Components are scaled to integers, so distances, sums and means are exact and
do not depend on how the rows are partitioned. The search is the equal-average,
equal-variance one: centroids are sorted by the sum of their components, and
each vector scans outward from its own sum. How far two vectors differ in mean
and in deviation bounds their distance from below; a centroid whose bound
exceeds the best distance so far is skipped, and once the means alone do, so are
all centroids further out. Distances themselves are computed in integers.

Every round sends one sum per partition, centroid and component through the
shuffle, whatever the number of vectors. Only these sums reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake.llm.storage import written

DIMENSIONS = 64
CENTROIDS = 40
ROUNDS = 5
SCALE = 256        # a component x becomes floor(SCALE * x)
SEED = 2           # part of the hash that picks the first centroids
LARGEST = 1 << 27  # scaled components stay below this, so that distances fit 64 bits
_ROWS = 1 << 13    # vectors searched together


def whole_numbers(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id`` and the scaled components, ``point``, of the vectors that can be clustered.

    Vectors that are null, of another length, or hold a null, a non-finite or a
    component of ``LARGEST / SCALE`` or more take no part. Other columns are ignored.
    """
    fits = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < LARGEST / SCALE))
    return (vectors.select("vec_id", "embedding").where((F.size("embedding") == dimensions) & fits)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("point")))


def _deviation(points: np.ndarray) -> np.ndarray:
    """Length of each vector after its mean is taken from every component."""
    return np.sqrt(((points - points.mean(1, keepdims=True)) ** 2).sum(1))


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of every point and the squared distance to it; ties go to the smaller number.

    Both arguments are 64-bit integers, one vector a row. The bounds are taken a
    little low, so that rounding never skips a centroid that could be nearest.
    """
    n, dimensions = points.shape
    order = np.argsort(centroids.sum(1), kind="stable")
    rows, sums, deviations = centroids[order], centroids.sum(1)[order], _deviation(centroids)[order]
    own_sum, own_deviation = points.sum(1), _deviation(points)
    high = np.searchsorted(sums, own_sum)
    low = high - 1
    best, which = np.full(n, np.iinfo(np.int64).max), np.full(n, len(centroids))
    active = np.arange(n)
    while len(active):
        below, above = low[active], high[active]
        down = np.where(below >= 0, own_sum[active] - sums[below], np.inf)
        up = np.where(above < len(sums), sums[np.minimum(above, len(sums) - 1)] - own_sum[active], np.inf)
        by_mean = np.minimum(down, up) ** 2 / dimensions * (1 - 1e-9)
        within = by_mean <= best[active]
        active, by_mean, downward = active[within], by_mean[within], (down <= up)[within]
        at = np.where(downward, below[within], above[within])
        low[active] -= downward
        high[active] += ~downward
        rounding = 1e-9 * (own_deviation[active] + deviations[at] + np.abs(own_sum[active]) + np.abs(sums[at]))
        apart = np.maximum(np.abs(own_deviation[active] - deviations[at]) - rounding, 0)
        near = by_mean + apart ** 2 * (1 - 1e-9) <= best[active]
        row, at = active[near], at[near]
        distance = ((points[row] - rows[at]) ** 2).sum(1)
        better = (distance < best[row]) | ((distance == best[row]) & (order[at] < which[row]))
        best[row[better]], which[row[better]] = distance[better], order[at[better]]
    return which, best


def _pieces(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with their points as a matrix."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            piece = batch.slice(start, _ROWS)
            yield piece, piece.column("point").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _summer(centroids: np.ndarray):
    """Sums of the points nearest to each centroid, by component; component -1 counts the points."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, dimensions = centroids.shape
        totals = np.zeros((k, dimensions + 1), np.int64)
        for _, points in _pieces(batches, dimensions):
            cluster, _ = nearest(points, centroids)
            np.add.at(totals, cluster, np.column_stack([np.ones(len(points), np.int64), points]))
        used = np.flatnonzero(totals[:, 0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, dimensions + 1)), pa.array(np.tile(np.arange(-1, dimensions), len(used))),
             pa.array(totals[used].ravel())], names=["cluster", "component", "total"])
    return add_up


def first_centroids(points: DataFrame, k: int = CENTROIDS, seed: int = SEED) -> np.ndarray:
    """The ``k`` points with the smallest SHA-256 of ``<seed>:<vec_id>``, in that order; all points, if fewer.

    Points without an id come last; equal ids are ordered by their components.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = points.orderBy(digest.asc_nulls_last(), "point").limit(k).select("point").collect()
    return np.array([row.point for row in rows], np.int64)


def fit(points: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS, seed: int = SEED) -> np.ndarray:
    """Centroids after ``rounds`` rounds, one a row; none without points.

    Each round assigns all points and moves every centroid to the floor of their
    mean; a centroid without points stays where it is.
    """
    centroids = first_centroids(points, k, seed)
    if len(centroids):
        for _ in range(rounds):
            sums = points.mapInArrow(_summer(centroids), "cluster bigint, component bigint, total bigint")
            totals = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
            for cluster, component, total in sums.groupBy("cluster", "component").agg(F.sum("total")).collect():
                totals[cluster, component + 1] = total
            used = totals[:, 0] > 0
            centroids[used] = totals[used, 1:] // totals[used, :1]
    return centroids


def assign(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and squared ``distance`` of every point."""
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in _pieces(batches, centroids.shape[1]):
            cluster, distance = nearest(matrix, centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                names=["vec_id", "cluster", "distance"])
    vec_id = points.schema["vec_id"].dataType.simpleString()
    return points.mapInArrow(label, f"vec_id {vec_id}, cluster int, distance bigint")


def cluster(vectors: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS) -> DataFrame:
    """Cluster the embeddings of ``vectors`` (``vec_id, embedding``).

    Returns per vector that ``whole_numbers`` keeps: ``vec_id``, ``cluster``, the
    squared ``distance`` to its centroid, that distance summed over the cluster
    (``cluster_inertia``) and over all vectors (``inertia``), and a SHA-256 of the
    centroid's components. Sums beyond 64 bits are null. Repeated rows each count
    and are each returned. With fewer vectors than ``k``, each starts a cluster;
    without any, the result is empty.
    """
    points = written(whole_numbers(vectors, dimensions), "points")
    centroids = fit(points, k, rounds)
    if not len(centroids):
        centroids = np.zeros((1, dimensions), np.int64)
    labelled = written(assign(points, centroids), "clusters")
    inertias = dict(labelled.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())
    in_range = lambda total: int(total) if total < 1 << 63 else None
    total = in_range(sum(inertias.values()))
    per_cluster = vectors.sparkSession.createDataFrame(
        [(number, in_range(inertias.get(number, 0)), total,
          hashlib.sha256(",".join(map(str, row)).encode()).hexdigest()) for number, row in enumerate(centroids.tolist())],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return labelled.join(F.broadcast(per_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of all embeddings, to balance or sample a corpus by topic."""
    return cluster(spark.read.parquet(f"{folder}/embeddings.parquet"))

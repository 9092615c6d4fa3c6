"""Approximate nearest neighbours by learned partitions.

A sample's neighbour graph is cut into balanced partitions, so most points share
a partition with their neighbours. A small classifier learns which partition a
vector belongs to. It places every row in one partition, and sends a query to
the partitions it finds most probable, where all rows are compared exactly. How
many those are is measured on vectors kept out of the fit: few where the data
has structure, most partitions where it has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ioclake.llm.storage import written

SAMPLE = 8_192        # vectors that the partitions are learned from, about
PARTITIONS = 16
RECALL = 0.95         # share of true neighbours that the searched partitions should hold
MEASURED = 32         # queries needed to measure that share
NEIGHBOURS = 10
BLOCK_ROWS = 4_096
BLOCK_QUERIES = 2_048


def neighbour_graph(x: np.ndarray, k: int = NEIGHBOURS) -> np.ndarray:
    """The ``k`` nearest other rows of every row."""
    squares = (x ** 2).sum(1)
    k = min(k, len(x) - 1)
    found = np.empty((len(x), k), np.int64)
    for start in range(0, len(x), 512):
        distance = squares - 2 * x[start:start + 512] @ x.T
        distance[np.arange(len(distance)), np.arange(start, start + len(distance))] = np.inf
        found[start:start + 512] = np.argpartition(distance, k - 1, axis=1)[:, :k] if k else 0
    return found


def balanced_partitions(x: np.ndarray, graph: np.ndarray, parts: int, sweeps: int = 6) -> np.ndarray:
    """Cut the graph into ``parts`` (a power of two) of nearly equal size with few edges between them.

    Halves the points along their widest direction again and again, then moves
    points to the part of most of their neighbours while it has room.
    """
    label = np.zeros(len(x), np.int64)
    size = 1
    while size < parts:
        for part in range(size):
            at = np.flatnonzero(label == part)
            centred = x[at] - x[at].mean(0) if len(at) else x[at]
            side = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
            label[at[np.argsort(side, kind="stable")[len(at) // 2:]]] += size
        size *= 2
    room = int(1.15 * len(x) / parts) + 1
    sizes = np.bincount(label, minlength=parts)
    linked = [[] for _ in x]
    for i, to in enumerate(graph.tolist()):
        linked[i] += to
        for j in to:
            linked[j].append(i)
    for _ in range(sweeps):
        for i, to in enumerate(linked):
            votes = np.bincount(label[to], minlength=parts)
            best = int(np.argmax(np.where(sizes < room, votes, -1)))
            if votes[best] > votes[label[i]]:
                sizes[label[i]] -= 1
                sizes[best] += 1
                label[i] = best
    return label


class Router:
    """Network of one hidden layer that gives each partition's log-odds for a vector."""

    def __init__(self, x: np.ndarray, label: np.ndarray, parts: int, hidden: int = 128, steps: int = 400):
        rng = np.random.default_rng(7)
        self.mean, self.scale = x.mean(0), x.std() or 1.0
        x = (x - self.mean) / self.scale
        self.weights = [rng.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden),
                        rng.normal(0, np.sqrt(1 / hidden), (hidden, parts)), np.zeros(parts)]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        for step in range(1, steps + 1):
            at = rng.integers(0, len(x), min(1024, len(x)))
            inner = np.maximum(x[at] @ self.weights[0] + self.weights[1], 0)
            odds = inner @ self.weights[2] + self.weights[3]
            odds = np.exp(odds - odds.max(1, keepdims=True))
            error = odds / odds.sum(1, keepdims=True)
            error[np.arange(len(at)), label[at]] -= 1
            error /= len(at)
            back = error @ self.weights[2].T * (inner > 0)
            slopes = [x[at].T @ back, back.sum(0), inner.T @ error, error.sum(0)]
            for w, slope, (m, v) in zip(self.weights, slopes, moments):  # Adam
                m += 0.1 * (slope - m)
                v += 0.001 * (slope ** 2 - v)
                w -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)

    def ranked(self, x: np.ndarray, most: int) -> np.ndarray:
        """The most probable partitions of every row, best first."""
        inner = np.maximum((x - self.mean) / self.scale @ self.weights[0] + self.weights[1], 0)
        return np.argsort(-(inner @ self.weights[2] + self.weights[3]), axis=1, kind="stable")[:, :most]


def _matrix(column: pa.Array, dtype=np.float64) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def _routed(shared, most: int):
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                parts = shared.value.ranked(_matrix(batch.column("embedding")), most)
                row = pa.array(np.repeat(np.arange(len(parts)), parts.shape[1]))
                yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(row), batch.column("embedding").take(row),
                                                  pa.array(parts.ravel(), pa.int64())],
                                                 names=["vec_id", "embedding", "part"])

    return route


def _nearest(k: int):
    """Function for applyInArrow: each query's nearest rows within one block of a partition."""

    def search(table: pa.Table) -> pa.Table:
        is_query = table.column("is_query").combine_chunks()
        queries, rows = table.filter(is_query), table.filter(pc.invert(is_query))
        out = [], [], []
        if len(queries) and len(rows):
            q, x = (_matrix(t.column("embedding").combine_chunks()) for t in (queries, rows))
            ids = rows.column("vec_id").to_numpy()
            squares = (x ** 2).sum(1)
            for start in range(0, len(q), 256):
                some = q[start:start + 256]
                about = squares - 2 * some @ x.T + (some ** 2).sum(1)[:, None]
                for query_id, vector, distance in zip(queries.column("vec_id").to_numpy()[start:start + 256], some, about):
                    distance[ids == query_id] = np.inf
                    bound = np.partition(distance, min(k, len(x)) - 1)[min(k, len(x)) - 1]
                    # All that rounding could bring among the nearest are measured exactly.
                    at = np.flatnonzero((distance <= bound + 1e-9 * (1 + abs(bound))) & (distance < np.inf))
                    exact = np.sqrt(((x[at] - vector) ** 2).sum(1))
                    best = np.lexsort((ids[at], exact))[:k]
                    out[0].extend([query_id] * len(best))
                    out[1].extend(ids[at][best])
                    out[2].extend(exact[best])
        return pa.table({"query_id": pa.array(out[0], pa.int64()), "vec_id": pa.array(out[1], pa.int64()),
                         "score": pa.array(out[2], pa.float64())})

    return search


def usable(embedding: Column) -> Column:
    """Vectors that have a direction: not null or zero, and all components finite."""
    finite = F.forall(embedding, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda v: v != 0), F.lit(False))


def enough_probes(router: Router, asked: np.ndarray, near: np.ndarray, parts: int, recall: float) -> int:
    """Partitions to search for each query so that ``recall`` of the rows ``near`` (by query) lie in them.

    All of them where there are too few queries to measure that.
    """
    if len(asked) < MEASURED:
        return parts
    home = router.ranked(near.reshape(-1, near.shape[-1]), 1).reshape(near.shape[:2])
    place = np.argsort(router.ranked(asked, parts), axis=1)[np.arange(len(asked))[:, None], home]
    found = np.cumsum(np.bincount(place.ravel(), minlength=parts)) / max(place.size, 1)
    return min(parts, int(np.searchsorted(found, recall)) + 1)


def train(vectors: DataFrame, sample: int = SAMPLE, parts: int = PARTITIONS,
          recall: float = RECALL) -> tuple[Router | None, int]:
    """Learn partitions and router from a sample picked by a hash of the vectors.

    Returns the router, None without vectors, and the number of partitions to search.
    """
    n = vectors.count()
    if not n:
        return None, 0
    picked = vectors.where(F.pmod(F.xxhash64("embedding"), F.lit(1 << 30)) < int(min(1.0, sample / n) * (1 << 30)))
    rows = picked.select("embedding").toArrow().column("embedding").combine_chunks()
    x = _matrix(rows if len(rows) else vectors.select("embedding").limit(1).toArrow().column("embedding").combine_chunks())
    while parts > 1 and len(x) < 4 * parts:
        parts //= 2
    graph = neighbour_graph(x)
    fitted = len(x) - len(x) // 8
    router = Router(x[:fitted], balanced_partitions(x, graph, parts)[:fitted], parts)
    return router, enough_probes(router, x[fitted:], x[graph[fitted:]], parts, recall)


def search(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest rows found for each query: ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored.
    ``score`` is the Euclidean distance in double precision; ties go to the smaller
    vec_id, and rows with the query's own vec_id are left out. Null, zero and
    non-finite vectors, rows without id, and vectors of another length than most
    take no part. Fully repeated rows count once.
    """
    spark = vectors.sparkSession
    vectors, queries = (df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
                        .where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()) for df in (vectors, queries))
    width = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    vectors, queries = (df.where(F.size("embedding") == (width.n if width else 0)) for df in (vectors, queries))
    # Of equal vectors, only the first k + 1 ids can be among a query's k nearest.
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    vectors = written(vectors.withColumn("nth", F.dense_rank().over(equal)).where(F.col("nth") <= k + 1)
                      .drop("nth").distinct(), "distinct_vectors")
    router, probes = train(vectors, recall=recall)
    router = spark.sparkContext.broadcast(router)
    schema = "vec_id long, embedding array<double>, part long"
    rows = written(vectors.mapInArrow(_routed(router, 1), schema), "placed_vectors")
    asked = written(queries.distinct().mapInArrow(_routed(router, probes), schema), "routed_queries")
    blocks = (rows.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("row_blocks"))
              .join(asked.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).alias("query_blocks")), "part"))
    blocks = F.broadcast(blocks)  # one row per partition
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n))
    left = (rows.join(blocks, "part").withColumn("i", own("row_blocks")).withColumn("j", every("query_blocks"))
            .select("part", "i", "j", "vec_id", "embedding", F.lit(False).alias("is_query")))
    right = (asked.join(blocks, "part").withColumn("j", own("query_blocks")).withColumn("i", every("row_blocks"))
             .select("part", "i", "j", "vec_id", "embedding", F.lit(True).alias("is_query")))
    found = left.union(right).groupBy("part", "i", "j").applyInArrow(_nearest(k), "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest neighbours of every hundredth embedding among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return search(vectors, vectors.where("vec_id % 100 = 0"))

"""Quality classifier: a factorisation machine over hashed words, structure statistics and metadata.

Every feature has a weight of its own and a short vector of factors. The dot
product of two features' factors is the weight of their interaction, so the
model can say that repeated lines are harmless in a list but not in prose,
without a weight for every pair. All interactions of a text are summed in time
linear in its features: half the square of the summed factors less the sum of
their squares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ioclake.llm.language import held_out
from ioclake.llm.wordhash import ALPHANUMERIC, Words, byte_class, pieces

SAMPLE_DOCS = 2_000  # labelled documents per class that the model is fitted on, about
FACTORS = 8
EPOCHS = 60
_WORDS = 1 << 11     # columns of the hashed words
_METADATA = 1 << 7   # columns of the hashed metadata
_ROWS = 512          # texts whose features are held at a time
_BATCH_BYTES = 1 << 22

_SYMBOLS = byte_class((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
_CAPITALS = byte_class((0x41, 0x5A))
_DIGITS = byte_class((0x30, 0x39))
_IN_LINE = byte_class((0, 9), (11, 255))
# A share of a text falls into the bin of the largest of these it reaches.
_SHARES = np.array([0.002, 0.01, 0.02, 0.03, 0.05, 0.08, 0.12, 0.2, 0.3, 0.45, 0.6, 0.8])
_BINS = 16           # of every statistic
_STATISTICS = 9
WIDTH = _WORDS + _STATISTICS * _BINS + _METADATA


def _repeated(items: Words) -> np.ndarray:
    """Whether each word or line occurred earlier in its text."""
    text = np.repeat(np.arange(len(items.first) - 1, dtype=np.uint64), items.counts())
    order = np.argsort(items.hashes + text * np.uint64(0x9E3779B97F4A7C15), kind="stable")
    same = (items.hashes[order][1:] == items.hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    repeated = np.zeros(len(items), bool)
    repeated[order[1:][same]] = True
    return repeated


def _statistics(words: Words, lines: Words) -> list[np.ndarray]:
    """Bin of every text by each statistic of its structure."""
    def total(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[edges])

    raw, n_bytes, n_words = words.raw, np.diff(words.offsets), words.counts()
    symbols, capitals = _SYMBOLS[raw], _CAPITALS[raw]
    doubled = symbols & np.concatenate([[False], raw[1:] == raw[:-1]])[:len(raw)]
    again = np.concatenate([[False], words.hashes[1:] == words.hashes[:-1]])[:len(words)]
    line_bytes = lines.ends - lines.starts
    share = lambda part, whole: np.searchsorted(_SHARES, part / np.maximum(whole, 1), "right")
    size = lambda n: np.minimum(np.log2(1 + n).astype(np.int64), _BINS - 1)
    return [share(total(symbols, words.offsets), n_bytes), share(total(doubled, words.offsets), n_bytes),
            share(total(capitals, words.offsets), n_bytes), share(total(_DIGITS[raw], words.offsets), n_bytes),
            share(total(again, words.first), n_words), share(total(_repeated(words), words.first), n_words),
            share(total(line_bytes * _repeated(lines), lines.first), n_bytes),
            size(n_words), size(4 * n_bytes / np.maximum(n_words, 1))]


def features(texts: pa.Array, metadata: pa.Array) -> np.ndarray:
    """One row of features per text: damped word counts of length 1, then a 1 for each statistic and metadata value."""
    words, lines = Words(texts, ALPHANUMERIC), Words(texts, _IN_LINE)
    n = len(texts)
    matrix = np.zeros((n, WIDTH), np.float32)
    text = np.repeat(np.arange(n), words.counts())
    counts = np.bincount(text * _WORDS + (words.hashes >> np.uint64(53)).astype(np.int64), minlength=n * _WORDS)
    damped = np.log1p(counts.reshape(n, _WORDS))
    matrix[:, :_WORDS] = damped / np.maximum(np.linalg.norm(damped, axis=1, keepdims=True), 1)
    for k, bins in enumerate(_statistics(words, lines)):
        matrix[np.arange(n), _WORDS + k * _BINS + bins] = 1
    lengths = np.diff(metadata.offsets.to_numpy())
    matrix[np.repeat(np.arange(n), lengths), WIDTH - _METADATA + metadata.flatten().to_numpy(zero_copy_only=False)] = 1
    return matrix


class Machine:
    """Weights and factors of all features, fitted by Adam on the logistic loss."""

    def __init__(self, bias: float, weights: np.ndarray, factors: np.ndarray):
        self.bias, self.weights, self.factors = bias, weights, factors

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        summed = x @ self.factors
        return self.bias + x @ self.weights + ((summed ** 2).sum(1) - (x ** 2 @ self.factors ** 2).sum(1)) / 2

    @classmethod
    def fit(cls, x: np.ndarray, good: np.ndarray, epochs: int = EPOCHS, penalty: float = 1e-4) -> Machine:
        random = np.random.default_rng(0)
        machine = cls(0.0, np.zeros(x.shape[1], np.float32), random.normal(0, 0.05, (x.shape[1], FACTORS)).astype(np.float32))
        means, squares, step = [0.0] * 3, [0.0] * 3, 0
        for _ in range(epochs):
            for rows in np.array_split(random.permutation(len(x)), -(-len(x) // 128)):
                step += 1
                part = x[rows]
                error = (1 / (1 + np.exp(-machine.log_odds(part))) - good[rows]).astype(np.float32) / len(rows)
                summed = part @ machine.factors
                slopes = [error.sum(), error @ part + penalty * machine.weights,
                          part.T @ (error[:, None] * summed) - (error @ part ** 2)[:, None] * machine.factors
                          + penalty * machine.factors]
                moves = []
                for k, slope in enumerate(slopes):
                    means[k] = 0.9 * means[k] + 0.1 * slope
                    squares[k] = 0.99 * squares[k] + 0.01 * slope ** 2
                    moves.append(0.01 * means[k] / (1 - 0.9 ** step) / (np.sqrt(squares[k] / (1 - 0.99 ** step)) + 1e-8))
                machine.bias -= float(moves[0])
                machine.weights -= moves[1]
                machine.factors -= moves[2]
        return machine


def _with_metadata(docs: DataFrame, metadata: tuple[str, ...]) -> DataFrame:
    """``text`` and the hashed metadata, ``codes``, of every row, with the row itself.

    Numbers count by their order of magnitude, everything else by its text; null is a value too.
    """
    def code(name: str) -> F.Column:
        value = docs[name]
        if isinstance(docs.schema[name].dataType, NumericType):
            value = F.floor(F.log2(1 + F.abs(value.cast("double"))))
        text = F.concat(F.lit(f"{name}="), F.coalesce(value.cast("string"), F.lit("null")))
        return (F.crc32(text) % _METADATA).cast("int")

    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["text"].alias("text"),
                       F.array(*map(code, metadata)).cast("array<int>").alias("codes"))


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with the features of their texts."""
    for batch in pieces(batches, "text", _BATCH_BYTES):
        for start in range(0, batch.num_rows, _ROWS):
            piece = batch.slice(start, _ROWS)
            yield piece, features(piece.column("text"), piece.column("codes"))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, matrix in _matrices(batches):
        yield pa.RecordBatch.from_arrays(
            [batch.column("row").field("quality"), pa.array([row.tobytes() for row in matrix])], names=["quality", "x"])


def _learn(table: pa.Table) -> pa.Table:
    table = table.sort_by([("quality", "ascending"), ("x", "ascending")])  # the same model in whatever order rows come
    x = np.frombuffer(b"".join(table["x"].to_pylist()), np.float32).reshape(-1, WIDTH)
    good = table["quality"].to_numpy().astype(np.float32)
    machine = Machine.fit(x, good)
    bias = machine.bias - np.log((good.sum() + 0.5) / ((1 - good).sum() + 0.5))
    return pa.table({"bias": [float(bias)], "weights": [machine.weights.tobytes()], "factors": [machine.factors.tobytes()]})


def train(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = (), sample_docs: int = SAMPLE_DOCS) -> Machine:
    """Fit a machine on the documents (``doc_id, text``) that ``labels`` (``doc_id, quality``) marks 1 for good or 0.

    About ``sample_docs`` documents per class are used, picked by a hash of the
    id, and the odds are then set to those among all labels. An id marked both
    ways counts as 0. Null ids and other marks are left out. Without any labelled
    document, every text gets the odds of the labels alone, or even odds.
    """
    marked = (labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id")
              .agg(F.min("quality").cast("int").alias("quality")))
    sizes = {r.quality: r["count"] for r in marked.groupBy("quality").count().collect()}
    odds = float(np.log((sizes.get(1, 0) + 0.5) / (sizes.get(0, 0) + 0.5)))
    share = F.when(F.col("quality") == 1, min(1.0, sample_docs / max(sizes.get(1, 0), 1))).otherwise(
        min(1.0, sample_docs / max(sizes.get(0, 0), 1)))
    sample = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    # At most about twice sample_docs ids, so they are sent to the documents.
    rows = docs.select("doc_id", "text", *metadata).join(F.broadcast(sample), "doc_id").dropDuplicates(["doc_id"])
    fitted = (_with_metadata(rows, metadata).mapInArrow(_measure, "quality int, x binary")
              .groupBy().applyInArrow(_learn, "bias double, weights binary, factors binary").collect())
    if not fitted:
        return Machine(odds, np.zeros(WIDTH, np.float32), np.zeros((WIDTH, FACTORS), np.float32))
    return Machine(fitted[0].bias + odds, np.frombuffer(fitted[0].weights, np.float32),
                   np.frombuffer(fitted[0].factors, np.float32).reshape(WIDTH, FACTORS))


def score(docs: DataFrame, machine: Machine, metadata: tuple[str, ...] = ()) -> DataFrame:
    """Score every row's whole ``text``.

    Returns all columns of ``docs`` as ``row``, with ``score``, the probability
    that the text is good, and ``predicted``, 1 from 0.5 on and else 0. Null
    texts count as empty. ``metadata`` names the same columns as in training.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in _matrices(batches):
            scores = 1 / (1 + np.exp(-np.clip(shared.value.log_odds(matrix).astype(np.float64), -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                                             names=["row", "score", "predicted"])

    rows = _with_metadata(docs, metadata)
    return rows.mapInArrow(rate, f"row {rows.schema['row'].dataType.simpleString()}, score double, predicted int")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels of the documents that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "n_chars")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    machine = train(docs, labels.where(~held_out(labels["doc_id"])), ("n_chars",))
    return score(docs, machine, ("n_chars",)).select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score", "predicted")

"""Removal of test-set passages from training documents.

The normalized word n-grams of all test items form a hash set that every task
holds. Tasks slide the same window over the training texts, look the window
hashes up, and confirm each hit word by word. Test sets are small; one that
exceeds ``BLOCK_WINDOWS`` windows is applied in blocks of that size, so the
broadcast never grows with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake.llm.storage import written
from ioclake.llm.wordhash import ALPHANUMERIC, Words, pieces

WINDOW = 10
BLOCK_WINDOWS = 1_000_000
_FILTER_BITS = 22


class ItemWindows:
    """Windows of some test items: text of each window, with the items that have it."""

    def __init__(self):
        self.items: dict[bytes, set[str]] = {}
        self.hashes: dict[int, set[int]] = {}

    def add(self, item_id: str | None, text: str | None, window: int) -> None:
        words = Words(pa.array([text], pa.string()), ALPHANUMERIC)
        size = min(window, len(words))
        if not size:
            return
        hashes = next(h for n, h in words.grams(size) if n == size)
        self.hashes.setdefault(size, set()).update(hashes.tolist())
        for i in range(len(hashes)):
            self.items.setdefault(words.joined(i, i + size), set()).update([item_id] if item_id is not None else [])


def item_blocks(benchmark: DataFrame, window: int, most: int) -> Iterator[ItemWindows]:
    """Read the items one after another and group them into blocks of about ``most`` windows."""
    block = ItemWindows()
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        block.add(row[0], row[1], window)
        if len(block.items) >= most:
            yield block
            block = ItemWindows()
    if block.items:
        yield block


def _scanner(shared):
    """Function for mapInArrow that adds the hits of one block of items to each text's hits so far."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        known = {n: np.sort(np.fromiter(h, np.uint64, len(h))) for n, h in block.hashes.items()}
        shift = np.uint64(64 - _FILTER_BITS)
        maybe = {n: np.zeros(1 << _FILTER_BITS, bool) for n in known}
        for n, h in known.items():
            maybe[n][h >> shift] = True
        for batch in pieces(batches, "text"):
            words = Words(batch.column("text"), ALPHANUMERIC)
            edges = np.zeros(len(words) + 1, np.int64)
            found: dict[int, set[str]] = {}
            for n, hashes in words.grams(min(max(known, default=0), len(words))):
                if n not in known:
                    continue
                at = np.flatnonzero(maybe[n][hashes >> shift] & words.whole(n))
                at = at[known[n][np.minimum(np.searchsorted(known[n], hashes[at]), len(known[n]) - 1)] == hashes[at]]
                texts = np.searchsorted(words.first, at, "right") - 1
                for i, k in zip(at.tolist(), texts.tolist()):
                    items = block.items.get(words.joined(i, i + n))
                    if items is not None:
                        found.setdefault(k, set()).update(items)
                        edges[i] += 1
                        edges[i + n] -= 1
            hit = np.concatenate([[0], (np.cumsum(edges[:-1]) > 0).astype(np.int8), [0]])
            spans: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for k in found:
                first, last = words.first[k], words.first[k + 1]
                change = np.diff(np.concatenate([[0], hit[first + 1:last + 1], [0]]))
                spans[k] = [{"first": int(a), "last": int(b)} for a, b in
                            zip(np.flatnonzero(change == 1), np.flatnonzero(change == -1))]
            old_spans, old_items = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
            columns = {name: batch.column(name) for name in batch.schema.names}
            columns["n_words"] = pa.array(words.counts(), pa.int64())
            columns["spans"] = pa.array([_merged(a + b) if a else b for a, b in zip(old_spans, spans)],
                                        batch.schema.field("spans").type)
            columns["items"] = pa.array([sorted(found.get(k, set()) | set(a)) for k, a in enumerate(old_items)],
                                        batch.schema.field("items").type)
            yield pa.RecordBatch.from_pydict(columns)

    return scan


def _merged(spans: list[dict]) -> list[dict]:
    out: list[dict] = []
    for span in sorted(spans, key=lambda s: s["first"]):
        if out and span["first"] <= out[-1]["last"]:
            out[-1]["last"] = max(out[-1]["last"], span["last"])
        else:
            out.append(dict(span))
    return out


def scan(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, most: int = BLOCK_WINDOWS) -> DataFrame:
    """Add to every document the passages it shares with test items.

    ``docs`` needs a ``text`` column; all its columns are kept but those named
    here, which are replaced: ``n_words``; ``spans``, the word ranges (first,
    last exclusive) covered by test windows; ``items``, the sorted ids of the
    items whose windows occur. A null or wordless text has no words and no
    hits. Items without words match nothing, items without id are matched but
    not listed, and repeated items count once. Without documents or items the
    result has no rows or no hits.
    """
    spark = docs.sparkSession
    start = (docs.withColumn("n_words", F.lit(None).cast("long"))
             .withColumn("spans", F.expr("cast(array() as array<struct<first: long, last: long>>)"))
             .withColumn("items", F.expr("cast(array() as array<string>)")))
    out, seen = start, 0
    for seen, block in enumerate(item_blocks(benchmark, window, most), 1):
        if seen > 1:
            out = written(out, "decontaminated")
        out = out.mapInArrow(_scanner(spark.sparkContext.broadcast(block)), start.schema)
    if not seen:
        out = start.mapInArrow(_scanner(spark.sparkContext.broadcast(ItemWindows())), start.schema)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that share no window with any test item, with their own columns."""
    clean = scan(docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["text"].alias("text")),
                 benchmark).where(F.size("spans") == 0)
    return clean.select("row.*")


def _cutter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        words = Words(batch.column("text"), ALPHANUMERIC)
        texts = batch.column("text").to_pylist()
        for k, spans in enumerate(batch.column("spans").to_pylist()):
            if not spans:
                continue
            first, start, stop = words.first[k], words.offsets[k], words.offsets[k + 1]
            kept, at = [], start
            for span in spans:
                kept.append(words.raw[at:words.starts[first + span["first"]]].tobytes())
                at = words.ends[first + span["last"] - 1]
            texts[k] = b"".join([*kept, words.raw[at:stop].tobytes()]).decode()
        columns = {name: batch.column(name) for name in batch.schema.names}
        yield pa.RecordBatch.from_pydict(columns | {"text": pa.array(texts, batch.schema.field("text").type)})


def cut_passages(scanned: DataFrame) -> DataFrame:
    """Documents from ``scan`` with the shared passages cut out of their texts."""
    return scanned.mapInArrow(_cutter, scanned.schema)


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words inside test windows, and which test items they come from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = scan(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["last"] - s["first"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))

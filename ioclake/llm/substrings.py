"""Removal of long strings that occur more than once in the corpus, byte by byte.

A byte goes if any string of ``LENGTH`` bytes that covers it also starts
somewhere else. Sorting all suffixes would move many times the corpus, so they
are taken in two steps. Every string has one cover position, the smallest hash of
a half-length string within it, and that depends on the string alone. Starts
next to each other with the same cover position form a block, and equal
blocks prove all their strings repeated. Only blocks whose cover string recurs
in other surroundings are looked into, first by groups of starts, then start by
start: the string that all starts of a group share rules out most groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake.llm import storage
from ioclake.llm.wordhash import BYTE_BASE, _BYTE_VALUES, flat_bytes, mix, pieces, powers

LENGTH = 400
GROUP = 16  # starts that are judged together before single ones
_PLACE = ["doc_id", "version"]
_PART = "cover long, content long, doc_id long, version int, first long, last long, lead int"

written = partial(storage.written, tidy=True)


class Substrings:
    """Hashes of any substrings of a batch of texts."""

    def __init__(self, texts: pa.Array):
        self.bytes, self.offsets = flat_bytes(texts)
        n = len(self.bytes)
        self.power = powers(n)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.bytes] * self.power[:n], out=self.sums[1:])
        self.inverse = np.uint64(pow(int(BYTE_BASE), -n, 1 << 64))

    def hash(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        value = (self.sums[stop] - self.sums[start]) * self.power[len(self.bytes) - start] * self.inverse
        return mix(value + (stop - start).astype(np.uint64))

    def covers(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Blocks of starts with one cover position: first start, last start, and cover position."""
        half = length // 2
        n = len(self.bytes) - half + 1
        at = np.arange(max(n, 0))
        hashes = self.hash(at, at + half)
        best, span, reach = at, 1, length - half + 1
        while span < reach:  # the position of the smallest hash among ``span`` positions, then twice as many
            step = min(span, reach - span)
            a, b = best[:len(best) - step], best[step:]
            best = np.where(hashes[b] < hashes[a], b, a)
            span += step
        text = np.searchsorted(self.offsets, np.arange(len(best)), "right") - 1
        starts = np.flatnonzero(np.arange(len(best)) + length <= self.offsets[text + 1])
        cover = best[starts]
        new = np.ones(len(starts), bool)
        new[1:] = (cover[1:] != cover[:-1]) | (starts[1:] != starts[:-1] + 1)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(starts))[:len(first)] - 1
        return starts[first], starts[last], cover[first]


def _parts(texts: Substrings, batch: pa.RecordBatch, shared: tuple[np.ndarray, np.ndarray], first: np.ndarray,
           last: np.ndarray, at: np.ndarray, length: int) -> pa.RecordBatch:
    """Rows of runs of starts with cover position ``at``: hashes of the ``shared`` string and of all their bytes, and the place."""
    text = np.searchsorted(texts.offsets, first, "right") - 1
    row, offset = pa.array(text), texts.offsets[text]
    return pa.RecordBatch.from_arrays(
        [pa.array(texts.hash(*shared).view(np.int64)), pa.array(texts.hash(first, last + length).view(np.int64)),
         *[batch.column(c).take(row) for c in _PLACE], pa.array(first - offset, pa.int64()),
         pa.array(last - offset, pa.int64()), pa.array((at - first).astype(np.int32))],
        names=["cover", "content", *_PLACE, "first", "last", "lead"])


def _blocks(length: int):
    """Function for mapInArrow: the blocks of each text."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 1 << 21):
            texts = Substrings(batch.column("text"))
            first, last, at = texts.covers(length)
            yield _parts(texts, batch, (at, at + length // 2), first, last, at, length)

    return emit


def _finer(length: int, step: int):
    """Function for mapInArrow: the wanted ``parts`` of each text, cut into groups of ``step`` starts.

    Groups are cut by the distance from the cover position, so equal strings fall
    into equal groups. What all strings of a full group share lies in the text
    even where the group is cut short.
    """
    half = length // 2

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 1 << 21):
            texts, parts = Substrings(batch.column("text")), batch.column("parts")
            text = np.repeat(np.arange(batch.num_rows), parts.value_lengths().to_numpy(zero_copy_only=False))
            first, last, lead = (parts.flatten().field(c).to_numpy().astype(np.int64) for c in ("first", "last", "lead"))
            cover, nearest = texts.offsets[text] + first + lead, lead - (last - first)
            groups = lead // step - nearest // step + 1
            for i in range(0, len(first), 1 << 14):
                part = np.repeat(np.arange(i, min(i + (1 << 14), len(first))), groups[i:i + (1 << 14)])
                number = np.arange(len(part)) - np.searchsorted(part, part) + nearest[part] // step
                at, near = cover[part], number * step
                far = np.minimum(near + step - 1, length - half)
                # A single start shares all with itself; its cover string makes a second hash to tell it by.
                shared = (at - near, at - far + length) if step > 1 else (at, at + half)
                yield _parts(texts, batch, shared, at - np.minimum(far, lead[part]), at - np.maximum(near, nearest[part]), at, length)

    return emit


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        texts, rows = batch.column("text").to_pylist(), []
        for text, spans in zip(texts, batch.column("spans").to_pylist()):
            data, removed, runs, kept, at = (text or "").encode(), 0, [], [], 0
            for start, stop in sorted((s["start"], s["stop"]) for s in spans or []):
                if runs and start <= runs[-1][1]:
                    runs[-1][1] = max(stop, runs[-1][1])
                else:
                    runs.append([start, stop])
            for start, stop in runs:
                kept.append(data[at:start])
                removed, at = removed + stop - start, stop
            kept.append(data[at:])
            rows.append((len(data), removed, len(runs), b"".join(kept)))
        n_bytes, removed, n_spans, kept = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n_bytes, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(n_spans, pa.int64()), pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def repeated_and_open(parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parts that occur elsewhere as a whole, and those that may share single strings with others.

    Equal parts share the same strings, so only one of each is left open.
    """
    # A written table on one side lets the other be split where a cover string is very frequent.
    covers = written(parts.groupBy("cover").agg(F.count(F.lit(1)).alias("n_cover")).where("n_cover > 1"), "covers")
    parts = written(parts.join(covers, "cover"), "shared_covers")
    place = F.struct(*_PLACE, "first", "last", "lead")
    contents = written(parts.groupBy("cover", "content", "n_cover").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("place"))
                       .where("n > 1 or n < n_cover"), "contents")
    repeated = parts.join(contents.where("n > 1").select("cover", "content"), ["cover", "content"], "left_semi")
    return repeated.select(*_PLACE, "first", "last"), contents.where("n < n_cover").select("place.*")


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes which also starts elsewhere.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts count
    as UTF-8 bytes, null as empty; strings don't reach from one text into the next,
    and all are judged on the texts as given. Returns one row per input row:
    ``doc_id, n_bytes, n_removed, n_spans`` (runs of removed bytes) and ``kept``,
    the remaining bytes, which can split a character. Repeated rows are documents
    of their own, so they remove each other's long texts.
    """
    docs = docs.select("doc_id", F.hash("text").alias("version"), "text")
    same = lambda other: docs["doc_id"].eqNullSafe(other["doc_id"]) & (docs["version"] == other["version"])
    blocks = docs.where(F.octet_length("text") >= length).mapInArrow(_blocks(length), _PART)
    repeated, unsettled = repeated_and_open(written(blocks, "blocks"))
    for step in (GROUP, 1):
        wanted = unsettled.groupBy(*_PLACE).agg(F.collect_list(F.struct("first", "last", "lead")).alias("parts"))
        once_each = docs.join(wanted, same(wanted)).select(docs["doc_id"], docs["version"], "text", "parts")
        more, unsettled = repeated_and_open(written(once_each.mapInArrow(_finer(length, step), _PART), "parts"))
        repeated = repeated.union(more)
    spans = repeated.groupBy(*_PLACE).agg(F.collect_list(
        F.struct(F.col("first").alias("start"), (F.col("last") + length).alias("stop"))).alias("spans"))
    return docs.join(spans, same(spans), "left").select(docs["doc_id"], "text", "spans").mapInArrow(
        _kept, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the corpus: its size, what repeated strings take away, and a digest of what is left."""
    found = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

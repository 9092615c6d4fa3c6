"""Removal of passages that repeat across or within documents, by content-defined chunks.

A gear rolling hash over the last bytes decides where a chunk ends, so equal
passages are cut alike wherever they stand, and an insertion moves no other
boundary. Chunks with the same digest are the same text; the first one in the
order of doc_id and position stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ioclake.llm.storage import written
from ioclake.llm.wordhash import _BYTE_VALUES, flat_bytes, mix, pieces, powers

BOUNDARY_BITS = 5    # a chunk ends at one byte in 2 ** BOUNDARY_BITS
LEAST_BYTES = 128    # shortest run of repeated chunks that is removed
_GEAR = (mix(np.arange(1000, 1256, dtype=np.uint64)) >> np.uint64(48)).astype(np.uint16)


def boundaries(data: np.ndarray) -> np.ndarray:
    """Whether a chunk ends behind each byte; depends on the 17 bytes up to it and the next one only."""
    rolling = _GEAR[data]
    for step in (1, 2, 4, 8):  # after these, each value covers 2, 4, 8 and 16 bytes
        rolling[step:] = rolling[step:] + (rolling[:-step] << np.uint16(step))
    end = rolling < np.uint16(1 << (16 - BOUNDARY_BITS))
    end[1:] &= ~end[:-1].copy()  # a run of one repeated byte is not cut at every byte
    end[:-1] &= (data[1:] & 0xC0) != 0x80  # characters stay whole
    return end


def _chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        data, offsets = flat_bytes(batch.column("text"))
        if not len(data):
            continue
        end = boundaries(data)
        for a in offsets[1:-1]:  # the first bytes of a text don't look back into the one before
            stop = min(a + 17, len(data))
            end[a:stop] = boundaries(data[a:min(stop + 1, len(data))])[:stop - a]
        end[offsets[1:][offsets[1:] > 0] - 1] = True
        ends = np.flatnonzero(end) + 1
        starts = np.concatenate([[0], ends[:-1]])
        text = np.searchsorted(offsets, starts, "right") - 1
        power = powers(len(data))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * power[:len(data)])])
        digest = mix((sums[ends] - sums[starts]) * power[len(data) - starts] * np.uint64(
            pow(int(power[1]), -len(data), 1 << 64)) + (ends - starts).astype(np.uint64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(digest.view(np.int64)), batch.column("doc_id").take(pa.array(text)),
             batch.column("version").take(pa.array(text)),
             pa.array(starts - offsets[text], pa.int64()), pa.array(ends - offsets[text], pa.int64())],
            names=["digest", "doc_id", "version", "start", "stop"])


def repeated_passages(docs: DataFrame, least: int = LEAST_BYTES) -> DataFrame:
    """Passages of at least ``least`` bytes whose chunks all occurred earlier.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``version`` (a checksum of the text, which tells repeated ids
    apart), the byte range ``start`` to ``stop``, and ``first_doc_id``, the
    document that keeps the passage's first chunk. A document without such
    passages has no row, nor have null and empty texts. Fully repeated rows count
    as one document.
    """
    texts = docs.select("doc_id", F.hash("text").alias("version"), "text")
    chunks = written(texts.mapInArrow(_chunked, "digest long, doc_id long, version int, start long, stop long"), "chunks")
    place = F.struct("doc_id", "version", "start")
    # Popular chunks are combined before the shuffle, and only repeated ones go on.
    repeated = (chunks.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                .where("first <> last").select("digest", "first"))
    copies = chunks.join(repeated, "digest").where(~place.eqNullSafe(F.col("first"))).select(
        "doc_id", "version", "start", "stop", F.col("first.doc_id").alias("first_doc_id")).distinct()
    in_text = Window.partitionBy("doc_id", "version").orderBy("start")
    opens = F.coalesce(F.col("start") != F.lag("stop").over(in_text), F.lit(True))
    return (copies.withColumn("opens", opens.cast("long")).withColumn("run", F.sum("opens").over(in_text))
            .groupBy("doc_id", "version", "run")
            .agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.min_by("first_doc_id", "start").alias("first_doc_id"))
            .where(F.col("stop") - F.col("start") >= least).drop("run"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        texts = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            if spans:
                data, kept, at = text.encode(), [], 0
                for span in sorted(spans, key=lambda s: s["start"]):
                    kept.append(data[at:span["start"]])
                    at = span["stop"]
                text = b"".join([*kept, data[at:]]).decode()
            texts.append(text)
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], names=["row", "text"])


def without_repeats(docs: DataFrame, least: int = LEAST_BYTES) -> DataFrame:
    """All columns of the documents as ``row``, and ``text`` without its repeated passages."""
    spans = (repeated_passages(docs, least).groupBy("doc_id", "version")
             .agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["text"].alias("text"))
    match = rows["row.doc_id"].eqNullSafe(spans["doc_id"]) & (F.hash(rows["text"]) == spans["version"])
    joined = rows.join(spans, match, "left").select("row", "text", "spans")
    return joined.mapInArrow(_cut, f"row {joined.schema['row'].dataType.simpleString()}, text string")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the corpus that repeat an earlier one: where they are, and which document keeps the text."""
    found = repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "start", "stop", (F.col("stop") - F.col("start")).alias("n_bytes"), "first_doc_id")

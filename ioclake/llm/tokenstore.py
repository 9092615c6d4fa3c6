"""Token-id store: documents as bit planes of token ids, compressed plane by plane.

A store is a folder with two Parquet tables:

``chunks``
    One row per chunk of whole documents: the shard (range of doc_id) and the
    chunk's position in it, the document ids and token counts, and the ids in
    blocks of ``BLOCK_IDS``. A block is transposed into bit planes (bit 0 of
    every id, then bit 1, and so on) and every plane is compressed with
    zstandard. Planes above the highest bit in use are left out.
``index``
    One row per chunk: where it starts in the whole id sequence, how many
    documents and ids it has, and the range of doc_id it covers.

Both are written by Spark's own committer, so a task that is lost and run
again leaves no partial or double output.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ioclake import session
from ioclake.llm.wordcache import encoder
from ioclake.llm.wordhash import pieces

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
BLOCK_IDS = 1 << 15
CHUNK_IDS = 1 << 19
ENCODE_BYTES = 1 << 20

_CHUNKS = pa.schema([
    ("shard", pa.int32()), ("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("n_tokens", pa.list_(pa.int64())), ("planes", pa.list_(pa.list_(pa.binary())))])
_CHUNKS_DDL = "shard int, chunk long, doc_ids array<long>, n_tokens array<long>, planes array<array<binary>>"


def to_planes(ids: np.ndarray, compressor) -> list[bytes]:
    """Compressed bit planes of a block of 32-bit ids, lowest bit first."""
    top = int(ids.max(initial=0)).bit_length()
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little", count=top)
    packed = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little")
    return [compressor.compress(plane.tobytes()) for plane in packed]


def from_planes(planes: list[bytes], n: int, decompressor) -> np.ndarray:
    """The ``n`` ids of a block written by ``to_planes``."""
    if not planes:
        return np.zeros(n, "<u4")
    packed = np.stack([np.frombuffer(decompressor.decompress(p), np.uint8) for p in planes])
    bits = np.zeros((n, 32), np.uint8)
    bits[:, :len(planes)] = np.unpackbits(packed, axis=1, bitorder="little", count=n).T
    return np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()


def _encoder(tokenizer_file: str, end_id: int):
    """Function for mapInArrow that turns the sorted documents of a shard into chunks."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import zstandard
        from pyspark import TaskContext

        words = encoder(tokenizer_file)
        compressor = zstandard.ZstdCompressor(level=1)
        shard, chunk = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        counts: list[int] = []
        parts: list[np.ndarray] = []
        held = 0

        def flush() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            planes = [to_planes(ids[i:i + BLOCK_IDS], compressor) for i in range(0, len(ids), BLOCK_IDS)]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], field.type) for v, field in zip([shard, chunk, doc_ids, counts, planes], _CHUNKS)],
                schema=_CHUNKS)

        try:
            for batch in pieces(batches, "text", ENCODE_BYTES):
                texts = [t or "" for t in batch.column("text").to_pylist()]
                for doc_id, one in zip(batch.column("doc_id").to_pylist(), words.encode(texts)):
                    ids = np.append(one, np.uint32(end_id))
                    doc_ids.append(doc_id)
                    counts.append(len(ids))
                    parts.append(ids)
                    held += len(ids)
                    if held >= CHUNK_IDS:
                        yield flush()
                        doc_ids, counts, parts, held, chunk = [], [], [], 0, chunk + 1
            if parts:
                yield flush()
        finally:
            words.forget()  # the worker lives on, and later steps need its memory

    return encode


def write_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode ``doc_id, text`` and write a store to the new folder ``path``.

    Documents are stored in ascending doc_id, those without id first; repeated
    ids stay separate documents, ordered by text. Null texts are empty and hold
    just the end id. Other columns are ignored. An empty input gives an empty store.
    """
    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select("doc_id", "text").repartitionByRange(shards, "doc_id", F.xxhash64("text"))
               .sortWithinPartitions("doc_id", F.xxhash64("text"), "text"))
    ordered.mapInArrow(_encoder(tokenizer_file, end_id), _CHUNKS_DDL).write.option(
        "compression", "none").parquet(f"{path}/chunks")
    sizes = (spark.read.schema(_CHUNKS_DDL).parquet(f"{path}/chunks")
             .select("shard", "chunk", F.size("doc_ids").cast("long").alias("n_docs"),
                     F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("n_ids"),
                     F.array_min("doc_ids").alias("first_doc_id"), F.array_max("doc_ids").alias("last_doc_id")))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shard, so this window and the broadcast are bounded by the number of shards.
    shard_starts = sizes.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))
    within = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    (sizes.join(F.broadcast(shard_starts), "shard")
     .withColumn("start", F.col("shard_start") + F.coalesce(F.sum("n_ids").over(within), F.lit(0)))
     .drop("shard_start").write.parquet(f"{path}/index"))


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import zstandard

    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        for row in batch.to_pylist():
            total = sum(row["n_tokens"])
            ids = np.concatenate([from_planes(p, min(BLOCK_IDS, total - i * BLOCK_IDS), decompressor)
                                  for i, p in enumerate(row["planes"])])
            ends = np.cumsum(row["n_tokens"])
            n = len(ends)
            yield pa.RecordBatch.from_arrays([
                pa.array([row["shard"]] * n, pa.int32()), pa.array([row["chunk"]] * n, pa.int64()),
                pa.array(row["doc_ids"], pa.int64()), pa.array(ends - row["n_tokens"], pa.int64()),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()),
                                         pa.array(ids, pa.uint32()).cast(pa.int64()))],
                names=["shard", "chunk", "doc_id", "offset", "ids"])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("ids")
        ids, ends = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4"), np.cumsum(lists.value_lengths())
        crcs = [zlib.crc32(part.tobytes()) for part in np.split(ids, ends[:-1])] if len(ends) else []
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(c) for c in ("shard", "chunk", "doc_id", "offset")],
             lists.value_lengths().cast(pa.int64()), pa.array(crcs, pa.int64())],
            names=["shard", "chunk", "doc_id", "offset", "n_tokens", "ids_crc32"])


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a store: ``shard, chunk, doc_id, offset`` in the chunk, and ``ids``."""
    return (spark.read.schema(_CHUNKS_DDL).parquet(f"{path}/chunks")
            .mapInArrow(_decode, "shard int, chunk long, doc_id long, offset long, ids array<long>"))


def summary(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: position in the whole id sequence, length and checksum of its ids."""
    # Decoded and summed up in one Python pass, so the ids themselves never enter the JVM.
    found = spark.read.schema(_CHUNKS_DDL).parquet(f"{path}/chunks").mapInArrow(
        lambda batches: _digest(_decode(batches)),
        "shard int, chunk long, doc_id long, offset long, n_tokens long, ids_crc32 long")
    index = spark.read.parquet(f"{path}/index").select("shard", "chunk", F.col("start").alias("chunk_start"))
    return found.join(index, ["shard", "chunk"]).select(
        "doc_id", (F.col("chunk_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write the documents to a new store in the shared folder and return its summary, read back from it."""
    path = session.job_table_path(docs.sparkSession, "token_store")
    write_store(docs, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return summary(docs.sparkSession, path)


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus, encoded, stored and read back."""
    return encode_documents(spark.read.parquet(f"{folder}/documents.parquet"))

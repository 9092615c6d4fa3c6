"""Build the ``feed_files`` and ``feed_docs`` tables from folders of feed files.

Each scan root is searched recursively for ``*.json`` and ``*.jsonl`` files.
A ``.json`` file is one document (``doc_no`` 0); a ``.jsonl`` file is read in
line mode, so a large file stays split across tasks, and every line is its own
document.  A line's ``doc_no`` is its position in the file: the offset of the
input split it belongs to, shifted left, plus its index within that split.
It is not dense but it orders the lines of a file.  A root that does not
exist becomes a ``feed_files`` row with a null path, and a file under two
overlapping roots is read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake import schemas

SPLIT_SHIFT = 1  # a line takes a byte at least, so a split has no more lines than bytes


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString().rstrip("/")


def file_path(uri: Column) -> Column:
    """Decoded path of a file URI; local files lose their ``file:`` scheme.

    ``+`` is escaped before decoding so that it stays a plus sign.
    """
    decoded = F.url_decode(F.regexp_replace(uri, r"\+", "%2B"))
    return F.regexp_replace(decoded, r"^file:(//)?", "")


def _outermost(roots: list[str]) -> list[str]:
    """Roots not inside another root, so that every file is read once."""
    return [r for r in roots if not any(o != r and r.startswith(o + "/") for o in roots)]


def _reader(spark: SparkSession, pattern: str):
    return (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern))


def read_feed_folders(spark: SparkSession, roots: list[str]) -> tuple[DataFrame, DataFrame]:
    """``(feed_files, feed_docs)`` for the files under ``roots``, with the declared schemas."""
    roots = list(dict.fromkeys(r.rstrip("/") or "/" for r in roots))
    existing = {r: _qualified(spark, r) for r in roots if _exists(spark, r)}
    missing = [r for r in roots if r not in existing]
    meta = F.col("_metadata")
    outer = _outermost(sorted(set(existing.values())))

    parts_docs = []
    parts_files = []
    if outer:
        whole = (_reader(spark, "*.json").option("wholetext", "true").text(*outer)
                 .select(file_path(meta.file_path).alias("source_file"), F.lit(0).cast("long").alias("doc_no"),
                         F.col("value").alias("content"), meta.file_modification_time.alias("landed_at")))
        lines = (_reader(spark, "*.jsonl").text(*outer)
                 .select(file_path(meta.file_path).alias("source_file"), meta.file_block_start.alias("split"),
                         F.monotonically_increasing_id().alias("row_id"), F.col("value").alias("content"),
                         meta.file_modification_time.alias("landed_at")))
        # Row ids are consecutive within one input split; one row per split gives its first id.
        starts = lines.groupBy("source_file", "split").agg(F.min("row_id").alias("first_id"))
        numbered = (lines.join(starts, ["source_file", "split"])
                    .select("source_file",
                            (F.shiftleft(F.col("split"), SPLIT_SHIFT) + F.col("row_id") - F.col("first_id"))
                            .alias("doc_no"), "content", "landed_at"))
        docs = whole.unionByName(numbered)
        parts_docs.append(docs)
        # The file list comes from a listing that never reads file contents.
        found = (_reader(spark, "*.{json,jsonl}").format("binaryFile").load(*outer)
                 .select(file_path(F.col("path")).alias("source_file"), F.col("length").alias("size_bytes"),
                         F.col("modificationTime").alias("modified_at")))
        for root in existing:
            prefix = F.concat(file_path(F.lit(existing[root])), F.lit("/"))
            parts_files.append(found.where(F.col("source_file").startswith(prefix))
                               .select(F.lit(root).alias("root"), "source_file", "size_bytes", "modified_at"))
    if missing:
        parts_files.append(spark.createDataFrame([(r, None, None, None) for r in missing], schemas.FEED_FILES))

    feed_files = _union(spark, parts_files, schemas.FEED_FILES)
    feed_docs = _union(spark, parts_docs, schemas.FEED_DOCS)
    return feed_files, feed_docs


def _union(spark: SparkSession, parts: list[DataFrame], schema) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])

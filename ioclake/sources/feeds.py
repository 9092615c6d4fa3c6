"""Feed selection: which landed documents a session reads, and in what order.

A scan root lists files (``feed_files``); a file is a feed when its name ends in
``.json`` or ``.jsonl`` (case-sensitive) and no component of its path is named
``output``.  A file listed under several overlapping roots counts once.  Feed
order compares paths component by component, so ``a/b.json`` precedes
``a.json``; as Spark arrays compare element-wise and strings by code point,
``split(path, '/')`` is the sort key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ioclake.operators.ranking import dense_rank_distinct

FEED_SUFFIXES = (".json", ".jsonl")
EXCLUDED_COMPONENT = "output"


def feed_order_key(path: Column) -> Column:
    """Sort key giving feed order: the path split into components."""
    return F.split(path, "/")


def is_feed_path(path: Column) -> Column:
    suffix = F.lit(False)
    for s in FEED_SUFFIXES:
        suffix = suffix | path.endswith(s)
    return path.isNotNull() & suffix & ~F.array_contains(F.split(path, "/"), EXCLUDED_COMPONENT)


def selected_files(feed_files: DataFrame) -> DataFrame:
    """Distinct feed paths found under existing roots (null paths are missing roots)."""
    return feed_files.where(is_feed_path(F.col("source_file"))).select("source_file").distinct()


def ranked_files(feed_files: DataFrame) -> DataFrame:
    """``(source_file, feed_rank)``: 1-based dense rank in feed order."""
    return dense_rank_distinct(selected_files(feed_files), feed_order_key(F.col("source_file")), "feed_rank")


def selected_docs(feed_files: DataFrame, feed_docs: DataFrame) -> DataFrame:
    """Rows of ``feed_docs`` whose file is selected; repeats are kept.

    Repeated landings of a document carry identical content, so downstream
    steps collapse them on small rows instead of shuffling the content here.
    The file list is one row per file; Spark broadcasts it when its measured
    size is under the broadcast threshold and shuffles otherwise.
    """
    return feed_docs.join(selected_files(feed_files), "source_file", "left_semi")


def scan_feeds(feed_files: DataFrame, feed_docs: DataFrame) -> DataFrame:
    """One row per distinct selected document with its file's feed rank."""
    docs = (selected_docs(feed_files, feed_docs)
            .groupBy("source_file", "doc_no")
            .agg(F.min("content").alias("content"), F.min("landed_at").alias("landed_at")))
    return (docs.join(ranked_files(feed_files), "source_file")
            .select("source_file", "doc_no", "content", "feed_rank", "landed_at"))

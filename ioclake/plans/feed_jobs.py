"""Jobs over the landed feeds: selection, routing, extraction and sightings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake import session
from ioclake.operators import extract, route
from ioclake.plans.pipeline import Inputs
from ioclake.sources import feeds

POS_COLUMNS = ["pos_doc", "pos_obj", "pos_term"]


def scan_feeds(spark: SparkSession, base: str) -> DataFrame:
    """Documents a session reads: feed files under existing roots, outside output
    folders, each path once, with the file's rank in feed order."""
    t = Inputs(spark, base)
    return feeds.scan_feeds(t.feed_files, t.feed_docs).select("source_file", "doc_no", "content", "feed_rank")


def routed_documents(t: Inputs) -> DataFrame:
    """One row per selected document with its format; repeats collapse on small rows."""
    return t.selected(
        t.routed()
        .select("source_file", "doc_no", "format", "invalid_reason",
                F.octet_length("content").cast("long").alias("n_bytes"), "landed_at")
        .groupBy("source_file", "doc_no")
        .agg(F.first("format").alias("format"), F.first("invalid_reason").alias("invalid_reason"),
             F.first("n_bytes").alias("n_bytes"), F.min("landed_at").alias("landed_at")))


def route_feeds(spark: SparkSession, base: str) -> DataFrame:
    """Label each selected document ``stix``, ``json`` or ``invalid``."""
    return routed_documents(Inputs(spark, base)).select("source_file", "doc_no", "format")


def invalid_documents(spark: SparkSession, base: str) -> DataFrame:
    """Write the quarantine table: documents that cannot be parsed or used, with a reason."""
    path = session.folder_output_path(spark, base, "invalid_documents")
    quarantine(Inputs(spark, base)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def quarantine(t: Inputs) -> DataFrame:
    return (routed_documents(t).where(F.col("format") == route.FORMAT_INVALID)
            .select("source_file", "doc_no", "n_bytes", F.col("invalid_reason").alias("reason")))


def extract_json_iocs(spark: SparkSession, base: str) -> DataFrame:
    """Hash and IPv4 string values of generic JSON documents, in document order."""
    t = Inputs(spark, base)
    return t.selected(extract.extract_json_iocs(t.routed()).distinct())


def select_indicators(spark: SparkSession, base: str) -> DataFrame:
    """Indicator objects with a pattern, unnested from bundles."""
    t = Inputs(spark, base)
    return t.selected(extract.select_indicators(t.routed()).distinct())


def extract_iocs(spark: SparkSession, base: str) -> DataFrame:
    """Candidates of all four types from mixed feeds, one row per occurrence."""
    return Inputs(spark, base).candidates(distinct=True).select(*extract.CANDIDATE_COLUMNS)


def dedupe_sightings(spark: SparkSession, base: str) -> DataFrame:
    """One sighting per file, type and case-folded value, first spelling and position."""
    return Inputs(spark, base).sightings().select("source_file", "ioc_type", "ioc_key", "ioc", *POS_COLUMNS)


def extract_hash_iocs(spark: SparkSession, base: str) -> DataFrame:
    """Hash-only extraction: the file hashes of each feed, deduplicated per file."""
    s = Inputs(spark, base).sightings()
    return s.where(F.col("ioc_type") == "hash").select("source_file", "ioc_key", "ioc", *POS_COLUMNS)


def queryable_sightings(spark: SparkSession, base: str) -> DataFrame:
    """Sightings that can be looked up, with the lookup endpoint."""
    return Inputs(spark, base).queryable().select("source_file", "ioc_type", "ioc_key", "ioc", "endpoint")


def ja3_sightings(spark: SparkSession, base: str) -> DataFrame:
    """JA3 fingerprints per file with the number of files carrying each one."""
    ja3 = Inputs(spark, base).sightings().where(F.col("ioc_type") == "ja3")
    spread = ja3.groupBy("ioc_key").agg(F.count(F.lit(1)).alias("n_files"))
    return ja3.join(spread, "ioc_key").select("source_file", "ioc_key", "ioc", "n_files")


def type_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Values seen under two or more indicator types across all files."""
    s = Inputs(spark, base).sightings()
    return (s.groupBy("ioc_key")
            .agg(F.array_sort(F.collect_set("ioc_type")).alias("types"), F.count(F.lit(1)).alias("n_sightings"))
            .where(F.size("types") >= 2))


def feed_profile_of(t: Inputs) -> DataFrame:
    counts = (t.sightings().groupBy("source_file")
              .agg(F.count(F.lit(1)).alias("n_iocs"), F.count_if(F.col("ioc_type") == "ja3").alias("n_ja3")))
    files = feeds.selected_files(t.feed_files)
    return (files.join(counts, "source_file", "left")
            .select("source_file", F.coalesce("n_iocs", F.lit(0)).alias("n_iocs"),
                    F.coalesce("n_ja3", F.lit(0)).alias("n_ja3"))
            .withColumn("status", F.when(F.col("n_iocs") > 0, F.lit("processed")).otherwise(F.lit("skipped"))))


def feed_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per selected file: distinct indicators, JA3 count and processed/skipped status."""
    return feed_profile_of(Inputs(spark, base))


def daily_feed_volume(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC landing day: documents, invalid documents, files, files not seen before and distinct indicators."""
    t = Inputs(spark, base)
    docs = routed_documents(t).withColumn("day", F.to_date("landed_at"))
    per_day = (docs.groupBy("day")
               .agg(F.count(F.lit(1)).alias("n_docs"),
                    F.count_if(F.col("format") == route.FORMAT_INVALID).alias("n_invalid"),
                    F.count_distinct("source_file").alias("n_files")))
    new_files = (docs.groupBy("source_file").agg(F.min("day").alias("day"))
                 .groupBy("day").agg(F.count(F.lit(1)).alias("n_new_files")))
    doc_day = docs.select("source_file", F.col("doc_no").alias("pos_doc"), "day")
    keys = (t.candidates().select("source_file", "pos_doc", "ioc_type", "ioc_key").distinct()
            .join(doc_day, ["source_file", "pos_doc"])
            .select("day", "ioc_type", "ioc_key").distinct()
            .groupBy("day").agg(F.count(F.lit(1)).alias("n_keys")))
    return (per_day.join(new_files, "day", "left").join(keys, "day", "left")
            .select("day", "n_docs", "n_invalid", "n_files", F.coalesce("n_new_files", F.lit(0)).alias("n_new_files"),
                    F.coalesce("n_keys", F.lit(0)).alias("n_keys")))


def feed_sightings_load(spark: SparkSession, base: str) -> DataFrame:
    """Batch load: feed files -> sightings table, invalid documents -> quarantine table.

    Both tables are overwritten, so a rerun over the same input writes the same
    rows.  Returns the sightings read back.
    """
    t = Inputs(spark, base)
    sightings_path = session.folder_output_path(spark, base, "sightings")
    quarantine_path = session.folder_output_path(spark, base, "quarantine")
    table = (t.sightings().join(t.ranked_files(), "source_file")
             .withColumn("endpoint", extract.endpoint_for(F.col("ioc_type")))
             .select("source_file", "feed_rank", "ioc_type", "ioc_key", "ioc", "endpoint", *POS_COLUMNS))
    table.write.mode("overwrite").parquet(sightings_path)
    quarantine(t).write.mode("overwrite").parquet(quarantine_path)
    return (spark.read.parquet(sightings_path)
            .select("source_file", "feed_rank", "ioc_type", "ioc_key", "ioc", "endpoint"))

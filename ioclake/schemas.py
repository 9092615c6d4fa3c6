"""Declared schemas of the landed tables and of the result record."""

from __future__ import annotations

from pyspark.sql import types as T

FEED_DOCS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("doc_no", T.LongType()),
    T.StructField("content", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

FEED_FILES = T.StructType([
    T.StructField("root", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

LOOKUP_REPORTS = T.StructType([
    T.StructField("endpoint", T.StringType()),
    T.StructField("ioc_key", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("transport_error", T.StringType()),
])

HASH_SUBMISSIONS = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
])

STIX_PATTERNS = T.StructType([
    T.StructField("pattern_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("pattern", T.StringType()),
    T.StructField("pattern_type", T.StringType()),
    T.StructField("revoked", T.BooleanType()),
    T.StructField("created", T.TimestampType()),
])

TABLES = {
    "feed_docs": FEED_DOCS,
    "feed_files": FEED_FILES,
    "lookup_reports": LOOKUP_REPORTS,
    "hash_submissions": HASH_SUBMISSIONS,
    "stix_patterns": STIX_PATTERNS,
}

# Nested parts of the result record.
ENGINE_DETECTION = T.StructType([
    T.StructField("engine", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("result", T.StringType()),
])

PE_SECTION = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("entropy", T.DoubleType()),
    T.StructField("raw_size", T.LongType()),
])

# The 44 record keys in their published order.
RECORD_FIELDS = [
    "source", "ioc", "ioc_type", "malicious", "confidence", "raw_score", "tags",
    "first_seen", "last_seen", "source_url", "query_success", "error",
    "md5", "sha1", "sha256", "vhash", "ssdeep", "tlsh", "authentihash",
    "size", "type_description", "type_tag", "type_extension", "magic", "names",
    "times_submitted", "last_submission_date", "reputation", "total_votes",
    "popular_threat_classification", "engine_detections", "pe_info", "signature_info",
    "exiftool", "trid", "sandbox_verdicts",
    "asn", "as_owner", "country", "continent", "network", "regional_internet_registry", "whois",
    "source_file",
]

# Report fields exported on indicators as custom properties (md5 .. whois).
CUSTOM_PROPERTY_FIELDS = RECORD_FIELDS[RECORD_FIELDS.index("md5"):RECORD_FIELDS.index("whois") + 1]

# Columns the pipeline adds to the record.
ADDED_FIELDS = ["ioc_key", "cache_hit", "error_kind"]

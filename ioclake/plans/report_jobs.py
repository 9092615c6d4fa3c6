"""Jobs over landed lookup responses: normalization, cache and report analytics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake import session
from ioclake.operators import enrich, normalize
from ioclake.plans.pipeline import Inputs
from ioclake.sources import reports

CACHE_COLUMNS = ["endpoint", "ioc_key", "cached", "fetched_at", "error_kind", "malicious", "raw_score"]


def scan_reports(spark: SparkSession, base: str) -> DataFrame:
    """Distinct landed attempts with keys folded to lower case."""
    return reports.scan_reports(Inputs(spark, base).lookup_reports)


def classify_responses(spark: SparkSession, base: str) -> DataFrame:
    """Error taxonomy of each attempt from its transport and HTTP outcome."""
    r = normalize.classify_responses(reports.scan_reports(Inputs(spark, base).lookup_reports))
    return r.select("endpoint", "ioc_key", "fetched_at", "http_status", "error_kind", "error")


def normalize_reports(spark: SparkSession, base: str) -> DataFrame:
    """One fixed-schema outcome per attempt, never failing the job."""
    return Inputs(spark, base).normalized_attempts().select(
        "endpoint", "ioc_key", "fetched_at", "query_success", "error_kind", "malicious", "raw_score",
        "first_seen", "last_seen", "n_detections")


def _successes(t: Inputs) -> DataFrame:
    return t.distinct_records().where(F.col("query_success"))


def score_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Verdict and detection ratio of each successful report."""
    return _successes(Inputs(spark, base)).select(
        "endpoint", "ioc_key", "fetched_at", "n_malicious", "n_suspicious", "n_harmless", "n_undetected",
        "malicious", "raw_score")


def resolve_seen_times(spark: SparkSession, base: str) -> DataFrame:
    """First-seen, last-seen and last-submission times of each successful report."""
    return _successes(Inputs(spark, base)).select(
        "endpoint", "ioc_key", "fetched_at", "first_seen", "last_seen",
        F.col("submitted_at").alias("last_submission_date"))


def engine_detections(spark: SparkSession, base: str) -> DataFrame:
    """Engines flagging each successful report, with their 1-based position in the response."""
    s = _successes(Inputs(spark, base))
    rows = s.select("endpoint", "ioc_key", "fetched_at",
                    F.posexplode(normalize.engine_entries(F.col("body"))).alias("i", "e"))
    return (rows.where(F.col("e.value.category").isin(normalize.FLAGGED_CATEGORIES))
            .select("endpoint", "ioc_key", "fetched_at", (F.col("i") + 1).cast("int").alias("det_no"),
                    F.col("e.key").alias("engine"), F.col("e.value.category").alias("category"),
                    F.col("e.value.result").alias("result")))


def pe_features(spark: SparkSession, base: str) -> DataFrame:
    """Executable features of successful file reports that carry a non-empty block."""
    s = _successes(Inputs(spark, base)).where((F.col("endpoint") == "files") & F.col("pe_info").isNotNull())
    return s.select("ioc_key", "fetched_at", "pe_info.imphash", "pe_info.compile_timestamp",
                    "pe_info.machine_type", "pe_info.entry_point", "pe_info.sections", "pe_info.imported_libraries")


def signature_summary(spark: SparkSession, base: str) -> DataFrame:
    """Code-signing details of successful file reports, keys renamed with underscores."""
    s = _successes(Inputs(spark, base)).where((F.col("endpoint") == "files") & F.col("signature_info").isNotNull())
    return s.select("ioc_key", "fetched_at", "signature_info.verified", "signature_info.signers",
                    "signature_info.counter_signers", "signature_info.signing_date")


def normalize_file_reports(spark: SparkSession, base: str) -> DataFrame:
    """File-report record fields of successful file and certificate hash lookups."""
    s = _successes(Inputs(spark, base)).where(F.col("endpoint") == "files")
    return s.select("ioc_key", "fetched_at", *normalize.FILE_STRING_FIELDS[:7], "size",
                    *normalize.FILE_STRING_FIELDS[7:], "names", "times_submitted", "tags", "reputation")


def normalize_ip_reports(spark: SparkSession, base: str) -> DataFrame:
    """Network-owner record fields of successful IPv4 lookups."""
    s = _successes(Inputs(spark, base)).where(F.col("endpoint") == "ip_addresses")
    return s.select("ioc_key", "fetched_at", "asn", *normalize.IP_STRING_FIELDS, "tags", "reputation", "md5")


def build_cache(spark: SparkSession, base: str) -> DataFrame:
    """One outcome per endpoint and key: earliest success, else latest failure."""
    return Inputs(spark, base).cache().select(
        "endpoint", "ioc_key", "cached", "fetched_at", "error_kind", "malicious", "raw_score",
        "first_seen", "last_seen")


def report_cache_load(spark: SparkSession, base: str) -> DataFrame:
    """Batch load: landed responses -> normalized records table and cache table.

    Both tables are overwritten on a rerun.  Returns the cache read back.
    """
    t = Inputs(spark, base)
    records_path = session.folder_output_path(spark, base, "report_records")
    cache_path = session.folder_output_path(spark, base, "report_cache")
    records = t.normalized_attempts().select(
        "endpoint", "ioc_key", "fetched_at", "http_status", "query_success", "error_kind", "error",
        "malicious", "raw_score", "first_seen", "last_seen", "n_detections", "tags", "body")
    records.write.mode("overwrite").parquet(records_path)
    stored = spark.read.parquet(records_path)
    enrich.build_cache(stored, keep_order=True).write.mode("overwrite").parquet(cache_path)
    return spark.read.parquet(cache_path).select(*CACHE_COLUMNS)


MERGE_START = dt.datetime(2024, 2, 15, tzinfo=dt.timezone.utc)
MERGE_SPLIT = dt.datetime(2024, 3, 10, tzinfo=dt.timezone.utc)


def merge_report_cache(spark: SparkSession, base: str) -> DataFrame:
    """Build the cache from reports before 2024-02-15, then upsert two later batches
    (split at 2024-03-10) in time order; the second batch is merged twice to show
    that a repeated merge changes nothing.  Returns the final cache table."""
    t = Inputs(spark, base)
    records = t.records().select("endpoint", "ioc_key", "fetched_at", "query_success", "error_kind",
                                 "malicious", "raw_score", "first_seen", "last_seen", "body")
    start = F.lit(MERGE_START).cast("timestamp")
    split = F.lit(MERGE_SPLIT).cast("timestamp")
    batches = [records.where(F.col("fetched_at") < start),
               records.where((F.col("fetched_at") >= start) & (F.col("fetched_at") < split)),
               records.where(F.col("fetched_at") >= split)]
    root = session.folder_output_path(spark, base, "merged_cache")
    path = f"{root}/v0"
    enrich.build_cache(batches[0], keep_order=True).write.mode("overwrite").parquet(path)
    for version, batch in enumerate([batches[1], batches[2], batches[2]], start=1):
        merged = enrich.merge_cache(spark.read.parquet(path), batch)
        path = f"{root}/v{version}"
        merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*CACHE_COLUMNS)


def error_kind_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Attempts and distinct keys per endpoint and outcome, successes included."""
    r = Inputs(spark, base).normalized_attempts()
    outcome = F.when(F.col("query_success"), F.lit("success")).otherwise(F.col("error_kind"))
    return (r.groupBy("endpoint", outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("n_attempts"), F.count_distinct("ioc_key").alias("n_keys")))


def report_attempt_history(spark: SparkSession, base: str) -> DataFrame:
    """Per looked-up key: attempts, failures by kind, first success and last attempt."""
    r = Inputs(spark, base).normalized_attempts()
    kind = F.col("error_kind")
    return (r.groupBy("endpoint", "ioc_key")
            .agg(F.count(F.lit(1)).alias("n_attempts"),
                 F.count_if(F.col("query_success")).alias("n_success"),
                 F.count_if(kind == "rate_limited").alias("n_rate_limited"),
                 F.count_if(kind == "not_found").alias("n_not_found"),
                 F.count_if(kind == "network").alias("n_network"),
                 F.min(F.when(F.col("query_success"), F.col("fetched_at"))).alias("first_success_at"),
                 F.max("fetched_at").alias("last_attempt_at")))


def _cached_successes(t: Inputs, columns: list[str]) -> DataFrame:
    return enrich.successes(t.cache(["fetched_at", "query_success", "malicious", *columns]))


def engine_hit_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per engine: cached successful reports it flagged malicious or suspicious."""
    c = _cached_successes(Inputs(spark, base), ["engine_detections"])
    rows = c.select("malicious", F.explode("engine_detections").alias("d"))
    return (rows.groupBy(F.col("d.engine").alias("engine"))
            .agg(F.count_if(F.col("d.category") == "malicious").alias("n_malicious"),
                 F.count_if(F.col("d.category") == "suspicious").alias("n_suspicious"),
                 F.count_if(F.col("malicious")).alias("n_on_malicious")))


def imported_library_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per imported library: cached executables importing it, and how many are malicious."""
    c = _cached_successes(Inputs(spark, base), ["pe_info"]).where(F.col("endpoint") == "files")
    rows = c.select("endpoint", "ioc_key", "malicious",
                    F.explode(F.array_distinct("pe_info.imported_libraries")).alias("library"))
    return (rows.groupBy("library")
            .agg(F.count(F.lit(1)).alias("n_files"), F.count_if(F.col("malicious")).alias("n_malicious")))


def tag_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per endpoint and tag: cached successful reports carrying it, by verdict."""
    c = _cached_successes(Inputs(spark, base), ["tags"])
    rows = c.select("endpoint", "malicious", F.explode(F.array_distinct("tags")).alias("tag"))
    return (rows.groupBy("endpoint", "tag")
            .agg(F.count(F.lit(1)).alias("n_reports"), F.count_if(F.col("malicious")).alias("n_malicious")))


def signed_malicious_files(spark: SparkSession, base: str) -> DataFrame:
    """Malicious cached file reports carrying code-signing details."""
    c = _cached_successes(Inputs(spark, base), ["raw_score", "signature_info"])
    return (c.where((F.col("endpoint") == "files") & F.col("malicious") & F.col("signature_info").isNotNull())
            .select("ioc_key", "signature_info.verified", "signature_info.signers",
                    "signature_info.signing_date", "raw_score"))


AGE_BUCKETS = [(7, "0-7 days"), (30, "8-30 days"), (90, "31-90 days")]
OLDEST_BUCKET = "over 90 days"


def cache_staleness(spark: SparkSession, base: str) -> DataFrame:
    """Cached successes by age of the chosen report at the session time, per
    endpoint, with the malicious ones: the cache never refreshes a success, so
    this shows which keys deserve a fresh lookup."""
    from ioclake.plans.pipeline import SESSION_AS_OF
    as_of = F.to_timestamp(F.lit(SESSION_AS_OF.replace("T", " ").replace("Z", "")))
    c = enrich.successes(Inputs(spark, base).cache())
    age = F.datediff(as_of, F.col("fetched_at"))
    bucket = F.lit(OLDEST_BUCKET)
    for limit, name in reversed(AGE_BUCKETS):
        bucket = F.when(age <= limit, F.lit(name)).otherwise(bucket)
    return (c.groupBy("endpoint", bucket.alias("age_bucket"))
            .agg(F.count(F.lit(1)).alias("n_keys"), F.count_if(F.col("malicious")).alias("n_malicious"),
                 F.min("fetched_at").alias("oldest_fetched_at")))

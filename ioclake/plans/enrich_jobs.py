"""Jobs joining feed sightings to the lookup cache, and their analytics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake import session
from ioclake.operators import enrich, export, extract, overlap, parts, ranking, timeline
from ioclake.plans.feed_jobs import feed_profile_of, quarantine
from ioclake.plans.pipeline import SESSION_AS_OF, SESSION_NAME, Inputs, full_results
from ioclake.sources import feeds
from ioclake.sources.feeds import feed_order_key

RESULT_KEY = ["source_file", "ioc_type", "ioc_key"]


def enrich_sightings(spark: SparkSession, base: str) -> DataFrame:
    """Every queryable sighting with its cached outcome (``not_fetched`` when none landed)."""
    e = Inputs(spark, base).enriched()
    return e.select(*RESULT_KEY, "source", "query_success", "error_kind", "malicious", "raw_score")


def lookup_schedule(spark: SparkSession, base: str, workers: int = 4, seconds_between: int = 15) -> DataFrame:
    """When to ask for each indicator that still needs a lookup, and with which of the ``workers``' API keys.

    Lookups follow the indicators' first sightings. Each worker starts one request every
    ``seconds_between`` seconds. The schedule is written as a table for the fetcher, and returned.
    """
    t = Inputs(spark, base)
    first = F.min(F.struct(parts.feed_position().alias("place"), "ioc")).alias("first")
    pending = (t.queryable().groupBy(*enrich.CACHE_KEY).agg(first)
               .join(enrich.successes(t.cache()).select(*enrich.CACHE_KEY), enrich.CACHE_KEY, "left_anti")
               .select(*enrich.CACHE_KEY, "first.ioc", "first.place"))
    numbered = ranking.running_totals(pending, "place", seq=F.lit(1).cast("long"))
    turn = F.floor((F.col("seq") - 1) / workers)
    start = F.unix_seconds(F.to_timestamp(F.lit(SESSION_AS_OF)))
    path = session.folder_output_path(spark, base, "lookup_schedule")
    numbered.select(*enrich.CACHE_KEY, "ioc", "seq", (F.pmod(F.col("seq") - 1, F.lit(workers)) + 1).cast("int").alias("worker"),
                    F.timestamp_seconds(start + turn * seconds_between).alias("start_at")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def lookup_worklist(spark: SparkSession, base: str) -> DataFrame:
    """Indicators still needing a lookup; written as the work-list table and returned."""
    t = Inputs(spark, base)
    path = session.folder_output_path(spark, base, "worklist")
    enrich.lookup_worklist(t.queryable(), t.cache()).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def attribute_reuse(spark: SparkSession, base: str) -> DataFrame:
    """Enriched sightings split into first lookups and cache hits."""
    r = Inputs(spark, base).results()
    return r.select(*RESULT_KEY, "ioc", "query_success", "cache_hit", "source_url")


def malicious_ioc_spread(spark: SparkSession, base: str) -> DataFrame:
    """Malicious indicators in the feeds with their detection ratio and number of files."""
    return malicious_spread_of(Inputs(spark, base))


def malicious_spread_of(t: Inputs) -> DataFrame:
    # Sightings shrink to one row per indicator first, so a popular one meets the cache once.
    first = F.min(F.struct(feed_order_key(F.col("source_file")).alias("order"), F.col("ioc").alias("ioc")))
    keys = t.queryable().groupBy("ioc_type", "ioc_key", "endpoint").agg(first.alias("first"), F.count(F.lit(1)).alias("n_files"))
    malicious = enrich.successes(t.cache()).where("malicious").select(*enrich.CACHE_KEY, "raw_score")
    return keys.join(malicious, enrich.CACHE_KEY).select("ioc_type", "ioc_key", "first.ioc", "raw_score", "n_files")


def verdict_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Per type: sightings that are malicious, benign, or failed by error kind."""
    e = Inputs(spark, base).enriched()
    outcome = (F.when(F.col("query_success") & F.col("malicious"), F.lit("malicious"))
               .when(F.col("query_success"), F.lit("benign"))
               .otherwise(F.col("error_kind")))
    return (e.groupBy("ioc_type", outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("n_results"), F.count_distinct("ioc_key").alias("n_keys")))


def feed_verdict_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per feed file: results, malicious results, failures and malicious share of successes."""
    e = Inputs(spark, base).enriched()
    agg = (e.groupBy("source_file")
           .agg(F.count(F.lit(1)).alias("n_results"),
                F.count_if(F.col("query_success") & F.col("malicious")).alias("n_malicious"),
                F.count_if(~F.col("query_success")).alias("n_failed")))
    successes = F.col("n_results") - F.col("n_failed")
    return agg.withColumn("malicious_share", F.try_divide(F.col("n_malicious").cast("double"), successes))


def feed_pair_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of feed files sharing malicious indicators, with the count and the
    Jaccard index of their malicious key sets, to spot mirrored feeds."""
    e = Inputs(spark, base).enriched()
    rows = e.where(F.col("query_success") & F.col("malicious")).select("source_file", "ioc_type", "ioc_key")
    return overlap.pair_overlap(rows, ["ioc_type", "ioc_key"], file_col="source_file")


def feed_timeliness(spark: SparkSession, base: str) -> DataFrame:
    """Per feed file: queryable indicators it carries, how many of them other files
    carry too, and how many of those shared ones it carried first (earliest
    landed document, ties by feed order), to rank feeds by lead time.

    The first file of each key is a grouped minimum joined back, so a key
    carried by every feed never lands in one task.
    """
    t = Inputs(spark, base)
    cands = t.selected(extract.extract_iocs(t.routed(), types=extract.QUERYABLE_TYPES, carry=("landed_at",)))
    landed = cands.groupBy("source_file", "ioc_type", "ioc_key").agg(F.min("landed_at").alias("landed_at"))
    firsts = (landed.groupBy("ioc_type", "ioc_key")
              .agg(F.count(F.lit(1)).alias("n_files"),
                   F.min(F.struct("landed_at", feed_order_key(F.col("source_file")).alias("order"),
                                  F.col("source_file").alias("file"))).alias("first")))
    marked = (landed.join(firsts, ["ioc_type", "ioc_key"])
              .select("source_file", (F.col("n_files") > 1).alias("shared"),
                      (F.col("first.file") == F.col("source_file")).alias("is_first")))
    per_file = (marked.groupBy("source_file")
                .agg(F.count(F.lit(1)).alias("n_keys"), F.count_if("shared").alias("n_shared"),
                     F.count_if(F.col("shared") & F.col("is_first")).alias("n_first")))
    return per_file.withColumn("first_share", F.try_divide(F.col("n_first").cast("double"), F.col("n_shared")))


def _successful_keys(t: Inputs, columns: list[str]) -> DataFrame:
    """Distinct successful ``(ioc_type, ioc_key)`` of the sightings with cached record columns."""
    keys = t.queryable().select("ioc_type", "ioc_key", "endpoint").distinct()
    cache = enrich.successes(t.cache(["fetched_at", "query_success", "malicious", *columns]))
    return keys.join(cache, enrich.CACHE_KEY)


def _most_frequent(df: DataFrame, group: str, col: str) -> DataFrame:
    counts = df.where(F.col(col).isNotNull()).groupBy(group, col).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy(group).agg(F.min(F.struct((-F.col("_n")).alias("n"), F.col(col).alias("v"))).alias("_b"))
    return best.select(group, F.col("_b.v").alias(col))


def asn_exposure(spark: SparkSession, base: str) -> DataFrame:
    """Per autonomous system: IPv4 addresses seen in feeds, malicious ones, owner and country."""
    keys = _successful_keys(Inputs(spark, base), ["asn", "as_owner", "country"]).where(F.col("ioc_type") == "ip")
    totals = keys.groupBy("asn").agg(F.count(F.lit(1)).alias("n_ips"),
                                     F.count_if(F.col("malicious")).alias("n_malicious"))
    owner = _most_frequent(keys, "asn", "as_owner").withColumnRenamed("asn", "owner_asn")
    country = _most_frequent(keys, "asn", "country").withColumnRenamed("asn", "country_asn")
    return (totals.join(owner, totals["asn"].eqNullSafe(owner["owner_asn"]), "left")
            .join(country, totals["asn"].eqNullSafe(country["country_asn"]), "left")
            .select("asn", "as_owner", "country", "n_ips", "n_malicious"))


def file_type_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Per file type tag: hashes seen in feeds, malicious ones, and their lower median size."""
    keys = _successful_keys(Inputs(spark, base), ["type_tag", "size"]).where(F.col("ioc_type").isin("hash", "cert_hash"))
    counts = (keys.groupBy("type_tag")
              .agg(F.count(F.lit(1)).alias("n_keys"), F.count_if(F.col("malicious")).alias("n_malicious")))
    median = ranking.lower_median(keys, ["type_tag"], "size", "median_size").withColumnRenamed("type_tag", "_tag")
    return (counts.join(median, counts["type_tag"].eqNullSafe(median["_tag"]), "left")
            .select("type_tag", "n_keys", "n_malicious", F.col("median_size").cast("long").alias("median_size")))


def threat_label_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per suggested threat label of cached file reports: keys and feed sightings carrying it."""
    t = Inputs(spark, base)
    cache = enrich.successes(t.cache(["fetched_at", "query_success", "popular_threat_classification"]))
    label = F.when(F.schema_of_variant(F.try_variant_get("popular_threat_classification", "$.suggested_threat_label",
                                                         "variant")) == "STRING",
                   F.try_variant_get("popular_threat_classification", "$.suggested_threat_label", "string"))
    labelled = (cache.where(F.col("endpoint") == "files").select("endpoint", "ioc_key", label.alias("label"))
                .where(F.col("label").isNotNull()))
    sightings = (t.queryable().groupBy("endpoint", "ioc_key").agg(F.count(F.lit(1)).alias("n")))
    return (labelled.join(sightings, enrich.CACHE_KEY, "left")
            .groupBy("label").agg(F.count(F.lit(1)).alias("n_keys"),
                                  F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_sightings")))


# ---------------------------------------------------------------- export

def indicators_of(t: Inputs, columns: list[str] | None = None) -> DataFrame:
    res = full_results(t) if columns is None else t.results(columns)
    return export.to_indicators(res, SESSION_AS_OF)


INDICATOR_COLUMNS = ["fetched_at", "query_success", "error_kind", "malicious", "raw_score", "first_seen",
                     "last_seen", "tags"]


def to_indicators(spark: SparkSession, base: str) -> DataFrame:
    """STIX 2.1 indicators of successful results with a verdict."""
    i = indicators_of(Inputs(spark, base), INDICATOR_COLUMNS)
    return i.select(*RESULT_KEY, "id", "pattern", "name", "description", "indicator_types", "labels")


def validity_windows(spark: SparkSession, base: str) -> DataFrame:
    """Validity window of each exported indicator."""
    i = indicators_of(Inputs(spark, base), INDICATOR_COLUMNS)
    return i.select(*RESULT_KEY, "valid_from", "valid_until", "created", "modified")


def active_indicators(spark: SparkSession, base: str) -> DataFrame:
    """How many exported indicators are valid at the same time, day by day, so that receivers can size watch lists."""
    keys = _successful_keys(Inputs(spark, base), ["first_seen", "last_seen"])
    exported = keys.withColumn("ioc", F.col("ioc_key")).where(export.exportable(keys))
    return timeline.active_by_day(exported.withColumns(export.validity_window(SESSION_AS_OF)))


def custom_properties(spark: SparkSession, base: str) -> DataFrame:
    """Non-empty report fields exported on each indicator as ``x_vt_*`` properties."""
    return export.custom_properties(indicators_of(Inputs(spark, base)), RESULT_KEY)


def result_records(spark: SparkSession, base: str) -> DataFrame:
    """The full result record per queryable sighting (44 fields plus ioc_key, cache_hit, error_kind)."""
    from ioclake import schemas
    return full_results(Inputs(spark, base)).select(*schemas.RECORD_FIELDS, *schemas.ADDED_FIELDS)


def write_result_log(spark: SparkSession, base: str) -> DataFrame:
    """Write the JSON-lines result log of the session and return it read back."""
    t = Inputs(spark, base)
    path = session.folder_output_path(spark, base, "logs", SESSION_NAME)
    export.write_result_log(full_results(t), path)
    return export.read_result_log(spark, path)


def write_bundles(spark: SparkSession, base: str, shards: int = 1) -> DataFrame:
    """Write the session's STIX bundle(s) and return per-shard object counts read back."""
    t = Inputs(spark, base)
    path = session.folder_output_path(spark, base, "bundles", SESSION_NAME)
    res = full_results(t)
    export.write_bundles(res, export.to_indicators(res, SESSION_AS_OF), path, SESSION_NAME, SESSION_AS_OF, shards)
    return export.read_bundle_counts(spark, path)


def bundle_parts(spark: SparkSession, base: str, limit: int = 1_000_000) -> DataFrame:
    """Write the session's indicators as bundles of at most ``limit`` bytes, for receivers that refuse large uploads.

    Returns the indicators found in the written parts, with their position, part and its size.
    """
    t = Inputs(spark, base)
    path = session.folder_output_path(spark, base, "bundle_parts", SESSION_NAME)
    items = t.keep("bundle_items", parts.bundle_items(indicators_of(t)))
    positions = parts.write_parts(items, not t.queryable().isEmpty(), path, SESSION_NAME, SESSION_AS_OF, limit)
    return (parts.read_parts(spark, path).join(positions.select("id", "position"), "id")
            .join(items.select("id", *RESULT_KEY), "id").select(*RESULT_KEY, "position", "part", "part_bytes"))


# ---------------------------------------------------------------- session

SUMMARY_COLUMNS = ["files_processed", "files_skipped", "lookups", "cache_hits", "results", "indicators",
                   "ja3_total"]


def _counter_row(df: DataFrame, **counters: Column) -> DataFrame:
    """One row holding the given counters and zero for every other summary column."""
    return df.agg(*[(counters[c] if c in counters else F.lit(0)).cast("long").alias(c) for c in SUMMARY_COLUMNS])


def session_summary_of(t: Inputs, results: DataFrame, indicators: DataFrame) -> DataFrame:
    """The session counters from the feed profile, the results and the indicators.

    Each source gives a one-row aggregate; the rows are stacked and summed, so
    the counters meet without a join.
    """
    profile = _counter_row(feed_profile_of(t),
                           files_processed=F.count_if(F.col("status") == "processed"),
                           files_skipped=F.count_if(F.col("status") == "skipped"),
                           ja3_total=F.coalesce(F.sum("n_ja3"), F.lit(0)))
    counts = _counter_row(results, lookups=F.count_if(~F.col("cache_hit")),
                          cache_hits=F.count_if(F.col("cache_hit")), results=F.count(F.lit(1)))
    n_ind = _counter_row(indicators, indicators=F.count(F.lit(1)))
    stacked = profile.unionByName(counts).unionByName(n_ind)
    return stacked.agg(*[F.sum(c).cast("long").alias(c) for c in SUMMARY_COLUMNS])


def session_summary(spark: SparkSession, base: str) -> DataFrame:
    """The session counters: files processed/skipped, lookups, hits, results, indicators, JA3."""
    t = Inputs(spark, base)
    res = t.results(INDICATOR_COLUMNS)
    return session_summary_of(t, res, export.to_indicators(res, SESSION_AS_OF))


def write_session(t: Inputs, out: str, as_of: str = SESSION_AS_OF, name: str = SESSION_NAME,
                  identity: export.Identity = export.TOOL) -> tuple[DataFrame, DataFrame]:
    """Write a session's results, result log and bundle below ``out``, replacing an earlier run of it.

    Returns the results read back, and their indicators.
    """
    full_results(t).write.mode("overwrite").parquet(f"{out}/results")
    stored = t.spark.read.parquet(f"{out}/results")
    indicators = export.to_indicators(stored, as_of)
    export.write_result_log(stored, f"{out}/log")
    export.write_bundles(stored, indicators, f"{out}/bundle", name, as_of, identity=identity)
    return stored, indicators


def folder_enrichment_session(spark: SparkSession, base: str) -> DataFrame:
    """The whole session over every scan root: extract, enrich, write the result log,
    one bundle, the lookup work list and the quarantine; return the counters.

    Bad documents and reports become quarantine rows or failure records; a run
    with no selected file writes nothing and reports zeros.
    """
    t = Inputs(spark, base)
    if feeds.selected_files(t.feed_files).isEmpty():
        # Nothing to read: the session ends without writing any output.
        zeros = [tuple(0 for _ in SUMMARY_COLUMNS)]
        return spark.createDataFrame(zeros, ", ".join(f"{c} bigint" for c in SUMMARY_COLUMNS))
    out = session.folder_output_path(spark, base, "sessions", SESSION_NAME)
    stored, indicators = write_session(t, out)
    enrich.lookup_worklist(t.queryable(), t.cache()).write.mode("overwrite").parquet(f"{out}/worklist")
    quarantine(t).write.mode("overwrite").parquet(f"{out}/quarantine")
    return session_summary_of(t, stored, indicators)

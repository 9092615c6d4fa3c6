"""Lookup cache, enrichment of sightings and attribution of lookups and hits.

The cache holds one outcome per ``(endpoint, ioc_key)``: the earliest success,
never refreshed by a later one; a key with no success carries its latest
failure and does not count as cached.  Enrichment is a left join of sightings
to the cache; it never drops or multiplies sightings.  Attribution marks, for a
successful key, the sighting in the earliest file (feed order) as the lookup
and every other sighting as a cache hit that inherits its spelling.

Every "first" is an aggregate (``min`` / ``min_by``) joined back on the key,
not a window over the key: aggregates combine map-side, so an indicator that
recurs in a third of all rows never lands whole in one task, and the joins
are planned by the optimizer (broadcast under the size threshold, otherwise
sort-merge with adaptive skew splitting).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ioclake.operators.extract import endpoint_for
from ioclake.operators.normalize import REPORT_RECORD_COLUMNS, SERVICE
from ioclake.sources.feeds import feed_order_key

CACHE_KEY = ["endpoint", "ioc_key"]
VERDICT_COLUMNS = ["fetched_at", "query_success", "error_kind", "malicious", "raw_score", "first_seen", "last_seen"]

# Report-service pages by indicator type.
REPORT_URL_PATHS = {"hash": "file", "cert_hash": "file", "ip": "ip-address"}
REPORT_URL_PREFIX = "https://www.virustotal.com/gui/"


def _outcome_order() -> Column:
    """Sort key of attempts within a key: successes by earliest time, then
    failures by latest time; ties by the smaller body in code-point order."""
    success = F.col("query_success")
    micros = F.unix_micros(F.col("fetched_at"))
    return F.struct(F.when(success, F.lit(0)).otherwise(F.lit(1)).alias("rank"),
                    F.when(success, micros).otherwise(-micros).alias("time"),
                    F.col("body").alias("body"))


def _carry(columns: list[str] | None) -> list[str]:
    carry = [c for c in (columns or VERDICT_COLUMNS) if c not in CACHE_KEY]
    return carry if "query_success" in carry else ["query_success", *carry]


def _fold(candidates: DataFrame, carry: list[str], keep_order: bool) -> DataFrame:
    """Best candidate per key; ``candidates`` has the key, ``r`` (record) and ``o`` (order)."""
    folded = candidates.groupBy(*CACHE_KEY).agg(F.min_by("r", "o").alias("r"), F.min("o").alias("o"))
    cols = [*CACHE_KEY, F.col("r.query_success").alias("cached"), *[F.col(f"r.{c}").alias(c) for c in carry]]
    if keep_order:
        cols.append(F.col("o").alias("cache_order"))
    return folded.select(*cols)


def build_cache(records: DataFrame, columns: list[str] | None = None, keep_order: bool = False) -> DataFrame:
    """One row per ``(endpoint, ioc_key)`` with ``cached`` and the chosen record.

    ``columns`` picks the record columns to carry (default: verdict columns);
    pass :data:`FULL_RECORD` for the whole record.  ``keep_order`` keeps the
    ordering key (``cache_order``) so that later batches can be merged in.
    """
    carry = _carry(columns)
    candidates = records.select(*CACHE_KEY, F.struct(*carry).alias("r"), _outcome_order().alias("o"))
    return _fold(candidates, carry, keep_order)


def build_cache_by_digest(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """:func:`build_cache` without moving a single body, plus ``tied``.

    Attempts of the same instant are told apart by a digest of their bodies. Where
    different bodies compete for a key's row, ``tied`` is true and the choice is
    arbitrary; such keys, which are rare, need :func:`build_cache`.
    """
    carry = _carry(columns)
    order, digest = _outcome_order(), F.xxhash64("body")
    by = lambda last: F.struct(order["rank"].alias("rank"), order["time"].alias("time"), last.alias("last"))
    # The smallest digest of the best instant, and the largest as the smallest complement.
    folded = (records.select(*CACHE_KEY, F.struct(*carry).alias("r"), by(digest).alias("o"), by(F.bitwise_not(digest)).alias("p"))
              .groupBy(*CACHE_KEY).agg(F.min_by("r", "o").alias("r"), F.min("o").alias("o"), F.min("p").alias("p")))
    return folded.select(*CACHE_KEY, F.col("r.query_success").alias("cached"), *[F.col(f"r.{c}").alias(c) for c in carry],
                         (F.col("o.last") != F.bitwise_not(F.col("p.last"))).alias("tied"))


def merge_cache(cache: DataFrame, batch_records: DataFrame) -> DataFrame:
    """Upsert newly landed normalized attempts into a cache kept with ``keep_order``.

    A cache row is the best attempt of its key so far, so folding it together
    with the batch's attempts under the same ordering gives the cache over all
    attempts: an earlier success replaces a later one, a failure-only key takes
    its first success or the later failure, new keys are inserted.  Merging a
    batch a second time changes nothing.
    """
    carry = [c for c in cache.columns if c not in CACHE_KEY + ["cached", "cache_order"]]
    old = cache.select(*CACHE_KEY, F.struct(*carry).alias("r"), F.col("cache_order").alias("o"))
    new = batch_records.select(*CACHE_KEY, F.struct(*carry).alias("r"), _outcome_order().alias("o"))
    return _fold(old.unionByName(new), carry, keep_order=True)


FULL_RECORD = ["fetched_at", "query_success", "error_kind", *REPORT_RECORD_COLUMNS, "n_detections"]


def successes(cache: DataFrame) -> DataFrame:
    return cache.where(F.col("cached"))


def enrich_sightings(queryable: DataFrame, cache: DataFrame) -> DataFrame:
    """Attach the cached outcome to every queryable sighting.

    A cached success gives ``query_success`` true; failures only give the latest
    failure's ``error_kind``; no report at all gives ``not_fetched``.  Record
    columns other than the outcome are null unless the key is cached.
    """
    record_cols = [c for c in cache.columns if c not in CACHE_KEY + ["cached", "query_success", "error_kind"]]
    joined = queryable.join(cache, CACHE_KEY, "left")
    hit = F.coalesce(F.col("cached"), F.lit(False))
    out = joined.select(
        *queryable.columns,
        F.lit(SERVICE).alias("source"),
        hit.alias("query_success"),
        F.when(hit, F.lit(None).cast("string"))
         .otherwise(F.coalesce(F.col("error_kind"), F.lit("not_fetched"))).alias("error_kind"),
        *[F.when(hit, F.col(c)).alias(c) if c not in ("tags", "names", "engine_detections", "trid")
          else F.when(hit, F.col(c)).otherwise(F.array().cast(cache.schema[c].dataType)).alias(c)
          for c in record_cols],
    )
    return out


def report_url(ioc_type: Column, ioc: Column) -> Column:
    segment = F.lit(None).cast("string")
    for t, path in REPORT_URL_PATHS.items():
        segment = F.when(ioc_type == t, F.lit(path)).otherwise(segment)
    return F.concat(F.lit(REPORT_URL_PREFIX), segment, F.lit("/"), ioc, F.lit("/detection"))


def attribute_reuse(queryable: DataFrame, cache: DataFrame) -> DataFrame:
    """Enriched sightings as lookups and cache hits; hits inherit the first sighting's spelling.

    The first sighting of a successful ``(ioc_type, ioc_key)`` is the one in the
    earliest file by feed order.  Failed sightings are lookups with their own
    spelling and no report link.

    The first sightings are found before the cache is joined, as all sightings of
    a key have its outcome.  So no shuffle or sort holds a record once per
    sighting, of which a popular indicator has one in most files.
    """
    first = (queryable.groupBy("ioc_type", "ioc_key")
             .agg(F.min(F.struct(feed_order_key(F.col("source_file")).alias("order"),
                                 F.col("ioc").alias("ioc"), F.col("source_file").alias("file"))).alias("first")))
    known = queryable.join(first, ["ioc_type", "ioc_key"], "left")
    success = F.col("query_success")
    ioc = F.when(success, F.col("first.ioc")).otherwise(F.col("ioc"))
    return (enrich_sightings(known, cache)
            .withColumn("cache_hit", success & (F.col("source_file") != F.col("first.file")))
            .withColumn("ioc", ioc)
            .withColumn("source_url", F.when(success, report_url(F.col("ioc_type"), F.col("ioc"))))
            .drop("first"))


def lookup_worklist(queryable: DataFrame, cache: DataFrame) -> DataFrame:
    """Distinct queryable indicators with no cached success, with the last error
    (``not_fetched`` when nothing landed) and the number of files carrying them."""
    keys = (queryable.groupBy("ioc_type", "ioc_key", "endpoint")
            .agg(F.count(F.lit(1)).alias("n_files")))
    pending = keys.join(successes(cache).select(*CACHE_KEY), CACHE_KEY, "left_anti")
    failures = cache.where(~F.col("cached")).select(*CACHE_KEY, F.col("error_kind").alias("last_error_kind"))
    return (pending.join(failures, CACHE_KEY, "left")
            .select("ioc_type", "ioc_key", "endpoint",
                    F.coalesce(F.col("last_error_kind"), F.lit("not_fetched")).alias("last_error_kind"),
                    "n_files"))


__all__ = ["build_cache", "merge_cache", "enrich_sightings", "attribute_reuse", "lookup_worklist",
           "report_url", "FULL_RECORD", "VERDICT_COLUMNS", "endpoint_for"]

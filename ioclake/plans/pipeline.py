"""Composition of the operators over one folder of landed tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake import session
from ioclake.operators import enrich, extract, normalize, route
from ioclake.sources import feeds, reports
from ioclake.sources.tables import read_table

SESSION_AS_OF = "2024-04-01T00:00:00Z"
SESSION_NAME = "session_20240401_000000"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it yields fewer partitions than cores.

    Parsing and regular-expression work on a table stored as one large row
    group would otherwise run in a single task.  A scan of many files or row
    groups already has enough partitions and is left as it is, so large inputs
    never pay this shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


class Inputs:
    """Tables and derived frames of one folder.

    Tables and per-row steps are lazy plans.  The two intermediate tables that
    several steps of one job read -- sightings and the lookup cache -- are
    written once to the shared checkpoint folder the first time they are asked
    for, so extraction and normalization run once per job however many joins
    and aggregates reuse them, and lineage stays short if an executor is lost.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = session.configure(spark)
        self.base = base
        self._frames: dict[tuple, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    def _checkpointed(self, key: tuple, build, partition_by: str | None = None) -> DataFrame:
        """Write ``build()`` once as Parquet under the shared checkpoint folder and read it back.

        A written table cuts the lineage like ``checkpoint()``, and it is
        compressed and columnar: later reads prune columns, and its file sizes
        give the optimizer true statistics for choosing join strategies.
        """
        if key not in self._frames:
            path = session.job_table_path(self.spark, "_".join(str(k) for k in key[:1]))
            with session.unsorted_partitions(self.spark):
                build().write.mode("overwrite").parquet(path, partitionBy=partition_by)
            self._frames[key] = self.spark.read.parquet(path)
        return self._frames[key]

    def keep(self, name: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """``df`` written once for this job, under a name of its own."""
        return self._checkpointed((name,), lambda: df, partition_by)

    def with_frames(self, feed_files: DataFrame, sightings: DataFrame, cache: DataFrame) -> Inputs:
        """The same folder as seen by a session that knows only these files, sightings and lookup outcomes."""
        other = Inputs(self.spark, self.base)
        other.feed_files = feed_files
        carried = tuple(c for c in cache.columns if c not in (*enrich.CACHE_KEY, "cached"))
        other._frames = {("sightings",): sightings, ("cache", carried): cache}
        return other

    @cached_property
    def feed_files(self) -> DataFrame:
        return self.table("feed_files")

    @cached_property
    def feed_docs(self) -> DataFrame:
        return spread(self.table("feed_docs"))

    @cached_property
    def lookup_reports(self) -> DataFrame:
        return spread(self.table("lookup_reports"))

    @cached_property
    def hash_submissions(self) -> DataFrame:
        return self.table("hash_submissions")

    @cached_property
    def stix_patterns(self) -> DataFrame:
        return self.table("stix_patterns")

    # ---------------------------------------------------------- feeds
    def routed(self) -> DataFrame:
        """Documents at feed paths with their parsed value and format (repeats kept).

        Pass what is made of them through ``selected``: choosing files on those
        small rows keeps the documents' text out of the join's shuffle.
        """
        return route.route_feeds(self.feed_docs.where(feeds.is_feed_path(F.col("source_file"))))

    def selected(self, rows: DataFrame) -> DataFrame:
        """Rows whose ``source_file`` is a selected file."""
        # The files are distinct, so this equals a semi-join, which the optimizer
        # would move below the extraction again.
        return rows.join(feeds.selected_files(self.feed_files), "source_file").select(*rows.columns)

    def candidates(self, distinct: bool = False) -> DataFrame:
        return self.selected(extract.extract_iocs(self.routed(), distinct=distinct))

    def sightings(self) -> DataFrame:
        """dedupe_sightings over all selected documents (checkpointed once per job)."""
        return self._checkpointed(("sightings",), lambda: self.selected(
            extract.dedupe_sightings(extract.extract_iocs(self.routed()))))

    def queryable(self) -> DataFrame:
        return extract.queryable_sightings(self.sightings())

    def ranked_files(self) -> DataFrame:
        return feeds.ranked_files(self.feed_files)

    # ---------------------------------------------------------- reports
    def records(self) -> DataFrame:
        """Normalized attempts; repeated landings are kept (the cache ignores them)."""
        return normalize.normalize_reports(reports.fold_report_keys(self.lookup_reports))

    def normalized_attempts(self) -> DataFrame:
        """Normalized attempts of distinct landed rows, as a lazy plan (for jobs
        that do not filter on normalized columns)."""
        return normalize.normalize_reports(reports.scan_reports(self.lookup_reports))

    def distinct_records(self) -> DataFrame:
        """Normalized attempts of distinct landed rows, written once per job.

        Written rather than left lazy: a filter on a normalized column (such
        as ``query_success``) would otherwise be rewritten into the whole
        normalization expression and pushed below the deduplication, where it
        runs on every raw row before being computed again above it.
        """
        def build() -> DataFrame:
            return self.normalized_attempts().drop("report")
        return self._checkpointed(("records",), build)

    def cache(self, columns: list[str] | None = None) -> DataFrame:
        """build_cache carrying ``columns`` of the record (checkpointed once per job and column set)."""
        wanted = tuple(columns or enrich.VERDICT_COLUMNS)
        for (kind, *carried), frame in self._frames.items():
            if kind == "cache" and set(wanted) <= set(carried[0]):
                # A cache already built for this job carries these columns: project it.
                keep = [*enrich.CACHE_KEY, "cached", *[c for c in frame.columns if c in wanted]]
                return frame.select(*keep)
        found = self._checkpointed(("cache_by_digest", wanted), lambda: enrich.build_cache_by_digest(self.records(), columns))
        tied = found.where("tied").select(*enrich.CACHE_KEY)
        if tied.isEmpty():
            self._frames["cache", wanted] = found.drop("tied")
            return self._frames["cache", wanted]
        settled = enrich.build_cache(self.records().join(tied, enrich.CACHE_KEY, "left_semi"), columns)
        return self._checkpointed(("cache", wanted), lambda: found.where("not tied").drop("tied").unionByName(settled))

    # ---------------------------------------------------------- enrichment
    def enriched(self, columns: list[str] | None = None) -> DataFrame:
        return enrich.enrich_sightings(self.queryable(), self.cache(columns))

    def results(self, columns: list[str] | None = None) -> DataFrame:
        return enrich.attribute_reuse(self.queryable(), self.cache(columns))


def full_results(inputs: Inputs) -> DataFrame:
    """Results with the whole 44-field record plus ``ioc_key``, ``cache_hit`` and ``error_kind``."""
    res = inputs.results(enrich.FULL_RECORD)
    return res.withColumn("error", F.when(F.col("error_kind") == "not_fetched",
                                          F.lit("No report has landed for this indicator."))
                          .otherwise(F.col("error")))

"""Order of open lookups by their chance of turning out malicious."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ioclake.operators import enrich, ranking

PRIOR_LOOKUPS = 50  # a file's own share of malicious indicators counts as much as the overall one after so many lookups


def rank_lookups(queryable: DataFrame, cache: DataFrame) -> DataFrame:
    """Indicators without a cached success, with ``score`` and ``priority`` from 1.

    Feeds differ in how much of what they carry is malicious. Each file is rated
    by its indicators with a known verdict, drawn towards the overall share when
    they are few, and an indicator scores the mean rating of the files that carry
    it. Without any verdict, all score one half.
    """
    known = enrich.successes(cache).select(*enrich.CACHE_KEY, F.col("malicious").cast("double").alias("bad"))
    overall = known.agg(F.avg("bad")).first()[0]
    overall = 0.5 if overall is None else overall
    carried = queryable.select("source_file", *enrich.CACHE_KEY).distinct().join(known, enrich.CACHE_KEY, "left")
    rating = (F.coalesce(F.sum("bad"), F.lit(0.0)) + PRIOR_LOOKUPS * overall) / (F.count("bad") + PRIOR_LOOKUPS)
    ratings = carried.groupBy("source_file").agg(rating.alias("rating"))
    # Rounded, as sums of the same ratings can differ in their last digits.
    scored = (carried.where("bad is null").join(ratings, "source_file").groupBy(*enrich.CACHE_KEY)
              .agg(F.round(F.avg("rating"), 9).alias("score")))
    ordered = scored.withColumn("place", F.struct((-F.col("score")).alias("falling"), *enrich.CACHE_KEY))
    return ranking.running_totals(ordered, "place", priority=F.lit(1).cast("long")).drop("place")

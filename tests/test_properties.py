"""Properties of the whole pipeline: round trips and independence from partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from ioclake.operators import extract
from ioclake.plans import enrich_jobs, feed_jobs
from tests.conftest import data_dir

# A certificate hash is exported as a file hash, so it re-imports as one.
REIMPORTED_TYPE = {"hash": "hash", "ip": "ip", "cert_hash": "hash"}


def test_exported_patterns_reextract_to_their_keys(spark):
    indicators = enrich_jobs.to_indicators(spark, data_dir("sf0.01"))
    rows = indicators.select(F.monotonically_increasing_id().alias("n"), "ioc_type", "ioc_key", "pattern")
    collected = {(r.n, r.ioc_type, r.ioc_key) for r in rows.collect()}
    assert collected, "no indicators to check"
    reextracted = {}
    for r in extract.extract_pattern_iocs(rows.withColumnRenamed("ioc_type", "exported_type"),
                                          ["n", "exported_type", "ioc_key"]).collect():
        reextracted.setdefault(r.n, []).append((r.exported_type, r.ioc_key, r.ioc_type, r.ioc.lower()))
    assert set(reextracted) == {n for n, _, _ in collected}
    for items in reextracted.values():
        assert len(items) == 1
        exported_type, key, found_type, found_key = items[0]
        assert found_type == REIMPORTED_TYPE[exported_type]
        assert found_key == key


def test_sightings_do_not_depend_on_partitioning(spark):
    base = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "7", "31"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(tuple(r) for r in feed_jobs.dedupe_sightings(spark, base).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]

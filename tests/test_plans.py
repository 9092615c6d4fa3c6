"""Plan checks: no job pairs rows without a key, evaluates Python row by row, or
gathers an unbounded input into one partition."""

from __future__ import annotations

import inspect
import re

import pytest

from ioclake.plans import feed_jobs, pipeline
from tests.conftest import data_dir

FORBIDDEN = [
    "CartesianProduct",         # every row paired with every row
    "BroadcastNestedLoopJoin",  # a join without an equality key
    "BatchEvalPython",          # row-at-a-time Python UDF
    "ArrowEvalPython",          # scalar pandas UDF in the hot path
]
# Everything gathered into one partition must already be one row per partition:
# the partial result of a global aggregate, or per-partition counts (ranking offsets).
BOUNDED_INPUTS = ("Aggregate(keys=[], ", "Aggregate(keys=[_rank_part")


def _unbounded_gathers(plan: str) -> list[str]:
    lines = [line.strip(" :+-") for line in plan.split("\n")]
    return [lines[i + 1][:120] for i, line in enumerate(lines[:-1])
            if "Exchange SinglePartition" in line and not any(b in lines[i + 1] for b in BOUNDED_INPUTS)]


def test_intermediate_tables_have_clean_plans(spark):
    from ioclake.operators import enrich, extract
    from ioclake.plans.pipeline import Inputs
    t = Inputs(spark, data_dir("sf0.001"))
    for name, df in [("sightings", extract.dedupe_sightings(t.candidates())),
                     ("cache", enrich.build_cache(t.records(), enrich.FULL_RECORD)),
                     ("records", t.normalized_attempts())]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        for node in FORBIDDEN:
            assert node not in plan, f"{name}: {node}"
        assert _unbounded_gathers(plan) == [], name


def test_document_text_stays_out_of_shuffles(spark, monkeypatch, scratch_dir):
    """However large the list of files, only what was extracted moves to be joined with it."""
    folder = f"{scratch_dir}/one_feed"
    spark.range(1).selectExpr("'a.json' as source_file").write.parquet(f"{folder}/feed_files.parquet")
    spark.range(1).selectExpr("'a.json' as source_file", "1L as doc_no", "'[]' as content", "current_timestamp() as landed_at"
                              ).write.parquet(f"{folder}/feed_docs.parquet")
    monkeypatch.setattr(pipeline, "spread", lambda df: df)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (feed_jobs.route_feeds, feed_jobs.extract_iocs, feed_jobs.extract_json_iocs, feed_jobs.select_indicators):
            plan = job(spark, folder)._jdf.queryExecution().explainString(
                spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
            moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
            assert moved and not any(re.search(r"\b(content|doc)#", columns) for columns in moved)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_records_are_not_shuffled_once_per_sighting(spark):
    """A popular indicator is in most files, so its record must only meet its sightings in the last join."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        results = pipeline.full_results(pipeline.Inputs(spark, data_dir("sf0.001")))
        plan = results._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
        assert any("exiftool#" in columns for columns in moved)
        assert not any("exiftool#" in columns and "source_file#" in columns for columns in moved)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)

"""Jobs over time against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from ioclake.plans import enrich_jobs, feed_jobs
from ioclake.plans.pipeline import Inputs
from tests.conftest import data_dir

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def carried(spark):
    """``{(ioc_type, ioc_key): {(source_file, doc_no): landed_at}}``, and the first landing of every document."""
    folder = data_dir("sf0.001")
    landed = {}
    for r in spark.read.parquet(f"{folder}/feed_docs.parquet").select("source_file", "doc_no", "landed_at").collect():
        landed[r.source_file, r.doc_no] = min(r.landed_at, landed.get((r.source_file, r.doc_no), r.landed_at))
    documents = defaultdict(dict)
    for r in feed_jobs.extract_iocs(spark, folder).collect():
        documents[r.ioc_type, r.ioc_key][r.source_file, r.pos_doc] = landed[r.source_file, r.pos_doc]
    return documents, landed


def test_active_indicators(spark):
    folder = data_dir("sf0.001")
    key = ["source_file", "ioc_type", "ioc_key"]
    windows = {}
    for r in enrich_jobs.to_indicators(spark, folder).join(enrich_jobs.validity_windows(spark, folder), key).collect():
        windows[r.ioc_type, r.ioc_key] = (r.valid_from[:10], r.valid_until and r.valid_until[:10], r.indicator_types == ["malicious-activity"])
    days = sorted({d for start, end, _ in windows.values() for d in (start, end) if d})
    expected = []
    for day in days:
        active = [bad for start, end, bad in windows.values() if start <= day and not (end and end <= day)]
        expected.append((day, sum(w[0] == day for w in windows.values()), sum(w[1] == day for w in windows.values()), len(active), sum(active)))
    found = enrich_jobs.active_indicators(spark, folder).withColumn("day", F.col("day").cast("string")).orderBy("day")
    assert expected and [tuple(r) for r in found.collect()] == expected

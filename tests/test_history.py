"""Changes over time and engine agreement, on small made-up tables with the expected rows written out."""

from __future__ import annotations

import datetime as dt
import json

from ioclake.plans import enrich_jobs

FILE = "/feeds/a.jsonl"


def day(n, hour=0):
    return dt.datetime(2024, 1, n, hour)


def test_spread_counts_files_and_keeps_the_first_spelling(spark, tmp_path):
    key = "ab" * 16
    docs = [("/feeds/b.json", 0, json.dumps([key]), day(1)), ("/feeds/a.json", 0, json.dumps([key.upper()]), day(2))]
    spark.createDataFrame(docs, "source_file string, doc_no long, content string, landed_at timestamp").write.parquet(
        f"{tmp_path}/feed_docs.parquet")
    spark.createDataFrame([("/feeds", d[0], 1, day(1)) for d in docs],
                          "root string, source_file string, size_bytes long, modified_at timestamp").write.parquet(
        f"{tmp_path}/feed_files.parquet")
    body = json.dumps({"data": {"attributes": {"last_analysis_stats": {"malicious": 3, "harmless": 1}}}})
    spark.createDataFrame([("files", key, day(3), 200, body, None)], "endpoint string, ioc_key string, "
                          "fetched_at timestamp, http_status int, body string, transport_error string").write.parquet(
        f"{tmp_path}/lookup_reports.parquet")
    assert [tuple(r) for r in enrich_jobs.malicious_ioc_spread(spark, str(tmp_path)).collect()] == [
        ("hash", key, key.upper(), 0.75, 2)]

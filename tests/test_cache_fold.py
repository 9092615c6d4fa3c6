"""The lookup cache chooses among attempts without moving their bodies."""

from __future__ import annotations

import datetime as dt
import re

from ioclake import schemas
from ioclake.operators import enrich
from ioclake.plans import report_jobs
from ioclake.plans.pipeline import Inputs


def reports(spark, base):
    """Made-up attempts: different and equal bodies of one instant, an earlier success, and failures only."""
    at = lambda day: dt.datetime(2024, 1, day)
    body = '{"data": {"attributes": {"last_analysis_stats": {"malicious": %d, "harmless": 1}}}}'
    rows = [("files", "tied", at(2), 200, body % 5, None), ("files", "TIED", at(2), 200, body % 3, None),
            ("files", "tied", at(3), 200, body % 1, None),
            ("files", "same", at(2), 200, body % 4, None), ("files", "same", at(2), 200, body % 4, None),
            ("files", "early", at(1), 404, "", None), ("files", "early", at(2), 200, body % 6, None), ("files", "early", at(4), 200, body % 7, None),
            ("files", "failed", at(1), 404, "", None), ("files", "failed", at(5), 429, "", None), ("files", "failed", at(5), None, None, "reset")]
    spark.createDataFrame(rows, schemas.LOOKUP_REPORTS).write.parquet(f"{base}/lookup_reports.parquet")
    return base


def test_the_smallest_body_wins_among_reports_of_one_instant(spark, tmp_path):
    base = reports(spark, str(tmp_path))
    assert {r.ioc_key: r.tied for r in enrich.build_cache_by_digest(Inputs(spark, base).records()).collect()} == {
        "tied": True, "same": False, "early": False, "failed": True}
    found = {r.ioc_key: (r.cached, r.error_kind, r.raw_score) for r in report_jobs.build_cache(spark, base).collect()}
    assert found == {"tied": (True, None, 0.75), "same": (True, None, 0.8), "early": (True, None, 0.8571),
                     "failed": (False, "network", None)}


def test_bodies_stay_out_of_the_shuffle(spark, tmp_path):
    records = Inputs(spark, reports(spark, str(tmp_path))).records()
    plan = enrich.build_cache_by_digest(records)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning", plan)
    assert moved and not any(re.search(r"\bbody#", columns) for columns in moved)

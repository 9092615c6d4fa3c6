"""Rules that are easy to get wrong, each with a row written out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ioclake.operators import extract, normalize, route
from ioclake.plans import enrich_jobs, feed_jobs, report_jobs
from tests.conftest import data_dir

REPORT = "endpoint string, ioc_key string, fetched_at timestamp, http_status int, body string, transport_error string"


def normalized(spark, endpoint, **attributes):
    body = json.dumps({"data": {"attributes": attributes}})
    row = (endpoint, "k", dt.datetime(2024, 1, 2), 200, body, None)
    return normalize.normalize_reports(spark.createDataFrame([row], REPORT)).first()


def test_very_large_json_values_keep_their_indicators(spark):
    """Made-up documents beyond the usual parser limits on string length and nesting."""
    texts = ['{"note": "' + "x" * 21_000_000 + '", "ip": "203.0.113.7"}', "[" * 1_100 + '"203.0.113.7"' + "]" * 1_100]
    docs = spark.createDataFrame([("/f/a.json", i, t) for i, t in enumerate(texts)], "source_file string, doc_no long, content string")
    routed = route.route_feeds(docs)
    assert [r.format for r in routed.select("doc_no", "format").orderBy("doc_no").collect()] == ["json", "json"]
    assert [r.ioc for r in extract.extract_iocs(routed).select("ioc").collect()] == ["203.0.113.7"] * 2


@pytest.mark.parametrize("depth", [8_000, 300_000])
def test_deep_nesting_never_ends_the_session(spark, depth):
    """Made-up documents and response bodies of nested lists, closed and unclosed."""
    ip, deep = '"203.0.113.7"', "[" * depth + "]" * depth
    indicator = '{"type": "indicator", "pattern": "[ipv4-addr:value = \'203.0.113.8\']", "x": %s}' % deep
    texts = {"json": "[" * depth + ip + "]" * depth, "stix": '{"type": "bundle", "objects": [{}, %s]}' % indicator,
             "invalid": "[" * depth + ip}
    odd = {"null": '{"type": "bundle", "objects": 5, "x": %s}' % deep, "list": '[{"type": "bundle", "objects": []}, %s]' % deep}
    docs = spark.createDataFrame([("/f/a.json", n, t) for n, t in enumerate([*texts.values(), *odd.values()])],
                                 "source_file string, doc_no long, content string")
    routed = route.route_feeds(docs)
    assert [r.format for r in routed.orderBy("doc_no").select("doc_no", "format").collect()] == [*texts, "invalid", "json"]
    found = extract.extract_iocs(routed).select("ioc", "pos_obj").collect()
    assert sorted(tuple(r) for r in found) == [("203.0.113.7", 0), ("203.0.113.8", 1)]
    bodies = [texts["json"], texts["invalid"], '{"data": {"attributes": {"exiftool": %s}}}' % deep]
    rows = [("files", str(n), dt.datetime(2024, 1, 2), 200, body, None) for n, body in enumerate(bodies)]
    kinds = normalize.normalize_reports(spark.createDataFrame(rows, REPORT)).select("error_kind").collect()
    assert [r.error_kind for r in kinds] == ["unexpected"] * 3


def test_single_quotes_are_not_json(spark):
    docs = spark.createDataFrame([("/f/a.json", 0, "{'a': '203.0.113.7'}")], "source_file string, doc_no long, content string")
    assert route.route_feeds(docs).select("format").first().format == "invalid"
    row = ("files", "k", dt.datetime(2024, 1, 2), 200, "{'data': {}}", None)
    assert normalize.normalize_reports(spark.createDataFrame([row], REPORT)).select("error_kind").first()[0] == "unexpected"


def test_dates_of_any_size(spark):
    for huge in (10 ** 20, 10 ** 45):
        found = normalized(spark, "files", first_submission_date=huge, last_analysis_date=1, last_submission_date=huge)
        assert (found.query_success, found.first_seen, found.last_submission_date) == (True, None, None)
        assert found.last_seen is not None
    assert normalized(spark, "files", creation_date=1.5).error_kind == "normalization"


def test_the_result_log_lies_in_a_folder_named_for_the_session(spark):
    files = enrich_jobs.write_result_log(spark, data_dir("sf0.001")).inputFiles()
    assert {f.split("/")[-2] for f in files} == {"session_20240401_000000"}


def test_lists_of_the_wrong_type_are_null_and_missing_ones_empty(spark):
    odd, plain = normalized(spark, "files", tags="x", names="y"), normalized(spark, "files", reputation=1)
    assert (odd.tags, odd.names, plain.tags, plain.names) == (None, None, [], [])
    assert normalized(spark, "ip_addresses", tags="x").tags is None


def test_submission_date_rule_holds_for_both_endpoints(spark):
    assert normalized(spark, "ip_addresses", last_submission_date="soon").error_kind == "normalization"
    found = normalized(spark, "ip_addresses", last_submission_date=1_700_000_000)
    assert found.last_submission_date is None and found.submitted_at is not None


def test_an_odd_engine_entry_leaves_the_others(spark):
    found = normalized(spark, "files", last_analysis_results={
        "A": {"category": "malicious", "result": "bad"}, "B": "n/a", "C": None, "D": {"category": "suspicious", "result": None}})
    assert [tuple(d) for d in found.engine_detections] == [("A", "malicious", "bad"), ("D", "suspicious", None)]


def test_results_of_two_folders_stay_readable(spark):
    first = enrich_jobs.lookup_worklist(spark, data_dir("odd"))
    n = first.count()
    enrich_jobs.lookup_worklist(spark, data_dir("sf0.001")).count()
    assert first.select(F.count("*")).first()[0] == n


def test_quarantine_is_a_table(spark):
    assert feed_jobs.invalid_documents(spark, data_dir("sf0.001")).inputFiles()
    assert report_jobs.resolve_seen_times(spark, data_dir("sf0.001")).columns[-1] == "last_submission_date"

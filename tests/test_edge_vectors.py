"""Edge cases on small rows built here: patterns, validation, routing, normalization,
attribution and export.  All values are made up for these tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from ioclake import schemas
from ioclake.operators import extract, normalize, route
from ioclake.plans import enrich_jobs, feed_jobs

H = "a" * 31 + "1"          # 32 hex digits
G = "b" * 31 + "2"          # another 32 hex digits
S = "c" * 39 + "3"          # 40 hex digits
I = "192.0.2.1"
SHA256 = "D" * 63 + "4"     # 64 hex digits, upper case

PATTERNS = [
    (f"[file:hashes.MD5 = '{H}']", ["hash"]),
    (f"[file:hashes.'SHA-256'=\"{H}\"]", ["hash"]),
    (f"FILE : hashes.MD5 = {H}", ["hash"]),
    (f"[file:hashes.MD5 = '{H}' and ipv4-addr:value = '{I}']", ["hash", "ip"]),
    (f"[(file:hashes.MD5 = '{H}') OR (ipv4-addr:value = '{I}')]", ["hash", "ip"]),
    (f"[ipv4-addr:value != '{I}']", ["ip"]),
    (f"[ipv4-addr:value NOT = '{I}']", ["ip"]),
    (f"[x509-certificate:hashes.'SHA-1' = '{S}']", ["cert_hash"]),
    (f"[x509-certificate:hashes.MD5 = '{H}']", ["cert_hash"]),
    (f"[x-ja3-fingerprint:hash = '{H}']", ["ja3"]),
    (f"[x-ja3-fingerprint:hash = '{S}']", []),
    ("[ipv4-addr:value = '10.0.0.0/8']", []),
    (f"[ipv4-addr:value IN ('{I}')]", []),
    (f"[file:hashes.MD5 LIKE 'a%' AND file:name = '{H}']", []),
    (f"[file:hashes.MD5 = '{H} x']", []),
    ("[domain-name:value = 'example.com']", []),
    (f"[(file:hashes.MD5 = '{H}' OR file:hashes.MD5 = '{G}') AND ipv4-addr:value = '{I}']", ["hash", "hash", "ip"]),
    (f"[file:hashes.MD5 = '{H}'] OR [ipv4-addr:value = '{I}']", ["hash", "ip"]),
    (f"[ipv4-addr:value = '{I}'] WITHIN 5 SECONDS", ["ip"]),
]


def test_pattern_vectors(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(PATTERNS)], "pattern_id long, pattern string")
    got = {}
    for r in extract.extract_pattern_iocs(df, ["pattern_id"]).orderBy("pattern_id", "term_no").collect():
        got.setdefault(r.pattern_id, []).append(r.ioc_type)
    for i, (pattern, want) in enumerate(PATTERNS):
        assert got.get(i, []) == want, pattern


@pytest.mark.parametrize("content, fmt", [
    ('{"a":1} x', "invalid"), ('﻿{"a":1}', "invalid"), ('{"a": NaN}', "invalid"), ("", "invalid"),
    ("  \n", "invalid"), ('{"a": [1, 2', "invalid"), ('{"type":"bundle","objects":null}', "invalid"),
    ('{"type":"bundle"}', "json"), ('{"type":"bundle","objects":[]}', "stix"), (' [1, "x"] ', "json"),
    ('{"a":1,"a":2}', "json"), ('"just a string"', "json"),
])
def test_routing(spark, content, fmt):
    df = spark.createDataFrame([(content,)], "content string")
    assert route.route_feeds(df).first().format == fmt


def test_bundle_keeps_only_indicator_objects(spark):
    doc = json.dumps({"type": "bundle", "objects": [7, "text", {"type": "indicator", "pattern": f"[ipv4-addr:value = '{I}']"},
                                                    {"type": "malware", "pattern": f"[ipv4-addr:value = '{I}']"}]})
    docs = spark.createDataFrame([("/f/a.json", 0, doc)], "source_file string, doc_no long, content string")
    rows = extract.select_indicators(route.route_feeds(docs)).collect()
    assert [(r.obj_no, r.pattern) for r in rows] == [(2, f"[ipv4-addr:value = '{I}']")]


def _report(body, status=200):
    return ("files", "k", dt.datetime(2024, 1, 1), status, body, None)


def _normalized(spark, *bodies):
    df = spark.createDataFrame([_report(b) for b in bodies], schemas.LOOKUP_REPORTS)
    return normalize.normalize_reports(df).collect()


def _attrs(**attributes):
    return json.dumps({"data": {"attributes": attributes}})


def test_verdict_vectors(spark):
    rows = _normalized(spark,
                       _attrs(last_analysis_stats={"malicious": 2, "suspicious": 10, "undetected": 52}),
                       _attrs(last_analysis_stats={"malicious": 3, "undetected": 67, "timeout": 5}),
                       "{}")
    assert [(r.query_success, r.malicious, r.raw_score) for r in rows] == [
        (True, False, 0.0312), (True, True, 0.0429), (True, False, None)]


def test_seen_time_vectors(spark):
    rows = _normalized(spark,
                       _attrs(first_submission_date=0, creation_date=86400),
                       _attrs(creation_date=0),
                       _attrs(first_submission_date=253402300800, creation_date=86400),
                       _attrs(first_submission_date=[], first_seen_itw_date={}, creation_date=86400),
                       _attrs(first_submission_date="", first_seen_itw_date=False, creation_date=86400),
                       _attrs(first_submission_date=[0], creation_date=86400))
    assert [r.first_seen for r in rows[:5]] == [dt.datetime(1970, 1, 2), dt.datetime(1970, 1, 1), None,
                                                dt.datetime(1970, 1, 2), dt.datetime(1970, 1, 2)]
    assert rows[5].error_kind == "normalization"


def test_failure_vectors(spark):
    rows = _normalized(spark,
                       '{"data":null}',
                       _attrs(last_analysis_stats={"malicious": None}),
                       _attrs(last_analysis_stats={"malicious": "3"}),
                       '{"data": {"attributes": {}}} trailing')
    assert [r.error_kind for r in rows] == ["unexpected", "normalization", "normalization", "unexpected"]
    assert all(r.malicious is None and r.n_detections == 0 and r.tags == [] for r in rows)


def test_executable_block_vectors(spark):
    rows = _normalized(spark, _attrs(pe_info={}), _attrs(pe_info={"other": 1}))
    assert rows[0].pe_info is None
    pe = rows[1].pe_info
    assert (pe.imphash, pe.compile_timestamp, pe.sections, pe.imported_libraries) == (None, None, [], [])


# ---------------------------------------------------------------- end to end on a tiny folder

def _folder(spark, docs, reports):
    """Write a folder of the five tables; every feed file is listed under one root."""
    base = tempfile.mkdtemp(prefix="tiny-tables-")
    when = dt.datetime(2024, 1, 1)
    files = sorted({f for f, _, _ in docs})
    tables = {
        "feed_files": [("/feeds", f, 1, when) for f in files],
        "feed_docs": [(f, n, c, when) for f, n, c in docs],
        "lookup_reports": [(e, k, when, s, b, None) for e, k, s, b in reports],
        "hash_submissions": [],
        "stix_patterns": [],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(os.path.join(base, f"{name}.parquet"))
    return base


def _success(malicious=5, **attributes):
    stats = {"malicious": malicious, "undetected": 60}
    return _attrs(last_analysis_stats=stats, first_submission_date=1700000000, last_analysis_date=1700000000,
                  **attributes)


def test_reuse_keeps_first_spelling_on_success(spark):
    upper = H.upper()
    base = _folder(spark, [("/feeds/1.json", 0, json.dumps({"ioc": upper})),
                           ("/feeds/2.json", 0, json.dumps({"ioc": H}))],
                   [("files", H, 200, _success())])
    rows = sorted(enrich_jobs.attribute_reuse(spark, base).collect(), key=lambda r: r.source_file)
    assert [(r.ioc, r.cache_hit) for r in rows] == [(upper, False), (upper, True)]


def test_failures_are_lookups_with_own_spelling(spark):
    upper = H.upper()
    base = _folder(spark, [("/feeds/1.json", 0, json.dumps({"ioc": upper})),
                           ("/feeds/2.json", 0, json.dumps({"ioc": H}))],
                   [("files", H, 404, '{"error": "NotFoundError"}')])
    rows = sorted(enrich_jobs.attribute_reuse(spark, base).collect(), key=lambda r: r.source_file)
    assert [(r.ioc, r.cache_hit, r.query_success) for r in rows] == [(upper, False, False), (H, False, False)]
    assert enrich_jobs.to_indicators(spark, base).count() == 0
    bundles = enrich_jobs.write_bundles(spark, base).collect()
    assert [(b.n_objects, b.n_indicators) for b in bundles] == [(1, 0)]


def test_ja3_only_feed_is_processed_without_results(spark):
    bundle = json.dumps({"type": "bundle", "objects": [
        {"type": "indicator", "pattern": f"[x-ja3-fingerprint:hash = '{H}']"}]})
    base = _folder(spark, [("/feeds/ja3.json", 0, bundle)], [])
    profile = feed_jobs.feed_profile(spark, base).first()
    assert (profile.n_iocs, profile.n_ja3, profile.status) == (1, 1, "processed")
    assert enrich_jobs.attribute_reuse(spark, base).count() == 0
    assert enrich_jobs.write_bundles(spark, base).count() == 0


def test_export_vectors(spark):
    base = _folder(spark, [("/feeds/1.json", 0, json.dumps({"ioc": SHA256}))],
                   [("files", SHA256.lower(), 200, _success(reputation=0, names=[], magic=""))])
    ind = enrich_jobs.to_indicators(spark, base).first()
    assert ind.name == SHA256[:48] + "... (hash) - virustotal"
    assert ind.pattern == f"[file:hashes.'SHA-256' = '{SHA256}']"
    window = enrich_jobs.validity_windows(spark, base).first()
    assert window.valid_from == "2023-11-14T22:13:20Z" and window.valid_until is None
    props = {r.property: r.value_json for r in enrich_jobs.custom_properties(spark, base).collect()}
    assert props.get("x_vt_reputation") == "0"
    assert "x_vt_names" not in props and "x_vt_magic" not in props


def test_session_without_feed_files_writes_nothing(spark):
    base = _folder(spark, [], [("files", H, 200, _success())])
    out = tempfile.mkdtemp(prefix="no-feeds-")
    before = spark.conf.get("spark.ioclake.output.dir")
    spark.conf.set("spark.ioclake.output.dir", out)
    try:
        summary = enrich_jobs.folder_enrichment_session(spark, base).first()
    finally:
        spark.conf.set("spark.ioclake.output.dir", before)
    assert tuple(summary) == (0, 0, 0, 0, 0, 0, 0)
    assert os.listdir(out) == []


def test_indicator_in_every_feed(spark):
    # A made-up popular hash carried by every one of 60 feeds, next to one hash of their own.
    n = 60
    own = [f"{i:032x}" for i in range(1, n + 1)]
    docs = [(f"/feeds/f{i:02d}.json", 0, json.dumps({"iocs": [H, own[i]]})) for i in range(n)]
    base = _folder(spark, docs, [("files", H, 200, _success())] + [("files", own[0], 200, _success(malicious=0))])
    reuse = enrich_jobs.attribute_reuse(spark, base).where(f"ioc_key = '{H}'").collect()
    assert sum(not r.cache_hit for r in reuse) == 1 and len(reuse) == n
    assert [r.source_file for r in reuse if not r.cache_hit] == ["/feeds/f00.json"]
    spread = {r.ioc_key: r.n_files for r in enrich_jobs.malicious_ioc_spread(spark, base).collect()}
    assert spread == {H: n}
    pairs = enrich_jobs.feed_pair_overlap(spark, base).collect()
    assert len(pairs) == n * (n - 1) // 2
    assert all(p.n_shared == 1 and p.jaccard == 1.0 and p.file_a < p.file_b for p in pairs)

"""Report normalization, cache and attribution against plain-Python rules."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from ioclake.plans import enrich_jobs, report_jobs
from tests import plain
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


def _reports(scale):
    base = data_dir(scale)
    return duckdb.sql(f"""select distinct endpoint, ioc_key, fetched_at, http_status, body, transport_error
                          from '{base}/lookup_reports.parquet'""").fetchall()


def _epoch(ts):
    return None if ts is None else int(ts.replace(tzinfo=dt.timezone.utc).timestamp())


@pytest.mark.parametrize("scale", SCALES)
def test_normalize_matches_plain_rules(spark, scale):
    got = sorted((r.endpoint, r.ioc_key, r.fetched_at, r.query_success, r.error_kind, r.malicious, r.raw_score,
                  _epoch(r.first_seen), _epoch(r.last_seen))
                 for r in report_jobs.normalize_reports(spark, data_dir(scale)).collect())
    want = []
    for endpoint, key, fetched, status, body, _ in _reports(scale):
        o = plain.normalize(endpoint, status, body)
        fetched = fetched.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if o["ok"]:
            want.append((endpoint, key.lower(), fetched, True, None, o["malicious"], o["raw_score"], o["first"], o["last"]))
        else:
            want.append((endpoint, key.lower(), fetched, False, o["kind"], None, None, None, None))
    assert got == sorted(want)


def test_cache_is_earliest_success_else_latest_failure(spark):
    rows = report_jobs.normalize_reports(spark, data_dir("sf0.01")).collect()
    by_key = {}
    for r in rows:
        by_key.setdefault((r.endpoint, r.ioc_key), []).append(r)
    cache = {(r.endpoint, r.ioc_key): r for r in report_jobs.build_cache(spark, data_dir("sf0.01")).collect()}
    assert set(cache) == set(by_key)
    for k, attempts in by_key.items():
        ok = [a for a in attempts if a.query_success]
        c = cache[k]
        if ok:
            assert c.cached and c.fetched_at == min(a.fetched_at for a in ok)
        else:
            assert not c.cached and c.fetched_at == max(a.fetched_at for a in attempts)


def test_merged_cache_equals_batch_cache(spark):
    merged = {tuple(r) for r in report_jobs.merge_report_cache(spark, data_dir("sf0.01")).collect()}
    batch = {tuple(r) for r in report_jobs.build_cache(spark, data_dir("sf0.01"))
             .select(*report_jobs.CACHE_COLUMNS).collect()}
    assert merged == batch


def test_cache_load_rerun_is_stable(spark):
    first = sorted(tuple(r) for r in report_jobs.report_cache_load(spark, data_dir("sf0.01")).collect())
    second = sorted(tuple(r) for r in report_jobs.report_cache_load(spark, data_dir("sf0.01")).collect())
    assert first == second and len(first) == len({(r[0], r[1]) for r in first})


def test_results_are_lookups_plus_hits(spark):
    s = enrich_jobs.session_summary(spark, data_dir("sf0.01")).collect()[0]
    assert s.results == s.lookups + s.cache_hits
    attributed = enrich_jobs.attribute_reuse(spark, data_dir("sf0.01")).collect()
    assert len(attributed) == s.results
    firsts = {}
    for r in attributed:
        if r.query_success:
            firsts.setdefault((r.ioc_type, r.ioc_key), []).append(r)
    for rows in firsts.values():
        assert sum(1 for r in rows if not r.cache_hit) == 1
        assert len({r.ioc for r in rows}) == 1
        first = min(rows, key=lambda r: r.source_file.split("/"))
        assert not first.cache_hit


def test_enrichment_neither_drops_nor_multiplies(spark):
    e = enrich_jobs.enrich_sightings(spark, data_dir("odd"))
    keys = [(r.source_file, r.ioc_type, r.ioc_key) for r in e.collect()]
    assert len(keys) == len(set(keys))
    from ioclake.plans import feed_jobs
    q = feed_jobs.queryable_sightings(spark, data_dir("odd")).count()
    assert q == len(keys)

"""Routing and extraction agree with a plain-Python walk of the same documents."""

from __future__ import annotations

import duckdb
import pytest

from ioclake.operators import extract, route
from ioclake.plans import feed_jobs
from ioclake.plans.pipeline import Inputs
from ioclake.sources import feeds
from tests import plain
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


def _docs(scale):
    base = data_dir(scale)
    return duckdb.sql(f"""
        select distinct d.source_file, d.doc_no, d.content
        from '{base}/feed_docs.parquet' d
        where d.source_file in (select source_file from '{base}/feed_files.parquet' where source_file is not null)
          and (d.source_file like '%.json' or d.source_file like '%.jsonl')
          and not list_contains(string_split(d.source_file, '/'), 'output')
    """).fetchall()


@pytest.mark.parametrize("scale", SCALES)
def test_route_matches_plain_parse(spark, scale):
    got = {(r.source_file, r.doc_no): r.format for r in feed_jobs.route_feeds(spark, data_dir(scale)).collect()}
    want = {(f, n): plain.route(c)[0] for f, n, c in _docs(scale)}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_invalid_reasons(spark, scale):
    got = {(r.source_file, r.doc_no): r.reason for r in feed_jobs.invalid_documents(spark, data_dir(scale)).collect()}
    want = {}
    for f, n, c in _docs(scale):
        fmt, reason = plain.route(c)
        if fmt == "invalid":
            want[(f, n)] = reason
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_json_values_match_tree_walk(spark, scale):
    got = sorted(tuple(r) for r in feed_jobs.extract_json_iocs(spark, data_dir(scale)).collect())
    want = []
    for f, n, c in _docs(scale):
        if plain.route(c)[0] == "json":
            want += [(f, n, i, t, v) for i, t, v in plain.json_iocs(c)]
    assert got == sorted(want)


@pytest.mark.parametrize("scale", SCALES)
def test_indicator_objects_match_tree_walk(spark, scale):
    got = sorted(tuple(r) for r in feed_jobs.select_indicators(spark, data_dir(scale)).collect())
    want = []
    for f, n, c in _docs(scale):
        if plain.route(c)[0] == "stix":
            want += [(f, n, i, p) for i, p in plain.indicator_patterns(c)]
    assert got == sorted(want)


@pytest.mark.parametrize("scale", SCALES)
def test_candidates_cover_both_formats(spark, scale):
    got = sorted(tuple(r) for r in feed_jobs.extract_iocs(spark, data_dir(scale)).collect())
    want = set()
    for f, n, c in _docs(scale):
        fmt = plain.route(c)[0]
        if fmt == "json":
            want |= {(f, n, 0, i, t, v, v.lower()) for i, t, v in plain.json_iocs(c)}
        elif fmt == "stix":
            for obj, p in plain.indicator_patterns(c):
                for term, m in enumerate(plain.COMPARISON.finditer(p), start=1):
                    t = extract.PATH_TYPES[m.group(1).lower().replace(" ", "").replace("\t", "")]
                    raw = m.group(2)
                    v = raw[1:-1] if len(raw) >= 2 and raw[0] == raw[-1] and raw[0] in "'\"" else raw
                    if plain.valid_for_type(t, v):
                        want.add((f, n, obj, term, t, v, v.lower()))
    assert got == sorted(want)


def test_dedupe_keeps_first_position(spark):
    t = Inputs(spark, data_dir("sf0.01"))
    cands = [tuple(r) for r in t.candidates(distinct=True).collect()]
    best = {}
    for f, d, o, term, typ, ioc, key in cands:
        k = (f, typ, key)
        if k not in best or (d, o, term) < best[k][:3]:
            best[k] = (d, o, term, ioc)
    got = {(r.source_file, r.ioc_type, r.ioc_key): (r.pos_doc, r.pos_obj, r.pos_term, r.ioc)
           for r in feed_jobs.dedupe_sightings(spark, data_dir("sf0.01")).collect()}
    assert got == best


def test_feed_rank_is_component_order(spark):
    rows = feed_jobs.scan_feeds(spark, data_dir("sf0.01")).select("source_file", "feed_rank").distinct().collect()
    ranks = {r.source_file: r.feed_rank for r in rows}
    ordered = sorted(ranks, key=lambda p: p.split("/"))
    assert [ranks[p] for p in ordered] == list(range(1, len(ordered) + 1))


def test_feed_order_puts_nested_path_first(spark):
    files = spark.createDataFrame(
        [("/r", "/r/a.json"), ("/r", "/r/a/b.json"), ("/r", "/r/output/x.json"), ("/r", "/r/outputs/y.json"),
         ("/r", "/r/c.JSON"), ("/r", "/r/d.jsonl.bak"), ("/missing", None), ("/r/a", "/r/a/b.json")],
        "root string, source_file string").withColumn("size_bytes", route.F.lit(None).cast("long")) \
        .withColumn("modified_at", route.F.lit(None).cast("timestamp"))
    got = {r.source_file: r.feed_rank for r in feeds.ranked_files(files).collect()}
    assert got == {"/r/a/b.json": 1, "/r/a.json": 2, "/r/outputs/y.json": 3}

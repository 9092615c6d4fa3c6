"""Jobs that follow the order of the feeds: bundles in parts, and the schedule of lookups."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import random

import pytest
from ioclake.operators import  ranking
from ioclake.plans import enrich_jobs, feed_jobs
from tests.conftest import data_dir

TYPES = ["hash", "ip", "cert_hash"]


@pytest.fixture(scope="module")
def places(spark):
    """``{(source_file, ioc_type, ioc_key): (place in the feeds, spelling)}``."""
    return {(r.source_file, r.ioc_type, r.ioc_key): ((r.source_file.split("/"), TYPES.index(r.ioc_type), r.pos_doc, r.pos_obj, r.pos_term), r.ioc)
            for r in feed_jobs.dedupe_sightings(spark, data_dir("sf0.001")).where("ioc_type != 'ja3'").collect()}


def test_written_parts(spark, places):
    folder, limit = data_dir("sf0.001"), 60_000
    enrich_jobs.bundle_parts(spark, folder, limit=20_000)  # more parts than the next run, which replaces them
    found = {tuple(r[:3]): r for r in enrich_jobs.bundle_parts(spark, folder, limit).collect()}
    exported = [tuple(r) for r in enrich_jobs.to_indicators(spark, folder).select("source_file", "ioc_type", "ioc_key").collect()]
    assert sorted(found) == sorted(exported)
    assert [found[k].position for k in sorted(exported, key=lambda k: places[k][0])] == list(range(1, len(exported) + 1))
    files = {}
    for path in glob.glob(os.path.join(spark.conf.get("spark.ioclake.output.dir"), "*", "bundle_parts", "*", "part=*", "part-*")):
        files[int(path.split("part=")[1].split("/")[0])] = path
    assert set(files) == {r.part for r in found.values()} and len(files) > 1
    for number, path in files.items():
        text = open(path, encoding="utf-8").read()
        bundle = json.loads(text)
        mine = sorted((r for r in found.values() if r.part == number), key=lambda r: r.position)
        size = len(text.encode())
        assert {r.part_bytes for r in mine} == {size} and (size <= limit or len(mine) == 1)
        assert [o["type"] for o in bundle["objects"]] == ["identity"] + ["indicator"] * len(mine)
    assert len({json.load(open(p, encoding="utf-8"))["id"] for p in files.values()}) == len(files)


def test_running_totals_of_no_rows_and_many(spark):
    rows = spark.range(1000).selectExpr("id", "id % 7 as n")
    found = {r.id: r.total for r in ranking.running_totals(rows, "id", total=rows["n"]).collect()}
    assert found == {n: sum(k % 7 for k in range(n + 1)) for n in range(1000)}
    assert ranking.running_totals(rows.limit(0), "id", total=rows["n"]).count() == 0

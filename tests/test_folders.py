"""Reading feed folders into the feed tables.  The files are made up for the test."""

from __future__ import annotations

import json
import os
import tempfile

from ioclake import schemas
from ioclake.plans import feed_jobs
from ioclake.sources.folders import read_feed_folders

H = "a" * 31 + "1"
G = "b" * 31 + "2"


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def _tree():
    root = tempfile.mkdtemp(prefix="feeds-")
    _write(f"{root}/a.json", json.dumps({"ioc": H}))
    _write(f"{root}/sub/b.json", json.dumps({"values": [G, "x"]}))
    _write(f"{root}/output/c.json", json.dumps({"ioc": H}))
    _write(f"{root}/d.jsonl", "\n".join(json.dumps({"n": i, "ioc": v}) for i, v in enumerate([G, H, "1.2.3.4"])) + "\n")
    _write(f"{root}/sp ace+plus.json", json.dumps({"ioc": "10.0.0.1"}))
    _write(f"{root}/E.JSON", json.dumps({"ioc": H}))
    _write(f"{root}/notes.txt", H)
    return root


def test_folders_become_feed_tables(spark):
    root = _tree()
    files, docs = read_feed_folders(spark, [root, f"{root}/sub", "/nonexistent/feeds"])
    listed = sorted((r.root, r.source_file) for r in files.collect() if r.source_file is not None)
    names = ["a.json", "d.jsonl", "output/c.json", "sp ace+plus.json", "sub/b.json"]
    assert listed == sorted([(root, f"{root}/{n}") for n in names] + [(f"{root}/sub", f"{root}/sub/b.json")])
    assert [r.root for r in files.collect() if r.source_file is None] == ["/nonexistent/feeds"]
    rows = docs.collect()
    assert len(rows) == 7
    lines = sorted((r.doc_no, json.loads(r.content)["n"]) for r in rows if r.source_file.endswith(".jsonl"))
    assert [n for _, n in lines] == [0, 1, 2]
    assert {r.doc_no for r in rows if r.source_file.endswith(".json")} == {0}


def test_pipeline_runs_on_folder_tables(spark):
    root = _tree()
    files, docs = read_feed_folders(spark, [root])
    base = tempfile.mkdtemp(prefix="tables-")
    files.write.parquet(f"{base}/feed_files.parquet")
    docs.write.parquet(f"{base}/feed_docs.parquet")
    for name in ("lookup_reports", "hash_submissions", "stix_patterns"):
        spark.createDataFrame([], schemas.TABLES[name]).write.parquet(f"{base}/{name}.parquet")
    got = sorted((r.source_file.rsplit("/", 1)[-1], r.ioc_key) for r in feed_jobs.dedupe_sightings(spark, base).collect())
    assert got == sorted([("a.json", H), ("b.json", G), ("d.jsonl", G), ("d.jsonl", H), ("d.jsonl", "1.2.3.4"),
                          ("sp ace+plus.json", "10.0.0.1")])

"""Weighted verdicts, ranked lookups, contacts and hits of hash lists, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

import pytest

from ioclake import schemas
from ioclake.operators import priority, reliability
from ioclake.plans.pipeline import Inputs

SCANS = "id long, scans array<struct<engine: string, bad: boolean>>"


def day(n):
    return dt.datetime(2024, 1, n)


def plain_chances(reports, rounds):
    chance = {i: sum(bad for _, bad in scans) / len(scans) for i, scans in reports}
    for _ in range(rounds):
        mean = sum(chance.values()) / len(chance)
        rate = {}
        for engine in {e for _, scans in reports for e, _ in scans}:
            seen = [(chance[i], bad) for i, scans in reports for e, bad in scans if e == engine]
            rate[engine] = [(1 + sum(p for p, bad in side if bad)) / (2 + sum(p for p, _ in side))
                            for side in (seen, [(1 - p, bad) for p, bad in seen])]
        for i, scans in reports:
            yes, no = (math.prod(rate[e][k] if bad else 1 - rate[e][k] for e, bad in scans) for k in (0, 1))
            chance[i] = mean * yes / (mean * yes + (1 - mean) * no)
    return chance


@pytest.mark.parametrize("share", [0, 0.3, 1])
def test_chances_equal_plain_rounds(spark, share):
    draw = random.Random(5)
    reports = [(i, [(f"engine {e}", draw.random() < share) for e in range(draw.randint(1, 12))]) for i in range(40)]
    found = {r.id: r.p_malicious for r in reliability.weighted_chances(spark.createDataFrame(reports, SCANS), 3).collect()}
    assert found == pytest.approx(plain_chances(reports, 3), abs=1e-12)


def test_no_reports_have_no_chances(spark):
    assert reliability.weighted_chances(spark.createDataFrame([], SCANS), 2).count() == 0


def test_votes_are_not_regrouped_every_round(spark):
    scans = spark.createDataFrame([(i, [("a", i % 2 == 0), ("b", True)]) for i in range(9)], SCANS)
    plan = reliability.weighted_chances(scans, 2)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan


def test_keys_of_malicious_files_come_first(spark):
    seen = [(f, "files", f"{f}{n:03}") for f in "ab" for n in range(120)]
    seen += [("b", "files", "only b"), ("a", "files", "only a"), ("a", "files", "both"), ("b", "files", "both"), ("b", "files", "both")]
    cache = [("files", key, True, file == "a") for file, _, key in seen[:240]] + [("files", "only b", False, None)]
    ranked = priority.rank_lookups(spark.createDataFrame(seen, "source_file string, endpoint string, ioc_key string"),
                                   spark.createDataFrame(cache, "endpoint string, ioc_key string, cached boolean, malicious boolean"))
    rows = ranked.orderBy("priority").collect()
    assert [(r.ioc_key, r.priority) for r in rows] == [("only a", 1), ("both", 2), ("only b", 3)]
    assert [r.score for r in rows] == pytest.approx([145 / 170, 0.5, 25 / 170])


def inputs(spark, folder, docs, reports, lines=()):
    files = [("/f", file, 1, day(1)) for file in {d[0] for d in docs}]
    for name, rows, schema in (("feed_files", files, schemas.FEED_FILES), ("feed_docs", docs, schemas.FEED_DOCS),
                               ("lookup_reports", reports, schemas.LOOKUP_REPORTS),
                               ("hash_submissions", lines, schemas.HASH_SUBMISSIONS)):
        spark.createDataFrame(list(rows), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)

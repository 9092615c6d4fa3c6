"""Generated lookup responses: Spark's normalization equals the plain rules.
Every response here is made up by the generator."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ioclake import schemas
from ioclake.operators import normalize
from tests import plain

ABSENT = object()
odd_values = st.sampled_from([None, "3", 3.5, True, False, [], {}, [0], "", "2023-05-01"])
counts = st.one_of(st.integers(0, 80), odd_values)
dates = st.one_of(st.integers(0, 1_800_000_000), st.just(0), st.just(253402300800), odd_values)


def _members(**strategies):
    """An object whose members may each be absent."""
    return st.fixed_dictionaries({k: st.one_of(st.just(ABSENT), v) for k, v in strategies.items()}).map(
        lambda d: {k: v for k, v in d.items() if v is not ABSENT})


stats = st.one_of(odd_values, _members(malicious=counts, suspicious=counts, harmless=counts, undetected=counts,
                                       timeout=counts))
attributes = st.one_of(odd_values, _members(
    last_analysis_stats=stats, first_submission_date=dates, first_seen_itw_date=dates, creation_date=dates,
    last_analysis_date=dates, last_modification_date=dates, last_submission_date=dates))
data = st.one_of(odd_values, _members(attributes=attributes))
bodies = st.one_of(_members(data=data).map(json.dumps), st.sampled_from(["[]", "1", "null", '"x"', "{", "", "{} x"]))
attempts = st.tuples(st.sampled_from(["files", "ip_addresses"]), st.sampled_from([200, 200, 200, 404, None]), bodies)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(attempts, min_size=10, max_size=40))
def test_generated_reports_match_plain_rules(spark, rows):
    when = dt.datetime(2024, 1, 1)
    table = [(e, f"k{i}", when, s, b if s is not None else None, None if s is not None else "timeout")
             for i, (e, s, b) in enumerate(rows)]
    df = spark.createDataFrame(table, schemas.LOOKUP_REPORTS)
    got = {r.ioc_key: (r.query_success, r.error_kind, r.malicious, r.raw_score, r.first_s, r.last_s)
           for r in normalize.normalize_reports(df).select(
               "ioc_key", "query_success", "error_kind", "malicious", "raw_score",
               F.unix_seconds("first_seen").alias("first_s"), F.unix_seconds("last_seen").alias("last_s")).collect()}
    for endpoint, key, _, status, body, _ in [(t[0], t[1], t[2], t[3], t[4], t[5]) for t in table]:
        want = plain.normalize(endpoint, status, body)
        if want["ok"]:
            expected = (True, None, want["malicious"], want["raw_score"], want["first"], want["last"])
        else:
            expected = (False, want["kind"], None, None, None, None)
        assert got[key] == expected, (endpoint, status, body)

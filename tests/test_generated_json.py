"""Generated JSON documents: Spark's routing and string-value extraction equal a
plain tree walk.  Every document here is made up by the generator."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ioclake.operators import extract, route
from tests import plain

HEX = "0123456789abcdefABCDEF"


def _hex(n):
    return st.text(alphabet=HEX, min_size=n, max_size=n)


octet = st.integers(0, 300).map(str) | st.integers(0, 99).map(lambda i: f"{i:03d}")
ipv4 = st.tuples(octet, octet, octet, octet).map(".".join)
indicator = st.one_of(_hex(32), _hex(40), _hex(64), ipv4)
near_miss = st.one_of(_hex(31), _hex(33), indicator.map(lambda v: v + "\n"), indicator.map(lambda v: " " + v),
                      indicator.map(lambda v: "hash: " + v), ipv4.map(lambda v: v + ".1"))
text = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=["Cs"]), max_size=12)
strings = st.one_of(indicator, near_miss, text)
scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6),
                    st.floats(allow_nan=False, allow_infinity=False), strings)
keys = st.one_of(st.sampled_from(["ioc", "value", "a", "objects", "type"]), indicator)


def _render(value, ascii_only):
    kind, payload = value
    if kind == "obj":
        return "{" + ",".join(json.dumps(k, ensure_ascii=ascii_only) + ":" + _render(v, ascii_only)
                              for k, v in payload) + "}"
    if kind == "arr":
        return "[" + ",".join(_render(v, ascii_only) for v in payload) + "]"
    return json.dumps(payload, ensure_ascii=ascii_only)


values = st.recursive(
    scalars.map(lambda s: ("scalar", s)),
    lambda inner: st.one_of(
        st.lists(inner, max_size=4).map(lambda xs: ("arr", xs)),
        # Objects as lists of pairs, so that a key can repeat.
        st.lists(st.tuples(keys, inner), max_size=4).map(lambda ps: ("obj", ps))),
    max_leaves=20)
documents = st.tuples(values, st.booleans()).map(lambda t: _render(*t))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(documents, min_size=10, max_size=30))
def test_generated_documents_match_tree_walk(spark, docs):
    rows = [(f"/generated/doc{i}.json", 0, d) for i, d in enumerate(docs)]
    df = spark.createDataFrame(rows, "source_file string, doc_no long, content string")
    routed = route.route_feeds(df)
    formats = {r.source_file: r.format for r in routed.select("source_file", "format").collect()}
    assert formats == {f: plain.route(d)[0] for f, _, d in rows}
    got = sorted((r.source_file, r.value_no, r.ioc_type, r.ioc) for r in extract.extract_json_iocs(routed).collect())
    want = sorted((f, i, t, v) for f, _, d in rows if plain.route(d)[0] == "json" for i, t, v in plain.json_iocs(d))
    assert got == want

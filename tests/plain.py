"""Plain-Python statements of the rules, used as brute-force expectations in tests.

These walk parsed JSON with the standard library instead of scanning text
with Spark expressions, so agreement between the two is meaningful.
"""

from __future__ import annotations

import json
import math
import re

HEX_LENGTHS = (32, 40, 64)
_HEX = set("0123456789abcdefABCDEF")
_DIGITS = set("0123456789")


def is_hash(v: str) -> bool:
    return len(v) in HEX_LENGTHS and all(c in _HEX for c in v)


def is_ipv4(v: str) -> bool:
    parts = v.split(".")
    if len(parts) != 4:
        return False
    for p in parts:
        if not (1 <= len(p) <= 3) or not all(c in _DIGITS for c in p) or int(p) > 255:
            return False
    return True


def detect_type(v: str) -> str | None:
    if is_hash(v):
        return "hash"
    if is_ipv4(v):
        return "ip"
    return None


def valid_for_type(t: str, v: str) -> bool:
    if t == "hash":
        return is_hash(v)
    if t == "ip":
        return is_ipv4(v)
    if t == "cert_hash":
        return is_hash(v)
    if t == "ja3":
        return len(v) == 32 and is_hash(v)
    return False


class _Pairs(list):
    """An object kept as its list of (key, value) pairs, repeats included."""


def _reject_constant(name):
    raise ValueError(name)


def parse_strict(text: str):
    """Parse one JSON value keeping every object pair; None when invalid."""
    if text is None or text.startswith("﻿"):
        return None
    try:
        return json.loads(text, object_pairs_hook=_Pairs, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None


def _get(obj, key, default=None):
    """Last value of ``key`` (later repeats win)."""
    found = default
    for k, v in obj:
        if k == key:
            found = v
    return found


def _has(obj, key) -> bool:
    return any(k == key for k, _ in obj)


def route(text: str) -> tuple[str, str | None]:
    """(format, invalid reason) of a document."""
    doc = parse_strict(text) if text is not None else None
    if doc is None and not (text is not None and text.strip() in ("null",)):
        if text is None or text.strip() == "":
            return "invalid", "empty"
        return "invalid", "not_json"
    if isinstance(doc, _Pairs) and _get(doc, "type") == "bundle" and isinstance(_get(doc, "type"), str) \
            and _has(doc, "objects"):
        objects = _get(doc, "objects")
        if objects is None or isinstance(objects, (bool, int, float)):
            return "invalid", "null_objects"
        return "stix", None
    return "json", None


def string_values(doc) -> list[str]:
    """Every string value in text order, keys excluded, repeats included."""
    out: list[str] = []

    def walk(x):
        if isinstance(x, _Pairs):
            for _, v in x:
                walk(v)
        elif isinstance(x, list):
            for v in x:
                walk(v)
        elif isinstance(x, str):
            out.append(x)

    walk(doc)
    return out


def json_iocs(text: str) -> list[tuple[int, str, str]]:
    """(value_no, type, value) of a generic JSON document."""
    doc = parse_strict(text)
    rows = []
    for i, s in enumerate(string_values(doc), start=1):
        t = detect_type(s)
        if t:
            rows.append((i, t, s))
    return rows


def indicator_patterns(text: str) -> list[tuple[int, str]]:
    """(obj_no, pattern) of the indicator objects of a bundle."""
    doc = parse_strict(text)
    objects = _get(doc, "objects")
    if not isinstance(objects, list):
        return []
    out = []
    for i, o in enumerate(objects):
        if isinstance(o, _Pairs) and _get(o, "type") == "indicator":
            p = _get(o, "pattern")
            if isinstance(p, str) and p:
                out.append((i, p))
    return out


# ---------------------------------------------------------------- reports

def _truthy(v) -> bool:
    return bool(v) and not (isinstance(v, float) and math.isnan(v))


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def normalize(endpoint: str, status, body: str | None) -> dict:
    """Outcome of one attempt: success flag, error kind, verdict, score, times."""
    if status is None:
        return {"ok": False, "kind": "network"}
    if status != 200:
        return {"ok": False, "kind": {401: "invalid_key", 429: "rate_limited", 404: "not_found"}.get(status, "http_error")}
    doc = parse_strict(body) if body is not None else None
    if not isinstance(doc, _Pairs):
        return {"ok": False, "kind": "unexpected"}
    data = _get(doc, "data", _Pairs()) if _has(doc, "data") else _Pairs()
    if not isinstance(data, _Pairs):
        return {"ok": False, "kind": "unexpected"}
    attrs = _get(data, "attributes") if _has(data, "attributes") else _Pairs()
    if not isinstance(attrs, _Pairs):
        return {"ok": False, "kind": "unexpected"}
    stats = _get(attrs, "last_analysis_stats") if _has(attrs, "last_analysis_stats") else _Pairs()
    if not isinstance(stats, _Pairs):
        return {"ok": False, "kind": "unexpected"}
    counts = {}
    for c in ("malicious", "suspicious", "harmless", "undetected"):
        if _has(stats, c):
            v = _get(stats, c)
            if not _is_int(v):
                return {"ok": False, "kind": "normalization"}
            counts[c] = v
        else:
            counts[c] = 0

    def chosen(names):
        vals = [(_get(attrs, n) if _has(attrs, n) else None) for n in names]
        for v in vals[:-1]:
            if _truthy(v):
                return v
        return vals[-1]

    first = chosen(["first_submission_date", "first_seen_itw_date", "creation_date"])
    last = chosen(["last_analysis_date", "last_modification_date"])
    sub = _get(attrs, "last_submission_date")
    for v in (first, last, sub):
        if v is not None and not _is_int(v):
            return {"ok": False, "kind": "normalization"}
    total = sum(counts.values())
    from decimal import ROUND_HALF_EVEN, Decimal
    score = None
    if total > 0:
        score = float((Decimal(counts["malicious"]) / Decimal(total)).quantize(Decimal("0.0001"), ROUND_HALF_EVEN))

    def ts(v):
        if v is None or not (-62135596800 <= v <= 253402300799):
            return None
        return v

    return {"ok": True, "kind": None, "malicious": counts["malicious"] >= 3, "raw_score": score,
            "first": ts(first), "last": ts(last)}


COMPARISON = re.compile(
    r"(?:^|[\s\[(])(file\s*:\s*hashes|ipv4-addr\s*:\s*value|x509-certificate\s*:\s*hashes|x-ja3-fingerprint\s*:\s*hash)"
    r"[\w.'\"-]*(?:\s+NOT)?\s*(?:!=|<>|<=|>=|=)\s*('[^']*'|\"[^\"]*\"|[^\s\])]+)", re.IGNORECASE | re.ASCII)

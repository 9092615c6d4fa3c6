"""Indicator extraction from routed feed documents and STIX patterns.

Extraction works in two narrow steps with no shuffle:

1. *units*: a generic JSON document is one unit (its whole text); a bundle
   gives one unit per indicator object (its pattern), numbered by the object's
   index in ``objects``;
2. *terms*: JSON text yields every string value in text order (keys dropped);
   a pattern yields every comparison on a supported object path, at any depth
   of brackets, parentheses, AND, OR and WITHIN.

Terms are then decoded, typed and validated with plain column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ioclake.functions import validate as VAL
from ioclake.functions import variant as V
from ioclake.functions.jsontext import decode_string_token, string_values
from ioclake.operators.route import FORMAT_JSON, FORMAT_STIX

# One comparison: a supported object path (group 1) preceded by start, white
# space, '[' or '('; the rest of the path; optional NOT; an operator; and a
# value (group 2) in single or double quotes, or bare up to white space, ']' or ')'.
def _comparison(operators: str) -> str:
    return (
        r"(?i)(?:^|[\s\[(])"
        r"(file\s*:\s*hashes|ipv4-addr\s*:\s*value|x509-certificate\s*:\s*hashes|x-ja3-fingerprint\s*:\s*hash)"
        r"[\w.'" + '"' + r"-]*(?:\s+NOT)?\s*(?:" + operators + r")\s*"
        r"('[^']*'|" + '"[^"]*"' + r"|[^\s\])]+)"
    )


COMPARISON = _comparison("!=|<>|<=|>=|=")
RANGE_COMPARISON = _comparison("!=|<>|<=|>=|=|ISSUBSET")  # also finds address ranges

# Object-path prefix (lower case, white space removed) -> indicator type.
PATH_TYPES = {
    "file:hashes": "hash",
    "ipv4-addr:value": "ip",
    "x509-certificate:hashes": "cert_hash",
    "x-ja3-fingerprint:hash": "ja3",
}

QUERYABLE_TYPES = ["hash", "ip", "cert_hash"]
TYPE_ORDER = {"hash": 0, "ip": 1, "cert_hash": 2, "ja3": 3}

CANDIDATE_COLUMNS = ["source_file", "pos_doc", "pos_obj", "pos_term", "ioc_type", "ioc", "ioc_key"]


def pattern_comparisons(pattern: Column, comparison: str = COMPARISON) -> Column:
    """``array<struct<path, raw>>`` of the comparisons of a pattern, in text order."""
    paths = F.regexp_extract_all(pattern, F.lit(comparison), 1)
    raws = F.regexp_extract_all(pattern, F.lit(comparison), 2)
    return F.zip_with(paths, raws, lambda p, r: F.struct(p.alias("path"), r.alias("raw")))


def path_type(path: Column) -> Column:
    key = F.lower(F.regexp_replace(path, r"\s+", ""))
    expr = F.lit(None).cast("string")
    for prefix, t in reversed(list(PATH_TYPES.items())):
        expr = F.when(key == prefix, F.lit(t)).otherwise(expr)
    return expr


def unquote(raw: Column) -> Column:
    """Text between matching single or double quotes, untrimmed; bare values as they are."""
    n = F.length(raw)
    quoted = (n >= 2) & ((raw.startswith("'") & raw.endswith("'")) | (raw.startswith('"') & raw.endswith('"')))
    return F.when(quoted, F.substring(raw, F.lit(2), n - 2)).otherwise(raw)


def type_order(ioc_type: Column) -> Column:
    expr = F.lit(len(TYPE_ORDER))
    for t, i in reversed(list(TYPE_ORDER.items())):
        expr = F.when(ioc_type == t, F.lit(i)).otherwise(expr)
    return expr


# ---------------------------------------------------------------- bundles

def _indicator_pattern(obj: Column) -> Column:
    """The pattern of an indicator object, or null for anything else."""
    t = V.member(obj, "$.type")
    p = V.member(obj, "$.pattern")
    keep = (V.is_object(obj) & V.is_string(t) & (V.as_string(t) == "indicator")
            & V.is_string(p) & (F.length(V.as_string(p)) > 0))
    return F.when(keep, V.as_string(p))


def _bundle_units(doc: Column) -> Column:
    objects = V.as_variant_array(V.member(doc, "$.objects"))
    units = F.transform(objects, lambda o, i: F.struct(
        i.cast("int").alias("obj_no"), _indicator_pattern(o).alias("text"), F.lit(True).alias("is_pattern")))
    return F.filter(units, lambda u: u["text"].isNotNull())


def _json_units(content: Column) -> Column:
    return F.array(F.struct(F.lit(0).alias("obj_no"), content.alias("text"), F.lit(False).alias("is_pattern")))


def select_indicators(routed: DataFrame) -> DataFrame:
    """``(source_file, doc_no, obj_no, pattern)`` for indicator objects of bundles."""
    # The format test sits inside the generator rather than in a filter: a
    # filter would be rewritten into the parse and evaluated twice per document.
    bundles = F.when(F.col("format") == FORMAT_STIX, _bundle_units(F.col("doc")))
    units = routed.select("source_file", "doc_no", F.explode(bundles).alias("u"))
    return units.select("source_file", "doc_no", F.col("u.obj_no").alias("obj_no"), F.col("u.text").alias("pattern"))


# ---------------------------------------------------------------- terms

def _terms(text: Column, is_pattern: Column) -> Column:
    json_terms = F.transform(string_values(text), lambda t: F.struct(
        F.lit(None).cast("string").alias("path"), t.alias("raw")))
    return F.when(is_pattern, pattern_comparisons(text)).otherwise(json_terms)


def _typed_terms(text: Column, is_pattern: Column) -> Column:
    """``array<struct<term_no, ioc, ioc_type>>`` of every term of ``text``, in order.

    Terms are decoded and typed inside the array, before anything is exploded:
    a filter on a column derived after the explode would be rewritten into the
    decoding and validation expressions and evaluated twice per term.
    """
    decoded = F.transform(_terms(text, is_pattern), lambda t, i: F.struct(
        (i + 1).cast("int").alias("term_no"), t["path"].alias("path"),
        F.when(is_pattern, unquote(t["raw"])).otherwise(decode_string_token(t["raw"])).alias("ioc")))
    return F.transform(decoded, lambda d: F.struct(
        d["term_no"].alias("term_no"), d["ioc"].alias("ioc"),
        F.when(is_pattern, path_type(d["path"])).otherwise(VAL.detect_type(d["ioc"])).alias("ioc_type")))


def _is_valid(is_pattern: Column):
    """Validity of a typed term: the declared type's rule for pattern values; for
    JSON values, being a hash or an IPv4 address at all."""
    return lambda x: F.when(is_pattern, VAL.valid_for_type(x["ioc_type"], x["ioc"])).otherwise(x["ioc_type"].isNotNull())


def _valid_terms(text: Column, is_pattern: Column) -> Column:
    return F.filter(_typed_terms(text, is_pattern), _is_valid(is_pattern))


def extract_iocs(routed: DataFrame, types: list[str] | None = None, distinct: bool = False,
                 carry: tuple[str, ...] = ()) -> DataFrame:
    """Candidates of all four types: bundles through their patterns, other JSON
    through its string values.  One row per occurrence; ``ioc`` keeps its case.

    ``distinct=True`` collapses repeated landings of a document (small rows only).
    ``carry`` names document columns (such as ``landed_at``) to keep on every row.
    """
    doc_units = (F.when(F.col("format") == FORMAT_STIX, _bundle_units(F.col("doc")))
                 .when(F.col("format") == FORMAT_JSON, _json_units(F.col("content"))))
    units = routed.select("source_file", F.col("doc_no").alias("pos_doc"), *carry, F.explode(doc_units).alias("u"))
    terms = units.select("source_file", "pos_doc", *carry, F.col("u.obj_no").alias("pos_obj"),
                         F.explode(_valid_terms(F.col("u.text"), F.col("u.is_pattern"))).alias("t"))
    out = terms.select("source_file", "pos_doc", "pos_obj", F.col("t.term_no").alias("pos_term"),
                       F.col("t.ioc_type").alias("ioc_type"), F.col("t.ioc").alias("ioc"),
                       F.lower(F.col("t.ioc")).alias("ioc_key"), *carry)
    if types is not None:
        out = out.where(F.col("ioc_type").isin(types))
    return out.distinct() if distinct else out


def extract_json_iocs(routed: DataFrame) -> DataFrame:
    """String values of generic JSON documents that are wholly a hash or IPv4 address."""
    values = F.when(F.col("format") == FORMAT_JSON, _valid_terms(F.col("content"), F.lit(False)))
    terms = routed.select("source_file", "doc_no", F.explode(values).alias("t"))
    return terms.select("source_file", "doc_no", F.col("t.term_no").alias("value_no"),
                        F.col("t.ioc_type").alias("ioc_type"), F.col("t.ioc").alias("ioc"))


def pattern_terms(patterns: DataFrame, id_cols: list[str], pattern_col: str = "pattern") -> DataFrame:
    """Every comparison on a supported path, valid or not, with ``term_no`` in text order."""
    is_pattern = F.lit(True)
    checked = F.transform(_typed_terms(F.col(pattern_col), is_pattern), lambda x: F.struct(
        x["term_no"].alias("term_no"), x["ioc_type"].alias("ioc_type"), x["ioc"].alias("ioc"),
        _is_valid(is_pattern)(x).alias("is_valid")))
    terms = patterns.select(*id_cols, F.explode(checked).alias("t"))
    return terms.select(*id_cols, "t.term_no", "t.ioc_type", "t.ioc", "t.is_valid")


def extract_pattern_iocs(patterns: DataFrame, id_cols: list[str], pattern_col: str = "pattern") -> DataFrame:
    """Valid indicator values of a column of STIX patterns, ``term_no`` counting every comparison."""
    valid = _valid_terms(F.col(pattern_col), F.lit(True))
    terms = patterns.select(*id_cols, F.explode(valid).alias("t"))
    return terms.select(*id_cols, "t.term_no", "t.ioc_type", "t.ioc")


def has_supported_value(pattern: Column) -> Column:
    """True when a pattern yields at least one valid indicator value (narrow)."""
    return F.exists(pattern_comparisons(pattern), lambda t: VAL.valid_for_type(path_type(t["path"]), unquote(t["raw"])))


# ---------------------------------------------------------------- sightings

def dedupe_sightings(candidates: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """One row per (source_file, ioc_type, ioc_key), spelling and position of the
    smallest pos.  Map-side partial aggregation keeps hot keys cheap.

    ``within`` names further columns to keep apart, such as a time interval.
    Deduplicating the result again without them gives the same as doing it at once."""
    first = F.min(F.struct("pos_doc", "pos_obj", "pos_term", "ioc")).alias("f")
    return (candidates.groupBy("source_file", "ioc_type", "ioc_key", *within).agg(first)
            .select("source_file", "ioc_type", "ioc_key", *within, F.col("f.ioc").alias("ioc"),
                    F.col("f.pos_doc").alias("pos_doc"), F.col("f.pos_obj").alias("pos_obj"),
                    F.col("f.pos_term").alias("pos_term")))


def endpoint_for(ioc_type: Column) -> Column:
    return (F.when(ioc_type == "ip", F.lit("ip_addresses"))
            .when(ioc_type.isin("hash", "cert_hash"), F.lit("files")))


def queryable_sightings(sightings: DataFrame) -> DataFrame:
    """Sightings that can be looked up, with their endpoint; JA3 is only counted."""
    return (sightings.where(F.col("ioc_type").isin(QUERYABLE_TYPES))
            .withColumn("endpoint", endpoint_for(F.col("ioc_type"))))

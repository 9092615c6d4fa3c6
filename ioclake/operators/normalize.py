"""Normalize landed lookup responses to fixed-schema records.

Each attempt becomes one record: a success with a verdict and report blocks,
or a failure with an ``error_kind``; malformed bodies never fail the job.

The body is parsed once as a variant for typed access to its members, and once
with ``from_json`` into a map for the per-engine results, because a variant
object sorts its keys and the engines must stay in response order.

Error taxonomy (``error_kind``):

========================  ====================================================
``network``               transport failure (no HTTP status)
``invalid_key``           401
``rate_limited``          429
``not_found``             404
``http_error``            any other status except 200
``unexpected``            200 whose body is not one JSON object (or is nested
                          over a thousand levels deep), or whose
                          ``data``, ``data.attributes`` or stats block is
                          present but null or not an object
``normalization``         a present analysis count is null or not an integer,
                          or a date that is used is not an integer
``not_fetched``           no report landed (set by enrichment)
========================  ====================================================
"""

from __future__ import annotations

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ioclake import schemas, session
from ioclake.functions import variant as V
from ioclake.functions.jsontext import strict_parse_json

SERVICE = "virustotal"
MALICIOUS_THRESHOLD = 3  # engines flagging malicious before a verdict is malicious
STAT_COUNTS = ["malicious", "suspicious", "harmless", "undetected"]
FLAGGED_CATEGORIES = ["malicious", "suspicious"]
FILE_ENDPOINT = "files"
IP_ENDPOINT = "ip_addresses"

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
MIN_EPOCH = -62135596800
MAX_EPOCH = 253402300799

FILE_STRING_FIELDS = ["md5", "sha1", "sha256", "vhash", "ssdeep", "tlsh", "authentihash",
                      "type_description", "type_tag", "type_extension", "magic"]
FILE_LONG_FIELDS = ["size", "times_submitted"]
FILE_VARIANT_FIELDS = ["popular_threat_classification", "exiftool", "sandbox_verdicts"]
IP_STRING_FIELDS = ["as_owner", "country", "continent", "network", "regional_internet_registry", "whois"]

_ENGINE_RESULTS_SCHEMA = ("data struct<attributes struct<last_analysis_results "
                          "map<string, string>>>")

# Columns of a normalized report (the record minus the sighting's own fields).
REPORT_RECORD_COLUMNS = [c for c in schemas.RECORD_FIELDS
                         if c not in ("source", "ioc", "ioc_type", "source_url", "source_file", "query_success")]


# ---------------------------------------------------------------- responses

def classify_responses(reports: DataFrame) -> DataFrame:
    """Add ``error_kind`` and ``error`` from the transport and HTTP outcome.

    A 200 has no error here; its body is judged by :func:`normalize_reports`.
    """
    status = F.col("http_status")
    kind = (F.when(status.isNull(), F.lit("network"))
            .when(status == 200, F.lit(None).cast("string"))
            .when(status == 401, F.lit("invalid_key"))
            .when(status == 429, F.lit("rate_limited"))
            .when(status == 404, F.lit("not_found"))
            .otherwise(F.lit("http_error")))
    error = (F.when(status.isNull(), F.concat(F.lit("Request failed: "),
                                              F.coalesce(F.col("transport_error"), F.lit("no response"))))
             .when(status == 200, F.lit(None).cast("string"))
             .when(status == 401, F.lit("The service rejected the API key."))
             .when(status == 429, F.lit("The service rate limit was exceeded."))
             .when(status == 404, F.concat(F.lit("'"), F.col("ioc_key"), F.lit("' not found.")))
             .otherwise(F.concat(F.lit("HTTP "), status.cast("string"), F.lit(": "),
                                 F.coalesce(F.substring(F.col("body"), 1, 200), F.lit("")))))
    return reports.withColumn("error_kind", kind).withColumn("error", error)


# ---------------------------------------------------------------- staging
#
# Members are read in stages so that each JSON path is walked once and each
# JSON type is computed once: a struct cast of an object into per-member
# variants, then one column of type names, then typed reads that only refer to
# those columns.

ATTRIBUTE_MEMBERS = [
    "last_analysis_stats", "tags", "reputation", "total_votes",
    "first_submission_date", "first_seen_itw_date", "creation_date",
    "last_analysis_date", "last_modification_date",
    *FILE_STRING_FIELDS, *FILE_LONG_FIELDS, "names", "last_submission_date",
    *FILE_VARIANT_FIELDS, "pe_info", "signature_info", "trid",
    "asn", *IP_STRING_FIELDS,
]
STAT_MEMBERS = STAT_COUNTS
PE_MEMBERS = ["imphash", "timestamp", "machine_type", "entry_point", "sections", "import_list", "overlay"]
SIGNATURE_MEMBERS = ["verified", "signers", "counter signers", "signing date"]


def _struct_of_variants(names: list[str]) -> str:
    return "struct<" + ", ".join(f"`{n}`: variant" for n in names) + ">"


def _staged(source: Column, path: str, members: list[str]) -> Column:
    """Struct of the member variants of the object at ``path`` (null when absent or not an object)."""
    return F.try_variant_get(source, path, _struct_of_variants(members))


def _kinds(name: str, members: list[str]) -> Column:
    """Struct of the JSON type names of the staged members of column ``name``."""
    return F.struct(*[F.schema_of_variant(F.col(name)[m]).alias(m) for m in members])


class _Obj:
    """Typed reads of one staged object."""

    def __init__(self, name: str):
        self.name = name

    def m(self, member: str) -> Column:
        return F.col(self.name)[member]

    def k(self, member: str) -> Column:
        return F.col(self.name + "__k")[member]

    def present(self, member: str) -> Column:
        return self.m(member).isNotNull()

    def is_null(self, member: str) -> Column:
        return F.coalesce(self.k(member) == "VOID", F.lit(False))

    def is_integer(self, member: str) -> Column:
        return F.coalesce(self.k(member).isin(V.INTEGER_TYPES), F.lit(False))

    def is_whole(self, member: str) -> Column:
        """An integer of any size: beyond 64 bits they are decimals, beyond 38 digits doubles."""
        k = self.k(member)
        huge = k.isin("DOUBLE", "FLOAT") & (F.abs(F.try_variant_get(self.m(member), "$", "double")) >= 1e38)
        return F.coalesce(k.isin(V.INTEGER_TYPES) | k.rlike(r"^DECIMAL\(\d+,0\)$") | huge, F.lit(False))

    def is_object(self, member: str) -> Column:
        return F.coalesce(self.k(member).startswith("OBJECT"), F.lit(False))

    def string(self, member: str) -> Column:
        return F.when(self.k(member) == "STRING", F.variant_get(self.m(member), "$", "string"))

    def long(self, member: str) -> Column:
        return F.when(self.is_integer(member), F.try_variant_get(self.m(member), "$", "bigint"))

    def text(self, member: str) -> Column:
        return F.when(self.k(member) != "VOID", F.try_variant_get(self.m(member), "$", "string"))

    def string_list(self, member: str) -> Column:
        """Missing or null -> empty list; an array -> its items as text; other types -> null."""
        k = self.k(member)
        return (F.when(self.m(member).isNull() | (k == "VOID"), F.array().cast("array<string>"))
                .when(k.startswith("ARRAY"), F.try_variant_get(self.m(member), "$", "array<string>")))

    def variant_list(self, member: str) -> Column:
        k = self.k(member)
        return (F.when(self.m(member).isNull() | (k == "VOID"), F.array().cast("array<variant>"))
                .when(k.startswith("ARRAY"), F.try_variant_get(self.m(member), "$", "array<variant>")))

    def passthrough(self, member: str) -> Column:
        return F.when(self.k(member) != "VOID", self.m(member))

    def truthy(self, member: str) -> Column:
        """Python truthiness: missing, null, 0, "", false, [] and {} are false."""
        k, m = self.k(member), self.m(member)
        numeric = k.isin(V.INTEGER_TYPES + ["DOUBLE", "FLOAT"]) | k.startswith("DECIMAL")
        zero = numeric & (F.try_variant_get(m, "$", "double") == 0)
        empty_text = (k == "STRING") & (F.variant_get(m, "$", "string") == "")
        false = (k == "BOOLEAN") & ~F.coalesce(F.try_variant_get(m, "$", "boolean"), F.lit(True))
        empty_array = k.startswith("ARRAY") & (F.size(F.try_variant_get(m, "$", "array<variant>")) == 0)
        empty_object = k == "OBJECT<>"
        return F.coalesce(m.isNotNull() & (k != "VOID") & ~zero & ~empty_text & ~false & ~empty_array
                          & ~empty_object, F.lit(False))


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds to a timestamp; null outside years 1..9999."""
    return F.when(seconds.between(MIN_EPOCH, MAX_EPOCH), F.timestamp_seconds(seconds))


def _chosen(obj: _Obj, members: list[str]) -> tuple[Column, Column]:
    """(epoch seconds, is-bad) of the first truthy member, else the last one."""
    value = obj.long(members[-1])
    bad = obj.present(members[-1]) & ~obj.is_null(members[-1]) & ~obj.is_whole(members[-1])
    for m in reversed(members[:-1]):
        t = obj.truthy(m)
        value = F.when(t, obj.long(m)).otherwise(value)
        bad = F.when(t, ~obj.is_whole(m)).otherwise(bad)
    return value, bad


def _sections(pe: _Obj) -> Column:
    items = F.coalesce(F.when(pe.k("sections").startswith("ARRAY"),
                              F.try_variant_get(pe.m("sections"), "$", "array<variant>")),
                       F.array().cast("array<variant>"))
    return F.transform(items, lambda s: F.struct(
        V.as_string(V.member(s, "$.name")).alias("name"),
        V.as_double(V.member(s, "$.entropy")).alias("entropy"),
        V.as_long(V.member(s, "$.raw_size")).alias("raw_size")))


def _libraries(pe: _Obj) -> Column:
    items = F.coalesce(F.when(pe.k("import_list").startswith("ARRAY"),
                              F.try_variant_get(pe.m("import_list"), "$", "array<variant>")),
                       F.array().cast("array<variant>"))
    names = F.transform(items, lambda lib: V.as_string(V.member(lib, "$.library_name")))
    return F.filter(names, lambda n: n.isNotNull() & (n != ""))


def _non_empty(obj_kinds: Column) -> Column:
    return F.coalesce(obj_kinds.startswith("OBJECT") & (obj_kinds != "OBJECT<>"), F.lit(False))


# ---------------------------------------------------------------- records

def _record_steps() -> tuple[list[dict[str, Column]], list]:
    """Column layers and the final projection of :func:`normalize_reports`.

    Each layer is applied with one ``withColumns``, so the plan is analysed
    once per layer; the expressions only name columns, so they are built once
    per Spark context and reused by every job.
    """
    ok_status = F.coalesce(F.col("http_status") == 200, F.lit(False))
    # Staged in layers, one analysis pass per layer: the parsed body; its
    # top-level objects; their member types and the nested blocks; their types.
    steps: list = [{"_v": F.when(ok_status, strict_parse_json(F.col("body")))}]
    v = F.col("_v")
    steps.append({"_top": _staged(v, "$", ["data"]),
                         "_top_kind": F.schema_of_variant(v),
                         "_data": _staged(v, "$.data", ["attributes"]),
                         "_a": _staged(v, "$.data.attributes", ATTRIBUTE_MEMBERS)})
    a = _Obj("_a")
    steps.append({"_top__k": _kinds("_top", ["data"]),
                         "_data__k": _kinds("_data", ["attributes"]),
                         "_a__k": _kinds("_a", ATTRIBUTE_MEMBERS),
                         "_st": _staged(a.m("last_analysis_stats"), "$", STAT_MEMBERS),
                         "_pe": _staged(a.m("pe_info"), "$", PE_MEMBERS),
                         "_sig": _staged(a.m("signature_info"), "$", SIGNATURE_MEMBERS)})
    steps.append({"_st__k": _kinds("_st", STAT_MEMBERS),
                         "_pe__k": _kinds("_pe", PE_MEMBERS),
                         "_sig__k": _kinds("_sig", SIGNATURE_MEMBERS)})
    top, data, st, pe, sig = _Obj("_top"), _Obj("_data"), _Obj("_st"), _Obj("_pe"), _Obj("_sig")

    is_file = F.col("endpoint") == FILE_ENDPOINT
    is_ip = F.col("endpoint") == IP_ENDPOINT
    unexpected = (~F.coalesce(F.col("_top_kind").startswith("OBJECT"), F.lit(False))
                  | (top.present("data") & ~top.is_object("data"))
                  | (data.present("attributes") & ~data.is_object("attributes"))
                  | (a.present("last_analysis_stats") & ~a.is_object("last_analysis_stats")))
    bad_count = F.lit(False)
    for c in STAT_COUNTS:
        bad_count = bad_count | (st.present(c) & ~st.is_integer(c))
    first_s, first_bad = _chosen(a, ["first_submission_date", "first_seen_itw_date", "creation_date"])
    last_s, last_bad = _chosen(a, ["last_analysis_date", "last_modification_date"])
    sub_bad = (a.present("last_submission_date") & ~a.is_null("last_submission_date")
               & ~a.is_whole("last_submission_date"))
    bad_date = first_bad | last_bad | sub_bad

    kind = (F.when(~ok_status, F.col("error_kind"))
            .when(unexpected, F.lit("unexpected"))
            .when(bad_count | bad_date, F.lit("normalization")))
    error = (F.when(~ok_status, F.col("error"))
             .when(unexpected, F.lit("Unexpected error: the response body is not a report object."))
             .when(bad_count, F.lit("Normalization failed: an analysis count is not an integer."))
             .when(bad_date, F.lit("Normalization failed: a date is not an integer.")))
    steps.append({"error_kind": kind, "error": error, "_first_s": first_s, "_last_s": last_s})
    steps.append({"query_success": F.col("error_kind").isNull()})
    success = F.col("query_success")

    def on_success(expr: Column) -> Column:
        return F.when(success, expr)

    n = {c: F.coalesce(st.long(c), F.lit(0)) for c in STAT_COUNTS}
    total = n["malicious"] + n["suspicious"] + n["harmless"] + n["undetected"]
    ratio = F.bround(n["malicious"].cast("decimal(20,0)") / total.cast("decimal(20,0)"), 4).cast("double")

    entries = F.coalesce(engine_entries(F.col("body")),
                         F.array().cast("array<struct<key:string,value:struct<category:string,result:string>>>"))
    detections = F.transform(
        F.filter(entries, lambda e: e["value"]["category"].isin(FLAGGED_CATEGORIES)),
        lambda e: F.struct(e["key"].alias("engine"), e["value"]["category"].alias("category"),
                           e["value"]["result"].alias("result")))
    empty_detections = F.array().cast(schemas.T.ArrayType(schemas.ENGINE_DETECTION))

    pe_struct = F.when(_non_empty(F.col("_a__k")["pe_info"]), F.struct(
        pe.string("imphash").alias("imphash"),
        pe.long("timestamp").alias("compile_timestamp"),
        pe.long("machine_type").alias("machine_type"),
        pe.long("entry_point").alias("entry_point"),
        _sections(pe).alias("sections"),
        _libraries(pe).alias("imported_libraries"),
        pe.passthrough("overlay").alias("overlay")))
    sig_struct = F.when(_non_empty(F.col("_a__k")["signature_info"]), F.struct(
        sig.text("verified").alias("verified"),
        sig.text("signers").alias("signers"),
        sig.text("counter signers").alias("counter_signers"),
        sig.text("signing date").alias("signing_date")))

    cols = {
        "malicious": on_success(n["malicious"] >= MALICIOUS_THRESHOLD),
        "confidence": F.lit(None).cast("int"),
        "raw_score": on_success(F.when(total > 0, ratio)),
        "tags": F.when(success, a.string_list("tags")).otherwise(F.array().cast("array<string>")),
        "first_seen": on_success(epoch_to_timestamp(F.col("_first_s"))),
        "last_seen": on_success(epoch_to_timestamp(F.col("_last_s"))),
        "error": F.col("error"),
    }
    for f in FILE_STRING_FIELDS:
        cols[f] = on_success(F.when(is_file, a.string(f)))
    for f in FILE_LONG_FIELDS:
        cols[f] = on_success(F.when(is_file, a.long(f)))
    cols["names"] = F.when(success & is_file, a.string_list("names")).otherwise(F.array().cast("array<string>"))
    submitted = on_success(epoch_to_timestamp(a.long("last_submission_date")))
    cols["last_submission_date"] = F.when(is_file, submitted)
    cols["reputation"] = on_success(a.long("reputation"))
    cols["total_votes"] = on_success(a.passthrough("total_votes"))
    for f in FILE_VARIANT_FIELDS:
        cols[f] = on_success(F.when(is_file, a.passthrough(f)))
    cols["engine_detections"] = F.coalesce(on_success(detections), empty_detections)
    cols["pe_info"] = on_success(F.when(is_file, pe_struct))
    cols["signature_info"] = on_success(F.when(is_file, sig_struct))
    cols["trid"] = F.coalesce(on_success(F.when(is_file, a.variant_list("trid"))), F.array().cast("array<variant>"))
    cols["asn"] = on_success(F.when(is_ip, a.long("asn")))
    for f in IP_STRING_FIELDS:
        cols[f] = on_success(F.when(is_ip, a.string(f)))
    ordered = [cols[c].alias(c) for c in REPORT_RECORD_COLUMNS]
    stats_cols = [on_success(n[c]).alias(f"n_{c}") for c in STAT_COUNTS]
    n_detections = F.size(cols["engine_detections"]).cast("int").alias("n_detections")
    return steps, ["endpoint", "ioc_key", "fetched_at", "http_status", "body", "transport_error",
                     "query_success", "error_kind", *ordered, *stats_cols, submitted.alias("submitted_at"),
                     F.coalesce(F.col("_v"), F.parse_json(F.lit("null"))).alias("report"), n_detections]


_STEPS_CACHE: dict[str, tuple] = {}


def _cached_record_steps() -> tuple[list[dict[str, Column]], list]:
    app = SparkContext._active_spark_context.applicationId
    if app not in _STEPS_CACHE:
        _STEPS_CACHE.clear()
        _STEPS_CACHE[app] = _record_steps()
    return _STEPS_CACHE[app]


def normalize_reports(reports: DataFrame) -> DataFrame:
    """One fixed-schema record per attempt.

    Keeps the report columns and adds ``query_success``, ``error_kind``,
    ``n_detections``, the analysis counts and the record columns of
    :data:`REPORT_RECORD_COLUMNS`.  Columns a caller does not select are
    pruned by the optimizer.
    """
    session.configure(reports.sparkSession)
    steps, projection = _cached_record_steps()
    df = classify_responses(reports)
    for layer in steps:
        df = df.withColumns(layer)
    return df.select(*projection)


def engine_entries(body: Column) -> Column:
    """All ``(key, value{category, result})`` entries of ``last_analysis_results`` in response order."""
    engines = F.from_json(body, _ENGINE_RESULTS_SCHEMA)["data"]["attributes"]["last_analysis_results"]
    # Entries are typed one by one, so an odd one does not void the others.
    return F.transform(F.map_entries(engines), lambda e: F.struct(
        e["key"].alias("key"), F.from_json(e["value"], "category string, result string").alias("value")))

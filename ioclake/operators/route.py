"""Route feed documents: STIX bundle, other JSON, or invalid.

A document is valid when its whole text is one JSON value.  A valid object
whose ``type`` member is the string ``bundle`` and which has an ``objects``
member is a bundle, unless ``objects`` is null, a number or a boolean, which
makes it invalid.  Every other valid value is generic JSON.  Invalid documents
yield no indicators and never fail the job.  Repeated object keys are allowed
(the last value wins), which the operator switches on in the session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ioclake import session
from ioclake.functions import variant as V
from ioclake.functions.jsontext import UNLIMITED, is_json, parse_json
from ioclake.functions.validate import strip_whitespace

FORMAT_STIX = "stix"
FORMAT_JSON = "json"
FORMAT_INVALID = "invalid"


def _objects_unusable(objects: Column) -> Column:
    k = V.kind(objects)
    return V.is_json_null(objects) | V.is_number(objects) | (k == "BOOLEAN")


def _outline(content: Column) -> Column:
    """Variant with what is read of a bundle, for valid JSON that is too deep or too large for a whole variant.

    Members that are themselves too deep are left out. Other JSON gives an empty
    object, since its values are read from the text. A bundle whose ``objects``
    holds anything but objects keeps none of them here.
    """
    top = F.from_json(content, "type string, objects array<struct<type: string, pattern: string>>", UNLIMITED)
    scalar = F.coalesce(F.from_json(content, "objects double", UNLIMITED)["objects"].isNotNull()
                        | F.from_json(content, "objects boolean", UNLIMITED)["objects"].isNotNull(), F.lit(False))
    objects = F.coalesce(top["objects"], F.array().cast("array<struct<type: string, pattern: string>>"))
    bundle = content.rlike(r"\A\s*\{") & (top["type"] == "bundle")
    text = (F.when(bundle & scalar, F.lit('{"type":"bundle","objects":0}'))
            .when(bundle, F.to_json(F.struct(top["type"].alias("type"), objects.alias("objects"))))
            .otherwise(F.lit("{}")))
    return F.try_parse_json(text)


def route_feeds(docs: DataFrame, content_col: str = "content") -> DataFrame:
    """Add ``doc`` (parsed variant, null when invalid), ``format`` and ``invalid_reason``.

    Of documents that no variant can hold, ``doc`` is an outline.
    """
    session.configure(docs.sparkSession)
    content = F.col(content_col)
    parsed = docs.withColumn("doc", F.when(is_json(content), F.coalesce(parse_json(content), _outline(content))))
    doc = F.col("doc")
    type_member = V.member(doc, "$.type")
    objects = V.member(doc, "$.objects")
    is_bundle = V.is_string(type_member) & (V.as_string(type_member) == "bundle") & objects.isNotNull()
    bad_objects = is_bundle & _objects_unusable(objects)
    fmt = (F.when(doc.isNull(), F.lit(FORMAT_INVALID))
           .when(bad_objects, F.lit(FORMAT_INVALID))
           .when(is_bundle, F.lit(FORMAT_STIX))
           .otherwise(F.lit(FORMAT_JSON)))
    reason = (F.when(doc.isNull() & (F.coalesce(strip_whitespace(content), F.lit("")) == ""), F.lit("empty"))
              .when(doc.isNull(), F.lit("not_json"))
              .when(bad_objects, F.lit("null_objects")))
    return parsed.withColumn("format", fmt).withColumn("invalid_reason", reason)

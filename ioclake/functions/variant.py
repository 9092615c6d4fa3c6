"""Strictly typed access to members of parsed JSON (``VARIANT``) values.

A cast from variant is lenient (the string ``"3"`` casts to the number 3), so
every getter checks the JSON type of the member first and returns null when it
does not match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def member(v: Column, path: str) -> Column:
    """The sub-value at ``path`` as a variant; SQL null when absent."""
    return F.try_variant_get(v, path, "variant")


def kind(v: Column) -> Column:
    """JSON type name of a variant: OBJECT<..>, ARRAY<..>, STRING, BIGINT, VOID for null ..."""
    return F.schema_of_variant(v)


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("ARRAY"), F.lit(False))


def is_integer(v: Column) -> Column:
    return F.coalesce(kind(v).isin(INTEGER_TYPES), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(kind(v) == "STRING", F.lit(False))


def is_number(v: Column) -> Column:
    k = kind(v)
    return F.coalesce(k.isin(INTEGER_TYPES + ["DOUBLE", "FLOAT"]) | k.startswith("DECIMAL"), F.lit(False))


def as_string(v: Column) -> Column:
    return F.when(is_string(v), F.variant_get(v, "$", "string"))


def as_long(v: Column) -> Column:
    return F.when(is_integer(v), F.try_variant_get(v, "$", "bigint"))


def as_double(v: Column) -> Column:
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))


def as_text(v: Column) -> Column:
    """Any scalar as text; objects and arrays as compact JSON; JSON null as null."""
    return F.when(~is_json_null(v), F.try_variant_get(v, "$", "string"))


def as_string_array(v: Column) -> Column:
    """An array of strings; null when the member is not an array."""
    return F.when(is_array(v), F.try_variant_get(v, "$", "array<string>"))


def as_variant_array(v: Column) -> Column:
    return F.when(is_array(v), F.try_variant_get(v, "$", "array<variant>"))


def non_empty_object(v: Column) -> Column:
    """True for a JSON object with at least one member."""
    return is_object(v) & (kind(v) != "OBJECT<>")

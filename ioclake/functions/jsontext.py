"""Strict JSON parsing and string-token scanning of raw JSON text.

Building a variant recurses into the text, so a text of a few thousand nested
lists would overflow the stack and end the JVM. Skipping over a value does not
recurse. Texts are therefore judged by a parse that skips everything, and only
those of moderate depth become variants.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON string token, with an optional colon when it is an object key.
# Possessive quantifiers keep long strings linear.
STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"\s*+:?'


# The parser's defaults reject valid JSON with very long strings or numbers, or deep nesting, and accept single quotes.
UNLIMITED = {"maxStringLen": "2147483647", "maxNumLen": "2147483647", "maxNestingDepth": "2147483647",
             "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
VARIANT_DEPTH = 1000  # levels of nesting that a variant may have


def is_json(text: Column) -> Column:
    """Whether ``text`` is exactly one JSON value, white space around it allowed.

    False for trailing text, NaN, truncation, single quotes, a byte-order mark,
    blank text and null. Any depth and length is fine. The text has to parse both
    as a member of an object and as an element of a list: whatever follows its
    first value can only fit one of the two.
    """
    def parses(before: str, after: str) -> Column:
        wrapped = F.concat(F.lit(before), text, F.lit(after))
        options = {**UNLIMITED, "columnNameOfCorruptRecord": "corrupt"}
        return F.from_json(wrapped, "absent string, corrupt string", options)["corrupt"].isNull()

    return text.isNotNull() & parses('{"v":', "}") & parses('{"v":[', "]}")


def parse_json(text: Column) -> Column:
    """Variant of valid JSON text; null when it is nested deeper than ``VARIANT_DEPTH`` or too large for a variant."""
    wrapped = F.concat(F.lit('{"v":'), text, F.lit("}"))
    parsed = F.from_json(wrapped, "variant", {**UNLIMITED, "maxNestingDepth": str(VARIANT_DEPTH)})
    return F.try_variant_get(parsed, "$.v", "variant")


def strict_parse_json(text: Column) -> Column:
    """Variant of ``text`` when it is exactly one JSON value that a variant can hold, else null."""
    return F.when(is_json(text), parse_json(text))


def string_tokens(text: Column) -> Column:
    """All string tokens of valid JSON text in text order, keys ending in ``:``."""
    return F.regexp_extract_all(text, F.lit(STRING_TOKEN), 0)


def string_values(text: Column) -> Column:
    """Raw (still quoted and escaped) string values, object keys removed."""
    return F.filter(string_tokens(text), lambda t: ~t.endswith(":"))


def decode_string_token(token: Column) -> Column:
    """Resolve a quoted JSON string token to its text."""
    inner = F.substring(token, F.lit(2), F.length(token) - 2)
    decoded = F.try_variant_get(F.try_parse_json(token), "$", "string")
    return F.when(token.contains("\\"), decoded).otherwise(inner)

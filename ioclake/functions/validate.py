"""Indicator validation as regular-expression column expressions.

All patterns are anchored at both ends of the whole value (``\\A`` .. ``\\z``), so
a trailing newline, surrounding spaces or a label make a value invalid.  Digits
are ASCII only.  IPv4 octets may carry leading zeros, which are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEX_32 = r"\A[0-9a-fA-F]{32}\z"
HEX_40 = r"\A[0-9a-fA-F]{40}\z"
HEX_64 = r"\A[0-9a-fA-F]{64}\z"
HASH_ANY = r"\A(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{64})\z"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
IPV4 = r"\A" + _OCTET + r"\." + _OCTET + r"\." + _OCTET + r"\." + _OCTET + r"\z"

# Characters Python's str.strip() treats as white space; submitted lines are
# trimmed of exactly these.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\x{0C}\r\x{1C}\x{1D}\x{1E}\x{1F} \x{85}\x{A0}\x{1680}"
    r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def _rx(col: Column, pattern: str) -> Column:
    return F.coalesce(col.rlike(pattern), F.lit(False))


def is_md5(col: Column) -> Column:
    return _rx(col, HEX_32)


def is_sha1(col: Column) -> Column:
    return _rx(col, HEX_40)


def is_sha256(col: Column) -> Column:
    return _rx(col, HEX_64)


def is_hash(col: Column) -> Column:
    return _rx(col, HASH_ANY)


def is_ipv4(col: Column) -> Column:
    return _rx(col, IPV4)


def is_cert_hash(col: Column) -> Column:
    """Certificate hashes take any of the three digest lengths."""
    return is_hash(col)


def is_ja3(col: Column) -> Column:
    """JA3 fingerprints are MD5 digests."""
    return is_md5(col)


def hash_algo(col: Column) -> Column:
    """md5 / sha1 / sha256 by length for a valid hash, else null."""
    n = F.length(col)
    return (F.when(~is_hash(col), F.lit(None).cast("string"))
            .when(n == 32, F.lit("md5"))
            .when(n == 40, F.lit("sha1"))
            .otherwise(F.lit("sha256")))


def detect_type(col: Column) -> Column:
    """``hash`` or ``ip`` for a valid value, else null."""
    return (F.when(is_hash(col), F.lit("hash"))
            .when(is_ipv4(col), F.lit("ip"))
            .otherwise(F.lit(None).cast("string")))


def valid_for_type(ioc_type: Column, value: Column) -> Column:
    """Validation of a value under a declared indicator type."""
    return (F.when(ioc_type == "hash", is_hash(value))
            .when(ioc_type == "ip", is_ipv4(value))
            .when(ioc_type == "cert_hash", is_cert_hash(value))
            .when(ioc_type == "ja3", is_ja3(value))
            .otherwise(F.lit(False)))


def strip_whitespace(col: Column) -> Column:
    """Trim leading and trailing white space, tabs, CR and LF included."""
    ws = WHITESPACE_CLASS
    return F.regexp_replace(col, r"\A" + ws + "+|" + ws + r"+\z", "")

"""Landed reputation-service responses: one row per lookup attempt.

Endpoint ``files`` serves file hashes and certificate hashes; ``ip_addresses``
serves IPv4 addresses.  Keys are folded to lower case, the identity under which
indicators are cached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["endpoint", "ioc_key", "fetched_at", "http_status", "body", "transport_error"]


def fold_report_keys(lookup_reports: DataFrame) -> DataFrame:
    """Lower-case the key; every other column passes unchanged (narrow)."""
    return lookup_reports.select(
        "endpoint", F.lower("ioc_key").alias("ioc_key"), "fetched_at", "http_status", "body", "transport_error")


def scan_reports(lookup_reports: DataFrame) -> DataFrame:
    """Distinct attempts: rows landed twice collapse, distinct attempts all stay.

    Rows that differ only in key case become two attempts of one key.
    """
    return fold_report_keys(lookup_reports.dropDuplicates(REPORT_COLUMNS))

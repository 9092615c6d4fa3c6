"""End-to-end jobs over a folder of landed tables.

Every public job takes ``(spark, base)``, where ``base`` is the folder holding
``feed_files``, ``feed_docs``, ``lookup_reports``, ``hash_submissions`` and
``stix_patterns`` as Parquet, and returns a DataFrame.  Jobs that write tables
put them under :func:`ioclake.session.output_root`.
"""

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """DuckDB statement of what job ``name`` returns, over views named after the
    tables; kept beside the jobs and used to check them."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))

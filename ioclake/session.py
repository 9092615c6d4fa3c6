"""Session settings the jobs rely on, and where jobs keep their outputs."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs: UTC rendering of times, and JSON documents whose
# objects repeat a key (the last value wins, as in common JSON readers).
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Runtime re-planning: coalesce small shuffles, split skewed join partitions.
ADAPTIVE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

OUTPUT_DIR_CONF = "spark.ioclake.output.dir"
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need; idempotent and cheap."""
    for key, value in {**REQUIRED_CONF, **ADAPTIVE_CONF}.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    ``spark.checkpoint.dir`` wins; a session without it falls back to a folder
    under the SQL warehouse, which is the session's shared storage location.
    """
    configured = (spark.conf.get("spark.checkpoint.dir", None)
                  or spark.sparkContext.getConf().get("spark.checkpoint.dir", None))
    if configured:
        return configured
    return _join(spark.conf.get("spark.sql.warehouse.dir"), "_ioclake_checkpoints")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint()`` at the shared checkpoint folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark)
    sc.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables (sightings, cache, log, bundles).

    ``spark.ioclake.output.dir`` wins, then ``spark.checkpoint.dir``, then the warehouse.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    return _join(checkpoint_root(spark), "ioclake_output")


def output_path(spark: SparkSession, *parts: str) -> str:
    return _join(output_root(spark), *parts)


def folder_tag(base: str) -> str:
    """Short name of an input folder, which keeps the outputs of different folders apart."""
    return hashlib.sha1(base.rstrip("/").encode("utf-8")).hexdigest()[:12]


def folder_output_path(spark: SparkSession, base: str, *parts: str) -> str:
    """Where jobs over the input folder ``base`` write a table; a rerun over the same folder replaces it."""
    return output_path(spark, folder_tag(base), *parts)


def job_table_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for an intermediate table of one job, under the shared
    checkpoint folder, so that executors on any node can read it back."""
    import uuid
    return _join(checkpoint_root(spark), "ioclake-tables", uuid.uuid4().hex, name)


@contextmanager
def unsorted_partitions(spark: SparkSession) -> Iterator[None]:
    """Write partitioned tables of few partitions with one open file each.

    By default a task first sorts all of its rows by partition, which takes memory for whole rows.
    """
    before = spark.conf.get(OPEN_FILES_CONF)
    spark.conf.set(OPEN_FILES_CONF, "8")
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_CONF, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows once to the shared checkpoint folder and read them back, which cuts their lineage."""
    path = job_table_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

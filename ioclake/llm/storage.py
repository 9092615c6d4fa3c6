"""Helpers of the corpus jobs: intermediate tables in the shared checkpoint folder, and values computed once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ioclake import session


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str, tidy: bool = False) -> DataFrame:
    """Write the rows once as Parquet and read them back.

    Cuts the lineage: whatever reads the result survives the loss of the
    executors that computed it, and never computes it again. With ``tidy``, the
    step's shuffle files are removed once the table is there, which spares the
    executors' disks in jobs of many steps.
    """
    spark = df.sparkSession
    path = session.job_table_path(spark, name)
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, str(tidy or before == "true").lower())
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))

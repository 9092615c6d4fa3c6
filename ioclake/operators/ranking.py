"""Distributed ordinal ranking of distinct keys.

A window with ``orderBy`` and no ``partitionBy`` sorts every row in one task.
Here the keys are range-partitioned and sorted within partitions, numbered
locally, then shifted by the row counts of the partitions before them.  The
numbered table is checkpointed first so that the ids stay fixed however often
the plan above it is recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ioclake import session

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def dense_rank_distinct(df: DataFrame, order_key: Column, rank_col: str,
                        num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1-based rank of ``order_key`` over ``df``.

    ``df`` must hold each key once; the rank is then both dense and ordinal.
    """
    spark = df.sparkSession
    session.ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (df.withColumn("_rank_key", order_key)
                .repartitionByRange(n, "_rank_key")
                .sortWithinPartitions("_rank_key")
                .withColumn("_rank_id", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    part = F.shiftright(F.col("_rank_id"), _LOCAL_BITS)
    local = F.col("_rank_id") - F.shiftleft(part, _LOCAL_BITS)
    numbered = numbered.withColumn("_rank_part", part).withColumn("_rank_local", local)
    # One row per partition, so this window and the broadcast are bounded by n.
    offsets = (numbered.groupBy("_rank_part").agg(F.count(F.lit(1)).alias("_rank_n"))
               .withColumn("_rank_offset",
                           F.coalesce(F.sum("_rank_n").over(
                               Window.orderBy("_rank_part").rowsBetween(Window.unboundedPreceding, -1)),
                               F.lit(0)))
               .select("_rank_part", "_rank_offset"))
    return (numbered.join(F.broadcast(offsets), "_rank_part")
            .withColumn(rank_col, (F.col("_rank_offset") + F.col("_rank_local") + 1).cast("int"))
            .drop("_rank_key", "_rank_id", "_rank_part", "_rank_local", "_rank_offset"))


def running_totals(df: DataFrame, order_col: str, **amounts: Column) -> DataFrame:
    """Add one column per amount: its sum over all rows up to and including this one, in the order of ``order_col``.

    ``order_col`` must hold each value once.  Sums are taken within ranges of
    the order, and those of earlier ranges, one row each, are added.
    """
    spark = df.sparkSession
    session.ensure_checkpoint_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.withColumns(amounts).repartitionByRange(n, order_col).withColumn("_rank_part", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_rank_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_rank_part").agg(*[F.sum(a).alias(a) for a in amounts])
               .select("_rank_part", *[F.coalesce(F.sum(a).over(earlier), F.lit(0)).alias(f"_before_{a}") for a in amounts]))
    in_range = Window.partitionBy("_rank_part").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    sums = {a: F.sum(a).over(in_range) for a in amounts}
    return (ranged.withColumns(sums).join(F.broadcast(offsets), "_rank_part")
            .select(*df.columns, *[(F.col(a) + F.col(f"_before_{a}")).alias(a) for a in amounts]))


def lower_median(df: DataFrame, group_cols: list[str], value_col: str, out_col: str = "median") -> DataFrame:
    """Exact lower median of ``value_col`` per group (the smaller middle value
    for an even count), ignoring nulls; one row per group with a non-null value.

    An exact median aggregate keeps every distinct value of a group in one
    task's memory.  Here the ``(group, value)`` counts are range-partitioned
    and sorted, prefix sums are taken within each partition, and the offsets of
    earlier partitions -- one row per partition and group -- are added, so no
    group is ever held in one place.  Group keys compare null-safely (a null
    group is its own group).
    """
    spark = df.sparkSession
    session.ensure_checkpoint_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    weights = (df.where(F.col(value_col).isNotNull())
               .groupBy(F.struct(*group_cols).alias("_g"), F.col(value_col).alias("_v"))
               .agg(F.count(F.lit(1)).alias("_w")))
    numbered = (weights.repartitionByRange(n, "_g", "_v").sortWithinPartitions("_g", "_v")
                .withColumn("_part", F.spark_partition_id())
                .checkpoint(eager=True))
    before = Window.partitionBy("_part", "_g").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    local = numbered.withColumn("_before", F.coalesce(F.sum("_w").over(before), F.lit(0)))
    per_part = numbered.groupBy("_part", "_g").agg(F.sum("_w").alias("_pw"))
    earlier = Window.partitionBy("_g").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_off", F.coalesce(F.sum("_pw").over(earlier), F.lit(0))).drop("_pw")
    totals = per_part.groupBy("_g").agg(F.sum("_pw").alias("_n"))
    k = F.floor((F.col("_n") + 1) / 2)
    start = F.col("_off") + F.col("_before")
    picked = (local.join(offsets, ["_part", "_g"]).join(totals, "_g")
              .where((start < k) & (k <= start + F.col("_w"))))
    return picked.select(*[F.col("_g")[c].alias(c) for c in group_cols], F.col("_v").alias(out_col))

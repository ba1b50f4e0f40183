"""Order-dependent columns computed without funnelling rows through one task.

A global rank or a running maximum over all rows in some order is a prefix
scan. Spark's un-partitioned window would pull every row into one partition;
these helpers instead range-partition the rows on the order key (sampled, so
partitions stay balanced even when one key value is hot), compute one small
summary row per partition, and combine each row's local result with the
summary of all earlier partitions through a broadcast of exactly one row per
partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record index in its low 33 bits


def _ranged(df: DataFrame, order_cols: list[Column | str], partitions: int | None) -> DataFrame:
    """Rows range-partitioned and sorted on the order key, tagged with partition and local index.

    The tagged rows are checkpointed to the session's shared checkpoint
    folder: the per-partition summary and the rows must see the very same
    partitions, and a recomputed range sample could draw other bounds.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    mid = F.monotonically_increasing_id()
    tagged = (ordered.withColumn("_mid", mid)
              .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
              .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
              .drop("_mid"))
    return tagged.checkpoint(eager=True)


def global_sequence(df: DataFrame, order_cols: list[Column | str], name: str = "seq",
                    partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order_cols`` order.

    The order key must be unique for the numbering to be deterministic.
    """
    ranged = _ranged(df, order_cols, partitions)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"))
    # One row per range partition: a bounded broadcast.
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_before") + F.col("_local") + F.lit(1))
            .drop("_part", "_local", "_before"))


def running_max_before(df: DataFrame, order_cols: list[Column | str], value: str, name: str,
                       partitions: int | None = None) -> DataFrame:
    """Add ``name``: the maximum of ``value`` over all rows strictly earlier in ``order_cols`` order.

    Null for the first row, and while every earlier value is null.
    """
    ranged = _ranged(df, order_cols, partitions)
    part_max = ranged.groupBy("_part").agg(F.max(value).alias("_pmax"))
    prefix = part_max.select(
        "_part",
        F.max("_pmax").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior"))
    local = Window.partitionBy("_part").orderBy("_local").rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.withColumn("_inside", F.max(value).over(local))
            .join(F.broadcast(prefix), "_part")
            .withColumn(name, F.greatest("_prior", "_inside"))
            .drop("_part", "_local", "_inside", "_prior"))


def prefix_sum(df: DataFrame, order_cols: list[Column | str], value: str, name: str,
               partitions: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows up to and including this one in ``order_cols`` order."""
    ranged = _ranged(df, order_cols, partitions)
    part_sum = ranged.groupBy("_part").agg(F.sum(value).alias("_psum"))
    prefix = part_sum.select(
        "_part",
        F.coalesce(F.sum("_psum").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_earlier"))
    local = Window.partitionBy("_part").orderBy("_local").rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.withColumn("_inside", F.sum(value).over(local))
            .join(F.broadcast(prefix), "_part")
            .withColumn(name, F.col("_earlier") + F.col("_inside"))
            .drop("_part", "_local", "_inside", "_earlier"))

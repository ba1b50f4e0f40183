"""Running sums within groups of any size.

A window over a whole group would bring a group that holds a third of all rows
to one task. Here rows are summed within (group, bucket) and the buckets' sums
are summed within the group, so that a task holds one bucket of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sum_before(rows: DataFrame, group: str, bucket: Column, order: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``group`` that come earlier.

    The order is ``bucket`` first, then ``order``, which must be unique within
    a bucket; ``group`` is never null. ``rows`` is read twice: pass a table that
    is stored or cheap to compute.
    """
    marked = rows.withColumns({"_bucket": bucket, "_value": value})
    sums = marked.groupBy(group, "_bucket").agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(group, "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (marked.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
            .join(sums, [group, "_bucket"])
            .withColumn(name, F.col("_before") + F.col("_inside"))
            .drop("_bucket", "_value", "_before", "_inside"))

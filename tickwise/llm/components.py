"""Connected components of a link table that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.session import checkpoint_root


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links(node, root)``; root is the smallest id of the component.

    Alternates two steps until nothing changes: every node hands the smallest
    id near it to its larger neighbours, then to its smaller ones. The number
    of rounds grows with the logarithm of a component's diameter. A node with
    very many links is a skewed join key, which adaptive execution splits.
    """
    checkpoint_root(links.sparkSession)
    links = (links.filter(F.col("node") != F.col("root"))
             .select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root"))
             .distinct().checkpoint())
    before = _state(links)
    while before[0]:
        both = links.union(links.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        large = (both.join(least, "node").filter(F.col("root") > F.col("node"))
                 .select(F.col("root").alias("node"), F.col("least").alias("root"))
                 .filter(F.col("node") != F.col("root")).distinct())
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node")
        links = (small.select(F.col("root").alias("node"), F.col("least").alias("root"))
                 .union(least.select("node", F.col("least").alias("root")))
                 .filter(F.col("node") != F.col("root")).distinct().checkpoint())
        now = _state(links)
        if now == before:
            break
        before = now
    roots = links.select(F.col("root").alias("node"), "root").distinct()
    return links.union(roots)

"""Batch replay of the 10-second event-time watermark over the bus order.

Records are taken in publish order. The watermark seen by a record is the
highest event time of all records published before it, minus the delay; a
record whose window ended at or before that watermark is dropped, exactly as a
streaming aggregation with ``withWatermark`` would drop it. The prefix
maximum is computed by ``running_max_before`` without a global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.ordering import running_max_before
from tickwise.functions.numeric import from_units, to_units

DELAY_SECONDS = 10


def watermarked_counts(ticks: DataFrame, seconds: int = 60, delay: int = DELAY_SECONDS) -> DataFrame:
    """Per window and symbol: kept records, their volume, and records dropped as late.

    ``ticks`` needs ``publish_time``, ``bus_partition``, ``bus_offset``,
    ``event_time``, ``symbol`` and ``qty``.
    """
    e_us = F.unix_micros("event_time")
    seen = running_max_before(ticks.withColumn("_e", e_us), ["publish_time", "bus_partition", "bus_offset"],
                              "_e", "_seen_max")
    width = seconds * 1_000_000
    start = F.col("_e") - F.pmod(F.col("_e"), F.lit(width))
    late = F.coalesce(start + F.lit(width) <= F.col("_seen_max") - F.lit(delay * 1_000_000), F.lit(False))
    flagged = seen.select(F.timestamp_micros(start).alias("window_start"), "symbol", "qty", late.alias("late"))
    return (flagged.groupBy("window_start", "symbol")
            .agg(F.count_if(~F.col("late")).alias("trade_count"),
                 F.sum(F.when(~F.col("late"), to_units(F.col("qty")))).alias("_vol"),
                 F.count_if(F.col("late")).alias("dropped"))
            .filter(F.col("trade_count") > 0)
            .select("window_start", "symbol", "trade_count",
                    from_units(F.col("_vol"), 28).alias("total_volume"), "dropped"))

"""Traded volume with every fill counted once.

The exchange reports a fill as a single trade and again inside an aggregated trade, which names the first and last id it
covers. A single trade is a repeat if some range that begins at or before its id also reaches it, so the furthest end among
the ranges that begin earlier decides. That is one running maximum in the order of ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.ordering import running_max_before

SINGLE, AGGREGATED = "trade", "aggTrade"


def mark_repeats(trades: DataFrame) -> DataFrame:
    """``symbol, event_time, quantity, repeated`` of single and aggregated trades.

    ``repeated`` is true for single trades whose id lies in the range of an aggregated trade of the same symbol. Ranges with a
    missing end, or whose first id is above the last, cover nothing.
    """
    covers = (F.col("event_type") == AGGREGATED) & (F.col("first_trade_id") <= F.col("last_trade_id"))
    rows = trades.filter(F.col("event_type").isin(SINGLE, AGGREGATED)).select(
        "symbol", "event_time", "quantity", (F.col("event_type") == SINGLE).alias("single"),
        F.when(covers, F.col("first_trade_id")).otherwise(F.col("trade_id")).alias("id"),
        # Symbols ascend, so the greatest pair so far is of this symbol if it has had any range.
        F.when(covers, F.struct("symbol", F.col("last_trade_id").alias("end"))).alias("range"))
    reached = running_max_before(rows, ["symbol", "id", "single"], "range", "furthest")
    repeated = F.col("single") & (F.col("furthest.symbol") == F.col("symbol")) & (F.col("furthest.end") >= F.col("id"))
    return reached.select("symbol", "event_time", "quantity", F.coalesce(repeated, F.lit(False)).alias("repeated"))


def fill_volume(trades: DataFrame) -> DataFrame:
    """Per minute and symbol: the volume without repeats, the volume of repeats, and their number."""
    once, again = (F.when(c, F.col("quantity")).otherwise(0) for c in (~F.col("repeated"), F.col("repeated")))
    return (mark_repeats(trades).groupBy(F.date_trunc("minute", "event_time").alias("window_start"), "symbol")
            .agg(F.sum(once).cast("decimal(30,8)").alias("volume"), F.sum(again).cast("decimal(30,8)").alias("repeated_volume"),
                 F.count_if("repeated").alias("repeated_trades")))

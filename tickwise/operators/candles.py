"""Price candles of several lengths from one pass over the trades.

A minute's candle has all that longer ones need: its first and last trade, extremes and sums. Trades are combined to
minutes before they are shuffled, and longer candles are made of minutes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LENGTHS = (60, 300, 3600)


def window_start(time: Column, seconds: Column | int) -> Column:
    """The start of the window of so many seconds that holds a time."""
    whole = F.unix_seconds(time)
    return F.timestamp_seconds(whole - F.pmod(whole, F.lit(seconds) if isinstance(seconds, int) else seconds))


def price_candles(trades: DataFrame, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Open, high, low, close, volume, volume of buyers' trades and count per symbol and window of each length.

    Only rows of type ``trade`` count, as aggregated rows repeat the same fills. Trades of one time are in the order of their
    ids. ``lengths`` are in seconds, whole multiples of the first one.
    """
    place = F.struct("event_time", "trade_id", "price")
    bought = F.when(~F.col("is_buyer_maker"), F.col("quantity")).otherwise(0)
    shortest = (trades.filter(F.col("event_type") == "trade")
                .groupBy("symbol", window_start(F.col("event_time"), lengths[0]).alias("start"))
                .agg(F.min(place).alias("first"), F.max(place).alias("last"), F.max("price").alias("high"),
                     F.min("price").alias("low"), F.sum("quantity").alias("volume"), F.sum(bought).alias("buy_volume"),
                     F.count(F.lit(1)).alias("trade_count")))
    each = shortest.withColumn("window_seconds", F.explode(F.array(*map(F.lit, lengths))))
    return (each.groupBy(window_start(F.col("start"), F.col("window_seconds")).alias("window_start"), "symbol", "window_seconds")
            .agg(F.min("first")["price"].alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
                 F.max("last")["price"].alias("close"), F.sum("volume").cast("decimal(30,8)").alias("volume"),
                 F.sum("buy_volume").cast("decimal(30,8)").alias("buy_volume"), F.sum("trade_count").alias("trade_count")))

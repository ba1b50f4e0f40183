"""The quote that stood when a trade arrived.

An as-of join: each trade takes the latest quote of its symbol at or before its own time. Trades and quotes meet in
stretches of time, so that a busy symbol is spread over as many tasks as it has stretches. What a stretch needs from
earlier ones is a single quote, which comes from a table with the last quote of each symbol and stretch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STRETCH_SECONDS = 300


def latest_before(events: DataFrame, states: DataFrame, key: str, time: str, order: list[str], value: str,
                  seconds: int = STRETCH_SECONDS) -> DataFrame:
    """``events`` with ``value``: the struct of that name in ``states`` with the same ``key``, the latest by ``time``.

    A state counts from its own time on; of states with equal times, the last in ``order`` counts. ``value`` is null where
    there is none yet, and for events without a key or time, which are all kept.
    """
    stretch = F.floor(F.unix_micros(time) / (seconds * 1_000_000))
    states = states.select(key, F.col(time).alias("_time"), stretch.alias("_stretch"), F.struct(*order).alias("_order"), value)
    events = events.withColumn("_stretch", stretch)
    rank = F.struct("_time", "_order")
    last = states.groupBy(key, "_stretch").agg(F.max_by(value, rank).alias("_last"))
    # One row per key and stretch: small enough for a window over each key.
    earlier = Window.partitionBy(key).orderBy("_stretch", "_last").rowsBetween(Window.unboundedPreceding, -1)
    used = events.select(key, "_stretch").distinct()
    carried = (used.join(last, [key, "_stretch"], "full")
               .withColumn("_carried", F.last("_last", ignorenulls=True).over(earlier))
               .join(used, [key, "_stretch"], "left_semi").filter("_carried is not null"))
    columns = [c for c in events.columns if c not in (key, "_stretch")]
    rows = (events.select(key, "_stretch", F.col(time).alias("_time"), F.lit(2).alias("_turn"), F.lit(None).alias("_order"),
                          F.struct(*columns).alias("_event"), F.lit(None).alias(value))
            .unionByName(states.withColumn("_turn", F.lit(1)), allowMissingColumns=True)
            .unionByName(carried.select(key, "_stretch", F.lit(0).alias("_turn"), F.col("_carried").alias(value)),
                         allowMissingColumns=True))
    # A carried state has no time here and comes first; at equal times, states come before events.
    until = (Window.partitionBy(key, "_stretch").orderBy(F.asc_nulls_first("_time"), "_turn", "_order")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumn(value, F.last(value, ignorenulls=True).over(until)).filter("_event is not null")
            .select(key, "_event.*", value))


def match_quotes(trades: DataFrame, quotes: DataFrame, seconds: int = STRETCH_SECONDS) -> DataFrame:
    """Every trade with the best bid and ask that stood when it arrived, and its effective spread.

    The effective spread is twice the distance of the price from the middle of bid and ask. Both tables are timed by
    ``ingestion_timestamp``; the highest update id decides between quotes of one time.
    """
    standing = quotes.select("symbol", "ingestion_timestamp", "update_id", F.struct(
        F.col("ingestion_timestamp").alias("time"), F.col("best_bid_price").alias("bid"),
        F.col("best_ask_price").alias("ask")).alias("quote"))
    matched = latest_before(trades.select("event_time", "symbol", "trade_id", "price", "ingestion_timestamp"), standing,
                            "symbol", "ingestion_timestamp", ["update_id"], "quote", seconds)
    spread = F.abs(2 * F.col("price") - (F.col("quote.bid") + F.col("quote.ask")))
    return matched.select("event_time", "symbol", "trade_id", "price", F.col("quote.time").alias("quote_time"),
                          "quote.bid", "quote.ask", spread.cast("decimal(22,8)").alias("effective_spread"))

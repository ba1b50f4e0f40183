"""Each minute's trades beside its bid-ask spreads, per symbol, while both topics stream in.

Trades and quotes are brought into one shape, each with its own watermark, and
summed by one aggregation over minute and symbol. A minute thus has one state for both
topics and no join has to wait for the other side: every trigger emits the minutes it
revised, also those that only one topic has records in.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.functions.numeric import from_units, rounded_ratio_units, split_units, to_units
from tickwise.operators import ticks
from tickwise.operators.metrics import vwap_places
from tickwise.sources import store
from tickwise.sources.bus import POSITION
from tickwise.streaming.metric_streams import TRIGGER, WATERMARK
from tickwise.streaming.replay import BatchWriter

MINUTE_KEY = ["window_start", "symbol"]
MINUTE_SCHEMA = ("window_start timestamp, symbol string, trade_count int, total_volume decimal(20,8), vwap decimal(20,8), "
                 "avg_spread decimal(20,8), min_spread decimal(20,8), max_spread decimal(20,8), spread_bps double")


def _both_topics(bus: DataFrame) -> DataFrame:
    """Trades and quotes with a symbol and a time, as ``time, symbol, traded, price, qty, spread``."""
    trades = ticks.parse_trade_ticks(bus, distinct=False).select(
        *POSITION, F.col("event_time").alias("time"), "symbol", F.lit(1).alias("traded"), "price", "qty",
        F.lit(None).cast("decimal(21,8)").alias("spread"))
    quotes = ticks.parse_quote_spreads(bus, distinct=False).select(
        *POSITION, F.col("ingestion_timestamp").alias("time"), "symbol", F.lit(0).alias("traded"),
        F.lit(None).cast(trades.schema["price"].dataType).alias("price"),
        F.lit(None).cast(trades.schema["qty"].dataType).alias("qty"), "spread")
    timed = [side.filter(F.col("time").isNotNull()).withWatermark("time", WATERMARK) for side in (trades, quotes)]
    return timed[0].unionByName(timed[1])


def market_minute_updates(bus: DataFrame) -> DataFrame:
    """The minutes that each trigger revises; a topic without records in a minute has null columns there.

    ``spread_bps`` is the mean spread in hundredths of a percent of the VWAP. A re-delivered record counts once.
    """
    rows = _both_topics(bus).withColumn("w", F.window("time", "1 minute")).dropDuplicates([*POSITION, "w"])
    high, low = split_units(F.col("price"))
    size = to_units(F.col("qty"))
    sums = rows.groupBy("w", "symbol").agg(
        F.sum("traded").alias("n"), F.sum(size).alias("sum_q_u"),
        F.sum(high * size).alias("sum_hq"), F.sum(low * size).alias("sum_lq"),
        F.count("spread").alias("n_s"), F.sum(to_units(F.col("spread"), 21)).alias("sum_s_u"),
        F.min("spread").alias("low"), F.max("spread").alias("high"))
    minutes = sums.select(
        F.col("w.start").alias("window_start"), "symbol", F.when(F.col("n") > 0, F.col("n")).cast("int").alias("trade_count"),
        from_units(F.col("sum_q_u")).alias("total_volume"), vwap_places(8).alias("vwap"),
        from_units(rounded_ratio_units(F.col("sum_s_u"), F.col("n_s").cast("decimal(20,0)"))).alias("avg_spread"),
        F.col("low").cast("decimal(20,8)").alias("min_spread"), F.col("high").cast("decimal(20,8)").alias("max_spread"))
    return minutes.withColumn("spread_bps", F.try_divide(F.lit(10000.0) * F.col("avg_spread").cast("double"),
                                                         F.col("vwap").cast("double")))


def minute_sink(spark: SparkSession, folder: str, checkpoint: str) -> BatchWriter:
    """Writes each trigger's revised minutes to ``folder``; a repeated batch replaces its first attempt."""
    run = store.stream_run(spark, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        store.write_attempt(batch.withColumn("day", F.to_date("window_start")), folder, batch_id, ["day"], run())

    return write


def start_market_minutes(bus: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None,
                         write: BatchWriter | None = None) -> StreamingQuery:
    """Keep the market minutes of ``bus`` in ``folder`` (or give them to ``write``)."""
    return (market_minute_updates(bus).writeStream.outputMode("update")
            .foreachBatch(write or minute_sink(bus.sparkSession, folder, checkpoint))
            .option("checkpointLocation", checkpoint).queryName(f"market_minutes_{os.path.basename(folder)}")
            .trigger(**(trigger or {"processingTime": TRIGGER})).start())


def market_minute_table(spark: SparkSession, folder: str) -> DataFrame:
    """The current minutes: each as it was last revised."""
    rows = store.read_attempts(spark, folder, MINUTE_SCHEMA).drop("day", store.BATCH_COLUMN)
    return store.latest_per_key(rows, MINUTE_KEY, [store.ATTEMPT_COLUMN]).drop(store.ATTEMPT_COLUMN)

"""Streaming jobs over the stored tables: each replays its input in order and returns the final table.

The streams are those that run on a live bus; here they read the captured
records in publish order, in ``BATCHES`` micro-batches, and end when all are read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import live
from tickwise.operators.ticks import QUOTE_COLUMNS, TRADE_COLUMNS
from tickwise.plans import reports
from tickwise.session import work_folder
from tickwise.sources import playback, store
from tickwise.sources.bus import POSITION
from tickwise.sources.kafka import file_bus_stream
from tickwise.sources.tables import read_table
from tickwise.streaming import alert_stream, landing_stream, live_stream, market_stream, metric_streams, notice_stream
from tickwise.streaming.replay import finish, interrupted, stage_in_order

BATCHES = 9
AVAILABLE_NOW = {"availableNow": True}
PUBLISH_ORDER = ["publish_time", "bus_partition", "bus_offset", "topic"]
# Where the restart job stops the trade and the spread stream.
TRADE_STOPS = {2: "during", 4: "before", 6: "after"}
SPREAD_STOPS = {1: "after", 4: "during"}


def _bus(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """The captured bus records as a stream in publish order."""
    source = os.path.join(folder, "source")
    files = stage_in_order(read_table(spark, root, "bus_records"), PUBLISH_ORDER, source, BATCHES)
    return file_bus_stream(spark, source, files)


def stream_trade_metrics(spark: SparkSession, root: str) -> DataFrame:
    """1-minute trade metrics kept by a stream with a 10-second watermark."""
    folder = work_folder(spark, "stream_trade_metrics")
    table = os.path.join(folder, "trade_metrics")
    finish(metric_streams.start_trade_metric_stream(_bus(spark, root, folder), table, os.path.join(folder, "ckpt"),
                                                    AVAILABLE_NOW))
    return metric_streams.trade_metric_table(spark, table)


def stream_spread_metrics(spark: SparkSession, root: str) -> DataFrame:
    """30-second spread metrics kept by a stream with a 10-second watermark."""
    folder = work_folder(spark, "stream_spread_metrics")
    table = os.path.join(folder, "spread_metrics")
    finish(metric_streams.start_spread_metric_stream(_bus(spark, root, folder), table, os.path.join(folder, "ckpt"),
                                                     AVAILABLE_NOW))
    return metric_streams.spread_metric_table(spark, table)


def interrupted_metric_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Trade and spread metrics of both streams side by side, stopped and resumed several times."""
    folder = work_folder(spark, "restart_metric_streams")
    bus = _bus(spark, root, folder)
    trades, spreads = os.path.join(folder, "trade_metrics"), os.path.join(folder, "spread_metrics")
    checkpoints = [os.path.join(folder, "ckpt", name) for name in ("trade", "spread")]
    write_trades = interrupted(metric_streams.upsert_sink(trades, store.stream_run(spark, checkpoints[0])), TRADE_STOPS)
    write_spreads = interrupted(metric_streams.upsert_sink(spreads, store.stream_run(spark, checkpoints[1])),
                                SPREAD_STOPS)
    while not finish(
            metric_streams.start_trade_metric_stream(bus, trades, checkpoints[0], AVAILABLE_NOW, write=write_trades),
            metric_streams.start_spread_metric_stream(bus, spreads, checkpoints[1], AVAILABLE_NOW,
                                                      write=write_spreads)):
        pass  # each planned stop happens once, so this ends
    return metric_streams.trade_metric_table(spark, trades), metric_streams.spread_metric_table(spark, spreads)


def restart_metric_streams(spark: SparkSession, root: str) -> DataFrame:
    """Trade metrics of a stream that was stopped before, during and after writes, and resumed each time."""
    return interrupted_metric_tables(spark, root)[0]


def stream_volume_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Volume-spike flags kept current while the trade-metric stream revises windows."""
    folder = work_folder(spark, "stream_volume_spikes")
    table, flags, checkpoint = (os.path.join(folder, name) for name in ("trade_metrics", "volume_spikes", "ckpt"))
    refresh = metric_streams.spike_refresher(spark, table, flags, checkpoint)
    finish(metric_streams.start_trade_metric_stream(_bus(spark, root, folder), table, checkpoint, AVAILABLE_NOW,
                                                    after=refresh))
    return metric_streams.spike_flag_table(spark, flags)


def stream_alert_states(spark: SparkSession, root: str) -> DataFrame:
    """Alert states kept per rule while evaluations arrive in tick order."""
    folder = work_folder(spark, "stream_alert_states")
    source, states = os.path.join(folder, "source"), os.path.join(folder, "states")
    evaluations = reports.evaluate_alerts(spark, root)
    files = stage_in_order(evaluations, ["tick", "rule"], source, BATCHES)
    stream = spark.readStream.schema(evaluations.schema).option("maxFilesPerTrigger", files).parquet(source)
    finish(alert_stream.start_alert_state_stream(stream, states, os.path.join(folder, "ckpt"), AVAILABLE_NOW))
    return alert_stream.alert_state_table(spark, states)


def stream_raw_ticks(spark: SparkSession, root: str, stops: dict[int, str] | None = None) -> DataFrame:
    """All stored trades and quotes after the bus was landed into their stores as a stream.

    ``stops`` names batches at which the stream is stopped ``before`` or ``after`` their write, and resumed.
    """
    folder = work_folder(spark, "stream_raw_ticks")
    trades, quotes = os.path.join(folder, "trades"), os.path.join(folder, "book_ticker")
    store.write_batch(read_table(spark, root, "trades"), trades, 0, "event_time", run="stored")
    store.write_batch(read_table(spark, root, "book_ticker"), quotes, 0, "ingestion_timestamp", run="stored")
    bus, checkpoint = _bus(spark, root, folder), os.path.join(folder, "ckpt")
    write = interrupted(landing_stream.landing_sink(spark, folder, checkpoint), stops or {})
    while not finish(landing_stream.start_raw_landing(spark, bus, folder, checkpoint, AVAILABLE_NOW, write)):
        pass  # each planned stop happens once, so this ends
    none = F.lit(None)
    trade_rows = store.read_store(spark, trades, "trades").select(*TRADE_COLUMNS).select(
        F.lit("trades").alias("store"), F.col("event_time").alias("time"), "symbol", F.col("trade_id").alias("tick_id"),
        "event_type", "price", "quantity", none.cast("decimal(20,8)").alias("ask_price"),
        none.cast("decimal(20,8)").alias("ask_quantity"))
    quote_rows = store.read_store(spark, quotes, "book_ticker").select(*QUOTE_COLUMNS).select(
        F.lit("book_ticker").alias("store"), F.col("ingestion_timestamp").alias("time"), "symbol",
        F.col("update_id").alias("tick_id"), none.cast("string").alias("event_type"),
        F.col("best_bid_price").alias("price"), F.col("best_bid_qty").alias("quantity"),
        F.col("best_ask_price").alias("ask_price"), F.col("best_ask_qty").alias("ask_quantity"))
    return trade_rows.unionByName(quote_rows)


def live_feed_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per-second feed snapshots from statistics that a stream over both topics keeps."""
    folder = work_folder(spark, "live_feed_stream")
    stats = os.path.join(folder, "stats")
    finish(live_stream.start_live_stats_stream(_bus(spark, root, folder), stats, os.path.join(folder, "ckpt"),
                                               AVAILABLE_NOW))
    return live.snapshots_from_stats(live_stream.live_stats_table(spark, stats))


def stream_market_minutes(spark: SparkSession, root: str, stops: dict[int, str] | None = None) -> DataFrame:
    """Each minute's trades beside its spreads, kept by a stream over both topics; ``stops`` as in ``stream_raw_ticks``."""
    folder = work_folder(spark, "stream_market_minutes")
    minutes, checkpoint = os.path.join(folder, "minutes"), os.path.join(folder, "ckpt")
    bus = _bus(spark, root, folder)
    write = interrupted(market_stream.minute_sink(spark, minutes, checkpoint), stops or {})
    while not finish(market_stream.start_market_minutes(bus, minutes, checkpoint, AVAILABLE_NOW, write)):
        pass  # each planned stop happens once, so this ends
    return market_stream.market_minute_table(spark, minutes)


def _metric_stream(spark: SparkSession, root: str, table: str, folder: str, quiet: DataFrame) -> DataFrame:
    """A stored metric table as a stream in the order of its windows, followed by the ``quiet`` window."""
    rows = read_table(spark, root, table)
    source = os.path.join(folder, table)
    files = stage_in_order(rows.unionByName(quiet, allowMissingColumns=True), ["window_start", "symbol"], source, BATCHES)
    return spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", files).parquet(source)


def notice_rows(spark: SparkSession, root: str, stops: dict[int, str] | None = None) -> DataFrame:
    """All notices with their texts, sent while both metric tables stream in; ``stops`` as in ``stream_raw_ticks``.

    A quiet window well after the last one lets time go on until every cycle is closed.
    """
    folder = work_folder(spark, "stream_alert_notifications")
    notices, checkpoint = os.path.join(folder, "notices"), os.path.join(folder, "ckpt")
    tables = ("trade_metrics", "spread_metrics")
    starts = read_table(spark, root, tables[0]).select("window_start").union(
        read_table(spark, root, tables[1]).select("window_start"))
    quiet = starts.agg((F.max("window_start") + F.expr("INTERVAL 15 MINUTES")).alias("window_start"))
    trades, spreads = (_metric_stream(spark, root, table, folder, quiet) for table in tables)
    write = interrupted(notice_stream.notice_sink(spark, notices, checkpoint), stops or {})
    while not finish(notice_stream.start_notice_stream(trades, spreads, notices, checkpoint, AVAILABLE_NOW, write)):
        pass  # each planned stop happens once, so this ends
    return notice_stream.notice_table(spark, notices)


def stream_alert_notifications(spark: SparkSession, root: str) -> DataFrame:
    """When which notice was sent for each rule and symbol."""
    return notice_rows(spark, root).select("rule", "symbol", "notified_at", "status", "fired_at")


def play_records(records: DataFrame, folder: str, stops: dict[int, str] | None = None) -> DataFrame:
    """``records`` of the bus as a stream received them, minute by minute; ``stops`` as in ``stream_raw_ticks``."""
    spark = records.sparkSession
    recording, received, checkpoint = (os.path.join(folder, name) for name in ("recording", "received", "ckpt"))
    playback.record_playback(records, recording)
    run = store.stream_run(spark, checkpoint)
    write = interrupted(lambda batch, batch_id: store.write_attempt(batch, received, batch_id, run=run()), stops or {})
    played = playback.playback_stream(spark, recording).withColumnRenamed("batch", "minute")
    while not finish(played.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
                     .trigger(**playback.WITHOUT_PAUSE).start(), endless=True):
        pass  # each planned stop happens once, so this ends
    rows = store.read_attempts(spark, received, played.schema, partition_cols=())
    return rows.select(*POSITION, "msg_key", "value", "publish_time", F.col("minute").alias("batch"), "position")


def replay_bus(spark: SparkSession, root: str) -> DataFrame:
    """Both topics played back in their original order, with each record's minute and its place in it."""
    return play_records(read_table(spark, root, "bus_records"), work_folder(spark, "replay_bus"))

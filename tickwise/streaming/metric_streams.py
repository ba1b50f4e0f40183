"""Streaming trade and spread metrics, upserted into day-partitioned metric stores.

Each query parses the bus stream, puts a 10-second watermark on its event
time, assigns the tumbling window, drops re-delivered copies of a bus position
within that window (the dedup state of a window is evicted with it), and keeps
running per-window sums in the state store. Every trigger emits the windows it
revised (update mode); ``foreachBatch`` writes them as batch ``batch_id`` of
the metric store, overwriting that batch on a retry, so a restart from the
checkpoint neither loses nor double-counts a record. The current table is the
latest row per key across batches (``store.current_view``).
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.operators import baselines, metrics, ticks
from tickwise.sources import store
from tickwise.sources.bus import POSITION

WATERMARK = "10 seconds"
TRIGGER = "10 seconds"
TRADE_KEY = ["window_start", "symbol", "window_seconds"]
SPREAD_KEY = ["window_start", "symbol"]


def _dedup_in_window(rows: DataFrame, time_col: str, seconds: int) -> DataFrame:
    return (rows.withWatermark(time_col, WATERMARK)
            .withColumn("w", F.window(time_col, f"{seconds} seconds"))
            .dropDuplicates([*POSITION, "w"]))


def trade_metric_updates(bus: DataFrame, threshold: float = metrics.VOLATILITY_THRESHOLD) -> DataFrame:
    """Streaming trade-metric rows of the windows each trigger revises."""
    parsed = ticks.parse_trade_ticks(bus, distinct=False).filter(F.col("event_time").isNotNull())
    deduped = _dedup_in_window(parsed, "event_time", metrics.TRADE_WINDOW_SECONDS)
    sums = metrics.trade_sums(deduped, window_col="w")
    return metrics.trade_metrics_from_sums(sums, metrics.TRADE_WINDOW_SECONDS, threshold)


def spread_metric_updates(bus: DataFrame, multiplier: float = metrics.SPREAD_MULTIPLIER) -> DataFrame:
    """Streaming spread-metric rows of the windows each trigger revises, timed by the ingestion stamp."""
    parsed = ticks.parse_quote_spreads(bus, distinct=False).filter(F.col("ingestion_timestamp").isNotNull())
    deduped = _dedup_in_window(parsed, "ingestion_timestamp", metrics.SPREAD_WINDOW_SECONDS)
    return metrics.spread_metrics_from_sums(metrics.spread_sums(deduped, window_col="w"), multiplier)


def upsert_sink(metric_store: str, run: Callable[[], str], after: Callable[[DataFrame, int], None] | None = None):
    """A ``foreachBatch`` function writing each revision batch of stream ``run`` as its own, replaceable store batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # One row per revised window: small, and a hot symbol adds only its few revised windows.
        if after is None:
            store.write_batch(batch, metric_store, batch_id, "window_start", balanced=False, run=run())
            return
        batch.persist()
        store.write_batch(batch, metric_store, batch_id, "window_start", balanced=False, run=run())
        after(batch, batch_id)
        batch.unpersist()

    return write


def spike_refresher(spark: SparkSession, metric_store: str, flag_store: str, checkpoint: str,
                    multiplier: float = baselines.VOLUME_MULTIPLIER,
                    seconds: int = baselines.BASELINE_SECONDS) -> Callable[[DataFrame, int], None]:
    """Re-evaluate trailing volume-spike flags of every window whose baseline range a batch revised.

    A revised window changes its own flag and the flags of the same symbol's
    windows starting up to ``seconds`` later. Only those symbols' stored
    windows around the revised range are read (the store is day-partitioned).
    ``checkpoint`` is that of the metric stream.
    """
    run = store.stream_run(spark, checkpoint)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        revised = batch.select("symbol", "window_seconds", "window_start")
        span = revised.groupBy("symbol", "window_seconds").agg(F.min("window_start").alias("lo"),
                                                               F.max("window_start").alias("hi"))
        lead = F.make_dt_interval(secs=F.lit(seconds))
        bounds = revised.agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi")).first()
        if bounds is None or bounds["lo"] is None:
            return
        lo = F.lit(bounds["lo"]) - lead
        hi = F.lit(bounds["hi"]) + lead
        current = store.current_view(spark, metric_store, "trade_metrics", TRADE_KEY, "window_start", lo, hi)
        nearby = (current.join(span, ["symbol", "window_seconds"])
                  .filter(F.col("window_start").between(F.col("lo") - lead, F.col("hi") + lead)))
        flags = (baselines.volume_spikes(nearby.select(*current.columns), multiplier, seconds)
                 .join(span, ["symbol", "window_seconds"])
                 .filter(F.col("window_start").between(F.col("lo"), F.col("hi") + lead))
                 .select("window_start", "symbol", "window_seconds", "volume_spike"))
        store.write_attempt(flags.withColumn("day", F.to_date("window_start")), flag_store, batch_id, ["day"],
                            run())

    return refresh


def start_trade_metric_stream(bus: DataFrame, metric_store: str, checkpoint: str,
                              trigger: dict | None = None,
                              after: Callable[[DataFrame, int], None] | None = None,
                              write: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Start the trade-metric query: revisions every 10 s, upserted into ``metric_store`` (or given to ``write``)."""
    write = write or upsert_sink(metric_store, store.stream_run(bus.sparkSession, checkpoint), after)
    writer = (trade_metric_updates(bus).writeStream.outputMode("update")
              .foreachBatch(write)
              .option("checkpointLocation", checkpoint)
              .queryName(f"trade_metrics_{os.path.basename(metric_store)}"))
    return writer.trigger(**(trigger or {"processingTime": TRIGGER})).start()


def start_spread_metric_stream(bus: DataFrame, metric_store: str, checkpoint: str,
                               trigger: dict | None = None,
                               write: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Start the spread-metric query: revisions every 10 s, upserted into ``metric_store`` (or given to ``write``)."""
    write = write or upsert_sink(metric_store, store.stream_run(bus.sparkSession, checkpoint))
    writer = (spread_metric_updates(bus).writeStream.outputMode("update")
              .foreachBatch(write)
              .option("checkpointLocation", checkpoint)
              .queryName(f"spread_metrics_{os.path.basename(metric_store)}"))
    return writer.trigger(**(trigger or {"processingTime": TRIGGER})).start()


def start_metric_streams(spark: SparkSession, bus_trades: DataFrame, bus_quotes: DataFrame, root: str,
                         trigger: dict | None = None) -> list[StreamingQuery]:
    """Run both metric queries side by side, each with its own checkpoint under ``root``."""
    return [
        start_trade_metric_stream(bus_trades, os.path.join(root, "trade_metrics"),
                                  os.path.join(root, "_checkpoints", "trade_metrics"), trigger),
        start_spread_metric_stream(bus_quotes, os.path.join(root, "spread_metrics"),
                                   os.path.join(root, "_checkpoints", "spread_metrics"), trigger),
    ]


def trade_metric_table(spark: SparkSession, metric_store: str) -> DataFrame:
    """The current trade-metric table of a store written by the stream."""
    return store.current_view(spark, metric_store, "trade_metrics", TRADE_KEY)


def spread_metric_table(spark: SparkSession, metric_store: str) -> DataFrame:
    """The current spread-metric table of a store written by the stream."""
    return store.current_view(spark, metric_store, "spread_metrics", SPREAD_KEY)


def spike_flag_table(spark: SparkSession, flag_store: str) -> DataFrame:
    """The current volume-spike flags written by ``spike_refresher``."""
    rows = store.read_attempts(spark, flag_store,
                               "window_start timestamp, symbol string, window_seconds int, volume_spike boolean")
    return store.latest_per_key(rows.drop("day"), TRADE_KEY, [store.ATTEMPT_COLUMN]).drop(
        store.BATCH_COLUMN, store.ATTEMPT_COLUMN)

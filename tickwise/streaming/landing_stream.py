"""Landing the bus into the raw tick tables as a stream.

Each micro-batch is typed, validated and deduplicated against the stores (the
first write of a key wins) and appended as its own batch folder; offsets are
committed by the checkpoint only after the write, and a retried batch
supersedes its earlier attempt, so replays change nothing. On Kafka, a batch closes at
500 records or 2 seconds (``minOffsetsPerTrigger`` / ``maxTriggerDelay``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise import schemas
from tickwise.operators import landing
from tickwise.operators.ticks import QUOTE_COLUMNS, TRADE_COLUMNS
from tickwise.sources import store
from tickwise.streaming.replay import BatchWriter


def _existing(spark: SparkSession, folder: str, table: str, columns: list[str], batch_id: int, run: str) -> DataFrame:
    """Landed rows, but for those of an earlier attempt at this very batch."""
    rows = store.read_attempts(spark, folder, schemas.TABLES[table])
    same = (F.col(store.BATCH_COLUMN) == batch_id) & F.endswith(F.col(store.ATTEMPT_COLUMN), F.lit(f"_{run}"))
    return rows.filter(~same).select(*columns, store.DAY_COLUMN)


def land_batch(spark: SparkSession, records: DataFrame, root: str, batch_id: int, run: str = "") -> None:
    """Land one batch of stream ``run`` of bus records into the trade and quote stores under ``root``."""
    trades_dir = os.path.join(root, "trades")
    quotes_dir = os.path.join(root, "book_ticker")
    # Each is read for the batch's days, its new rows and its invalid records.
    typed_trades, typed_quotes = landing.typed_trades(records).persist(), landing.typed_quotes(records).persist()
    trades = landing.land(typed_trades, _existing(spark, trades_dir, "trades", TRADE_COLUMNS, batch_id, run),
                          landing.TRADE_KEY, TRADE_COLUMNS, "event_time")
    quotes = landing.land(typed_quotes, _existing(spark, quotes_dir, "book_ticker", QUOTE_COLUMNS, batch_id, run),
                          landing.QUOTE_KEY, QUOTE_COLUMNS, "ingestion_timestamp")
    store.write_batch(trades.inserted, trades_dir, batch_id, "event_time", run=run)
    store.write_batch(quotes.inserted, quotes_dir, batch_id, "ingestion_timestamp", run=run)
    quarantine = trades.quarantined.unionByName(quotes.quarantined)
    store.write_attempt(quarantine, os.path.join(root, "quarantine"), batch_id, run=run)
    typed_trades.unpersist()
    typed_quotes.unpersist()


def landing_sink(spark: SparkSession, root: str, checkpoint: str) -> BatchWriter:
    """Lands each micro-batch of the stream with this checkpoint under ``root``."""
    run = store.stream_run(spark, checkpoint)
    return lambda batch, batch_id: land_batch(spark, batch, root, batch_id, run())


def start_raw_landing(spark: SparkSession, bus: DataFrame, root: str, checkpoint: str,
                      trigger: dict | None = None, write: BatchWriter | None = None) -> StreamingQuery:
    """Land the bus stream into day-partitioned trade and quote stores every 2 seconds.

    ``write`` replaces the sink, as ``landing_sink`` makes it.
    """
    return (bus.writeStream.foreachBatch(write or landing_sink(spark, root, checkpoint))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "2 seconds"})).start())

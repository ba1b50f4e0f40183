"""Landing and storage jobs: raw tick tables, metric upserts, range scans, entity files.

Jobs that write place their output in a fresh folder under the session's
shared checkpoint folder and return what they wrote, read back from storage.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import landing, metrics
from tickwise.operators.ticks import QUOTE_COLUMNS, TRADE_COLUMNS
from tickwise.plans.market import metric_ticks, spread_quotes
from tickwise.session import work_folder
from tickwise.sources import entities, store
from tickwise.sources.tables import read_table

TRADE_METRIC_KEY = ["window_start", "symbol", "window_seconds"]
SPREAD_METRIC_KEY = ["window_start", "symbol"]


def land_raw_ticks(spark: SparkSession, root: str, batch_id: int = 1) -> DataFrame:
    """Land the bus trade records into the trades table; returns the whole table after landing.

    Invalid records go to a quarantine folder with their reasons; landed rows
    are appended as a day-partitioned batch; the counts are written beside.
    Quote records land the same way into a new book-ticker store.
    """
    records = read_table(spark, root, "bus_records")
    existing = read_table(spark, root, "trades")
    out = work_folder(spark, "land_raw_ticks")
    # The typed records feed the landed rows, the quarantine and the counts: parse them once.
    typed = landing.typed_trades(records).persist(StorageLevel.MEMORY_AND_DISK)
    result = landing.land(typed, existing, landing.TRADE_KEY, TRADE_COLUMNS, "event_time")
    trade_store = os.path.join(out, "trades")
    store.write_batch(result.inserted, trade_store, batch_id, "event_time")
    result.quarantined.write.mode("errorifexists").parquet(os.path.join(out, "quarantine", f"batch_id={batch_id}"))
    landed = store.read_store(spark, trade_store, "trades").select(*TRADE_COLUMNS)
    counts = landing.Landing(inserted=landed, quarantined=result.quarantined, valid=result.valid).counts()
    counts.write.mode("errorifexists").parquet(os.path.join(out, "counts", f"batch_id={batch_id}"))
    typed.unpersist()
    quotes = landing.land_quotes(records, None)
    store.write_batch(quotes.inserted, os.path.join(out, "book_ticker"), batch_id, "ingestion_timestamp")
    return existing.select(*TRADE_COLUMNS).unionByName(landed)


def land_raw_quotes(spark: SparkSession, root: str, batch_id: int = 1) -> DataFrame:
    """Land the bus quote records into the book-ticker table; returns the whole table after landing.

    Stored rows win over records with their key. Invalid records and the counts are written beside.
    """
    existing = read_table(spark, root, "book_ticker")
    out = work_folder(spark, "land_raw_quotes")
    typed = landing.typed_quotes(read_table(spark, root, "bus_records")).persist(StorageLevel.MEMORY_AND_DISK)
    result = landing.land(typed, existing, landing.QUOTE_KEY, QUOTE_COLUMNS, "ingestion_timestamp")
    quote_store = os.path.join(out, "book_ticker")
    store.write_batch(result.inserted, quote_store, batch_id, "ingestion_timestamp")
    result.quarantined.write.mode("errorifexists").parquet(os.path.join(out, "quarantine", f"batch_id={batch_id}"))
    landed = store.read_store(spark, quote_store, "book_ticker").select(*QUOTE_COLUMNS)
    counts = landing.Landing(inserted=landed, quarantined=result.quarantined, valid=result.valid).counts()
    counts.write.mode("errorifexists").parquet(os.path.join(out, "counts", f"batch_id={batch_id}"))
    typed.unpersist()
    return existing.select(*QUOTE_COLUMNS).unionByName(landed)


def append_trades(spark: SparkSession, root: str, batch_id: int = 1) -> DataFrame:
    """The trade rows a bus batch appends to the trades table (first write of a key wins)."""
    records = read_table(spark, root, "bus_records")
    existing = read_table(spark, root, "trades")
    typed = landing.typed_trades(records).persist(StorageLevel.MEMORY_AND_DISK)
    result = landing.land(typed, existing, landing.TRADE_KEY, TRADE_COLUMNS, "event_time")
    folder = work_folder(spark, "append_trades")
    store.write_batch(result.inserted, os.path.join(folder, "trades"), batch_id, "event_time")
    landed = store.read_store(spark, os.path.join(folder, "trades"), "trades").select(*TRADE_COLUMNS)
    counts = landing.Landing(inserted=landed, quarantined=result.quarantined, valid=result.valid).counts()
    counts.write.mode("errorifexists").parquet(os.path.join(folder, "counts"))
    typed.unpersist()
    return landed


def append_quotes(spark: SparkSession, root: str, batch_id: int = 1) -> DataFrame:
    """Valid bus quotes appended to a new book-ticker store, one row per key."""
    records = read_table(spark, root, "bus_records")
    result = landing.land_quotes(records, None)
    folder = work_folder(spark, "append_quotes")
    store.write_batch(result.inserted, folder, batch_id, "ingestion_timestamp")
    return store.read_store(spark, folder, "book_ticker").select(*QUOTE_COLUMNS)


def upsert_trade_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The stored trade metrics after merging the windows recomputed from the bus."""
    stored = read_table(spark, root, "trade_metrics")
    batch = metrics.trade_metrics(metric_ticks(read_table(spark, root, "bus_records")))
    folder = work_folder(spark, "upsert_trade_metrics")
    store.write_batch(stored, folder, 0, "window_start")
    store.write_batch(batch, folder, 1, "window_start")
    return store.current_view(spark, folder, "trade_metrics", TRADE_METRIC_KEY)


def upsert_spread_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The stored spread metrics after merging the windows recomputed from the bus."""
    stored = read_table(spark, root, "spread_metrics")
    batch = metrics.spread_metrics(spread_quotes(read_table(spark, root, "bus_records")))
    folder = work_folder(spark, "upsert_spread_metrics")
    store.write_batch(stored, folder, 0, "window_start")
    store.write_batch(batch, folder, 1, "window_start")
    return store.current_view(spark, folder, "spread_metrics", SPREAD_METRIC_KEY)


def scan_trades_range(spark: SparkSession, root: str, symbols: list[str] | None = None,
                      start: str = "2025-03-09 23:50:00", end: str = "2025-03-10 00:10:00") -> DataFrame:
    """Trades of chosen symbols in a time range, from the day-partitioned trade store."""
    folder = work_folder(spark, "trade_store")
    store.write_batch(read_table(spark, root, "trades"), folder, 0, "event_time")
    return store.scan_range(spark, folder, "trades", "event_time", symbols or ["KRLUSDT", "VEXUSDT"], start, end)


def read_entities(spark: SparkSession, root: str) -> DataFrame:
    """The stored member list with defaults filled, written back and read again as one file set."""
    members = entities.with_defaults(read_table(spark, root, "members"), "members")
    folder = work_folder(spark, "members")
    entities.write_entities(members, folder)
    return entities.read_entities(spark, folder, "members")


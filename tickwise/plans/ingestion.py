"""Ingestion jobs: frames to bus messages, bus records to typed tick rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import ingest, ticks
from tickwise.session import work_folder
from tickwise.sources import bus
from tickwise.sources.kafka import write_messages_to_folder
from tickwise.sources.tables import read_table


def _frames(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ws_frames")


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bus_records")


def unwrap_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Stream name and payload of every parsable frame."""
    return ingest.unwrap_envelopes(_frames(spark, root))


def filter_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """Frames of subscribed symbol and stream-type pairs."""
    return ingest.filter_subscriptions(_frames(spark, root), read_table(spark, root, "signals"))


def route_messages(spark: SparkSession, root: str) -> DataFrame:
    """Topic, key and receipt stamp of every parsable frame."""
    return ingest.route_messages(_frames(spark, root))


def ingest_ws_frames(spark: SparkSession, root: str) -> DataFrame:
    """Keyed, stamped bus messages from the raw frames.

    The messages are written to a fresh folder with one sub-folder per topic
    (the offline form of publishing them keyed by symbol), the number of
    unparsable frames beside them; the written messages are returned.
    """
    frames = _frames(spark, root)
    folder = work_folder(spark, "ingest_ws_frames")
    messages = ingest.ingest_ws_frames(frames)
    write_messages_to_folder(messages, os.path.join(folder, "messages"))
    ingest.count_unparsable(frames).write.mode("errorifexists").parquet(os.path.join(folder, "unparsable"))
    written = spark.read.schema(messages.schema).parquet(os.path.join(folder, "messages"))
    return written.select("frame_id", "topic", "msg_key", "value", "ingestion_timestamp")


def decode_bus_records(spark: SparkSession, root: str) -> DataFrame:
    """Distinct, decodable records of both tick topics, numbered in publish order."""
    return bus.decode_bus_records(_records(spark, root))


def split_topics(spark: SparkSession, root: str) -> DataFrame:
    """Position and kind (trade or quote) of every decodable tick record.

    The number of dropped records (undecodable, or of another topic) is
    written to a fresh folder beside the job's other output.
    """
    classified = bus.classify_topics(_records(spark, root))
    dropped = classified.agg(F.count_if(F.col("kind").isNull()).alias("dropped"))
    dropped.write.mode("errorifexists").parquet(os.path.join(work_folder(spark, "split_topics"), "dropped"))
    return classified.filter(F.col("kind").isNotNull())


def normalize_trades(spark: SparkSession, root: str) -> DataFrame:
    """Trade payloads typed as trades-table rows, timed by trade time ``T``."""
    return ticks.normalize_trades(_records(spark, root))


def normalize_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Quote payloads typed as book-ticker rows, timed by the ingestion stamp."""
    return ticks.normalize_quotes(_records(spark, root))


def reject_invalid_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Records that cannot become table rows, with the reasons."""
    return ticks.reject_invalid_ticks(_records(spark, root))


def parse_trade_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Metric ticks of trade records, timed by event time ``E``."""
    return ticks.parse_trade_ticks(_records(spark, root))


def parse_quote_spreads(spark: SparkSession, root: str) -> DataFrame:
    """Bid, ask and spread of quote records."""
    return ticks.parse_quote_spreads(_records(spark, root))


def mid_prices(spark: SparkSession, root: str) -> DataFrame:
    """Mid price of each quote update."""
    return ticks.mid_prices(_records(spark, root))

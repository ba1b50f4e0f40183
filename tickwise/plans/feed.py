"""Live-feed jobs over both bus topics, and the watermark replay of the trade stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import feed_health, live, ticks, watermark
from tickwise.sources.bus import POSITION
from tickwise.sources.tables import read_table

NOW = "2025-03-10 01:30:00"


def _live(spark: SparkSession, root: str, distinct: bool = True) -> DataFrame:
    return live.normalize_live_ticks(read_table(spark, root, "bus_records"), distinct)


def normalize_live_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Every decodable tick record as a live tick of symbol and price."""
    return _live(spark, root).select(*POSITION, "time", "symbol", "price")


def message_rates(spark: SparkSession, root: str) -> DataFrame:
    """Messages per symbol per second over both topics."""
    return live.message_rates(_live(spark, root))


def latest_prices(spark: SparkSession, root: str) -> DataFrame:
    """Last positive price per symbol with its ticker; copies of a record don't change it."""
    return live.latest_prices(_live(spark, root, distinct=False))


def feed_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """One live-feed snapshot per second, quiet seconds included."""
    return live.feed_snapshots(_live(spark, root))


def feed_liveness(spark: SparkSession, root: str, now: str = NOW) -> DataFrame:
    """Whether a message was seen in the five seconds before ``now``."""
    return live.feed_liveness(read_table(spark, root, "bus_records"), now)


def intraday_rate_series(spark: SparkSession, root: str) -> DataFrame:
    """Total message rate by second of day, labelled HH:MM."""
    return live.intraday_rate_series(feed_snapshots(spark, root))


def feed_latency(spark: SparkSession, root: str) -> DataFrame:
    """Feed latency and bus lag per symbol-minute of trade records."""
    return live.feed_latency(read_table(spark, root, "bus_records"))


def latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 99th percentile of feed latency and bus lag per symbol by minute, hour and day."""
    return feed_health.latency_percentiles(read_table(spark, root, "bus_records"))


def feed_outages(spark: SparkSession, root: str) -> DataFrame:
    """Every silence of five seconds or more of a topic or a symbol's feed."""
    return feed_health.feed_outages(read_table(spark, root, "bus_records"))


def live_feed_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Per-second snapshot with rates, carried prices and liveness."""
    return live.live_feed_monitor(_live(spark, root))


def watermarked_trade_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Trade counts and volume per window when records behind the 10-second watermark are dropped."""
    records = read_table(spark, root, "bus_records")
    parsed = ticks.parse_trade_ticks(records, carry=("publish_time",)).filter(F.col("event_time").isNotNull())
    return watermark.watermarked_counts(parsed)

"""Market-metric jobs over bus records and the stored trade table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.numeric import round_half_up
from tickwise.operators import metrics, ticks
from tickwise.operators.metrics import stddev_above, stddev_double, trade_sums, vwap_places
from tickwise.sources.tables import read_table


def metric_ticks(records: DataFrame, kinds: tuple[str, ...] | None = None) -> DataFrame:
    """Trade ticks that enter the metrics: a symbol and an event time ``E``.

    Every kind counts by default, so a fill reported both as ``trade`` and
    ``aggTrade`` counts twice; ``kinds=("trade",)`` counts each fill once.
    """
    parsed = ticks.parse_trade_ticks(records).filter(F.col("event_time").isNotNull())
    return parsed if kinds is None else parsed.filter(F.col("kind").isin(list(kinds)))


def spread_quotes(records: DataFrame, clock: str = "stamp") -> DataFrame:
    """Quotes that enter the spread metrics: a symbol and a time.

    ``clock="stamp"`` (default) times a quote by its ingestion stamp, which a
    replay reproduces; ``clock="processing"`` uses the time Spark processes
    it, so a backlog lands in the current window.
    """
    parsed = ticks.parse_quote_spreads(records)
    if clock == "processing":
        return parsed.withColumn("ingestion_timestamp", F.current_timestamp())
    return parsed.filter(F.col("ingestion_timestamp").isNotNull())


def trade_metrics_batch(spark: SparkSession, root: str, threshold: float = metrics.VOLATILITY_THRESHOLD) -> DataFrame:
    """1-minute trade metrics per symbol from the bus trade records, with flags."""
    records = read_table(spark, root, "bus_records")
    return metrics.trade_metrics(metric_ticks(records), "event_time", metrics.TRADE_WINDOW_SECONDS, threshold)


def spread_metrics_batch(spark: SparkSession, root: str, multiplier: float = metrics.SPREAD_MULTIPLIER) -> DataFrame:
    """30-second spread metrics per symbol from the bus quote records, timed by the ingestion stamp."""
    records = read_table(spark, root, "bus_records")
    return metrics.spread_metrics(spread_quotes(records), "ingestion_timestamp",
                                  metrics.SPREAD_WINDOW_SECONDS, multiplier)


def volatile_symbol_minutes(spark: SparkSession, root: str,
                            threshold: float = metrics.VOLATILITY_THRESHOLD) -> DataFrame:
    """Which symbol-minutes were volatile, and at what VWAP, straight from the bus trade records.

    Keeps the windows whose exact population deviation exceeds ``threshold``,
    with VWAP to 2 places and deviation to 4, both rounded from exact sums.
    """
    records = read_table(spark, root, "bus_records")
    sums = trade_sums(metric_ticks(records), "event_time", metrics.TRADE_WINDOW_SECONDS)
    return (sums.filter(stddev_above(threshold))
            .select("window_start", "symbol",
                    F.lit("Volatility").alias("label"),
                    vwap_places(2).alias("vwap"),
                    round_half_up(stddev_double().cast("decimal(38,18)"), 4).alias("price_stddev"),
                    F.col("n").cast("int").alias("trade_count")))


def rebuild_trade_metrics_from_trades(spark: SparkSession, root: str,
                                      threshold: float = metrics.VOLATILITY_THRESHOLD) -> DataFrame:
    """1-minute trade metrics recomputed from the landed trades, timed by trade time ``T``."""
    trades = read_table(spark, root, "trades")
    return metrics.trade_metrics(trades, "event_time", metrics.TRADE_WINDOW_SECONDS, threshold,
                                 price="price", qty="quantity")

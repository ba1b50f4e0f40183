"""Metric arithmetic in windows with very many trades or very high prices."""

from decimal import Decimal

from pyspark.sql import functions as F

from tickwise.operators import metrics


def _one(ticks):
    return metrics.trade_metrics(ticks).collect()[0]


def test_two_million_trades_in_a_minute(spark):
    ticks = spark.range(2_000_000).select(
        F.lit("2025-03-10 01:00:00+00:00").cast("timestamp").alias("event_time"), F.lit("AUSDT").alias("symbol"),
        F.when(F.col("id") % 2 == 0, 60000).otherwise(60010).cast("decimal(20,8)").alias("price"),
        F.lit(1).cast("decimal(20,8)").alias("qty"))
    row = _one(ticks)
    assert (row.price_stddev, row.vwap, row.volatility_alert) == (Decimal(5), Decimal(60005), True)


def test_deviation_at_the_threshold_is_no_alert(spark):
    ticks = spark.range(2_000_000).select(
        F.lit("2025-03-10 01:00:00+00:00").cast("timestamp").alias("event_time"), F.lit("AUSDT").alias("symbol"),
        F.when(F.col("id") % 2 == 0, 60000).otherwise(60004).cast("decimal(20,8)").alias("price"),
        F.lit(1).cast("decimal(20,8)").alias("qty"))
    row = _one(ticks)
    assert (row.price_stddev, row.volatility_alert) == (Decimal(2), False)


def test_highest_price(spark):
    ticks = spark.range(2).select(
        F.lit("2025-03-10 01:00:00+00:00").cast("timestamp").alias("event_time"), F.lit("AUSDT").alias("symbol"),
        F.when(F.col("id") == 0, F.lit(Decimal(999999999999))).otherwise(1).cast("decimal(20,8)").alias("price"),
        F.lit(3).cast("decimal(20,8)").alias("qty"))
    row = _one(ticks)
    assert row.vwap == Decimal(500000000000) and row.volatility_alert
    assert abs(row.price_stddev - Decimal(499999999999)) < 1000

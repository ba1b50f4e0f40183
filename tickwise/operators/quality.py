"""Data-quality views: why records are rejected, and whether stored metrics still agree with the bus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.ticks import reject_invalid_ticks

METRIC_KEY = ["window_start", "symbol", "window_seconds"]
MEASURES = ["window_end", "trade_count", "total_volume", "vwap", "price_high", "price_low", "price_stddev",
            "volume_spike", "volatility_alert"]


def quarantine_summary(records: DataFrame) -> DataFrame:
    """Rejected records per topic, failing column and hour of publish time."""
    return (reject_invalid_ticks(records, carry=("publish_time",))
            .select("topic", F.date_trunc("hour", "publish_time").alias("hour"), F.explode("reasons").alias("reason"))
            .groupBy("topic", "hour", "reason").agg(F.count(F.lit(1)).alias("records")))


def metric_reconciliation(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Per trade-window key: whether the stored row matches a recomputation, differs, or exists on one side only."""
    s = stored.select(*METRIC_KEY, F.struct(*MEASURES).alias("s"), F.col("trade_count").alias("stored_count"))
    r = recomputed.select(*METRIC_KEY, F.struct(*MEASURES).alias("r"),
                          F.col("trade_count").alias("recomputed_count"))
    status = (F.when(F.col("s").isNull(), F.lit("only_recomputed"))
              .when(F.col("r").isNull(), F.lit("only_stored"))
              .when(F.col("s") == F.col("r"), F.lit("match"))
              .otherwise(F.lit("differs")))
    return (s.join(r, METRIC_KEY, "full")
            .select(*METRIC_KEY, status.alias("status"), "stored_count", "recomputed_count"))

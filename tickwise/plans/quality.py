"""Data-quality jobs over the bus records and the stored metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import metrics, quality
from tickwise.plans.market import metric_ticks
from tickwise.sources.tables import read_table


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected tick records per topic, failing column and hour."""
    return quality.quarantine_summary(read_table(spark, root, "bus_records"))


def metric_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Stored 1-minute trade metrics compared with a recomputation from the bus records."""
    recomputed = metrics.trade_metrics(metric_ticks(read_table(spark, root, "bus_records")))
    return quality.metric_reconciliation(read_table(spark, root, "trade_metrics"), recomputed)

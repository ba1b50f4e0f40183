"""The four market tables in an external relational database, over JDBC.

Reads split the table into parallel range scans on a numeric or time column
(``partitionColumn`` with bounds), so each executor reads its own slice;
appends use batched inserts. The database's JDBC driver must be on the
classpath. Idempotent loads go through a staging table that the database
merges into the target (``INSERT ... ON CONFLICT`` or ``MERGE``), since a
plain JDBC append cannot skip existing keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MARKET_TABLES = ("trades", "book_ticker", "trade_metrics", "spread_metrics")
TIME_COLUMNS = {"trades": "event_time", "book_ticker": "ingestion_timestamp",
                "trade_metrics": "window_start", "spread_metrics": "window_start"}


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    lower: str | None = None, upper: str | None = None, partitions: int = 8) -> DataFrame:
    """Read ``table``; with time bounds, as ``partitions`` parallel range scans on its time column."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if lower is not None and upper is not None:
        reader = (reader.option("partitionColumn", TIME_COLUMNS.get(table, "window_start"))
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", str(partitions)))
    return reader.load()


def append_jdbc_table(df: DataFrame, url: str, table: str, properties: dict[str, str],
                      batch_size: int = 1000) -> None:
    """Append rows to ``table`` with batched inserts."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
    for key, value in properties.items():
        writer = writer.option(key, value)
    writer.mode("append").save()


def stage_for_merge(df: DataFrame, url: str, staging_table: str, properties: dict[str, str]) -> None:
    """Replace the staging table with ``df``; the database then merges it into the target by key."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", staging_table).option("truncate", "true")
    for key, value in properties.items():
        writer = writer.option(key, value)
    writer.mode("overwrite").save()

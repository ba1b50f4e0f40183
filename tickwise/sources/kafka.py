"""The message bus as a stream: Kafka topics, or a folder of replayed bus records.

Both sources yield the bus record columns (topic, bus_partition, bus_offset,
msg_key, value, publish_time), so every streaming job runs unchanged on either.
The Kafka source needs the Spark Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.sources.bus import TOPICS


def kafka_bus_stream(spark: SparkSession, bootstrap_servers: str, topics: tuple[str, ...] = TOPICS,
                     starting_offsets: str = "latest", min_offsets_per_trigger: int | None = None,
                     max_trigger_delay: str | None = None) -> DataFrame:
    """Subscribe to the tick topics; lost offsets are tolerated rather than failing the query."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "false"))
    if min_offsets_per_trigger:
        reader = reader.option("minOffsetsPerTrigger", str(min_offsets_per_trigger))
    if max_trigger_delay:
        reader = reader.option("maxTriggerDelay", max_trigger_delay)
    raw = reader.load()
    return raw.select("topic", F.col("partition").alias("bus_partition"), F.col("offset").alias("bus_offset"),
                      F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("value"),
                      F.col("timestamp").alias("publish_time"))


def file_bus_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Replay bus records stored as Parquet files in ``folder``, oldest file first."""
    return (spark.readStream.schema(schemas.BUS_RECORDS)
            .option("maxFilesPerTrigger", files_per_trigger)
            .option("recursiveFileLookup", "true")
            .parquet(folder))


def write_messages_to_kafka(messages: DataFrame, bootstrap_servers: str, checkpoint: str):
    """Publish (topic, msg_key, value) rows to their topics, keyed by symbol."""
    out = messages.select("topic", F.col("msg_key").alias("key"), "value")
    return (out.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("kafka.acks", "all")
            .option("kafka.compression.type", "lz4")
            .option("checkpointLocation", checkpoint)
            .start())


def write_messages_to_folder(messages: DataFrame, folder: str) -> None:
    """Offline sink of routed messages into a new folder: one Parquet sub-folder per topic."""
    messages.write.mode("errorifexists").partitionBy("topic").parquet(folder)

"""Message-bus records: the two tick topics, as read back from the bus.

A record's position ``(topic, bus_partition, bus_offset)`` identifies it; a
consumer restart re-delivers blocks of records with identical content, so every
job counts a position once. Jobs first reduce a record to the few typed columns
they need and then call ``distinct()`` on these and the position: copies are
still equal, and the JSON text is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.functions.json import is_object
from tickwise.functions.ordering import global_sequence

TRADES_TOPIC = "ticks.trades"
QUOTES_TOPIC = "ticks.quotes"
TOPICS = (TRADES_TOPIC, QUOTES_TOPIC)
POSITION = ["topic", "bus_partition", "bus_offset"]
ARRIVAL_ORDER = ["publish_time", "bus_partition", "bus_offset"]


def read_bus_records(spark: SparkSession, path: str) -> DataFrame:
    """Bus records stored as Parquet, read with the record schema."""
    return spark.read.schema(schemas.BUS_RECORDS).parquet(path)


def topic_records(records: DataFrame, topics: tuple[str, ...] | list[str] = TOPICS) -> DataFrame:
    """Records of ``topics``, re-delivered copies included. The topic filter reaches the Parquet scan."""
    return records.filter(F.col("topic").isin(list(topics)))


def decode_bus_records(records: DataFrame, topics: tuple[str, ...] | list[str] = TOPICS) -> DataFrame:
    """Records of ``topics`` whose value is valid UTF-8 text of a JSON object, each position once.

    ``seq`` numbers the kept records from 1 in publish_time, topic,
    bus_partition, bus_offset order; it is computed by a range-partitioned
    prefix count, never in a single task.
    """
    decodable = (topic_records(records, topics).filter(is_object("value"))
                 .select(*POSITION, "msg_key", "value", "publish_time").distinct())
    return global_sequence(decodable, ["publish_time", *POSITION], "seq")


def split_topics(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decodable, distinct trade records and quote records, as two frames."""
    base = topic_records(records).filter(is_object("value")).distinct()
    return base.filter(F.col("topic") == TRADES_TOPIC), base.filter(F.col("topic") == QUOTES_TOPIC)


def classify_topics(records: DataFrame) -> DataFrame:
    """Every distinct position with its ``kind``: trade, quote, or null when it is dropped.

    A record is dropped when its value is not a JSON object or its topic is
    neither tick topic.
    """
    kind = (F.when(~is_object("value"), F.lit(None))
            .when(F.col("topic") == TRADES_TOPIC, F.lit("trade"))
            .when(F.col("topic") == QUOTES_TOPIC, F.lit("quote")))
    return records.select(*POSITION, kind.cast("string").alias("kind")).distinct()

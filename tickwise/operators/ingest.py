"""From raw websocket frames to keyed, stamped bus messages.

A frame is normally ``{"stream": "<symbol>@<type>", "data": {payload}}``;
subscription acks, bare payloads and truncated text also arrive. Each frame is
parsed once into a VARIANT and routed by its stream name: ``bookTicker``
streams go to the quotes topic and everything else to the trades topic, keyed
by the payload symbol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.json import field, parse_object, with_object
from tickwise.sources.bus import QUOTES_TOPIC, TRADES_TOPIC

# Subscribed stream types, and the one whose messages go to the quotes topic.
STREAM_TYPES = ("trade", "aggTrade", "bookTicker")
QUOTE_STREAM_TYPE = "bookTicker"


def parsed_frames(frames: DataFrame) -> DataFrame:
    """Frames that are JSON objects, with ``_frame`` (parsed) and ``_data`` (payload variant)."""
    parsed = with_object(frames, "frame", "_frame").filter(F.col("_frame").isNotNull())
    data = field(F.col("_frame"), "data", "variant")
    return parsed.withColumn("_data", F.coalesce(data, F.col("_frame")))


def stream_name() -> Column:
    return F.coalesce(field(F.col("_frame"), "stream", "string"), F.lit(""))


def topic_of(stream: Column) -> Column:
    """Quotes topic when the text after the last ``@`` is ``bookTicker``; a stream without ``@`` goes to the trades."""
    return F.when(stream.endswith("@" + QUOTE_STREAM_TYPE), F.lit(QUOTES_TOPIC)) \
        .otherwise(F.lit(TRADES_TOPIC))


def key_of(stream: Column) -> Column:
    """The payload symbol ``s``, else the upper-cased stream text before the first ``@``."""
    return F.coalesce(field(F.col("_data"), "s", "string"), F.upper(F.substring_index(stream, "@", 1)))


def unwrap_envelopes(frames: DataFrame) -> DataFrame:
    """Stream name (empty when absent) and payload JSON (``data``, else the whole frame) per frame."""
    return parsed_frames(frames).select(
        "frame_id", "received_at", stream_name().alias("stream"),
        F.to_json(F.col("_data")).alias("payload"))


def subscriptions(signals: DataFrame, types: tuple[str, ...] = STREAM_TYPES) -> DataFrame:
    """Subscribed stream names: each tracked symbol, trimmed and lower-cased, with each stream type."""
    sym = F.lower(F.regexp_replace("symbol", r"^\s+|\s+$", ""))
    return (signals.select(F.explode(F.array(*[F.concat(sym, F.lit("@" + t)) for t in types])).alias("stream"))
            .distinct())


def filter_subscriptions(frames: DataFrame, signals: DataFrame) -> DataFrame:
    """Frames whose stream is exactly a subscribed ``<symbol>@<type>`` (case-sensitive)."""
    named = parsed_frames(frames).select("frame_id", field(F.col("_frame"), "stream", "string").alias("stream"))
    return named.join(subscriptions(signals), "stream", "left_semi").select("frame_id", "stream")


def route_messages(frames: DataFrame) -> DataFrame:
    """Topic and key of each frame, stamped with its receipt time."""
    stream = stream_name()
    return parsed_frames(frames).select(
        "frame_id", topic_of(stream).alias("topic"), key_of(stream).alias("msg_key"),
        F.col("received_at").alias("ingestion_timestamp"))


def iso_utc(ts: Column) -> Column:
    """A timestamp as ISO-8601 text in UTC with microseconds and a ``+00:00`` offset."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")


def stamp_payload(payload: Column, stamp_text: Column) -> Column:
    """The payload object as JSON text with member ``ingestion_timestamp`` set to ``stamp_text``.

    Other members keep their names, values and JSON types.
    """
    members = F.try_variant_get(payload, "$", "map<string,variant>")
    stamp = F.parse_json(F.concat(F.lit('"'), stamp_text, F.lit('"')))
    kept = F.map_filter(members, lambda k, v: k != F.lit("ingestion_timestamp"))
    return F.when(members.isNotNull(),
                  F.to_json(F.map_concat(kept, F.create_map(F.lit("ingestion_timestamp"), stamp)))) \
        .otherwise(F.to_json(payload))


def ingest_ws_frames(frames: DataFrame) -> DataFrame:
    """Bus messages from frames: topic, key, the stamped payload and the receipt time."""
    stream = stream_name()
    return parsed_frames(frames).select(
        "frame_id", topic_of(stream).alias("topic"), key_of(stream).alias("msg_key"),
        stamp_payload(F.col("_data"), iso_utc(F.col("received_at"))).alias("value"),
        F.col("received_at").alias("ingestion_timestamp"))


def count_unparsable(frames: DataFrame) -> DataFrame:
    """One row: how many frames are not JSON objects."""
    return frames.agg(F.count_if(parse_object("frame").isNull()).alias("unparsable_frames"))

"""Explicit schemas of the stored tables and message payloads.

Every reader passes one of these to Spark, so nothing is inferred and a column
that drifts in type fails at the scan instead of deep inside a job.
"""

from pyspark.sql import types as T

PRICE = T.DecimalType(20, 8)

BUS_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("bus_partition", T.IntegerType()),
    T.StructField("bus_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
])

WS_FRAMES = T.StructType([
    T.StructField("frame_id", T.LongType()),
    T.StructField("conn_id", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("frame", T.StringType()),
])

TRADES = T.StructType([
    T.StructField("event_time", T.TimestampType()),
    T.StructField("ingestion_timestamp", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("trade_id", T.LongType()),
    T.StructField("price", PRICE),
    T.StructField("quantity", PRICE),
    T.StructField("is_buyer_maker", T.BooleanType()),
    T.StructField("first_trade_id", T.LongType()),
    T.StructField("last_trade_id", T.LongType()),
])

BOOK_TICKER = T.StructType([
    T.StructField("ingestion_timestamp", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("update_id", T.LongType()),
    T.StructField("best_bid_price", PRICE),
    T.StructField("best_bid_qty", PRICE),
    T.StructField("best_ask_price", PRICE),
    T.StructField("best_ask_qty", PRICE),
])

TRADE_METRICS = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("window_seconds", T.IntegerType()),
    T.StructField("trade_count", T.IntegerType()),
    T.StructField("total_volume", PRICE),
    T.StructField("vwap", PRICE),
    T.StructField("price_high", PRICE),
    T.StructField("price_low", PRICE),
    T.StructField("price_stddev", PRICE),
    T.StructField("volume_spike", T.BooleanType()),
    T.StructField("volatility_alert", T.BooleanType()),
])

SPREAD_METRICS = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("avg_spread", PRICE),
    T.StructField("max_spread", PRICE),
    T.StructField("min_spread", PRICE),
    T.StructField("spread_warning", T.BooleanType()),
])

SIGNALS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("enabled", T.BooleanType()),
    T.StructField("threshold_vol", T.DoubleType()),
    T.StructField("threshold_spread", T.DoubleType()),
    T.StructField("color", T.StringType()),
])

MEMBERS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
])

MEMBER_UPLOADS = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("content", T.StringType()),
])

GROUPS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("color", T.StringType()),
    T.StructField("signal_ids", T.ArrayType(T.StringType())),
    T.StructField("member_ids", T.ArrayType(T.StringType())),
])

CHANGE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("entity", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("target_id", T.StringType()),
    T.StructField("related_id", T.StringType()),
    T.StructField("body", T.StringType()),
])

RECIPIENT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
])

DISPATCHES = T.StructType([
    T.StructField("dispatch_id", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("signal_name", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("recipients", T.ArrayType(RECIPIENT)),
])

DELIVERIES = T.StructType([
    T.StructField("dispatch_id", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("email", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("attempted_at", T.TimestampType()),
])

ERROR_ENTRY = T.StructType([
    T.StructField("email", T.StringType()),
    T.StructField("error", T.StringType()),
])

HISTORY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("signal_name", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("sent_to", T.ArrayType(T.StringType())),
    T.StructField("errors", T.ArrayType(ERROR_ENTRY)),
    T.StructField("count", T.IntegerType()),
])

TABLES = {
    "bus_records": BUS_RECORDS,
    "ws_frames": WS_FRAMES,
    "trades": TRADES,
    "book_ticker": BOOK_TICKER,
    "trade_metrics": TRADE_METRICS,
    "spread_metrics": SPREAD_METRICS,
    "signals": SIGNALS,
    "members": MEMBERS,
    "member_uploads": MEMBER_UPLOADS,
    "groups": GROUPS,
    "change_requests": CHANGE_REQUESTS,
    "dispatches": DISPATCHES,
    "deliveries": DELIVERIES,
}
